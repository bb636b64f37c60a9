"""Encoding of unordered categorical features for tree models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    lit,
    posexplode,
    row_number,
    zeroifnull,
)

Categories = Mapping[str, Sequence[str]]


def find_frequent_categories(
    train_df: DataFrame, columns: Sequence[str], n_bins: int
) -> Categories:
    """Return up to ``n_bins - 1`` of each column's most frequent values, reserving one bin for all other values."""
    categories = {column: [] for column in columns}
    if not categories:
        return categories
    values = posexplode(
        array(*(col(column).cast("string") for column in categories))
    ).alias("column", "value")
    counts_df = train_df.select(values).dropna().groupBy("column", "value").count()
    rank = row_number().over(
        Window.partitionBy("column").orderBy(desc("count"), "value")
    )
    top_values_df = counts_df.select("column", rank.alias("place"), "value").filter(
        col("place") < n_bins
    )
    value_lists = list(categories.values())
    for column_idx, _, value in sorted(top_values_df.collect()):
        value_lists[column_idx].append(value)
    return categories


def encode_categories(categories: Categories) -> Column:
    """Return an array with one category code per column. Nulls and unlisted values are encoded as 0."""
    codes = (
        zeroifnull(
            array_position(
                lit(list(values)).cast("array<string>"), col(column).cast("string")
            )
        )
        for column, values in categories.items()
    )
    return array(*codes).cast("array<smallint>")
