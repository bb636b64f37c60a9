"""Pipeline that turns raw documents into a layout of packed training sequences.

Each stage consumes the output of the previous one. All but the last only filter ``docs`` and preserve every column,
including those whose names collide with an operator's output columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from scoreloom.llm.jaccard_join import drop_near_duplicates
from scoreloom.llm.language_id import UNDETERMINED, LanguageIdentifier
from scoreloom.llm.quality_rules import DecisionList
from scoreloom.llm.queries import build_packing_layout, read_documents, read_table
from scoreloom.sources.workspace import Scratch

MIN_LANGUAGE_SCORE = 0.2


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the other columns in a struct, so that operator outputs cannot overwrite them."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("row"))


def _unpack_row_struct(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the ``lang`` column.

    If ``lang`` has no language labels, every text that contains a letter is kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    if identifier.languages == (UNDETERMINED,):
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identifier.predict(_pack_row_struct(docs))
    return _unpack_row_struct(
        scored_df.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short or repetitive texts, and those rejected by rules fitted on the ``labels`` table in ``sf_dir``."""
    rules = DecisionList.fit(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_row_struct(rules.apply(_pack_row_struct(docs)).filter("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group.

    Rows with null or duplicate ids are handled like any other. Null or blank texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 4,096-token sequence and an offset within it.

    A null or empty text yields one chunk containing only the end-of-text token. Duplicate rows are packed separately.
    """
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    scratch = Scratch()
    for _, stage in STAGES:
        docs = scratch.replace(stage(spark, docs, sf_dir))
    return docs
