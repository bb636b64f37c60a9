"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.sources.workspace import Scratch


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the graph of ``first_id`` and ``second_id`` pairs.

    A component is identified by its smallest id, and that root node is omitted from the output.

    Edges point from a node to a smaller parent and are rewired until they form stars, which takes a polylogarithmic
    number of steps even for long chains. The edge count never grows, each step is materialized, and a node's neighbors
    are never collected in one place.
    """
    id_cols = ("first_id", "second_id")
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    ).filter("node > parent")
    scratch = Scratch()
    while True:
        edges = scratch.replace(edges.distinct())
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")
        with_min_parent = lookup_join(
            edges, _min_parent_per_node(edges), "node", "inner", salt_by="parent"
        )
        new_node = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        edges = scratch.replace(
            with_min_parent.select(new_node.alias("node"), col("least").alias("parent"))
        )
        with_min_parent = lookup_join(
            edges,
            _min_parent_per_node(edges).withColumnRenamed("node", "parent"),
            "parent",
            salt_by="node",
        )
        edges = with_min_parent.select(
            "node", coalesce("least", "parent").alias("parent")
        )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("n_edges")
    )
    return not degrees.filter("has_parent = 1 AND n_edges > 1").count()
