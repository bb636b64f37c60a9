"""Wrappers around MLlib tree internals for boosting: train trees on binned features, prune them and build ensembles.

MLlib's estimators sample and bin their input on every fit, and only its built-in boosting reuses the bins across
trees. This module calls the same JVM methods. They are private APIs, so Spark's minor version is pinned.
"""

import heapq
import json
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, count, repeat
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit, transform

from scoreloom.functions.arrays import int_array_literal

# Multiples of this step sum without rounding error, so an ensemble's prediction doesn't depend on how it is split.
VALUE_QUANTIZATION_STEP = 2.0**-36
# Residuals are quantized to this step before training, so that a node's sum is independent of row order.
RESIDUAL_QUANTIZATION_STEP = 2.0**-24


class Node(NamedTuple):
    """A leaf or split node. Rows go ``left`` if their code is <= ``left_codes`` (ordered) or in it (categorical)."""

    value: float
    column: int | None = None
    left_codes: int | list[int] | None = None
    left: "Node | None" = None
    right: "Node | None" = None


class UnprunedNode(NamedTuple):
    """A node of an unpruned tree, with its mean label, row count and split gain (reduction in squared error)."""

    mean: float
    n_rows: float
    gain: float = 0.0
    column: int | None = None
    left_codes: int | list[int] | None = None


# Keyed by node ID: the root is node 1, and the children of node i are 2i and 2i + 1.
UnprunedTree = dict[int, UnprunedNode]


def quantize_value(value: float) -> float:
    return round(value / VALUE_QUANTIZATION_STEP) * VALUE_QUANTIZATION_STEP


def as_sql(node: Node) -> str:
    """Convert a tree to a SQL CASE expression over the ``codes`` array column."""
    if node.column is None:
        return f"{node.value!r}D"
    is_ordered = isinstance(node.left_codes, int)
    cond = (
        f"<= {node.left_codes}S"
        if is_ordered
        else f"IN ({', '.join(f'{code}S' for code in node.left_codes)})"
    )
    return f"CASE WHEN codes[{node.column}] {cond} THEN {as_sql(node.left)} ELSE {as_sql(node.right)} END"


class TreeGrower:
    """Train MLlib regression trees on pre-binned rows whose j-th code is less than ``n_codes[j]``.

    Each code is a bin index, so rows are passed to MLlib without rebinning. Candidate splits are computed once, from
    a small synthetic DataFrame that contains every code.
    """

    def __init__(
        self,
        spark: SparkSession,
        n_codes: Sequence[int],
        categorical_columns: Sequence[int],
        max_depth: int,
        min_leaf_rows: int,
        feature_fraction: float,
    ):
        strategy = spark._jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
            "Regression"
        )
        strategy.setMaxDepth(max_depth)
        strategy.setMinInstancesPerNode(min_leaf_rows)
        strategy.setMaxBins(max([*n_codes, 2]))
        strategy.setCategoricalFeaturesInfo(
            {column: n_codes[column] for column in categorical_columns}
        )
        subset = "all" if feature_fraction == 1 else str(feature_fraction)
        self._forest = _get_ml_object(spark, "tree.impl.RandomForest")
        self._nothing = spark._jvm.scala.Option.empty()

        code_vector = array_to_vector(
            transform(int_array_literal(n_codes), lambda n: least("id", n - 1))
        )
        codes_df = spark.range(0, strategy.maxBins(), 1, 1).select(
            code_vector.alias("features"), lit(0.0).alias("label")
        )
        regressor = DecisionTreeRegressor()
        dataset_utils = _get_ml_object(spark, "util.DatasetUtils")
        instances = dataset_utils.extractInstances(
            regressor._java_obj, codes_df._jdf, self._nothing
        )
        metadata = _get_ml_object(
            spark, "tree.impl.DecisionTreeMetadata"
        ).buildMetadata(instances, strategy, 1, subset)
        splits = spark._jsc.broadcast(self._forest.findSplits(instances, metadata, 0))
        self._arguments = (metadata, splits, strategy, 1, subset)
        self._encoder = _get_point_encoder(spark)
        self._level = spark.sparkContext._getJavaStorageLevel(
            StorageLevel.MEMORY_AND_DISK_DESER
        )

    def grow(self, df: DataFrame, seed: int) -> UnprunedTree:
        """Train a tree that predicts ``label`` from ``codes``."""
        point_expr = "named_struct('label', label, 'binnedFeatures', codes, 'weight', 1D) AS datum"
        bagged_df = df.selectExpr(
            point_expr, "array(1) AS subsampleCounts", "1D AS sampleWeight"
        )
        points = getattr(bagged_df._jdf, "as")(self._encoder).rdd().persist(self._level)
        try:
            (tree,) = self._forest.runBagged(
                points, *self._arguments, seed, self._nothing, True, self._nothing, 0
            )
            return _copy_jvm_tree(tree.rootNode())
        finally:
            points.unpersist(False)


def _copy_jvm_tree(node, node_id: int = 1) -> UnprunedTree:
    mean = node.prediction()
    n_rows = node.impurityStats().count()
    if not node.numDescendants():
        return {node_id: UnprunedNode(mean, n_rows)}
    split = node.split().toOld()
    categories = sorted(
        int(float(code)) for code in split.categories().mkString(" ").split()
    )
    root = UnprunedNode(
        mean,
        n_rows,
        node.gain() * n_rows,
        split.feature(),
        categories or math.floor(split.threshold()),
    )
    return (
        {node_id: root}
        | _copy_jvm_tree(node.leftChild(), 2 * node_id)
        | _copy_jvm_tree(node.rightChild(), 2 * node_id + 1)
    )


def sample_node_columns(
    spark: SparkSession, n_columns: int, feature_fraction: float, seed: int
) -> Iterator[list[int]]:
    """Return an iterator over the feature subsets that MLlib samples for successive nodes with this seed."""
    jvm = spark._jvm
    n_sampled = math.ceil(feature_fraction * n_columns)
    if n_sampled == n_columns:
        return repeat(list(range(n_columns)))
    sample = jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    rng = jvm.java.util.Random(seed)
    tag = jvm.scala.reflect.ClassTag.Int()
    to_string = jvm.java.util.Arrays.toString
    columns = jvm.PythonUtils.toSeq(list(range(n_columns)))
    return (
        json.loads(
            to_string(sample(columns.iterator(), n_sampled, rng.nextLong(), tag)._1())
        )
        for _ in count()
    )


def _get_point_encoder(spark: SparkSession):
    """Build the Dataset encoder for MLlib's ``BaggedPoint[TreePoint]`` rows."""
    jvm = spark._jvm
    scala_none = spark._jvm.scala.Option.empty()
    sql = jvm.org.apache.spark.sql
    encoders = sql.catalyst.encoders.AgnosticEncoders

    def build_product_encoder(name: str, **field_encoders):
        metadata = sql.types.Metadata.empty()
        fields = [
            encoders.EncoderField(key, enc, False, metadata, scala_none, scala_none)
            for key, enc in field_encoders.items()
        ]
        tag = jvm.scala.reflect.ClassTag.apply(
            _get_ml_class(spark, f"tree.impl.{name}")._java_lang_class
        )
        return encoders.ProductEncoder(tag, jvm.PythonUtils.toSeq(fields), scala_none)

    double = sql.Encoders.scalaDouble()
    int_array = encoders.ArrayEncoder(sql.Encoders.scalaInt(), False)
    tree_point = build_product_encoder(
        "TreePoint", label=double, binnedFeatures=int_array, weight=double
    )
    return build_product_encoder(
        "BaggedPoint", datum=tree_point, subsampleCounts=int_array, sampleWeight=double
    )


def prune_tree(
    tree: UnprunedTree, max_leaves: int, value_fn: Callable[[float, float], float]
) -> Node:
    """Prune a tree to the splits that best-first (leaf-wise) growth to ``max_leaves`` would make.

    A node's best split doesn't depend on expansion order, so the splits can be selected from a tree grown level-wise.
    ``value_fn`` computes a node's value from its mean label and row count.
    """
    split_ids = set()
    frontier = [] if tree[1].column is None else [(0.0, 1)]
    while frontier and len(split_ids) < max_leaves - 1:
        _, node_id = heapq.heappop(frontier)
        split_ids.add(node_id)
        for child_id in (2 * node_id, 2 * node_id + 1):
            if tree[child_id].column is not None:
                heapq.heappush(frontier, (-tree[child_id].gain, child_id))

    def build_subtree(node_id: int) -> Node:
        node = tree[node_id]
        value = quantize_value(value_fn(node.mean, node.n_rows))
        if node_id not in split_ids:
            return Node(value)
        return Node(
            value,
            node.column,
            node.left_codes,
            build_subtree(2 * node_id),
            build_subtree(2 * node_id + 1),
        )

    return build_subtree(1)


class TreeBuilder:
    """Convert trees to MLlib models. ``threshold_fn`` maps a column and code to the highest value that goes left."""

    def __init__(
        self,
        spark: SparkSession,
        n_codes: Sequence[int],
        threshold_fn: Callable[[int, int], float],
    ):
        self._spark = spark
        self._n_codes = n_codes
        self._threshold = threshold_fn
        names = ("LeafNode", "InternalNode", "ContinuousSplit", "CategoricalSplit")
        self._leaf, self._fork, self._ordered, self._unordered = (
            _get_ml_class(spark, f"tree.{name}") for name in names
        )
        self._model = _get_ml_class(spark, "regression.DecisionTreeRegressionModel")
        calculator = spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
        self._no_statistics = calculator(_to_java_double_array(spark, [0, 0, 0]), 0)

    def tree(self, root: Sequence):
        """Build a JVM tree model from a ``Node`` or its JSON representation as nested lists."""
        return self._model(self._node(*root), len(self._n_codes))

    def _node(self, value, column, left_codes, left, right):
        if column is None:
            return self._leaf(float(value), 0.0, self._no_statistics)
        if isinstance(left_codes, int):
            split = self._ordered(column, float(self._threshold(column, left_codes)))
        else:
            split = self._unordered(
                column,
                _to_java_double_array(self._spark, left_codes),
                self._n_codes[column],
            )
        return self._fork(
            float(value),
            0.0,
            0.0,
            self._node(*left),
            self._node(*right),
            split,
            self._no_statistics,
        )


def build_ensemble_model(spark: SparkSession, trees: Sequence) -> GBTRegressionModel:
    """Build a GBT model that predicts ``label`` from ``features`` by summing the given JVM trees."""
    java_trees = _to_java_array(
        spark, _get_ml_class(spark, "regression.DecisionTreeRegressionModel"), trees
    )
    model_class = _get_ml_class(spark, "regression.GBTRegressionModel")
    return GBTRegressionModel(
        model_class("trees", java_trees, _to_java_double_array(spark, [1] * len(trees)))
    )


def measure_serialized_bytes(spark: SparkSession, model: JavaModel) -> int:
    """Return the number of bytes a model adds to a task, measured with Spark's closure serializer."""
    serializer = (
        spark._jvm.org.apache.spark.SparkEnv.get().closureSerializer().newInstance()
    )
    return serializer.serialize(
        model._java_obj, spark._jvm.scala.reflect.ClassTag.AnyRef()
    ).remaining()


def split_model_by_size(
    spark: SparkSession, model: GBTRegressionModel, max_bytes: int
) -> list[GBTRegressionModel]:
    """Split ``model`` into submodels of at most ``max_bytes`` (or one tree) whose predictions sum to the original."""
    n_slices = math.ceil(measure_serialized_bytes(spark, model) / max_bytes)
    if n_slices == 1 or model.getNumTrees == 1:
        return [model]
    batches = batched(model._java_obj.trees(), math.ceil(model.getNumTrees / n_slices))
    return [
        part
        for batch in batches
        for part in split_model_by_size(
            spark, build_ensemble_model(spark, batch), max_bytes
        )
    ]


def with_prediction(df: DataFrame, model: JavaModel) -> DataFrame:
    """Apply ``model.transform(df)``, skipping the hundreds of Py4J calls that copy unchanged params to the JVM."""
    return DataFrame(model._java_obj.transform(df._jdf), df.sparkSession)


def _get_ml_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.spark.ml.{name}")


def _get_ml_object(spark: SparkSession, name: str):
    return getattr(_get_ml_class(spark, f"{name}$"), "MODULE$")


def _to_java_double_array(spark: SparkSession, values: Sequence[float]):
    return _to_java_array(spark, spark._jvm.double, list(map(float, values)))


def _to_java_array(spark: SparkSession, element_type, values: Sequence):
    array = spark.sparkContext._gateway.new_array(element_type, len(values))
    for index, value in enumerate(values):
        array[index] = value
    return array
