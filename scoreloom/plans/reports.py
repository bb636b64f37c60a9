"""Jobs that profile the data before model training."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import audits, profiling, views
from scoreloom.operators.audience_similarity import find_nearest_titles
from scoreloom.operators.features import PlainFeatures
from scoreloom.operators.partitioning import repartition_small_input
from scoreloom.sources.inputs import InputSource, Inputs


def score_histogram(
    spark: SparkSession, data_dir: InputSource, n_bins: int = 10
) -> DataFrame:
    """Count the train scores in equal-width bins."""
    return profiling.compute_histogram(
        Inputs.of(spark, data_dir).train, "score", n_bins
    )


def cold_start_report(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Measure the share of test rows with users or titles unseen in train, which validation folds must match."""
    inputs = Inputs.of(spark, data_dir)
    return audits.summarize_cold_start(inputs.train, inputs.test, inputs.catalogue)


def feature_profile(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Profile every scalar feature in train and test to detect missing values, infinities and drift."""
    inputs = Inputs.of(spark, data_dir)
    design = PlainFeatures.build(inputs.interactions, inputs.catalogue).design(
        repartition_small_input(inputs.interactions)
    )
    return profiling.profile_features(design, by="split")


def feature_score_correlation(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Correlate every plain feature with the score to identify predictive features."""
    inputs = Inputs.of(spark, data_dir)
    features = PlainFeatures.build(inputs.interactions, inputs.catalogue, inputs.genres)
    return profiling.correlate_features(
        features.design(repartition_small_input(inputs.train)), "score"
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: InputSource, n_bins: int = 500
) -> DataFrame:
    """Compute approximate quantile bin edges for each scalar feature of the train rows."""
    inputs = Inputs.of(spark, data_dir)
    design = PlainFeatures.build(inputs.interactions, inputs.catalogue).design(
        repartition_small_input(inputs.train)
    )
    return profiling.compute_quantile_cuts(design, n_bins)


def franchise_summary(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Aggregate titles, audience and score per franchise key to check how well the key groups sequels."""
    inputs = Inputs.of(spark, data_dir)
    return audits.summarize_franchises(inputs.interactions, inputs.catalogue)


def genre_vocabulary_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compare the tags in the data with the model's genres to find out-of-vocabulary tags and unused genres."""
    inputs = Inputs.of(spark, data_dir)
    return audits.audit_tags(
        repartition_small_input(inputs.interactions),
        inputs.catalogue,
        inputs.table("model_genres"),
    )


def approx_view_sizes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Estimate each count matrix's shape and nonzero entries without building it, to size the factorization."""
    inputs = Inputs.of(spark, data_dir)
    return views.estimate_view_sizes(inputs.interactions, inputs.catalogue)


def approx_hot_values(
    spark: SparkSession, data_dir: InputSource, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys: titles and attribute values with enough interactions to skew a view."""
    inputs = Inputs.of(spark, data_dir)
    return views.find_hot_values(
        inputs.interactions, inputs.catalogue, min_share
    ).withColumnRenamed("n_rows", "est_rows")


def similar_titles(
    spark: SparkSession, data_dir: InputSource, k: int = 10
) -> DataFrame:
    """Find each title's ``k`` nearest neighbors by audience overlap, as a baseline for evaluating embeddings."""
    return find_nearest_titles(Inputs.of(spark, data_dir).interactions, k)
