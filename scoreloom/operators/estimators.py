"""Adapter for using any MLlib regressor in place of the boosted trees."""

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel, Predictor, Transformer
from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.training_matrix import TreeColumns
from scoreloom.sources.stored import VersionedFolder


def get_estimator_settings(estimator: Predictor) -> dict:
    """Return the class name and explicitly set parameters. The default seed is omitted because it varies by process."""
    params = {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }
    return {"estimator": type(estimator).__name__, **params}


@dataclass(frozen=True)
class EstimatorModel:
    """A fitted regressor. Missing and infinite features become extreme sentinel values, which only suit tree models."""

    pipeline: PipelineModel
    columns: TreeColumns
    settings: dict

    base = 0.0

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: TreeColumns, estimator: Predictor
    ) -> "EstimatorModel":
        """Fit the estimator to predict ``score`` from the ``features`` vector."""
        stage = (
            estimator.copy()
            .setFeaturesCol("features")
            .setLabelCol("score")
            .setPredictionCol("prediction")
        )
        return cls(
            Pipeline(stages=[stage]).fit(train_df),
            columns,
            get_estimator_settings(estimator),
        )

    @property
    def feature_names(self) -> list[str]:
        return self.columns.feature_names

    def parts(self, spark: SparkSession, max_bytes: int) -> list[Transformer]:
        """The regressor, which cannot be divided."""
        return self.pipeline.stages

    def save(self, store: VersionedFolder, **metadata) -> None:
        metadata |= {"settings": self.settings, "columns": asdict(self.columns)}
        store.add_version(
            lambda folder: self.pipeline.save(f"{folder}/pipeline"), **metadata
        )

    @classmethod
    def load(cls, store: VersionedFolder) -> "EstimatorModel":
        version = store.latest()
        metadata = store.details(version)
        pipeline = PipelineModel.load(f"{store.folder(version)}/pipeline")
        return cls(pipeline, TreeColumns(**metadata["columns"]), metadata["settings"])
