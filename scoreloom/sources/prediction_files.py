"""Read and write out-of-fold (OOF) and submission files, named by version and cross-validation score."""

import logging
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scoreloom.functions.numeric import clamp_score
from scoreloom.operators.evaluation import (
    PostProcess,
    build_oof_table,
    build_submission_table,
    count_unmatched_rows,
)
from scoreloom.operators.interactions import TEST, TRAIN
from scoreloom.sources import files
from scoreloom.sources.csv_files import (
    CSV_OPTIONS,
    read_csv,
    write_csv,
    write_single_csv,
)
from scoreloom.sources.stored import VersionedFolder

logger = logging.getLogger(__name__)

# Matches CSV part files and the marker files that Spark writes alongside them.
OUTPUT_FILE_PATTERN = re.compile(r"part-.*\.csv|[_.].*")
PREDICTION_KINDS = ("oof", "submission")
OOF_FILENAME_PATTERN = re.compile(r"v(\d+)_oof_cv(.+)\.csv")
OOF_COLUMNS = {
    "row_id": "bigint",
    "user_id": "string",
    "anime_id": "string",
    "score": "double",
    "pred": "double",
}


@dataclass(frozen=True)
class PredictionFiles:
    """OOF and submission outputs. Each is a directory of CSV part files, sorted by ``row_id`` when read in name order.

    An output is staged and only moved to its final path once complete. An existing output with the same version and
    score is archived under ``<output_dir>/replaced``. All other outputs are left untouched.
    """

    output_dir: str
    version: int
    cv_score: float | None
    post_process: PostProcess = clamp_score

    @classmethod
    def latest(
        cls, spark: SparkSession, output_dir: str, version: int | None = None
    ) -> "PredictionFiles | None":
        """Return the latest complete pair of outputs in ``output_dir``, optionally filtered by ``version``."""
        matches = filter(
            None,
            map(
                OOF_FILENAME_PATTERN.fullmatch,
                files.list_names(spark, f"{output_dir}/oof"),
            ),
        )
        candidates = (
            cls(output_dir, int(match[1]), float(match[2])) for match in matches
        )
        complete_pairs = [
            pair
            for pair in candidates
            if version in (None, pair.version) and pair.exist(spark)
        ]
        return max(
            complete_pairs,
            key=lambda pair: files.last_modified(spark, pair.path("oof")),
            default=None,
        )

    def name(self, kind: str) -> str:
        return f"v{self.version}_{kind}_cv{math.nan if self.cv_score is None else self.cv_score:.4f}.csv"

    def path(self, kind: str) -> str:
        return f"{self.output_dir}/{kind}/{self.name(kind)}"

    def exist(self, spark: SparkSession) -> bool:
        return all(files.exists(spark, self.path(kind)) for kind in PREDICTION_KINDS)

    def read_predictions(self, spark: SparkSession) -> DataFrame:
        """Return the union of the OOF and submission predictions as ``split``, ``row_id`` and ``pred``."""
        train = read_csv(
            spark, self.path("oof"), {"row_id": "bigint", "pred": "double"}
        )
        test = read_csv(
            spark, self.path("submission"), {"row_id": "bigint", "score": "double"}
        )
        return train.select(lit(TRAIN).alias("split"), "*").union(
            test.select(lit(TEST), "*")
        )

    def write_oof(self, train_predictions: DataFrame) -> DataFrame:
        """Write the OOF output from train rows with a ``raw_pred`` column and return the written rows."""
        return self._write(build_oof_table(train_predictions, self.post_process), "oof")

    def write_submission(
        self, template: DataFrame, test_predictions: DataFrame
    ) -> DataFrame:
        """Write the filled template and return the written rows. Log a warning if either side has unmatched rows."""
        unmatched_counts = count_unmatched_rows(template, test_predictions).first()
        if any(unmatched_counts):
            logger.warning(
                "%d test rows are not in the template, and %d template rows have no test row.",
                *unmatched_counts,
            )
        return self._write(
            build_submission_table(template, test_predictions, self.post_process),
            "submission",
        )

    def export(self, spark: SparkSession, kind: str, target_dir: str) -> str:
        """Export an output as a single CSV file of the same name, sorted by ``row_id``, and return its path.

        Fields are copied as strings. An existing file with that name is archived under ``<target_dir>/replaced``, and
        all other files are left untouched.
        """
        df = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
            self.path(kind)
        )
        target = f"{target_dir}/{self.name(kind)}"
        if files.exists(spark, target) and not files.is_file(spark, target):
            raise FileExistsError(
                f"{target} is a folder, and is not replaced by a file."
            )
        sorted_df = df.orderBy(col("row_id").cast("bigint"))
        _write_and_replace(
            spark, partial(write_single_csv, sorted_df), target, target_dir
        )
        return target

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        spark, path = df.sparkSession, self.path(kind)
        unexpected_files = [
            name
            for name in files.list_names(spark, path)
            if not OUTPUT_FILE_PATTERN.fullmatch(name)
        ]
        if unexpected_files:
            raise FileExistsError(
                f"{path} is not replaced, as it holds more than earlier predictions: {unexpected_files}"
            )
        _write_and_replace(
            spark, partial(write_csv, df.orderBy("row_id")), path, self.output_dir
        )
        return spark.read.options(**CSV_OPTIONS).schema(df.schema).csv(path)


def _write_and_replace(
    spark: SparkSession, write: Callable[[str], None], path: str, base_dir: str
) -> None:
    """Stage the output of ``write`` and move it to ``path``, archiving existing data under ``<base_dir>/replaced``."""
    name = path.rpartition("/")[2]
    staging_dir = files.TemporaryFolder(spark, base_dir)

    def archive_existing(archive_dir: str) -> None:
        files.move(
            spark,
            path,
            f"{archive_dir}/{name}" if files.is_file(spark, path) else archive_dir,
        )

    try:
        write(f"{staging_dir.path}/{name}")
        if files.exists(spark, path):
            VersionedFolder(spark, f"{base_dir}/replaced/{name}").add_version(
                archive_existing
            )
        files.move(spark, f"{staging_dir.path}/{name}", path)
    finally:
        staging_dir.remove()


def read_oof_files(
    spark: SparkSession, oof_dir: str
) -> dict[tuple[int, str], DataFrame]:
    """Read all OOF files in ``oof_dir``, keyed by version and file name. User and title IDs are read as strings."""
    matches = filter(
        None, map(OOF_FILENAME_PATTERN.fullmatch, files.list_names(spark, oof_dir))
    )
    return {
        (int(match[1]), match[0]): read_csv(spark, f"{oof_dir}/{match[0]}", OOF_COLUMNS)
        for match in matches
    }
