"""Intermediate data stored in the cluster's shared checkpoint folder, so that it survives executor loss."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources import files

logger = logging.getLogger(__name__)

_INIT_LOCK = threading.Lock()
_SCRATCH_SCOPE: ContextVar[list["Scratch"]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _INIT_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(
                configured_dir
                or files.TemporaryFolder(spark, f"file://{tempfile.gettempdir()}").path
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/scoreloom-{spark.sparkContext.applicationId}"


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path named after the job."""
    return output_dir or get_default_output_path(
        spark, f"{job_name}-{uuid.uuid4().hex[:12]}"
    )


def get_default_output_path(spark: SparkSession, name: str) -> str:
    """Return the output path for a job run without an ``output_dir``."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        logger.warning(
            "Without output_dir or spark.checkpoint.dir, %s is kept only until this session ends.",
            name,
        )
    return f"{get_application_folder(spark)}/{name}"


class Scratch:
    """Temporary storage that keeps only the latest state of an iterative job, so old states don't accumulate."""

    def __init__(self, compact: bool = False):
        self._folder, self._compact = None, compact
        _SCRATCH_SCOPE.get([]).append(self)

    def replace(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and return it with truncated lineage. This instance's previous result becomes unreadable."""
        spark = frame.sparkSession
        previous_folder, self._folder = self._folder, files.TemporaryFolder(
            spark, get_application_folder(spark)
        )
        path = f"{self._folder.path}/rows"
        files.write_parquet(frame, path, compact=self._compact)
        if previous_folder:
            previous_folder.remove()
        return spark.read.schema(frame.schema).parquet(path)

    def release(self) -> None:
        """Delete the data stored by this instance."""
        if self._folder:
            self._folder.remove()
            self._folder = None


def materialize(frame: DataFrame, compact: bool = False) -> DataFrame:
    """Compute ``frame`` once and return it with truncated lineage.

    The result is readable until the enclosing ``scratch_scope`` or the application ends. Unlike an RDD checkpoint, a
    Parquet table allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    return Scratch(compact).replace(frame)


@contextmanager
def materialized(frame: DataFrame, compact: bool = False) -> Iterator[DataFrame]:
    """Context manager version of ``materialize``. The table is deleted on exit and must not be read afterwards."""
    scratch = Scratch(compact)
    try:
        yield scratch.replace(frame)
    finally:
        scratch.release()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all intermediate data created within the block on exit. Intended for steps that save their output."""
    scratches = []
    token = _SCRATCH_SCOPE.set(scratches)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for scratch in scratches:
            scratch.release()
