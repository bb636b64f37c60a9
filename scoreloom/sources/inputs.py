"""Load the input tables for a pipeline run."""

import hashlib
from contextvars import Context
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType

from scoreloom.operators.counts import (
    MAX_GENRES,
    build_genre_vocabulary,
    get_distinct_tags,
)
from scoreloom.operators.interactions import union_splits
from scoreloom.session import map_concurrently
from scoreloom.sources import files
from scoreloom.sources.csv_files import read_csv, require_single_lines, write_csv
from scoreloom.sources.schemas import TABLES, get_table_schema, require_columns
from scoreloom.sources.stored import VersionedFolder
from scoreloom.sources.workspace import get_default_output_path

PIPELINE_TABLES = ("train_ratings", "test_pairs", "anime", "sample_submission")
FEATURE_TABLES = ("train_ratings", "test_pairs", "anime", "model_genres")
TABLE_ALIASES = {"train_ratings": "train", "test_pairs": "test"}


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored in ``folder`` as ``<name>.parquet`` or ``<name>.csv`` (a file or a directory).

    ``train`` and ``test`` are accepted as file name aliases. User and title IDs are ``bigint`` or ``string``. Scores
    are ``int`` or ``double``; fractional Parquet score columns are always read as ``double``. Each genre becomes a
    feature, so inputs with more than ``max_genres`` genres are rejected.

    Quoted CSV fields may contain line breaks, so each file with text columns is read by a single task. If none do,
    disable ``multi_line`` to split large files across tasks. A multiline record then fails the job.
    """

    spark: SparkSession
    folder: str
    id_type: str = "bigint"
    score_type: str = "int"
    max_genres: int = MAX_GENRES
    multi_line: bool = True
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, spark: SparkSession, data_dir: "Folder") -> "Inputs":
        return data_dir if isinstance(data_dir, Inputs) else cls(spark, data_dir)

    @property
    def train(self) -> DataFrame:
        return self.table("train_ratings")

    @property
    def test(self) -> DataFrame:
        return self.table("test_pairs")

    @property
    def catalogue(self) -> DataFrame:
        return self.table("anime")

    @property
    def template(self) -> DataFrame:
        return self.table("sample_submission")

    @property
    def feed(self) -> DataFrame:
        return self.table("rating_feed")

    @cached_property
    def interactions(self) -> DataFrame:
        return union_splits(self.train, self.test)

    @cached_property
    def genres(self) -> list[str]:
        """The genres used as model features: those in ``model_genres`` if it exists, otherwise all catalogue tags."""
        genres_df = (
            self.table("model_genres")
            if self.path("model_genres")
            else get_distinct_tags(self.catalogue)
        )
        return build_genre_vocabulary(genres_df, self.max_genres)

    def path(self, name: str) -> str | None:
        stems = dict.fromkeys((name, TABLE_ALIASES.get(name, name)))
        candidates = (
            f"{self.folder}/{stem}.{suffix}"
            for suffix in ("parquet", "csv")
            for stem in stems
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared schema. Raise if the table or a required column is missing."""
        if name not in self._opened:
            # Read outside the caller's scratch scope: the data backing a CSV row index must live as long as this object.
            self._opened[name] = Context().run(self._read, name)
        return self._opened[name]

    def require(self, *names: str) -> None:
        """Open tables eagerly so that a job fails fast if one is missing."""
        map_concurrently(self.spark, self.table, names)

    def export_csv(
        self, folder: str, tables: tuple[str, ...] = PIPELINE_TABLES
    ) -> "Inputs":
        """Export tables as CSV to a new version under ``folder`` and return an ``Inputs`` that reads the export."""

        def write_tables(target_dir: str) -> None:
            map_concurrently(
                self.spark,
                lambda name: write_csv(self.table(name), f"{target_dir}/{name}.csv"),
                tables,
            )

        exports = VersionedFolder(self.spark, folder)
        return replace(self, folder=exports.folder(exports.add_version(write_tables)))

    def fingerprint(self, *names: str) -> dict[str, str]:
        """Fingerprint the given tables (``FEATURE_TABLES`` by default) to detect stale outputs."""
        paths = {name: self.path(name) for name in names or FEATURE_TABLES}
        fingerprints = {
            name: files.fingerprint(self.spark, path)
            for name, path in paths.items()
            if path
        }
        return fingerprints | {"read_as": f"{self.id_type}, {self.score_type}"}

    def work_folder(self, purpose: str, output_dir: str | None = None) -> str:
        """Return ``output_dir`` if given, otherwise the directory shared by this application's jobs on these inputs."""
        if output_dir:
            return output_dir
        input_hash = hashlib.sha256(
            repr((self.folder, self.fingerprint())).encode()
        ).hexdigest()[:12]
        return get_default_output_path(self.spark, f"{purpose}-{input_hash}")

    def _read(self, name: str) -> DataFrame:
        path = self.path(name)
        columns = get_table_schema(name, self.id_type, self.score_type)
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds neither {name}.parquet nor {name}.csv."
            )
        if path.endswith(".csv"):
            has_text = "string" in TABLES[name].values()
            if has_text and not self.multi_line:
                require_single_lines(self.spark, path)
            return read_csv(
                self.spark, path, columns, multi_line=has_text and self.multi_line
            )
        df = self.spark.read.parquet(path)
        require_columns(df.columns, columns, path)
        if "score" in columns and isinstance(
            df.schema["score"].dataType, FractionalType
        ):
            columns["score"] = "double"
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in columns.items()
            )
        )


# A job's input: either a directory path or an ``Inputs`` instance, which also specifies the read options.
InputSource = str | Inputs
