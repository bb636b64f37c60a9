"""Versioned storage for tables and models that persist between job runs.

Every write goes to a new ``version=<n>`` folder and is committed only once its manifest is written. A job that fails
midway therefore leaves the previous state readable, and nothing is ever overwritten. Each table or model supports
only one writer at a time.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.sources import files

MANIFEST_FILE = "_manifest.json"


class StaleStateError(RuntimeError):
    """Raised when stored state was built from different inputs or settings than the current job's."""


def compute_digest(value) -> str:
    """Return the SHA-256 hex digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()


class VersionedFolder:
    """Numbered versions of a table or model, each with arbitrary metadata such as the settings used."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._highest_seen = 0

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._version_numbers(f"/{MANIFEST_FILE}")

    def exists(self) -> bool:
        return self.find() is not None

    def find(self, **metadata) -> int | None:
        """Return the latest committed version that matches ``metadata``, or None."""
        for version in range(self._highest_number(), 0, -1):
            if files.exists(
                self.spark, f"{self.folder(version)}/{MANIFEST_FILE}"
            ) and self._has(version, metadata):
                return version
        return None

    def latest(self) -> int:
        version = self.find()
        if version is None:
            raise FileNotFoundError(f"Nothing complete is stored at {self.path}.")
        return version

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def details(self, version: int | None = None) -> dict:
        return files.read_json(
            self.spark, f"{self.folder(version or self.latest())}/{MANIFEST_FILE}"
        )

    def was_made_with(self, **metadata) -> bool:
        """Return whether the latest version exists and matches ``metadata``."""
        return self.exists() and self._has(self.latest(), metadata)

    def require(self, error_hint: str, **metadata) -> None:
        """Raise an error unless the latest version exists and matches ``metadata``."""
        version = self.latest()
        if mismatched := [
            name
            for name, value in metadata.items()
            if not self._has(version, {name: value})
        ]:
            raise StaleStateError(
                f"{self.path} was made with other {' and '.join(mismatched)}. {error_hint}"
            )

    def add_version(
        self, write: Callable[[str], None] | None = None, **metadata
    ) -> int:
        """Call ``write`` on a new version folder, then commit it as the latest version by writing its manifest."""
        version = self._highest_number() + 1
        if write:
            write(self.folder(version))
        files.write_json(
            self.spark, f"{self.folder(version)}/{MANIFEST_FILE}", metadata
        )
        return version

    def _has(self, version: int, metadata: dict) -> bool:
        return (
            not metadata
            or json.loads(json.dumps(metadata)).items() <= self.details(version).items()
        )

    def _highest_number(self) -> int:
        """Return the highest version, committed or not. Lists the folder once, then probes only higher numbers."""
        self._highest_seen = self._highest_seen or max(
            self._version_numbers(""), default=0
        )
        while files.exists(self.spark, self.folder(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen

    def _version_numbers(self, suffix: str) -> list[int]:
        paths = files.matching_paths(self.spark, f"{self.path}/version=*{suffix}")
        return sorted(int(re.findall(r"version=(\d+)", path)[-1]) for path in paths)


class StoredTable(VersionedFolder):
    """A versioned Parquet table where each save writes a full snapshot."""

    def save(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        compact: bool = False,
        **metadata,
    ) -> DataFrame:
        """Write ``df`` as the next version and read it back. The version is not committed if ``check`` raises."""
        schema = df.schema.toNullable()

        def write_and_validate(folder: str) -> None:
            files.write_parquet(df, folder, partition_by, compact)
            if check:
                check(self._read(schema, [folder]))

        return self.load(
            self.add_version(write_and_validate, **metadata, schema=schema.jsonValue())
        )

    def load(self, *versions: int) -> DataFrame:
        """Read the given versions, defaulting to the latest."""
        versions = versions or (self.latest(),)
        return self._read(
            StructType.fromJson(self.details(versions[-1])["schema"]),
            map(self.folder, versions),
        )

    def _read(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.selectExpr(*(f"`{name.replace('`', '``')}`" for name in schema.names))


class CheckpointStore(VersionedFolder):
    """Checkpoints a long-running fit as a table plus scalar state. Each save deletes this instance's previous table."""

    _last_saved: files.ManagedFolder | None = None

    def save(self, identity: str, table: DataFrame, state: dict) -> None:
        previous_folder = self._last_saved
        folder = files.ManagedFolder(self.spark, self.path, "state")
        files.write_parquet(table, f"{folder.path}/rows")
        self.add_version(identity=identity, folder=folder.name, state=state)
        self._last_saved = folder
        if previous_folder:
            previous_folder.remove()

    def load(self, identity: str) -> tuple[DataFrame, dict] | None:
        """Return the table and state last saved for ``identity``, or None."""
        if (version := self.find(identity=identity)) is None:
            return None
        metadata = self.details(version)
        return (
            self.spark.read.parquet(f"{self.path}/{metadata['folder']}/rows"),
            metadata["state"],
        )


def register_base_tables(
    spark: SparkSession, folder: str, base_tables: dict[str, str]
) -> None:
    """Record the base tables of the state in ``folder``, and raise on later calls if they have changed."""
    registry = VersionedFolder(spark, f"{folder}/_base")
    if not registry.exists():
        registry.add_version(**base_tables)
    registry.require(
        "Use a new output folder to start from the changed tables.", **base_tables
    )


class BatchTable:
    """An incremental table with exactly-once batch writes, at a cost proportional to the batch size.

    Batch ids must increase; a batch at or below the last id is treated as a replay and ignored. Without ``merge``,
    batches are appended. With it they are upserted (merge-on-read): ``merge`` reduces rows to one per key and must
    give the same result regardless of how the rows are split into batches.

    When a generation has more than ``max_pending`` versions, they are compacted into a single version of the next
    generation. Both the number of versions to read and the number of times a row is rewritten therefore grow
    logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        max_pending: int = 20,
    ):
        self._stored = StoredTable(spark, path)
        self._merge = merge
        self._partition_by = partition_by
        self._max_pending = max_pending

    def exists(self) -> bool:
        return self._stored.exists()

    def details(self) -> dict:
        """Return the metadata of the last batch, or an empty dict for a new table."""
        return self._stored.details() if self.exists() else {}

    def last_batch(self) -> int | None:
        return self.details().get("batch")

    def add(self, rows: DataFrame, batch: int, **metadata) -> None:
        last_metadata = self.details()
        if last_metadata and batch <= last_metadata["batch"]:
            return
        self._save(rows, self._live_versions(), 0, batch=batch, **metadata)
        while True:
            live_versions = self._live_versions()
            generation = live_versions[-1][1]
            pending_versions = [
                version for version, gen in live_versions if gen == generation
            ]
            if len(pending_versions) <= self._max_pending:
                return
            older_versions = [
                (version, gen) for version, gen in live_versions if gen != generation
            ]
            self._save(
                self._merged(pending_versions),
                older_versions,
                generation + 1,
                batch=batch,
                **metadata,
            )

    def append(self, rows: DataFrame, **metadata) -> None:
        """Add ``rows`` under the next batch id."""
        self.add(rows, self.details().get("batch", -1) + 1, **metadata)

    def start_over(self, rows: DataFrame, **metadata) -> None:
        """Replace the table's contents with ``rows``. Earlier versions remain in storage but are no longer read."""
        self._save(rows, [], 0, batch=self.details().get("batch", -1) + 1, **metadata)

    def read(self) -> DataFrame:
        return self._merged([version for version, _ in self._live_versions()])

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need.

        They are never deleted automatically; a retention job may delete them once in-flight readers finish.
        """
        live_versions = {version for version, _ in self._live_versions()}
        return [
            self._stored.folder(version)
            for version in self._stored.versions()
            if version not in live_versions
        ]

    def _live_versions(self) -> list[tuple[int, int]]:
        """Return the (version, generation) pairs that make up the current table."""
        if (latest := self._stored.find()) is None:
            return []
        metadata = self._stored.details(latest)
        return [*metadata["earlier"], (latest, metadata["generation"])]

    def _save(
        self,
        rows: DataFrame,
        earlier: list[tuple[int, int]],
        generation: int,
        **metadata,
    ) -> None:
        self._stored.save(
            rows, self._partition_by, earlier=earlier, generation=generation, **metadata
        )

    def _merged(self, versions: list[int]) -> DataFrame:
        df = self._stored.load(*versions)
        return self._merge(df) if self._merge else df
