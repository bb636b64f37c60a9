"""File operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, regexp_replace, xxhash64

COPY_BUFFER_BYTES = 1 << 20


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory. A file yields its own name, and a missing path yields an empty list."""
    fs, hadoop_path = _locate(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_file_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files Spark would read, with ``name``, ``n_bytes`` and ``modified_at``.

    ``name`` is the path relative to ``folder``. Spark lists large directories in parallel, and no file is opened.
    """
    fs, hadoop_path = _locate(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth()
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    relative_path = regexp_replace(
        "path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    ).alias("name")
    return files_df.select(
        relative_path,
        col("length").alias("n_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a file at or under ``path`` is added, removed, renamed or rewritten."""
    fs, hadoop_path = _locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getLen()}@{status.getModificationTime()}"
    totals = list_file_metadata(spark, path).agg(
        F.sum("n_bytes"), count("*"), F.hex(bit_xor(xxhash64("*")))
    )
    return "{} in {} files, digest {}".format(*totals.first())


def last_modified(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file, or of the newest file in a directory, in epoch milliseconds."""
    fs, hadoop_path = _locate(spark, path)
    return max(
        (
            status.getModificationTime()
            for status in fs.listStatus(hadoop_path)
            if status.isFile()
        ),
        default=0,
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within the same file system. ``target`` must not exist."""
    (fs, source_path), (_, target_path) = _locate(spark, path), _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"{path} could not be moved to {target}.")


def concat_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate files into a new file in the same directory. The source files may be deleted in the process.

    File systems with native concat, such as HDFS, copy no data. Otherwise, files are streamed through a small buffer.
    """
    fs, target_path = _locate(spark, target)
    source_paths = (_locate(spark, path)[1] for path in sources)
    parts = [part for part in source_paths if fs.getFileStatus(part).getLen()]
    if parts and fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
        path_array = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(parts)
        )
        for index, part in enumerate(parts):
            path_array[index] = part
        fs.create(target_path, False).close()
        fs.concat(target_path, path_array)
        return
    with closing(fs.create(target_path, False)) as output:
        for part in parts:
            with closing(fs.open(part)) as source:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    source, output, COPY_BUFFER_BYTES
                )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> None:
    """Write a new Parquet directory. Binary and double array columns skip dictionary encoding, which only adds cost.

    ``compact`` enables zstd, for wide rows whose user and title values repeat beyond Snappy's compression window.
    """
    leaf_templates = {"array<double>": "{}.list.element", "binary": "{}"}
    plain_encoded_leaves = (
        leaf_templates[dtype].format(name)
        for name, dtype in df.dtypes
        if dtype in leaf_templates
    )
    options = {
        f"parquet.enable.dictionary#{leaf}": False for leaf in plain_encoded_leaves
    }
    # By default the writer buffers 100 rows before checking the page size, and a single row can be several megabytes.
    options["parquet.page.size.row.check.min"] = 1
    if compact:
        options["compression"] = "zstd"
    df.write.options(**options).partitionBy(*partition_by).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file with one line per top-level key."""
    lines = (
        f"{json.dumps(key)}: {json.dumps(value)}" for key, value in content.items()
    )
    write_text(spark, path, "{\n" + ",\n".join(lines) + "\n}\n")


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _locate(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A managed directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "scratch")
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._location)
