"""Cluster storage helpers for paths, success markers, small JSON files and scratch directories."""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

SUCCESS_MARKER = "_SUCCESS"


class MissingOutputError(FileNotFoundError):
    """Raised when a required upstream output is missing or incomplete."""


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return posixpath.join(base_path, *parts)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a full-overwrite writer that adds a success marker, regardless of session config."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a success marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path) or fs.exists(hadoop_path.suffix(f"/{SUCCESS_MARKER}"))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise if overwriting ``output_path`` would delete one of the job's inputs."""
    for input_path in input_paths:
        if f"{qualify_path(spark, input_path)}/".startswith(
            f"{qualify_path(spark, output_path)}/"
        ):
            raise ValueError(
                f"writing to {output_path} would replace the input {input_path}"
            )


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than a previous job's full or partial output."""
    if not exists(spark, path) or is_complete(spark, path):
        return
    for name in map(posixpath.basename, glob_paths(spark, join_path(path, "*"))):
        if not name.startswith(("part-", "_", ".")) and "=" not in name:
            raise FileExistsError(
                f"{path} holds {name}, which no job wrote; choose another folder"
            )


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create or overwrite a small JSON file, such as model metadata."""
    write_file(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file, returning an empty dict if it is missing, truncated or malformed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` (the total file size for a plain scan)."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the sources scanned by ``rows``, excluding those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


def fingerprint_source(rows: DataFrame) -> dict:
    """Fingerprint the input files of ``rows`` to detect added, removed or rewritten files."""
    paths = [
        re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri)) for uri in rows.inputFiles()
    ]
    files = rows.sparkSession.read.format("binaryFile").load(paths)
    digest = files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]
    return {"files": len(paths), "digest": digest}


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Only a single-machine session may leave the setting out; it then uses the temporary folder.
    """
    path = join_path(_scratch_root(spark), f"footcast-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it recursively on exit."""
    path = create_scratch_folder(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table that survives executor loss, and read it back.

    The table is written under ``within`` if given, otherwise to a new scratch directory.
    """
    spark = rows.sparkSession
    path = (
        join_path(within, uuid.uuid4().hex) if within else create_scratch_folder(spark)
    )
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
