"""I/O for Parquet tables stored as ``NAME.parquet``, a single file or a directory of part files."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, min_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footcast.columns import SERIES_KEY
from footcast.functions.nulls import present
from footcast.schemas import LANDMARK_META, LONG, RAW_TABLES, TABLES, build_schema
from footcast.session import run_concurrently
from footcast.sources.storage import (
    join_path,
    exists,
    overwrite_writer,
    require_safe_overwrite,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the visit log, catalogue, weather and events into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landmark_meta``, deduplicated to one row per landmark to prevent join fan-out.

    If a table loaded from CSV has conflicting rows for a landmark, the earliest line is kept.
    """
    landmarks = spark.read.schema(build_schema(LANDMARK_META, line_id=LONG)).parquet(
        table_path(data_dir, "landmark_meta")
    )
    line_id = coalesce("line_id", lit(0))
    attributes = [name for name in LANDMARK_META.names if name not in SERIES_KEY]
    return (
        landmarks.where(present(*SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(*[min_by(name, line_id).alias(name) for name in attributes])
    )


def read_partitions(
    spark: SparkSession, path: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partitions of the table at ``path``, which need not exist if there are none."""
    reader = spark.read.schema(schema)
    return (reader.option("basePath", path) if partition_dirs else reader).parquet(
        *partition_dirs
    )


def register_views(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES
) -> None:
    """Register each table as a temporary view of the same name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def require_columns(rows: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``rows``."""
    present = set(rows.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(
            f"{description} lacks the required columns: {', '.join(missing)}"
        )


def require_declared_columns(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> None:
    """Validate that tables have all declared columns, since missing ones would be read as null."""

    def validate_table(name: str) -> None:
        table = spark.read.parquet(table_path(data_dir, name))
        require_columns(table, TABLES[name].names, f"table {name}")

    run_concurrently(spark, [partial(validate_table, name) for name in names])


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    require_safe_overwrite(rows.sparkSession, path)
    overwrite_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite multiple tables in ``data_dir`` concurrently and read them back."""
    writes = [
        partial(write_table, rows, table_path(data_dir, name))
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def write_partitioned_tables(
    rows: DataFrame, path: str, destination: Column, names: Sequence[str]
) -> list[DataFrame]:
    """Overwrite multiple tables with a single partitioned write of ``rows`` and read them back.

    ``destination`` must evaluate to one of ``names`` for each row. Each table is the partition
    ``destination=NAME`` under ``path`` and is created even if it is empty.
    """
    spark = rows.sparkSession
    require_safe_overwrite(spark, path)
    overwrite_writer(rows.withColumn("destination", destination)).partitionBy(
        "destination"
    ).parquet(path)
    partition_dirs = [join_path(path, f"destination={name}") for name in names]
    for directory in partition_dirs:
        if not exists(spark, directory):
            overwrite_writer(rows.limit(0)).parquet(directory)
    return [
        spark.read.schema(rows.schema).parquet(directory)
        for directory in partition_dirs
    ]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
