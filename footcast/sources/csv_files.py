"""Lossless I/O for CSV files with headers, and record splitting for untrusted files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from footcast.schemas import BOOLEAN, LOCAL_TIME, RAW_TABLES, STRING
from footcast.sources.storage import (
    join_path,
    glob_paths,
    materialize,
    overwrite_writer,
    require_safe_overwrite,
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Left unset, this would be the NUL character, which the reader would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Alternative file names accepted for each dataset.
_FILE_ALIASES = {"city_events": ("events",)}
# An unclosed quote would turn the rest of the file into a single record. Records are split at
# roughly this size instead, and the fragments are later rejected as malformed.
_MAX_RECORD_BYTES = 1 << 28
# Multiline CSV is not splittable, so each output file has to be read by a single task.
_MAX_FILE_RECORDS = 200_000


def _format_csv_field(field: StructField) -> Column:
    column = col(field.name)
    if field.dataType == BOOLEAN:
        return when(column, "True").when(~column, "False").alias(field.name)
    # Casting preserves fractional seconds; a fixed timestamp format would truncate or pad them.
    return column.cast("string") if field.dataType == LOCAL_TIME else column


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files, each with a header. Nulls become empty fields."""
    require_safe_overwrite(rows.sparkSession, path)
    writer = overwrite_writer(rows.select(*map(_format_csv_field, rows.schema)))
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_MAX_FILE_RECORDS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or malformed record.

    Multiline values are supported. Empty fields are read as null.
    """
    read_fields = [
        StructField(
            field.name, STRING if field.dataType == LOCAL_TIME else field.dataType
        )
        for field in schema
    ]
    reader = spark.read.schema(StructType(read_fields)).options(**_CSV_OPTIONS)
    rows = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return rows.select(*[col(field.name).cast(field.dataType) for field in schema])


def _read_dataset_lines(spark: SparkSession, input_dir: str, dataset: str) -> DataFrame:
    stems = (dataset, *_FILE_ALIASES.get(dataset, ()))
    patterns = [
        dataset,
        *(stem + suffix for stem in stems for suffix in (".csv", "_*.csv")),
    ]
    paths = [
        path
        for pattern in patterns
        for path in glob_paths(spark, join_path(input_dir, pattern))
    ]
    if not paths:
        raise FileNotFoundError(f"{input_dir} holds no {dataset}.csv")
    return spark.read.text(paths, lineSep="\n").select(
        lit(dataset).alias("dataset"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
        (regexp_count("value", lit('"')) % 2).alias("toggles"),
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add line numbers and the count of preceding lines in the file that open or close a quote.

    To keep large files splittable, lines are numbered within each block and then joined to an
    offsets table with one row per block.
    """
    block_key = ["path", "block"]
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))

    def sum_preceding(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys).orderBy(*block_key)) - col(
            column
        )

    offsets = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.sum("toggles").alias("toggles"))
        .select(
            *block_key,
            regexp_extract(decoded_path, r"/((?:[^/]*\.csv/)?[^/]*)\z", 1).alias(
                "file_name"
            ),
            sum_preceding("lines").alias("in_all"),
            sum_preceding("lines", "path").alias("in_file"),
            sum_preceding("toggles", "path").alias("toggled"),
        )
    )
    window = Window.partitionBy(*block_key).orderBy("position")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counters = {
        "number": row_number().over(window),
        "own": F.sum("toggles").over(running_window),
    }
    return (
        lines.withColumn("position", monotonically_increasing_id())
        .withColumns(counters)
        .join(offsets, block_key)
        .select(
            (col("in_all") + col("number")).alias("line_id"),
            "dataset",
            "file_name",
            (col("in_file") + col("number")).alias("line_no"),
            "line",
            "toggles",
            (col("toggled") + col("own") - col("toggles")).alias("toggled"),
        )
    )


def read_csv_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the four raw datasets as unparsed records with the ``raw_csv_lines`` schema.

    Each dataset is read from the directory ``NAME``, or from files or directories matching
    ``NAME.csv`` or ``NAME_*.csv``. A record ends at the first unquoted LF or CRLF and takes the line
    number of its first line. Byte-order marks are skipped.
    """
    datasets = [_read_dataset_lines(spark, input_dir, name) for name in RAW_TABLES]
    lines = materialize(_with_line_numbers(reduce(DataFrame.union, datasets)))
    is_single_line = (col("toggles") == 0) & (col("toggled") % 2 == 0)
    record_key = ["dataset", "file_name", "record"]
    running_bytes = F.sum(octet_length("line") + 1).over(
        Window.partitionBy(*record_key).orderBy("line_no")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    multiline_records = (
        lines.filter(~is_single_line)
        .withColumn("record", shiftright("toggled", 1))
        .withColumn("part", floor(running_bytes / _MAX_RECORD_BYTES))
        .groupBy(*record_key, "part")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line"], "\n").alias("line"),
        )
    )
    single_line_records = lines.filter(is_single_line).drop("toggles", "toggled")
    records = single_line_records.union(
        multiline_records.select(*single_line_records.columns)
    )
    return records.withColumn("line", regexp_replace("line", r"\r\z", ""))
