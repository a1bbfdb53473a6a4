"""Parsing of raw CSV lines into typed records with line-level lineage."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType

from footcast.functions.nulls import null_to_zero
from footcast.functions.parsing import (
    LENIENT_TYPE_PATTERNS,
    STRICT_TYPE_PATTERNS,
    evaluate_once,
    split_csv_line,
    parse_csv_value,
)
from footcast.schemas import RAW_TABLES, STRING

LOAD_COUNTS = (
    "files",
    "loaded_rows",
    "malformed_rows",
    "bad_header_rows",
    "null_cells",
)
_FILE_KEY = ["dataset", "file_name"]


class CsvDialect(NamedTuple):
    """Value patterns per data type, and whether a header may be quoted or follow empty lines."""

    spellings: Mapping[DataType, str]
    loose_header: bool


STRICT_DIALECT = CsvDialect(STRICT_TYPE_PATTERNS, loose_header=False)
LENIENT_DIALECT = CsvDialect(LENIENT_TYPE_PATTERNS, loose_header=True)


def _map_dataset_to_value(values: Mapping[str, Column | int]) -> Column:
    return coalesce(
        *[when(col("dataset") == name, value) for name, value in values.items()]
    )


def validate_file_headers(
    lines: DataFrame, dialect: CsvDialect = STRICT_DIALECT
) -> DataFrame:
    """Return each raw file's ``header_line`` and whether it matches the dataset's column names."""
    line, line_no = col("line"), col("line_no")
    name_template = '(?:{0}|"{0}")' if dialect.loose_header else "{0}"
    patterns = {
        name: ",".join(map(name_template.format, schema.names))
        for name, schema in RAW_TABLES.items()
    }
    matches_header = _map_dataset_to_value(
        {name: line.rlike(rf"\A{pattern}\z") for name, pattern in patterns.items()}
    )
    header_line = F.min(when(line != "", line_no)) if dialect.loose_header else lit(1)
    has_valid_header = F.min(when(matches_header, line_no)).eqNullSafe(header_line)
    return (
        lines.filter(col("dataset").isin(*RAW_TABLES))
        .groupBy(*_FILE_KEY)
        .agg(header_line.alias("header_line"), has_valid_header.alias("is_headed"))
    )


def parse_lines(
    lines: DataFrame,
    datasets: Sequence[str],
    headers: DataFrame | None = None,
    dialect: CsvDialect = STRICT_DIALECT,
) -> DataFrame:
    """Parse and validate the non-empty lines after each header, for all ``datasets`` in one pass.

    Adds a ``status`` and the typed ``record``, which has the columns of all those datasets and is
    null unless the status is ``ok``. Lines are ``bad_header`` unless their file starts with the
    dataset's column names, and ``malformed`` if their quoting, field count or any value is
    invalid. Pass ``headers`` to reuse a precomputed result of :func:`validate_file_headers`.
    """
    dataset_lines = lines.filter(col("dataset").isin(*datasets))
    headers = (
        validate_file_headers(dataset_lines, dialect) if headers is None else headers
    )
    # Few files have an invalid or offset header, so joining only those rarely shuffles the lines.
    irregular_headers = headers.filter(~col("is_headed") | (col("header_line") > 1))

    dataset_columns = {name: RAW_TABLES[name].names for name in datasets}
    column_types = {
        column.name: column.dataType for name in datasets for column in RAW_TABLES[name]
    }
    expected_field_count = _map_dataset_to_value(
        {name: len(columns) for name, columns in dataset_columns.items()}
    )
    values = []
    error_conditions = [isnull("_fields"), size("_fields") != expected_field_count]
    for column, data_type in column_types.items():
        field_indices = {
            name: columns.index(column)
            for name, columns in dataset_columns.items()
            if column in columns
        }
        field = get("_fields", _map_dataset_to_value(field_indices))
        values.append(
            parse_csv_value(field, data_type, dialect.spellings).alias(column)
        )
        if data_type != STRING:
            error_conditions.append((field != "") & isnull(f"_record.{column}"))
    status = when(~col("is_headed"), "bad_header").when(
        reduce(or_, error_conditions), "malformed"
    )
    return (
        dataset_lines.join(irregular_headers, _FILE_KEY, "left")
        .filter(
            (col("line_no") > coalesce("header_line", lit(1))) & (col("line") != "")
        )
        .withColumn("_fields", evaluate_once(split_csv_line(col("line"))))
        .withColumn("_record", evaluate_once(struct(*values)))
        .withColumn("status", status.otherwise("ok"))
        .select(
            *lines.columns,
            "status",
            when(col("status") == "ok", col("_record")).alias("record"),
        )
    )


def accepted_records(parsed: DataFrame, dataset: str) -> DataFrame:
    """Return one dataset's valid typed records, with their ``file_name`` and ``line_id``."""
    accepted = parsed.filter((col("dataset") == dataset) & (col("status") == "ok"))
    record_columns = [f"record.{name}" for name in RAW_TABLES[dataset].names]
    return accepted.select(*record_columns, "file_name", "line_id")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected raw lines, with their file, line number and ``reason``."""
    rejected = parsed.filter(col("status") != "ok")
    return rejected.drop("record").withColumnRenamed("status", "reason")


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_all_records(tables: dict[str, DataFrame], rejected: DataFrame) -> DataFrame:
    """Union loaded and rejected records, with dataset, file, ``status`` and all typed columns."""
    rejections = rejected.select(*_FILE_KEY, col("reason").alias("status"))
    loaded = [
        table.drop("line_id").withColumns({"dataset": lit(name), "status": lit("ok")})
        for name, table in tables.items()
    ]
    return _union_by_name([rejections, *loaded])


def build_load_report(
    headers: DataFrame, tables: dict[str, DataFrame], rejected: DataFrame
) -> DataFrame:
    """Count the files, loaded rows, rejected lines and null cells of each dataset."""
    file_counts = headers.select("dataset", lit(1).alias("files"))
    rejection_counts = rejected.select(
        "dataset",
        *[
            (col("reason") == reason).cast("int").alias(f"{reason}_rows")
            for reason in ("malformed", "bad_header")
        ],
    )
    table_counts = [
        table.agg(
            lit(dataset).alias("dataset"),
            count("*").alias("loaded_rows"),
            sum(count("*") - count(name) for name in table.columns).alias("null_cells"),
        )
        for dataset, table in tables.items()
    ]
    totals = [null_to_zero(F.sum(name)).alias(name) for name in LOAD_COUNTS]
    return (
        _union_by_name([file_counts, rejection_counts, *table_counts])
        .groupBy("dataset")
        .agg(*totals)
    )
