"""Ingest CSV files and JSON requests into typed tables, and export tables as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from footcast.operators import csv_records
from footcast.operators.requests import REQUEST_FIELDS, parse_payloads
from footcast.schemas import RAW_TABLES
from footcast.session import run_concurrently, persisted
from footcast.sources.csv_files import read_csv, read_csv_records, write_csv
from footcast.sources.storage import (
    join_path,
    materialize,
    create_scratch_folder,
    scratch_space,
)
from footcast.sources.tables import read_table, write_partitioned_tables, write_tables

__all__ = [
    "export_raw_csv",
    "load_csv_folder",
    "load_raw_csv_tables",
    "parse_visit_csv",
    "validate_request_payloads",
]

REJECTED_LINES = "rejected_lines"


def _write_parsed_records(
    parsed: DataFrame, output_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Overwrite and return the four raw tables and ``rejected_lines``, even with empty results.

    All lines are parsed once into a staging directory before any output table is modified.
    """
    spark = parsed.sparkSession
    target_table = when(col("status") == "ok", col("dataset")).otherwise(REJECTED_LINES)
    with scratch_space(spark) as staging_dir:
        *accepted, rejected = write_partitioned_tables(
            parsed, staging_dir, target_table, [*RAW_TABLES, REJECTED_LINES]
        )
        tables = dict(
            zip(RAW_TABLES, map(csv_records.accepted_records, accepted, RAW_TABLES))
        )
        tables[REJECTED_LINES] = csv_records.rejected_lines(rejected)
        written_tables = write_tables(spark, output_dir, tables)
    quarantine = written_tables.pop(REJECTED_LINES)
    return written_tables, quarantine


def load_raw_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``raw_csv_lines`` into typed tables and quarantine invalid lines.

    Returns one row of counts per dataset, computed from the written tables.
    """
    lines = read_table(spark, data_dir, "raw_csv_lines")
    headers = materialize(csv_records.validate_file_headers(lines))
    parsed = csv_records.parse_lines(lines, list(RAW_TABLES), headers)
    outputs = _write_parsed_records(parsed, output_dir or create_scratch_folder(spark))
    return csv_records.build_load_report(headers, *outputs)


def load_csv_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Load a directory of CSV files into typed tables and quarantine invalid records.

    Supports quoted and multiline fields, scientific notation and fractional seconds. Returns
    every written record with its dataset, file, ``status`` and typed values.
    """
    records = read_csv_records(spark, csv_dir)
    headers = materialize(
        csv_records.validate_file_headers(records, csv_records.LENIENT_DIALECT)
    )
    parsed = csv_records.parse_lines(
        records, list(RAW_TABLES), headers, csv_records.LENIENT_DIALECT
    )
    return csv_records.union_all_records(*_write_parsed_records(parsed, output_dir))


def parse_visit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each raw visit line, with the typed record if it is valid."""
    parsed = csv_records.parse_lines(
        read_table(spark, data_dir, "raw_csv_lines"), ["visits"]
    )
    return parsed.select("line_id", "status", "record.*")


def export_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each raw table to ``NAME.csv``, verify row counts and return the visits read back."""
    output_dir = output_dir or create_scratch_folder(spark)

    def export_table(name: str) -> DataFrame:
        table = read_table(spark, data_dir, name)
        path = join_path(output_dir, f"{name}.csv")
        write_csv(table, path)
        exported = read_csv(spark, path, RAW_TABLES[name])
        expected_count, actual_count = run_concurrently(
            spark, [table.count, exported.count]
        )
        if actual_count != expected_count:
            raise RuntimeError(
                f"{path} reads back as {actual_count} rows instead of {expected_count}"
            )
        return exported

    exports = run_concurrently(
        spark, [partial(export_table, name) for name in RAW_TABLES]
    )
    return dict(zip(RAW_TABLES, exports))["visits"]


def validate_request_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw JSON requests into typed ``accepted_requests`` and ``rejected_payloads``.

    Returns each payload's validation result, read back from the two tables.
    """
    is_valid = col("status") == "ok"
    with persisted(
        parse_payloads(read_table(spark, data_dir, "request_payloads"))
    ) as parsed:
        tables = {
            "accepted_requests": parsed.filter(is_valid).drop(
                "body", "first_bad_field"
            ),
            "rejected_payloads": parsed.filter(~is_valid).drop(*REQUEST_FIELDS),
        }
        written_tables = write_tables(
            spark, output_dir or create_scratch_folder(spark), tables
        )
    accepted, rejected = written_tables.values()
    validation_results = accepted.unionByName(rejected, allowMissingColumns=True)
    return validation_results.select(
        "payload_id", "status", "first_bad_field", *REQUEST_FIELDS
    )
