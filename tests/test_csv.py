"""Tests for strict CSV loading and lossless export. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, input_file_name, lit

from footcast.operators.csv_records import parse_lines
from footcast.plans import features, ingest
from footcast.schemas import RAW_TABLES
from footcast.session import session_setting
from footcast.sources.csv_files import read_csv, write_csv
from footcast.sources.storage import create_scratch_folder
from footcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    monday,
    table,
    to_sorted_tuples,
    make_visit,
    write_data_dir,
)
from tests.work import measured_work

HEADERS = {name: ",".join(schema.names) for name, schema in RAW_TABLES.items()}


def parse(spark, dataset, lines):
    """Parse lines under a valid header and map each to its record, or its status if rejected."""
    numbered_lines = enumerate([HEADERS[dataset], *lines], 1)
    lines_df = table(
        spark,
        "raw_csv_lines",
        [(n, dataset, "f.csv", n, line) for n, line in numbered_lines],
    )
    parsed = parse_lines(lines_df, [dataset]).collect()
    return {
        row.line: tuple(row.record) if row.status == "ok" else row.status
        for row in parsed
    }


def test_validates_quoting_and_field_counts(spark):
    long_text = '""x,' * 50_000
    expected = {
        '"a, ""b""",2024-02-29, x ,"3"': ('a, "b"', date(2024, 2, 29), " x ", 3),
        ',,"",': (None, None, None, None),
        "\\,,#,-2147483648": ("\\", None, "#", -(2**31)),
        f'"{long_text}",,,': (long_text.replace('""', '"'), None, None, None),
        **dict.fromkeys(
            ['"a,,,', '"a"b,,,', 'a"b,,,', ' "a",,,', ",,", ",,,,", " "], "malformed"
        ),
        HEADERS["city_events"]: "malformed",
    }
    assert parse(spark, "city_events", [*expected, ""]) == expected


@pytest.mark.parametrize(
    "dataset, template, wrong_values",
    [
        ("city_events", ",,,{}", ["2147483648", "1.0", " 1", "1e1", "٣", "0x1"]),
        ("city_events", ",{},,", ["2023-02-29", "2023-1-01", "2023-01-01 00:00:00"]),
        (
            "weather_daily",
            ",,{},,,,",
            ["NaN", "Infinity", "1e3", "1d", "9" * 400, ".", "-"],
        ),
        ("weather_daily", ",,,,{},,", ["true", "TRUE", "1", "True "]),
        ("visits", ",{},,,,,,,,,", [str(2**63)]),
        (
            "visits",
            ",,,,{},,,,,,",
            ["2024-01-01", "2024-01-01T10:00:00", "2024-01-01 24:00:00"],
        ),
    ],
)
def test_rejects_values_spark_would_coerce(spark, dataset, template, wrong_values):
    lines = [template.format(value) for value in wrong_values]
    assert parse(spark, dataset, lines) == dict.fromkeys(lines, "malformed")


@pytest.fixture
def csv_dir(tmp_path):
    visits = [
        f"v{n},1,Avon,mill,{monday(n % 30)} 10:00:00,2,web,ads,600,True,budget"
        for n in range(900)
    ]
    visits[700] = "cut,off"
    duplicate_landmarks = ["mill,Z,Avon,,,,,", "mill,A,Avon,museum,,,,"]
    files = {
        "visits.csv": [HEADERS["visits"], *visits],
        "visits_old.csv": ["id,city", "1,Avon"],
        "landmark_meta.csv": [HEADERS["landmark_meta"], *duplicate_landmarks],
        "weather_daily.csv": [HEADERS["weather_daily"]],
        "events.csv": [""],
    }
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name, lines in files.items():
        (raw_dir / name).write_bytes("".join(line + "\r\n" for line in lines).encode())
    return raw_dir


def test_rejected_lines_keep_source_location_across_input_splits(
    spark, csv_dir, tmp_path
):
    output_dir = str(tmp_path / "tables")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "8192"):
        records_df = ingest.load_csv_folder(spark, str(csv_dir), output_dir)

    assert to_sorted_tuples(
        records_df.groupBy("dataset", "file_name", "status").count()
    ) == [
        ("landmark_meta", "landmark_meta.csv", "ok", 2),
        ("visits", "visits.csv", "malformed", 1),
        ("visits", "visits.csv", "ok", 899),
        ("visits", "visits_old.csv", "bad_header", 1),
    ]
    assert [read_table(spark, output_dir, name).count() for name in RAW_TABLES] == [
        899,
        2,
        0,
        0,
    ]
    rejected = spark.read.parquet(f"{output_dir}/rejected_lines.parquet").collect()
    assert sorted(
        (r.file_name.split("/")[-1], r.line_no, r.line, r.reason) for r in rejected
    ) == [
        ("visits.csv", 702, "cut,off", "malformed"),
        ("visits_old.csv", 2, "1,Avon", "bad_header"),
    ]


def test_features_build_from_raw_csv_and_reload_overwrites_tables(
    spark, csv_dir, tmp_path
):
    output_dir = str(tmp_path / "tables")
    ingest.load_csv_folder(spark, str(csv_dir), output_dir)
    rows = features.weekly_features(spark, output_dir).collect()
    assert len(rows) == 27
    assert {(row.landmark_name, row.category) for row in rows} == {("Z", None)}
    holiday_weeks = {row.week_start for row in rows if row.is_holiday_week}
    assert holiday_weeks == {date(2023, 4, 17), date(2023, 7, 10)}

    (csv_dir / "visits.csv").write_text(HEADERS["visits"])
    ingest.load_csv_folder(spark, str(csv_dir), output_dir)
    assert read_table(spark, output_dir, "visits").count() == 0
    assert read_table(spark, output_dir, "landmark_meta").count() == 2


def test_loads_multiline_records_across_input_splits(spark, csv_dir, tmp_path):
    names = [f'{n} "a",\\' + "\r\n\nline\r" * (n % 300) for n in range(1, 900, 23)]
    escaped_names = [name.replace('"', '""') for name in names]
    header = ",".join(f'"{name}"' for name in RAW_TABLES["landmark_meta"].names)
    records = [f'mill,"{name}",Avon,"",1.5E+1,,,2e-1' for name in escaped_names]
    (csv_dir / "landmark_meta").mkdir()
    files = {
        "a b+c.csv": "\ufeff\r\n" + "\r\n\n".join([header, *records, header]),
        "broken.csv": f'{header}\nmill,"never closed\n,,,,,,,',
        "empty.csv": "",
    }
    for name, content in files.items():
        (csv_dir / "landmark_meta" / name).write_bytes(content.encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "8192"):
        loaded_df = ingest.load_csv_folder(
            spark, str(csv_dir), str(tmp_path / "tables")
        )

    actual_df = loaded_df.filter(loaded_df["file_name"].isin(*files)).select(
        "file_name",
        "status",
        "landmark_name",
        "category",
        "ticket_price",
        "popularity_base_score",
    )
    rejected = [
        (name, "malformed", None, None, None, None)
        for name in ("a b+c.csv", "broken.csv")
    ]
    accepted = [("a b+c.csv", "ok", name, None, 15.0, 0.2) for name in names]
    assert_same_rows(actual_df, accepted + rejected)


def test_export_round_trips_exponents_microseconds_and_newlines(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        visits=[
            make_visit("2024-03-10 02:30:00.000123", referral_source='two\r\n"lines"\n')
        ],
        weather_daily=[{"city": "Avon", "temp_c": -1e-7, "precipitation_mm": 3e20}],
    )
    ingest.export_raw_csv(spark, data_dir, str(tmp_path / "csv"))
    ingest.load_csv_folder(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    for name in RAW_TABLES:
        loaded_df = read_table(spark, str(tmp_path / "tables"), name)
        assert to_sorted_tuples(loaded_df) == to_sorted_tuples(
            read_table(spark, data_dir, name)
        )


def test_loading_raw_lines_scans_data_at_most_three_times(
    spark, sample_dir, no_broadcast
):
    with measured_work(spark) as metrics:
        ingest.load_raw_csv_tables(spark, sample_dir)
    line_count = read_table(spark, sample_dir, "raw_csv_lines").count()
    assert line_count < metrics["read"] <= 3 * line_count


def test_missing_dataset_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="visits.csv"):
        ingest.load_csv_folder(spark, str(tmp_path), str(tmp_path / "tables"))


def test_export_round_trips_through_folder_loader(spark, sample_dir, tmp_path):
    ingest.export_raw_csv(spark, sample_dir, str(tmp_path / "csv"))
    ingest.load_csv_folder(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    for name in RAW_TABLES:
        expected_df = read_table(spark, sample_dir, name).replace("", None)
        assert_same_rows(read_table(spark, str(tmp_path / "tables"), name), expected_df)


TRICKY_TEXT = (
    st.text(st.sampled_from(' ,"\\\r\n\t#\x00\ufeffa口\U0001f3f0'), max_size=6)
    | st.none()
)
RECORDS = st.tuples(
    TRICKY_TEXT,
    st.datetimes(min_value=datetime(1000, 1, 1)) | st.none(),
    st.floats(allow_nan=False, allow_infinity=False) | st.none(),
    TRICKY_TEXT,
)


@settings(max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate])
@given(records=st.lists(RECORDS, min_size=60, max_size=60))
def test_csv_round_trips_arbitrary_values(spark, records):
    df = spark.createDataFrame(
        records, "a string, at timestamp_ntz, x double, z string"
    )
    path = create_scratch_folder(spark)
    write_csv(df, path)
    expected = [(a or None, at, x, z or None) for a, at, x, z in records]
    assert to_sorted_tuples(read_csv(spark, path, df.schema)) == to_sorted_tuples(
        expected
    )


def test_read_csv_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        "event_type,date,city,event_intensity\nsport,,Avon,1\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path / "events.csv"), RAW_TABLES["city_events"]
        ).collect()


def test_write_csv_limits_records_per_file(spark):
    df = spark.range(450_000, numPartitions=1).withColumn("note", lit("two\nlines"))
    path = create_scratch_folder(spark)
    write_csv(df, path)
    valid_df = read_csv(spark, path, df.schema).filter(col("note") == "two\nlines")
    file_counts_df = (
        valid_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert sorted(count for _, count in file_counts_df.collect()) == [
        50_000,
        200_000,
        200_000,
    ]
