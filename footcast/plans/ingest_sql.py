"""CSV and JSON ingestion in DuckDB SQL."""

from footcast.schemas import RAW_TABLES

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

# Maps each Spark type to its DuckDB type and validation regex.
_TYPES = {
    "string": ("VARCHAR", "(?s).*"),
    "int": ("INT", r"[+-]?\d+"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)"),
    "boolean": ("BOOLEAN", "True|False"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": ("TIMESTAMP", _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}


def parsed_lines(dataset: str) -> str:
    """Build SQL to parse a dataset's data lines into ``line_id``, ``status`` and typed columns."""
    schema = RAW_TABLES[dataset]
    checks, select_exprs = [], []
    for index, field in enumerate(schema, start=1):
        sql_type, pattern = _TYPES[field.dataType.simpleString()]
        raw_value = f"fields[{index}]"
        typed_value = f"try_cast(nullif({raw_value}, '') AS {sql_type})"
        is_valid = (
            f"regexp_full_match({raw_value}, '{pattern}') AND {typed_value} NOTNULL"
        )
        checks.append(f"({raw_value} = '' OR {is_valid})")
        select_exprs.append(
            f"CASE WHEN status = 'ok' THEN {typed_value} END AS {field.name}"
        )
    return f"""
    SELECT line_id, status, {", ".join(select_exprs)}
    FROM (
        SELECT *,
               CASE WHEN file_name NOT IN (
                        SELECT file_name FROM raw_csv_lines
                        WHERE dataset = '{dataset}' AND line_no = 1
                          AND line = '{",".join(schema.names)}') THEN 'bad_header'
                    WHEN regexp_full_match(line || ',', '(?:(?:{_FIELD_PATTERN}),){{{len(schema)}}}')
                         AND {" AND ".join(checks)} THEN 'ok'
                    ELSE 'malformed' END AS status
        FROM (
            SELECT *, [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                       FOR f IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] AS fields
            FROM raw_csv_lines
            WHERE dataset = '{dataset}' AND line_no > 1 AND line <> ''
        )
    )
    """


def _load_counts(dataset: str) -> str:
    null_count_expr = " + ".join(
        f"({name} IS NULL)::INT" for name in RAW_TABLES[dataset].names
    )
    return f"""
    SELECT '{dataset}' AS dataset,
           (SELECT count(DISTINCT file_name) FROM raw_csv_lines
            WHERE dataset = '{dataset}') AS files,
           count(*) FILTER (status = 'ok') AS loaded_rows,
           count(*) FILTER (status = 'malformed') AS malformed_rows,
           count(*) FILTER (status = 'bad_header') AS bad_header_rows,
           coalesce(sum({null_count_expr}) FILTER (status = 'ok'), 0)::BIGINT AS null_cells
    FROM ({parsed_lines(dataset)})
    """


LOAD_RAW_CSV_TABLES = " UNION ALL ".join(map(_load_counts, RAW_TABLES))

PARSE_VISIT_CSV = parsed_lines("visits")

EXPORT_RAW_CSV = """
SELECT * REPLACE (
    nullif(visit_id, '') AS visit_id, nullif(city, '') AS city,
    nullif(landmark_id, '') AS landmark_id, nullif(device, '') AS device,
    nullif(referral_source, '') AS referral_source, nullif(user_segment, '') AS user_segment
)
FROM visits
"""

# DuckDB's JSON reader also accepts trailing commas and NaN, and keeps a duplicate key's first value.
VALIDATE_REQUEST_PAYLOADS = """
WITH objects AS (
    SELECT payload_id, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS body
    FROM request_payloads
), judged AS (
    SELECT *,
           CASE WHEN body IS NULL THEN NULL
                WHEN json_type(body, 'city') IS DISTINCT FROM 'VARCHAR' THEN 'city'
                WHEN json_type(body, 'landmark_id') IS DISTINCT FROM 'VARCHAR' THEN 'landmark_id'
                WHEN json_type(body, 'week_start_date') IS DISTINCT FROM 'VARCHAR'
                     THEN 'week_start_date' END AS first_bad_field,
           CASE WHEN body IS NULL THEN 'not_object'
                WHEN first_bad_field IS NULL THEN 'ok' ELSE 'bad_field' END AS status
    FROM objects
)
SELECT payload_id, status, first_bad_field,
       CASE WHEN status = 'ok' THEN body ->> 'city' END AS city,
       CASE WHEN status = 'ok' THEN body ->> 'landmark_id' END AS landmark_id,
       CASE WHEN status = 'ok' THEN body ->> 'week_start_date' END AS week_start_date
FROM judged
"""
