"""Strict JSON and CSV validation for malformed input that Spark's readers repair or ignore."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from footcast.functions import long_json
from footcast.functions.dates import ISO_DATE_PATTERN
from footcast.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LOCAL_TIME,
    LONG,
    STRING,
    build_schema,
)

# Pickle the fallback parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(long_json)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An RFC 4180 CSV field: either quoted with inner quotes doubled, or without quotes and commas.
# Possessive quantifiers prevent a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'

# Required format for each data type in strict CSV.
STRICT_TYPE_PATTERNS = {
    INT: "[+-]?[0-9]+",
    LONG: "[+-]?[0-9]+",
    DOUBLE: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    BOOLEAN: "True|False",
    DATE: ISO_DATE_PATTERN,
    LOCAL_TIME: ISO_DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
# Lenient parsing also accepts exponents and fractional seconds.
LENIENT_TYPE_PATTERNS = {
    **STRICT_TYPE_PATTERNS,
    DOUBLE: STRICT_TYPE_PATTERNS[DOUBLE] + "(?:[eE][+-]?[0-9]++)?",
    LOCAL_TIME: STRICT_TYPE_PATTERNS[LOCAL_TIME] + r"(?:\.[0-9]{1,6})?",
}


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so it is evaluated only once.

    The optimizer inlines a regular column's expression into every predicate that references it.
    For a parsed line, that would mean parsing it once per field.
    """
    return explode(array(expr))


def _string_schema(field_names: Sequence[str]) -> StructType:
    return build_schema(**dict.fromkeys(field_names, STRING))


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object.

    ``from_json`` ignores anything after the first value, so the text is parsed as the first
    element of an array whose second element must be a sentinel. The sentinel holds a hash of the
    text; the text cannot contain its own hash, so it cannot spoof the sentinel.
    """
    sentinel = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))
    elements = from_json(
        wrapped, ArrayType(_string_schema(["_end"])), _STRICT_JSON_OPTIONS
    )
    has_sentinel = get(elements, 1)["_end"] == sentinel
    return coalesce(text.rlike(r"\A\s*\{") & has_sentinel, lit(False))


def extract_json_strings(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object into a struct, with null for non-string values.

    ``from_json`` parses ``5`` and ``"5"`` to the same string. To distinguish them, also parse a
    copy with a space after every quote, in which only keys and string values start with a space.
    """
    spaced_text = replace(text, lit('"'), lit('" '))
    parsed_variants = struct(
        from_json(text, _string_schema(keys)).alias("plain"),
        from_json(spaced_text, _string_schema([f" {key}" for key in keys])).alias(
            "spaced"
        ),
    )

    def select_strings(parsed: Column) -> Column:
        is_string = {key: parsed["spaced"][f" {key}"].startswith(" ") for key in keys}
        return struct(
            *[when(is_string[key], parsed["plain"][key]).alias(key) for key in keys]
        )

    # Bind the parsed structs to a lambda argument to evaluate them once instead of once per field.
    return transform(array(parsed_variants), select_strings)[0]


def extract_long_json_strings(text: Column, keys: Sequence[str]) -> Column:
    """Like :func:`extract_json_strings` without size limits; null for short or non-object input.

    This uses a Python UDF, so pass only input that Spark's parser has rejected.
    """

    @arrow_udf(STRING)
    def abridge_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            [long_json.select_string_fields(raw, keys) for raw in texts.to_pylist()],
            pa.string(),
        )

    pruned_json = abridge_json(when(length(text) >= long_json.SHORTEST_REFUSED, text))
    return from_json(pruned_json, _string_schema(keys))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of untrimmed fields, or null if its quoting is malformed."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(fields, _unquote_field)
    )


def parse_csv_value(
    field: Column, data_type: DataType, patterns: Mapping[DataType, str]
) -> Column:
    """Cast a CSV field to ``data_type``, returning null if empty, malformed or out of range."""
    if data_type == STRING:
        return when(field != "", field)
    value = field.try_cast(data_type)
    is_valid = field.rlike(rf"\A(?:{patterns[data_type]})\z")
    if data_type == DOUBLE:
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)
