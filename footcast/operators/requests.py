"""Parsing, validation and lookups for forecast requests.

Requests are skewed towards a few landmarks and weeks, so every join here handles hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, isnull, lit, when

from footcast.columns import VISIT_COUNT, PREDICTION, SERIES_KEY, SERIES_WEEK_KEY, WEEK
from footcast.functions.dates import parse_iso_date
from footcast.functions.nulls import present
from footcast.functions.parsing import (
    evaluate_once,
    is_json_object,
    extract_json_strings,
    extract_long_json_strings,
)
from footcast.operators.joins import skew_aware_join
from footcast.operators.weekly import is_labelled, with_lags

REQUEST_FIELDS = ("city", "landmark_id", "week_start_date")
PREDICTION_DECIMALS = 3


def _first_null_field() -> Column:
    return coalesce(*[when(isnull(name), name) for name in REQUEST_FIELDS])


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each JSON ``body`` against the request schema and add its three parsed fields.

    ``status`` is ``ok``, ``not_object`` or ``bad_field``; in the last case ``first_bad_field``
    names a field that is missing or not a string. The fields are null unless the status is ``ok``.
    """
    body, fields = col("body"), col("_members")
    initial_parse = evaluate_once(
        when(is_json_object(body), extract_json_strings(body, REQUEST_FIELDS))
    )
    unparsed_body = when(
        ~present(*[f"_members.{name}" for name in REQUEST_FIELDS]), body
    )
    fallback_parse = evaluate_once(
        coalesce(extract_long_json_strings(unparsed_body, REQUEST_FIELDS), fields)
    )
    parsed_payloads = payloads.withColumn("_members", initial_parse).withColumn(
        "_members", fallback_parse
    )
    bad_field = _first_null_field()
    return parsed_payloads.select("*", "_members.*").select(
        *payloads.columns,
        when(fields.isNull(), "not_object")
        .when(bad_field.isNotNull(), "bad_field")
        .otherwise("ok")
        .alias("status"),
        when(fields.isNotNull(), bad_field).alias("first_bad_field"),
        *[when(bad_field.isNull(), col(name)).alias(name) for name in REQUEST_FIELDS],
    )


def with_requested_week(requests: DataFrame) -> DataFrame:
    """Parse the requested date into ``week_start``, without truncating it to Monday."""
    return requests.withColumn(WEEK, parse_iso_date(col("week_start_date")))


def _validation_error_status() -> Column:
    """Build the validation branches of a status expression, for callers to extend with ``when``."""
    return when(_first_null_field().isNotNull(), "invalid_request").when(
        isnull(WEEK), "invalid_date"
    )


def look_up_history(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Return recent visit counts for each request, or a ``status`` explaining why they are missing."""
    measures = (VISIT_COUNT, "visits_last_week", "rolling_mean_4w")
    history = with_lags(counts).select(
        *SERIES_WEEK_KEY, *measures, is_labelled().alias("_complete")
    )
    series_keys = counts.select(*SERIES_KEY, lit(True).alias("_known")).distinct()
    joined = skew_aware_join(
        with_requested_week(requests), series_keys, SERIES_KEY, ["request_id"]
    )
    joined = skew_aware_join(
        joined, history, SERIES_WEEK_KEY, ["request_id"], skew_like=requests
    )
    status = (
        _validation_error_status()
        .when(isnull("_known"), "unknown_series")
        .when(isnull("_complete"), "no_such_week")
        .when(~col("_complete"), "incomplete_history")
        .otherwise("ok")
    )
    return joined.select(
        "request_id",
        WEEK,
        status.alias("status"),
        *[
            when(col("_complete"), col(name).cast("double")).alias(name)
            for name in measures
        ],
    )


def filter_requested_rows(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter ``df`` to the landmark-weeks that appear in at least one request."""
    requested_keys = with_requested_week(requests).select(*SERIES_WEEK_KEY).distinct()
    return df.join(requested_keys, list(SERIES_WEEK_KEY), "left_semi")


def build_responses(
    requests: DataFrame, predictions: DataFrame, id_column: str
) -> DataFrame:
    """Build one response per request, with its landmark-week's prediction or an error status.

    ``status`` is ``ok``, ``invalid_request``, ``invalid_date`` or ``not_found``. If
    ``predictions`` has duplicate landmark-weeks, the minimum is used to avoid join fan-out.
    """
    unique_predictions = predictions.groupBy(*SERIES_WEEK_KEY).agg(
        F.min(PREDICTION).alias(PREDICTION)
    )
    status = (
        _validation_error_status().when(isnull(PREDICTION), "not_found").otherwise("ok")
    )
    return skew_aware_join(
        with_requested_week(requests), unique_predictions, SERIES_WEEK_KEY, [id_column]
    ).select(
        id_column,
        *REQUEST_FIELDS,
        status.alias("status"),
        bround(PREDICTION, PREDICTION_DECIMALS).alias(PREDICTION),
    )
