"""Deduplication and data quality validation for visits."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from footcast.columns import SERIES_KEY
from footcast.functions.dates import REPORTING_SPAN, DateSpan
from footcast.functions.nulls import present
from footcast.operators.joins import skew_aware_join


@dataclass(frozen=True)
class VisitRules:
    """Valid ranges for visit fields. The bounds are inclusive."""

    span: DateSpan = REPORTING_SPAN
    party_size: tuple[int, int] = (1, 6)
    duration_sec: tuple[int, int] = (300, 18_000)


def has_missing_key() -> Column:
    """Return whether a visit's city, landmark or timestamp is null."""
    return ~present(*SERIES_KEY, "visit_timestamp")


def validate_visits(
    visits: DataFrame, catalogue: DataFrame, rules: VisitRules = VisitRules()
) -> DataFrame:
    """Deduplicate identical visit rows and add a ``copies`` count and a validation ``status``.

    The status is ``ok`` or the first failed rule: ``missing_key``, ``out_of_span``,
    ``unknown_landmark``, ``bad_party_size``, ``bad_duration``. A null size or duration passes.
    """
    deduplicated = visits.groupBy(*visits.columns).agg(count("*").alias("copies"))
    known_landmarks = catalogue.select(*SERIES_KEY, lit(True).alias("_listed"))
    status = (
        when(has_missing_key(), "missing_key")
        .when(~rules.span.holds("visit_timestamp"), "out_of_span")
        .when(isnull("_listed"), "unknown_landmark")
        .when(~col("party_size").between(*rules.party_size), "bad_party_size")
        .when(~col("session_duration_sec").between(*rules.duration_sec), "bad_duration")
        .otherwise("ok")
    )
    joined = skew_aware_join(
        deduplicated, known_landmarks, SERIES_KEY, ["visit_id"], skew_like=visits
    )
    return joined.select(*deduplicated.columns, status.alias("status"))
