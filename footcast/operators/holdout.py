"""Splitting weekly rows in time, at one cutoff that all landmarks share.

These functions run a small query over their input. Pass a stored or materialized table, so that
it isn't computed again afterwards.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from footcast.columns import WEEK

HOLDOUT_WEEKS = 12


@dataclass(frozen=True)
class TimeSplit:
    """Weekly rows, the first week of their holdout and the most weeks it can have."""

    rows: DataFrame
    cutoff: date
    holdout_weeks: int

    @property
    def train(self) -> DataFrame:
        """The rows before the cutoff."""
        return self.rows.filter(col(WEEK) < self.cutoff)

    @property
    def test(self) -> DataFrame:
        """The rows from the cutoff on."""
        return self.rows.filter(col(WEEK) >= self.cutoff)

    @property
    def marked(self) -> DataFrame:
        """All rows, with ``is_train`` telling the sides apart."""
        return self.rows.withColumn("is_train", col(WEEK) < self.cutoff)


def get_latest_weeks(rows: DataFrame, count: int) -> list[date]:
    """Up to ``count`` of the distinct weeks in ``rows``, latest first."""
    weeks = rows.select(WEEK).distinct().orderBy(desc(WEEK)).limit(count)
    return [row[WEEK] for row in weeks.collect()]


def split_by_time(
    rows: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS, need_training: bool = True
) -> TimeSplit:
    """Hold out the latest ``holdout_weeks`` distinct weeks.

    Fails if that leaves no earlier week, unless ``need_training`` is off.
    """
    if holdout_weeks < 1:
        raise ValueError(
            f"the holdout must be at least one week long, not {holdout_weeks}"
        )
    weeks = get_latest_weeks(rows, holdout_weeks + 1)
    if need_training and len(weeks) <= holdout_weeks:
        raise ValueError(
            f"a holdout of {holdout_weeks} weeks leaves no training week out of {len(weeks)}"
        )
    return TimeSplit(rows, min(weeks[:holdout_weeks], default=date.max), holdout_weeks)
