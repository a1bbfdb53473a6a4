"""How much demand there is: monthly subtotals, growth and peak occupancy."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    hour,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from footcast.columns import SERIES_KEY
from footcast.functions.dates import month_index, month_start, year_month
from footcast.functions.nulls import null_to_zero, present
from footcast.operators.joins import skew_aware_join
from footcast.operators.levels import LOCATION_LEVELS, aggregate_by_level
from footcast.operators.records import deduplicate_visits
from footcast.session import get_shuffle_partitions

_REQUIRED_VISIT_COLUMNS = [*SERIES_KEY, "visit_timestamp"]
_DAYS_PER_YEAR = 365
_MINUTES_PER_DAY = 24 * 60


def _effective_party_size() -> Column:
    """The people in a visit: its party size, or 1 where that is unknown or implausibly small."""
    return greatest("party_size", lit(1)).cast("long")


def compute_monthly_rollup(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Monthly visits, distinct users, people and ticket value per landmark, city and in all."""
    once = deduplicate_visits(
        visits.filter(present(*_REQUIRED_VISIT_COLUMNS)),
        *_REQUIRED_VISIT_COLUMNS,
        "user_id",
        "party_size",
    )
    prices = catalogue.select(*SERIES_KEY, "ticket_price")
    priced = skew_aware_join(once, prices, SERIES_KEY, ["visit_id"], skew_like=visits)
    subtotals = aggregate_by_level(
        priced.withColumn("ym", month_start("visit_timestamp")),
        {level: ("ym", *keys) for level, keys in LOCATION_LEVELS.items()},
        count("*").alias("visits"),
        count_distinct("user_id").alias("users"),
        F.sum(_effective_party_size()).alias("people"),
        F.sum(_effective_party_size() * null_to_zero("ticket_price")).alias(
            "ticket_value"
        ),
    )
    return subtotals.withColumn("ym", year_month("ym"))


def compute_year_over_year(visits: DataFrame) -> DataFrame:
    """Each landmark's monthly visits against a year before, with its share and rank in its city.

    Ranks come from a histogram of the city's monthly counts, not from sorting its landmarks: n
    visits can make no more than sqrt(2n) different counts.
    """
    monthly = (
        visits.withColumn("month_start", month_start("visit_timestamp"))
        .filter(present(*SERIES_KEY, "month_start"))
        .groupBy(*SERIES_KEY, "month_start")
        .agg(count("*").alias("visits"))
    )
    city_month = Window.partitionBy("city", "month_start")
    at_least_as_busy = F.sum("count").over(city_month.orderBy(desc("visits")))
    standing = ("city", "month_start", "visits")
    standings = (
        monthly.groupBy(*standing)
        .count()
        .select(
            *standing,
            F.sum(col("visits") * col("count")).over(city_month).alias("city_visits"),
            (at_least_as_busy - col("count") + 1).cast("int").alias("city_rank"),
        )
    )
    year_before = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(month_index("month_start"))
        .rangeBetween(-12, -12)
    )
    compared = monthly.withColumn(
        "prior_year_visits", null_to_zero(F.sum("visits").over(year_before))
    )
    return skew_aware_join(
        compared, standings, standing, SERIES_KEY, skew_like=monthly
    ).select(
        *SERIES_KEY,
        "month_start",
        "visits",
        "prior_year_visits",
        try_divide("visits", "prior_year_visits").alias("growth_ratio"),
        (col("visits") / col("city_visits")).alias("city_share"),
        "city_rank",
    )


def _time_bucket(instant: Column, tasks: int) -> Column:
    """Consecutive numbers for days, or for parts of days so that a year has one for every task."""
    day = unix_date(to_date(instant)).cast("long")
    parts = math.ceil(tasks / _DAYS_PER_YEAR)
    if parts == 1:
        return day
    minute = hour(instant) * 60 + F.minute(instant)
    return day * parts + floor(minute * parts / _MINUTES_PER_DAY)


def _compute_occupancy_deltas(visits: DataFrame) -> DataFrame:
    """Per landmark and instant: the net ``change`` in people present and the ``arrivals``.

    One task sums up a landmark's whole ``period``. A visit is shuffled there as one row, or as two
    if it ends in a later period. However crowded the period, the task holds one row per instant.
    """
    timed = visits.filter(present(*_REQUIRED_VISIT_COLUMNS)).filter(
        col("session_duration_sec") > 0
    )
    tasks = get_shuffle_partitions(visits.sparkSession)
    start = col("visit_timestamp")
    end = start + col("session_duration_sec") * expr("INTERVAL 1 SECOND")

    def movement(instant: Column, change: Column, arrivals: int) -> Column:
        return struct(
            instant.alias("instant"),
            change.alias("change"),
            lit(arrivals).alias("arrivals"),
        )

    periods = array_distinct(
        array(_time_bucket(start, tasks), _time_bucket(end, tasks))
    )
    in_and_out = array(
        movement(start, _effective_party_size(), 1),
        movement(end, -_effective_party_size(), 0),
    )
    return (
        deduplicate_visits(
            timed, *_REQUIRED_VISIT_COLUMNS, "party_size", "session_duration_sec"
        )
        .withColumn("period", explode(periods))
        # A task holds both steps of the sum and a sort, so it gets a quarter of the usual rows.
        .repartition(4 * tasks, *SERIES_KEY, "period")
        .select(*SERIES_KEY, "period", inline(in_and_out))
        .filter(_time_bucket(col("instant"), tasks) == col("period"))
        .groupBy(*SERIES_KEY, "period", "instant")
        .agg(F.sum("change").alias("change"), F.sum("arrivals").alias("arrivals"))
    )


def daily_peak_occupancy(visits: DataFrame) -> DataFrame:
    """The most people present at each landmark at any arrival of a day, and when that first was.

    Arrivals and departures are summed within periods of a day or less, which get shorter as the
    shuffle partitions grow in number, so a busy landmark stays spread over the tasks. The people
    carried into a period, from however long ago, then follow from a window over one row per period.
    """
    # Sorts compare a short prefix first. Leading with a hash makes that prefix tell periods apart.
    period = ("period_hash", *SERIES_KEY, "period")
    since_period_began = F.sum("change").over(
        Window.partitionBy(*period).orderBy("instant")
    )
    # Head counts are negated, so that one minimum finds the highest count at the earliest instant.
    candidate = struct((-col("present")).alias("negated"), "instant")
    periods = (
        _compute_occupancy_deltas(visits)
        .withColumn("period_hash", xxhash64(*period[1:]))
        .withColumn("present", since_period_began)
        .groupBy(*period)
        .agg(
            to_date(F.min("instant")).alias("date"),
            F.sum("change").alias("change"),
            F.sum("arrivals").alias("arrivals"),
            F.min(when(col("arrivals") > 0, candidate)).alias("peak"),
        )
        .select(*SERIES_KEY, "date", "period", "change", "arrivals", "peak.*")
    )
    until_period_ends = F.sum("change").over(
        Window.partitionBy(*SERIES_KEY).orderBy("date", "period")
    )
    peak = F.min(struct((col("negated") - col("carried")).alias("negated"), "instant"))
    return (
        periods.withColumn("carried", until_period_ends - col("change"))
        .filter(col("arrivals") > 0)
        .groupBy(*SERIES_KEY, "date")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            (-peak["negated"]).alias("peak_people"),
            peak["instant"].alias("peak_time"),
        )
    )
