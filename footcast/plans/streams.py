"""Run the streaming jobs as backfills over stored tables.

With the same ``output_dir``, a second call resumes from the checkpoint and processes only new
files in the table's directory. For a live feed, start the jobs in
:mod:`footcast.streaming` on :func:`~footcast.streaming.job.read_parquet_stream` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from footcast.models.store import model_metadata
from footcast.plans.forecasts import prepare_model
from footcast.plans.workspace import Workspace
from footcast.sources.storage import join_path, create_scratch_folder
from footcast.sources.tables import read_tables
from footcast.streaming.demand import DailyDemand, ForecastErrors, WeeklyVisits
from footcast.streaming.job import StreamJob, replay_table
from footcast.streaming.scoring import RequestScoring
from footcast.streaming.visits import VisitIngest, VisitorState
from footcast.streaming.weather import WeeklyWeather

__all__ = [
    "stream_daily_demand_context",
    "stream_forecast_errors",
    "stream_request_scoring",
    "stream_visit_ingest",
    "stream_visitor_state",
    "stream_weekly_visits",
    "stream_weekly_weather",
]


def _backfill(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    return job.catch_up(
        replay_table(job.spark, data_dir, table_name, join_path(job.folder, "arrivals"))
    )


def stream_visit_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each visit exactly once and summarise the accepted and quarantined records."""
    return _backfill(
        VisitIngest(spark, output_dir or create_scratch_folder(spark)),
        data_dir,
        "visits",
    )


def stream_weekly_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly aggregates per landmark, updating past weeks for late-arriving visits."""
    return _backfill(
        WeeklyVisits(spark, output_dir or create_scratch_folder(spark)),
        data_dir,
        "visits",
    )


def stream_daily_demand_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily and seven-day visit counts per city, joined with daily weather and events."""
    context_tables = read_tables(spark, data_dir, "weather_daily", "city_events")
    job = DailyDemand(
        spark, output_dir or create_scratch_folder(spark), *context_tables
    )
    return _backfill(job, data_dir, "visits")


def stream_visitor_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each user's first visit, latest visit and returning status."""
    return _backfill(
        VisitorState(spark, output_dir or create_scratch_folder(spark)),
        data_dir,
        "visits",
    )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the weekly error of the persistence forecast per city as visits arrive."""
    return _backfill(
        ForecastErrors(spark, output_dir or create_scratch_folder(spark)),
        data_dir,
        "visits",
    )


def stream_weekly_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly weather per city from revised readings, quarantining late arrivals."""
    job = WeeklyWeather(spark, output_dir or create_scratch_folder(spark))
    return _backfill(job, data_dir, "weather_feed")


def stream_request_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each raw JSON request exactly once. A resumed stream reuses its saved model."""
    workspace = Workspace.at(spark, output_dir)
    if not model_metadata(spark, workspace.model):
        prepare_model(spark, data_dir, workspace.root)
    job = RequestScoring(spark, workspace.root, workspace.features, workspace.model)
    return _backfill(job, data_dir, "request_payloads")
