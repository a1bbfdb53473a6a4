"""Scoring for a stream of raw JSON forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from footcast.columns import PREDICTION, SERIES_WEEK_KEY, WEEK
from footcast.models.store import load_model
from footcast.operators.requests import (
    REQUEST_FIELDS,
    build_responses,
    parse_payloads,
    filter_requested_rows,
    with_requested_week,
)
from footcast.schemas import DOUBLE, LONG, STRING, build_schema
from footcast.session import persisted
from footcast.sources.feature_store import read_features
from footcast.sources.incremental import AppendTable
from footcast.sources.storage import join_path, overwrite_writer, create_scratch_folder
from footcast.streaming.job import StreamJob, build_isin_filter

_RESPONSE_SCHEMA = build_schema(
    payload_id=LONG,
    city=STRING,
    landmark_id=STRING,
    week_start_date=STRING,
    status=STRING,
    predicted_next_week_visit_count=DOUBLE,
)


class RequestScoring(StreamJob):
    """Appends one response per payload, using the model and features loaded at startup.

    Both are fixed while the stream runs, so predictions are precomputed for every feature row.
    Each micro-batch only looks them up, reading just the partitions for the requested weeks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feature_path: str, model_path: str
    ) -> None:
        super().__init__(spark, folder)
        scored = load_model(spark, model_path).forest.predict(
            read_features(spark, feature_path)
        )
        predictions = scored.select(*SERIES_WEEK_KEY, PREDICTION)
        path = create_scratch_folder(spark)
        overwrite_writer(predictions.hint("rebalance", WEEK)).partitionBy(WEEK).parquet(
            path
        )
        self._predictions = spark.read.schema(predictions.schema).parquet(path)
        self.answers = AppendTable(
            spark, join_path(folder, "answers"), _RESPONSE_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_payloads(stream).select("payload_id", *REQUEST_FIELDS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as requests:
            predictions = self._predictions.filter(
                build_isin_filter(with_requested_week(requests), WEEK)
            )
            requested_predictions = filter_requested_rows(predictions, requests)
            self.answers.write(
                build_responses(requests, requested_predictions, "payload_id"), batch_id
            )

    def result(self) -> DataFrame:
        return self.answers.read()
