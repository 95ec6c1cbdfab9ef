"""End-to-end queries that replay recorded traffic through the pipelines in multiple batches."""

from datetime import UTC, datetime
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_seconds

from clickmill.functions import times
from clickmill.plans.systems import (
    AnalyticsPipeline,
    FeaturePipeline,
    PredictionPipeline,
)
from clickmill.queries.features import STORED_VALUE_COLUMNS
from clickmill.runtime import run_concurrently, work_folder
from clickmill.schemas import MESSAGE_SCHEMA, ENTITY_KEYS
from clickmill.sources.datasets import read_table
from clickmill.sources.tables import AppendTable
from clickmill.streaming.replay import (
    repartition_across_cores,
    filter_by_arrival_time,
    split_into_chunks,
)

_NUM_REPLAY_BATCHES = 2


def _split_message_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_chunks(
        read_table(spark, data_dir, "raw_messages"),
        col("message_id"),
        _NUM_REPLAY_BATCHES,
    )


def _replay_analytics(spark: SparkSession, data_dir: str) -> AnalyticsPipeline:
    work_dir = work_folder(spark, "analytics")
    input_table = AppendTable(spark, f"{work_dir}/inbox", MESSAGE_SCHEMA)
    pipeline = AnalyticsPipeline(input_table.stream(), work_dir)
    for messages in _split_message_batches(spark, data_dir):
        input_table.append(messages)
        pipeline.catch_up()
    return pipeline


def raw_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw messages, load them through the lake into the warehouse and return the session summary."""
    pipeline = _replay_analytics(spark, data_dir)
    pipeline.record_outcomes()
    return pipeline.loader.warehouse.user_session_summary()


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics pipeline and return each raw message's outcome: invalid, rejected, duplicate or fact."""
    return _replay_analytics(spark, data_dir).message_outcomes()


def raw_to_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw messages, derive their features and return the contents of the online store."""
    work_dir = work_folder(spark, "features")
    input_table = AppendTable(spark, f"{work_dir}/inbox", MESSAGE_SCHEMA)
    pipeline = FeaturePipeline(input_table.stream(), work_dir)
    for messages in _split_message_batches(spark, data_dir):
        input_table.append(messages)
        pipeline.catch_up()
    return pipeline.online.read().select(
        *ENTITY_KEYS, col("feature_seq").alias("message_id"), *STORED_VALUE_COLUMNS
    )


def _replay_predictions(
    spark: SparkSession, data_dir: str, request_table: str
) -> DataFrame:
    """Replay messages, feature rows and requests in weekly batches on a shared timeline.

    All data that arrived before the week of the first request is replayed as a single batch.
    """
    arrival_cols = {
        "raw_messages": "received_at",
        "feature_history": "created_timestamp",
        request_table: "requested_at",
    }
    tables = {name: read_table(spark, data_dir, name) for name in arrival_cols}
    first_week = (
        tables[request_table]
        .agg(unix_seconds(times.week_start(F.min("requested_at"))))
        .first()[0]
        or 0
    )
    week_exprs = {
        name: greatest(
            unix_seconds(times.week_start(arrival_col)), lit(first_week - times.WEEK)
        )
        for name, arrival_col in arrival_cols.items()
    }
    table_weeks_df = reduce(
        DataFrame.union,
        (df.select(week_exprs[name], lit(name)) for name, df in tables.items()),
    )

    work_dir = work_folder(spark, "system")
    messages = AppendTable(spark, f"{work_dir}/messages", MESSAGE_SCHEMA)
    requests = AppendTable(spark, f"{work_dir}/requests", tables[request_table].schema)
    pipeline = PredictionPipeline(
        messages.stream(), requests.stream(), work_dir, replayed=True
    )
    writers = {
        "raw_messages": lambda df, batch_id: messages.append(
            repartition_across_cores(df, "message_id"), batch_id
        ),
        "feature_history": pipeline.features.add_history,
        request_table: requests.append,
    }

    def replay_week(week: int, table_names: list[str]) -> None:
        start_time = week if week >= first_week else None
        batches = {
            name: filter_by_arrival_time(
                tables[name], arrival_cols[name], start_time, week + times.WEEK
            )
            for name in table_names
        }
        run_concurrently(
            spark,
            *(
                partial(writers[name], df, f"week-{week}")
                for name, df in batches.items()
            ),
        )
        pipeline.catch_up()

    for week, week_tables in groupby(
        sorted(table_weeks_df.distinct().collect()), itemgetter(0)
    ):
        replay = partial(replay_week, week, [name for _, name in week_tables])
        if week >= first_week:
            pipeline.retrain_if_due(datetime.fromtimestamp(week, UTC), meanwhile=replay)
        else:
            replay()
    return pipeline.predictions.read()


def raw_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction pipeline and return each request's probability, with the features and model used.

    Each request uses only the feature rows stored as of its request time and the model from the preceding Sunday,
    which was trained on the rows stored up to that point. The probability is null until the first model is published.
    """
    return _replay_predictions(spark, data_dir, "prediction_requests")


def live_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``raw_to_predictions``, but for requests interleaved with the raw messages that supply their features."""
    return _replay_predictions(spark, data_dir, "live_requests")
