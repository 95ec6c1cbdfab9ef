"""Message validation and error reporting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.operators import envelopes, validation
from clickmill.runtime import work_folder
from clickmill.schemas import EVENT_FIELDS
from clickmill.sources.datasets import read_table, stream_table
from clickmill.sources.tables import AppendTable
from clickmill.sources.topics import INVALID_TOPIC, VALID_TOPIC, FolderTopics
from clickmill.streaming import validation as jobs
from clickmill.streaming.replay import replay


def stream_validate_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all input messages to the valid or invalid topic, and return the validation results read from both."""
    work_dir = work_folder(spark, "routing")
    topics = FolderTopics(spark, f"{work_dir}/topics")
    jobs.route_messages(stream_table(spark, data_dir, "raw_messages"), topics).drain(
        f"{work_dir}/checkpoint"
    )
    results = validation.parse_validation_results(
        topics.read(VALID_TOPIC, INVALID_TOPIC)
    )
    return results.select(
        "message_id", "valid", "error_type", validation.schema_error_message()
    )


def stream_invalid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with a severity level for each message on the invalid topic."""
    work_dir = work_folder(spark, "alerts")
    alerts_table = AppendTable(spark, f"{work_dir}/alerts", jobs.ALERT_SCHEMA)
    invalid_messages = stream_table(spark, data_dir, "routed_messages").filter(
        col("topic") == INVALID_TOPIC
    )
    jobs.alert_on_invalid(invalid_messages, alerts_table.append).drain(
        f"{work_dir}/checkpoint"
    )
    return alerts_table.read().drop("alerted_at")


def stream_validation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, valid and invalid messages per second in the stream."""
    work_dir = work_folder(spark, "rates")
    rates_table = jobs.get_rates_table(spark, f"{work_dir}/rates")
    messages = read_table(spark, data_dir, "raw_messages")
    replay(
        messages,
        "message_id",
        work_dir,
        lambda stream: jobs.count_verdicts(stream, rates_table),
    )
    return rates_table.read()


def validation_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors and their share of traffic per day and topic."""
    return validation.error_report(
        validation.validate_messages(read_table(spark, data_dir, "raw_messages"))
    )


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode routed messages into typed events with their validation status and processing time."""
    decoded = envelopes.decode_messages(read_table(spark, data_dir, "routed_messages"))
    return decoded.select("message_id", "topic", *EVENT_FIELDS, "valid", "processed_at")
