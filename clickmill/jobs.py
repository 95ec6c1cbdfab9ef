"""Job entry points for the CLI. All options are paths, names or numbers.

``topics`` is ``kafka://host:port`` or a directory. All other locations are directories on shared storage.
Streaming jobs return a ``StreamJob``, which the CLI then runs. Setting ``output`` to
``console`` prints every row, or only the first ``preview`` rows if that is set.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from clickmill.ml.classifier import BoostingParams
from clickmill.ml.registry import ModelRegistry
from clickmill.operators import changes as change_log
from clickmill.operators.exports import SOURCE_ROW_SCHEMA
from clickmill.operators.host_metrics import HIGH_CPU_LOAD, ThresholdRule
from clickmill.operators.logs import LOG_ENTRY_SCHEMA, MONITORING_CONTAINERS
from clickmill.operators.quality import AlertThresholds, standing_expectations
from clickmill.operators.records import hourly_file_stats
from clickmill.operators.spans import convert_totals_to_ms
from clickmill.plans import ingestion, serving, training
from clickmill.plans.compaction import RECORDS_PER_FILE, LakeCompactor
from clickmill.plans.lake_load import LakeLoad
from clickmill.sources import csv_files, database
from clickmill.sources.datasets import SCHEMAS, read_with_schema, stream_with_schema
from clickmill.sources.lake import ALL_TOPICS, FILES_PER_RUN, Lake
from clickmill.sources.tables import AppendTable
from clickmill.sources.topics import (
    CHANGE_TOPIC,
    INVALID_TOPIC,
    RAW_TOPIC,
    VALID_TOPIC,
    open_topics,
)
from clickmill.stores.features import FeatureHistory, OnlineStore
from clickmill.stores.layers import Monitoring
from clickmill.stores.warehouse import Warehouse
from clickmill.streaming import (
    archive,
    changes,
    features,
    sessions,
    telemetry,
    validation,
)
from clickmill.streaming.job import StreamJob
from clickmill.streaming.outcomes import OutcomeStore, track_outcomes
from clickmill.streaming.serving import (
    LOOKUP_RESPONSE_SCHEMA,
    serve_feature_lookups,
    serve_predictions,
)

CONSOLE = "console"
INPUT_TOPICS = (RAW_TOPIC, CHANGE_TOPIC)


def _write_output(rows: DataFrame, output: str, preview: int = 0) -> None:
    if output != CONSOLE:
        return rows.write.parquet(output)
    json_df = rows.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in (json_df.limit(preview) if preview else json_df).toLocalIterator():
        print(line)


def _resolve_table_path(spark: SparkSession, path: str | None, name: str) -> str:
    """Return ``path`` if set, otherwise the ``name`` subdirectory of the Spark warehouse directory."""
    return path or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"


def _read_feature_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature history store or an equivalent plain Parquet table."""
    if FeatureHistory.is_at(spark, path):
        return FeatureHistory(spark, path).read()
    return read_with_schema(spark, path, "feature_history")


def publish_events(
    spark: SparkSession, *, events: str, topics: str, topic: str = RAW_TOPIC
) -> None:
    """Publish an event table as self-describing JSON messages."""
    ingestion.publish_events(
        read_with_schema(spark, events, "shop_events"),
        open_topics(spark, topics),
        topic,
    )


def convert_exports(spark: SparkSession, *, exports: str, output: str) -> None:
    """Convert new CSV exports into a typed Parquet table."""
    ingestion.ExportConverter(spark, output).run(exports)


def export_sample(
    spark: SparkSession, *, events: str, output: str, rows: int = csv_files.SAMPLE_ROWS
) -> None:
    """Export the first events to a single CSV file."""
    csv_files.export_sample(
        read_with_schema(spark, events, "shop_events"), output, rows
    )


def load_database(
    spark: SparkSession, *, events: str, url: str, table: str, connections: int = 8
) -> None:
    """Append events to a database table, skipping those already loaded."""
    target = database.DatabaseTable(
        spark, url, table, SCHEMAS["shop_events"], "ingest_seq", connections
    )
    target.append(read_with_schema(spark, events, "shop_events"))


def load_source(
    spark: SparkSession,
    *,
    events: str,
    table: str,
    quarantine: str,
    url: str | None = None,
) -> None:
    """Normalize events and load them into the source table: a JDBC table if a URL is given, otherwise a directory."""
    if url:
        target = database.DatabaseTable(
            spark, url, table, SOURCE_ROW_SCHEMA, ingestion.SourceLoader.KEY
        )
    else:
        target = AppendTable(spark, table, SOURCE_ROW_SCHEMA)
    report = ingestion.SourceLoader(target, quarantine).load(
        read_with_schema(spark, events, "shop_events")
    )
    print(f"{report.stored} rows stored, {report.refused} refused")


def export_records(spark: SparkSession, *, table: str, output: str) -> None:
    """Export any Parquet event table as JSON records, with date parts and session boundaries as strings."""
    ingestion.export_records(spark.read.parquet(table), output)


def validate(
    spark: SparkSession,
    *,
    topics: str,
    input_topics: Sequence[str] = INPUT_TOPICS,
    valid_topic: str = VALID_TOPIC,
    invalid_topic: str = INVALID_TOPIC,
    rates: str | None = None,
) -> StreamJob:
    """Validate each message against its schema and route it to the valid or invalid topic.

    Missing input topics are skipped, and the job fails if none exist. If a rates table is
    given, valid and invalid messages are also counted per second.
    """
    broker = open_topics(spark, topics)
    rates_table = validation.get_rates_table(spark, rates) if rates else None
    return validation.route_messages(
        broker.stream_existing(input_topics),
        broker,
        valid_topic,
        invalid_topic,
        rates_table,
    )


def alert_invalid(
    spark: SparkSession,
    *,
    topics: str,
    topic: str = INVALID_TOPIC,
    output: str | None = None,
) -> StreamJob:
    """Write an alert for each invalid message to a table or the console.

    The output defaults to the invalid_alerts table in the Spark warehouse directory.
    """
    messages = open_topics(spark, topics).stream(topic)
    if output == CONSOLE:
        return validation.alert_on_invalid(
            messages, lambda alerts_df, _: _write_output(alerts_df, CONSOLE)
        )
    alerts_table = AppendTable(
        spark,
        _resolve_table_path(spark, output, "invalid_alerts"),
        validation.ALERT_SCHEMA,
    )
    return validation.alert_on_invalid(messages, alerts_table.append)


def count_verdicts(
    spark: SparkSession,
    *,
    topics: str,
    output: str,
    input_topics: Sequence[str] = INPUT_TOPICS,
) -> StreamJob:
    """Count valid and invalid messages per second without routing them."""
    messages = open_topics(spark, topics).stream_existing(input_topics)
    return validation.count_verdicts(
        messages, validation.get_rates_table(spark, output)
    )


def archive_topic(
    spark: SparkSession,
    *,
    topics: str,
    bucket: str,
    topic: str = VALID_TOPIC,
    verbatim: bool = False,
) -> StreamJob:
    """Archive a topic in hourly partitions. Verbatim mode preserves IDs and raw message text for replay."""
    job = archive.archive_verbatim if verbatim else archive.archive_bodies
    return job(open_topics(spark, topics).stream(topic), Lake(spark, bucket))


def _build_cdc_job(
    spark: SparkSession,
    topics: str,
    topic: str,
    sink: changes.ChangeSink,
    quarantine: str,
) -> StreamJob:
    quarantine_table = AppendTable(
        spark, quarantine, change_log.MALFORMED_CHANGE_SCHEMA
    )
    return changes.ingest_changes(
        open_topics(spark, topics).stream(topic), sink, quarantine_table
    )


def log_changes(
    spark: SparkSession, *, topics: str, log_topic: str, output: str, quarantine: str
) -> StreamJob:
    """Ingest a CDC topic into a typed change log and quarantine malformed messages."""
    log_table = AppendTable(spark, output, change_log.CHANGE_LOG_SCHEMA)
    return _build_cdc_job(spark, topics, log_topic, log_table.append, quarantine)


def unwrap_changes(
    spark: SparkSession,
    *,
    topics: str,
    log_topic: str,
    topic: str = CHANGE_TOPIC,
    table: str = change_log.EVENTS_TABLE,
    quarantine: str | None = None,
) -> StreamJob:
    """Unwrap CDC messages and publish the new event rows to a topic.

    By default, malformed messages go to unwrap_quarantine in the Spark warehouse directory.
    """
    sink = changes.make_unwrap_sink(open_topics(spark, topics), topic, table)
    return _build_cdc_job(
        spark,
        topics,
        log_topic,
        sink,
        _resolve_table_path(spark, quarantine, "unwrap_quarantine"),
    )


def mirror_changes(
    spark: SparkSession,
    *,
    topics: str,
    log_topic: str,
    output: str,
    table: str = change_log.EVENTS_TABLE,
    quarantine: str | None = None,
) -> StreamJob:
    """Replicate a database table from its CDC topic.

    By default, malformed messages go to mirror_quarantine in the Spark warehouse directory.
    """
    sink = changes.create_replica_sink(changes.get_replica_table(spark, output), table)
    return _build_cdc_job(
        spark,
        topics,
        log_topic,
        sink,
        _resolve_table_path(spark, quarantine, "mirror_quarantine"),
    )


def compact_lake(
    spark: SparkSession,
    *,
    bucket: str,
    output: str,
    prefix: str = ALL_TOPICS,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Compact new lake files into a few large files per hour and quarantine malformed lines."""
    LakeCompactor(Lake(spark, bucket), output).run(prefix, records_per_file)


def load_lake(
    spark: SparkSession,
    *,
    bucket: str,
    warehouse: str,
    prefix: str = ALL_TOPICS,
    by_message_id: bool = False,
    pretty_printed: bool = False,
    files_per_load: int = FILES_PER_RUN,
    min_rows: int = AlertThresholds.min_rows,
    max_rows: int = AlertThresholds.max_rows,
    max_duplicates: int = AlertThresholds.max_duplicates,
    max_seconds: int = AlertThresholds.max_seconds,
) -> None:
    """Load new lake files through the bronze, silver and gold layers. Intended to run hourly."""
    thresholds = AlertThresholds(max_duplicates, min_rows, max_rows, max_seconds)
    monitoring = Monitoring(
        spark, f"{warehouse}/monitoring", standing_expectations(max_rows), thresholds
    )
    lake = Lake(spark, bucket, pretty_printed)
    LakeLoad(spark, lake, warehouse, prefix, by_message_id, monitoring=monitoring).run(
        files_per_load
    )


def describe_lake(
    spark: SparkSession,
    *,
    bucket: str,
    prefix: str = ALL_TOPICS,
    output: str = CONSOLE,
    preview: int = 0,
) -> None:
    """Report hourly counts of readable files, unreadable files, records and bytes added to the lake."""
    _write_output(
        hourly_file_stats(Lake(spark, bucket).describe(prefix)), output, preview
    )


def load_events(spark: SparkSession, *, events: str, warehouse: str) -> None:
    """Load whole hours of an event table directly into the star schema."""
    Warehouse(spark, f"{warehouse}/gold").load_hours(
        read_with_schema(spark, events, "shop_events")
    )


def query_warehouse(
    spark: SparkSession,
    *,
    warehouse: str,
    sql: str,
    output: str = CONSOLE,
    preview: int = 0,
) -> None:
    """Run SQL on the star schema and its views."""
    Warehouse(spark, f"{warehouse}/gold").register_views()
    _write_output(spark.sql(sql), output, preview)


def store_features(
    spark: SparkSession,
    *,
    topics: str,
    history: str | None = None,
    online: str | None = None,
    topic: str = VALID_TOPIC,
) -> StreamJob:
    """Compute features from valid messages and write them to feature history, the online store or both."""
    return features.store_features(
        open_topics(spark, topics).stream(topic),
        FeatureHistory(spark, history) if history else None,
        OnlineStore(spark, online) if online else None,
    )


def backfill_features(
    spark: SparkSession, *, events: str, history: str, name: str = "backfill"
) -> None:
    """Backfill feature history from a full event table. Each named backfill is applied only once."""
    FeatureHistory(spark, history).backfill(
        read_with_schema(spark, events, "shop_events"), name
    )


def materialize_features(spark: SparkSession, *, history: str, online: str) -> None:
    """Upsert completed hours of feature history into the online store. Intended to run hourly."""
    OnlineStore(spark, online).materialize(
        _read_feature_history(spark, history), until=datetime.now(UTC)
    )


def look_up_features(
    spark: SparkSession,
    *,
    feature_rows: str,
    requests: str,
    history: str,
    online: str,
    output: str,
) -> StreamJob:
    """Store incoming feature rows and serve point-in-time feature lookups for incoming requests."""
    return serve_feature_lookups(
        stream_with_schema(spark, feature_rows, "feature_history"),
        stream_with_schema(spark, requests, "prediction_requests"),
        FeatureHistory(spark, history),
        OnlineStore(spark, online),
        AppendTable(spark, output, LOOKUP_RESPONSE_SCHEMA).append,
    )


def label_requests(
    spark: SparkSession, *, requests: str, messages: str, output: str
) -> StreamJob:
    """Track the outcome of each request from streaming tables of requests and raw messages."""
    streams = stream_with_schema(spark, requests, "live_requests"), stream_with_schema(
        spark, messages, "raw_messages"
    )
    return track_outcomes(*streams, OutcomeStore(spark, output))


def drop_repeats(
    spark: SparkSession,
    *,
    events: str,
    output: str,
    lateness: str = sessions.WATERMARK_DELAY,
) -> StreamJob:
    """Deduplicate a streaming event table and log the number of late rows dropped."""
    spark.streams.addListener(sessions.LateRowReporter())
    output_table = AppendTable(spark, output, SCHEMAS["shop_events"])
    return sessions.drop_repeats(
        stream_with_schema(spark, events, "shop_events"), output_table, lateness
    )


def track_activity(spark: SparkSession, *, events: str, output: str) -> StreamJob:
    """Maintain session activity windows from a streaming event table."""
    return sessions.track_activity(
        stream_with_schema(spark, events, "shop_events"),
        sessions.get_activity_table(spark, output),
    )


def train(
    spark: SparkSession,
    *,
    history: str,
    models: str,
    trials: int = 4,
    rounds: int = 1,
    seed: int = 0,
) -> None:
    """Tune and fit the purchase classifier, and publish it as a new version. Intended to run weekly."""
    run_df = training.Training(spark, models).run(
        _read_feature_history(spark, history), trials, rounds, seed
    )
    run_df.show(truncate=False, vertical=True)


def train_from_warehouse(
    spark: SparkSession,
    *,
    warehouse: str,
    models: str,
    events: str | None = None,
    trials: int = 4,
    rounds: int = 1,
    seed: int = 0,
) -> None:
    """Run the train job on the warehouse's training view. If an event table is given, load it first."""
    if events:
        load_events(spark, events=events, warehouse=warehouse)
    training_df = Warehouse(spark, f"{warehouse}/gold").training_view()
    training.Training(spark, models).run(
        training_df, trials, rounds, seed, "ingest_seq"
    ).show(truncate=False, vertical=True)


def fit(
    spark: SparkSession,
    *,
    history: str,
    models: str,
    rounds: int = BoostingParams.rounds,
    max_depth: int = BoostingParams.max_depth,
    learning_rate: float = BoostingParams.learning_rate,
    subsample: float = BoostingParams.subsample,
    colsample: float = BoostingParams.colsample,
    seed: int = BoostingParams.seed,
) -> None:
    """Fit the purchase classifier with the given hyperparameters and publish it as a new version."""
    params = BoostingParams(
        rounds,
        max_depth,
        learning_rate,
        subsample=subsample,
        colsample=colsample,
        seed=seed,
    )
    training.fit_and_publish(
        _read_feature_history(spark, history), ModelRegistry(spark, models), params
    )


def predict(
    spark: SparkSession,
    *,
    requests: str,
    online: str,
    models: str,
    output: str,
    history: str | None = None,
) -> None:
    """Score a table of requests using the online store. If no model exists and history is given, fit one first."""
    registry = ModelRegistry(spark, models)
    if history and registry.current_version() is None:
        training.fit_and_publish(_read_feature_history(spark, history), registry)
    predictions_table = AppendTable(spark, output, serving.PREDICTION_SCHEMA)
    requests_df = read_with_schema(spark, requests, "prediction_requests")
    serving.predict(
        requests_df, OnlineStore(spark, online).look_up, registry, predictions_table
    )


def serve(
    spark: SparkSession, *, requests: str, online: str, models: str, output: str
) -> StreamJob:
    """Score requests as they arrive in a directory, always using the current model version."""
    return serve_predictions(
        stream_with_schema(spark, requests, "prediction_requests"),
        OnlineStore(spark, online).look_up,
        ModelRegistry(spark, models),
        AppendTable(spark, output, serving.PREDICTION_SCHEMA),
    )


def measure_spans(spark: SparkSession, *, spans: str, output: str) -> StreamJob:
    """Aggregate a streaming span table into per-minute call counts and latency histograms."""
    return telemetry.measure_spans(
        stream_with_schema(spark, spans, "trace_spans"),
        telemetry.get_span_metrics_table(spark, output),
    )


def ingest_logs(
    spark: SparkSession,
    *,
    lines: str,
    output: str,
    ignored: Sequence[str] = MONITORING_CONTAINERS,
) -> StreamJob:
    """Parse a streaming table of container syslog lines into a log table."""
    log_table = AppendTable(spark, output, LOG_ENTRY_SCHEMA)
    return telemetry.ingest_logs(
        stream_with_schema(spark, lines, "container_lines"), log_table, ignored
    )


def alert_metrics(
    spark: SparkSession,
    *,
    points: str,
    output: str,
    name: str = HIGH_CPU_LOAD.name,
    metric: str = HIGH_CPU_LOAD.metric,
    threshold: float = HIGH_CPU_LOAD.threshold,
    severity: str = HIGH_CPU_LOAD.severity,
) -> StreamJob:
    """Append an alert for each metric sample that exceeds a threshold."""
    alerts_table = telemetry.get_metric_alerts_table(spark, output)
    rule = ThresholdRule(name, metric, threshold, severity)
    return telemetry.alert_on_metrics(
        stream_with_schema(spark, points, "metric_points"), alerts_table, [rule]
    )


def read_result(
    spark: SparkSession,
    *,
    job: str,
    table: str,
    output: str = CONSOLE,
    preview: int = 0,
) -> None:
    """Read a table maintained by a job, merging in its recent batches on read.

    Supported jobs are store-features (the online store), count-verdicts (also the rates table of validate),
    mirror-changes, label-requests, track-activity and measure-spans.
    """
    readers = {
        "store-features": lambda: OnlineStore(spark, table).read(),
        "count-verdicts": lambda: validation.get_rates_table(spark, table).read(),
        "mirror-changes": lambda: change_log.get_current_rows(
            changes.get_replica_table(spark, table).read()
        ),
        "label-requests": lambda: OutcomeStore(spark, table).outcomes.read(),
        "track-activity": lambda: sessions.get_activity_table(spark, table).read(),
        "measure-spans": lambda: convert_totals_to_ms(
            telemetry.get_span_metrics_table(spark, table).read()
        ),
    }
    if job not in readers:
        raise ValueError(f"The job must be one of: {', '.join(readers)}")
    _write_output(readers[job](), output, preview)


def run_query(
    spark: SparkSession,
    *,
    name: str,
    data_dir: str,
    output: str = CONSOLE,
    preview: int = 0,
) -> None:
    """Run a predefined query, such as quality.load_alerts, on a directory of source tables."""
    module, _, function = name.rpartition(".")
    _write_output(
        getattr(import_module(f"clickmill.queries.{module}"), function)(
            spark, data_dir
        ),
        output,
        preview,
    )


ALL_JOBS = (
    publish_events,
    convert_exports,
    export_sample,
    load_database,
    load_source,
    export_records,
    validate,
    alert_invalid,
    count_verdicts,
    archive_topic,
    log_changes,
    unwrap_changes,
    mirror_changes,
    compact_lake,
    load_lake,
    describe_lake,
    load_events,
    query_warehouse,
    store_features,
    backfill_features,
    materialize_features,
    look_up_features,
    label_requests,
    drop_repeats,
    track_activity,
    train,
    train_from_warehouse,
    fit,
    predict,
    serve,
    measure_spans,
    ingest_logs,
    alert_metrics,
    read_result,
    run_query,
)
