"""End-to-end CLI tests that run jobs by name and chain them through their output directories, as in production."""

import json

import pytest

from clickmill import cli, jobs
from clickmill.schemas import MESSAGE_SCHEMA
from clickmill.sources.datasets import read_with_schema
from clickmill.sources.topics import FolderTopics
from tests.builders import (
    DEFAULT_EVENT,
    event,
    make_df,
    make_message,
    make_request,
    write_tables,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command in a new Spark session, expanding ``~`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark.newSession())
    return lambda command, *extra_args: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()] + list(extra_args)
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.mark.parametrize("job", jobs.ALL_JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_end_to_end_from_events_to_warehouse_and_predictions(run, read, tmp_path):
    events = [
        event(
            n,
            product_id=n,
            price=float(n - 1),
            event_type="purchase" if n < 100 else "view",
        )
        for n in range(1, 301)
    ]
    requests = [
        make_request(n, user_id=DEFAULT_EVENT["user_id"], product_id=n)
        for n in (5, 250)
    ]
    write_tables(tmp_path, shop_events=events, prediction_requests=requests)

    run("publish-events --events ~/shop_events.parquet --topics ~/topics")
    run(
        "validate --topics ~/topics --rates ~/own_rates --checkpoint ~/c/validate --once"
    )
    run("read-result --job count-verdicts --table ~/own_rates --output ~/own_counts")
    run(
        "count-verdicts --topics ~/topics --output ~/rates --checkpoint ~/c/rates --once"
    )
    run("read-result --job count-verdicts --table ~/rates --output ~/counts")
    assert collect_sorted_rows(read("counts").select("success", "failure")) == [
        (299, 1)
    ]
    assert collect_sorted_rows(read("own_counts")) == collect_sorted_rows(
        read("counts")
    )
    run(
        "alert-invalid --topics ~/topics --output ~/alerts --checkpoint ~/c/alert --once"
    )
    assert collect_sorted_rows(read("alerts").select("message_id", "severity")) == [
        (1, "HIGH")
    ]

    run(
        "archive-topic --topics ~/topics --bucket ~/bucket --checkpoint ~/c/archive --once"
    )
    run("describe-lake --bucket ~/bucket --output ~/files")
    assert sum(row.record_count for row in read("files").collect()) == 299
    run(
        "load-lake --bucket ~/bucket --warehouse ~/warehouse --prefix topics/tracking.validated/year=2025"
    )
    run(
        "query-warehouse --warehouse ~/warehouse --output ~/view --sql",
        "SELECT * FROM vw_category_performance",
    )
    assert collect_sorted_rows(read("view")) == [
        ("garden", "tools", "saw", 299, 1, 150.0)
    ]

    run(
        "store-features --topics ~/topics --history ~/history --online ~/online --checkpoint ~/c/features --once"
    )
    serving_args = (
        "--requests ~/prediction_requests.parquet --online ~/online --models ~/models"
    )
    for _ in range(2):
        run(f"predict {serving_args} --history ~/history --output ~/batch")
    run("train --history ~/history --models ~/models --trials 1")
    run(f"serve {serving_args} --output ~/live --checkpoint ~/c/serve --once")
    for name, version in (("batch", 1), ("live", 2)):
        low_price_row, high_price_row = read(name).orderBy("request_id").collect()
        assert (
            low_price_row.probability > 0.5 > high_price_row.probability
            and low_price_row.model_version == version
        )


def test_emits_all_alerts_and_truncates_output_only_with_preview(
    spark, run, tmp_path, odd_dir, capsys
):
    invalid_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        (
            make_message(message_id, "{}", "tracking.invalid")
            for message_id in range(173)
        ),
    )
    FolderTopics(spark, str(tmp_path / "topics")).publish(invalid_df)
    run("alert-invalid --topics ~/topics --checkpoint ~/c/default --once")
    assert (
        spark.read.parquet(
            f"{spark.conf.get('spark.sql.warehouse.dir')}/invalid_alerts"
        ).count()
        == 173
    )
    query_command = f"run-query --name validation.envelope_decode --data-dir {odd_dir}"
    expected_counts = {
        "alert-invalid --topics ~/topics --output console --checkpoint ~/c/console --once": 173
    }
    for command, row_count in (
        expected_counts | {query_command: 400, f"{query_command} --preview 3": 3}
    ).items():
        run(command)
        assert (
            len(
                {
                    json.loads(line)["message_id"]
                    for line in capsys.readouterr().out.split("\n")
                    if line
                }
            )
            == row_count
        )


def test_cdc_topic_is_unwrapped_and_mirrored(spark, run, read, tmp_path):
    def make_cdc_message(lsn, op, before=None, after=None):
        source = {"schema": "public", "table": "events", "lsn": lsn, "ts_ms": 0}
        payload = {"before": before, "after": after, "op": op, "source": source}
        return make_message(-lsn, json.dumps({"payload": payload}), "log")

    other_event = {**DEFAULT_EVENT, "event_time": "2025-01-20T10:00:00Z"}
    messages = [
        make_cdc_message(1, "c", after=DEFAULT_EVENT),
        make_cdc_message(2, "c", after=other_event),
        make_cdc_message(3, "d", DEFAULT_EVENT),
        make_message(9, None, "log"),
    ]
    messages[1]["body"] = json.dumps(json.loads(messages[1]["body"])["payload"])
    # Synthetic message with an intentionally truncated body.
    truncated_body = messages[0]["body"][:50]
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    topics.publish(
        make_df(
            spark, MESSAGE_SCHEMA, [*messages, make_message(8, truncated_body, "log")]
        )
    )
    run(
        "log-changes --topics ~/topics --log-topic log --output ~/log --quarantine ~/bad --checkpoint ~/c/log --once"
    )
    run(
        "unwrap-changes --topics ~/topics --log-topic log --checkpoint ~/c/unwrap --once"
    )
    run(
        "mirror-changes --topics ~/topics --log-topic log --output ~/mirror --checkpoint ~/c/mirror --once"
    )
    assert collect_sorted_rows(topics.read("tracking.cdc").select("message_id")) == [
        (1,),
        (2,),
    ]
    run("read-result --job mirror-changes --table ~/mirror --output ~/copy")
    assert collect_sorted_rows(read("copy")) == [(*other_event.values(), 2)]
    assert collect_sorted_rows(
        read_with_schema(spark, str(tmp_path / "log"), "change_records").select("op")
    ) == [(None,), *zip("ccd")]
    default_quarantine_paths = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/{job}_quarantine"
        for job in ("unwrap", "mirror")
    )
    for quarantine_path in (str(tmp_path / "bad"), *default_quarantine_paths):
        quarantined_df = spark.read.parquet(quarantine_path).select(
            "body", "reject_reason"
        )
        assert collect_sorted_rows(quarantined_df) == [
            (truncated_body, "The body is not JSON")
        ]


@pytest.mark.parametrize(
    "line, written",
    [
        (
            "load-events --events {}/shop_events.parquet --warehouse ~/out",
            "out/gold/fact_events",
        ),
        ("backfill-features --events {}/shop_events.parquet --history ~/out", "out"),
        (
            "materialize-features --history {}/feature_history.parquet --online ~/out",
            "out/changes",
        ),
        (
            "fit --history {}/feature_history.parquet --models ~/out --rounds 2",
            "out/versions/version=1/mappings",
        ),
        (
            "drop-repeats --events {}/shop_events.parquet --output ~/out --checkpoint ~/c --once",
            "out",
        ),
        (
            "track-activity --events {}/shop_events.parquet --output ~/out --checkpoint ~/c --once",
            "out/changes",
        ),
        (
            "measure-spans --spans {}/trace_spans.parquet --output ~/out --checkpoint ~/c --once",
            "out/changes",
        ),
        (
            "ingest-logs --lines {}/container_lines.parquet --ignored a b --output ~/out --checkpoint ~/c --once",
            "out",
        ),
        (
            "alert-metrics --points {}/metric_points.parquet --threshold 0 --output ~/out --checkpoint ~/c --once",
            "out",
        ),
        (
            "look-up-features --feature-rows {0}/feature_history.parquet --requests {0}/prediction_requests.parquet"
            " --history ~/history --online ~/online --output ~/out --checkpoint ~/c --once",
            "out",
        ),
        (
            "load-source --events {}/shop_events.parquet --table ~/out --quarantine ~/refused",
            "out",
        ),
        (
            "train-from-warehouse --events {}/shop_events.parquet --warehouse ~/warehouse --models ~/out --trials 1",
            "out/versions/version=1/mappings",
        ),
        (
            "label-requests --requests {0}/live_requests.parquet --messages {0}/raw_messages.parquet"
            " --output ~/out --checkpoint ~/c --once",
            "out/outcomes/changes",
        ),
        (
            "run-query --name quality.profile_columns --data-dir {} --output ~/out",
            "out",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_job_writes_output_table(run, read, odd_dir, line, written):
    run(line.format(odd_dir))
    assert not read(written).isEmpty()
