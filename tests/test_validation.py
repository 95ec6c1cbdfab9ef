import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from clickmill.operators import changes, validation
from clickmill.operators.envelopes import CDC_FIELDS, decode_messages
from clickmill.schemas import EVENT_FIELDS, MESSAGE_SCHEMA
from clickmill.sources.datasets import read_table
from tests.builders import ABSENT, DEFAULT_EVENT, at, body, make_df, make_message
from tests.comparison import assert_same_rows, collect_sorted_rows

INVALID_PRICE_ERROR = "Price should be greater than 0"
INVALID_EVENT_TYPE_ERROR = (
    "Event type should be one of: view, cart, purchase, remove_from_cart"
)
INVALID_TIME_ERROR = "Field event_time has invalid type"
PROCESSING_ERROR_PREFIX = "Processing error: "


def declared(field, field_type, **attributes):
    return [{"field": field, "type": field_type, **attributes}]


def logical(logical_type):
    return declared("event_time", "string", name=f"io.debezium.time.{logical_type}")


def format_type_error(field_name):
    return f"Field {field_name} has invalid type"


# Synthetic messages, some deliberately malformed, each paired with its expected error prefix (None if valid).
CASES = {
    "plain event": (body(), None),
    "negative price": (body(price=-100), INVALID_PRICE_ERROR),
    "zero price": (body(price=0), INVALID_PRICE_ERROR),
    "whole price": (body(price=5), None),
    "tiny price": (body(price=1e-300), None),
    "quoted price": (body(price="5"), format_type_error("price")),
    "true price": (body(price=True), None),
    "false price": (body(price=False), INVALID_PRICE_ERROR),
    "text declared as price": (
        body(declared("price", "string"), price="5"),
        PROCESSING_ERROR_PREFIX,
    ),
    "miscased type": (body(event_type="View"), INVALID_EVENT_TYPE_ERROR),
    "numeric type": (
        body(declared("event_type", "int32"), event_type=1),
        INVALID_EVENT_TYPE_ERROR,
    ),
    "first failure wins": (
        body(event_type="click", price=-100),
        INVALID_EVENT_TYPE_ERROR,
    ),
    "declared order decides": (
        body(CDC_FIELDS[::-1], event_type="click", price=-100),
        INVALID_PRICE_ERROR,
    ),
    "null in union": (body(brand=None), None),
    "absent in union": (body(brand=ABSENT), "Field brand is required"),
    "null in union without null": (
        body(declared("brand", ["string"], optional=True), brand=None),
        format_type_error("brand"),
    ),
    "first member decides": (
        body(declared("brand", ["null", "long", "string"])),
        format_type_error("brand"),
    ),
    "union spelled out as text": (
        body(brand=None).replace('["null", "string"]', json.dumps('["null","string"]')),
        format_type_error("brand"),
    ),
    "null id": (body(user_id=None), format_type_error("user_id")),
    "fractional id": (body(product_id=1.0), format_type_error("product_id")),
    "boolean id": (body(product_id=True), None),
    "number as boolean": (
        body(declared("product_id", "boolean"), product_id=1),
        format_type_error("product_id"),
    ),
    "unknown type": (body(declared("user_id", "int32"), user_id="x"), None),
    "undeclared key": (body(colour="red"), None),
    "no declarations": (body([], price=-1), None),
    "optional and absent": (
        body(declared("brand", "string", optional=True), brand=ABSENT),
        None,
    ),
    "optional and null": (
        body(declared("price", "double", optional=True), price=None),
        None,
    ),
    "zulu time": (
        body(logical("ZonedTimestamp"), event_time="2019-10-01T00:00:00.123456Z"),
        None,
    ),
    "offset time": (
        body(logical("ZonedTimestamp"), event_time="2019-10-01 07:00:00+07:00"),
        None,
    ),
    "offset after T": (
        body(logical("ZonedTimestamp"), event_time="2019-10-01T07:00:00+07:00"),
        INVALID_TIME_ERROR,
    ),
    "impossible day": (
        body(logical("ZonedTimestamp"), event_time="2019-02-30T00:00:00Z"),
        INVALID_TIME_ERROR,
    ),
    "negative epoch": (
        body(logical("MicroTimestamp"), event_time=-1),
        INVALID_TIME_ERROR,
    ),
    "logical type overrides": (body(logical("Timestamp"), event_time=0), None),
    "unknown logical type": (body(logical("NanoTimestamp"), event_time=[]), None),
    "not json": ("upstream hung up", PROCESSING_ERROR_PREFIX),
    "null body": (None, PROCESSING_ERROR_PREFIX),
    "trailing text": (body() + " and more", PROCESSING_ERROR_PREFIX),
    "two documents": (f"{body()},{body()}", PROCESSING_ERROR_PREFIX),
    "list of messages": (f"[{body()}]", PROCESSING_ERROR_PREFIX),
    "no schema": ('{"payload": {}}', PROCESSING_ERROR_PREFIX),
    "no payload": ('{"schema": {"fields": []}}', PROCESSING_ERROR_PREFIX),
    "nameless declaration": (body([{"type": "string"}]), PROCESSING_ERROR_PREFIX),
}


def annotate(spark, *bodies):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        (make_message(message_id, text) for message_id, text in enumerate(bodies)),
    )
    return (
        validation.annotate_messages(messages_df, now=lit(at(hours=9, seconds=0.25)))
        .orderBy("message_id")
        .collect()
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return dict(zip(CASES, annotate(spark, *(text for text, _ in CASES.values()))))


@pytest.mark.parametrize("case", CASES)
def test_validation_returns_expected_status_and_error(verdicts, case):
    result, (_, expected_error) = verdicts[case], CASES[case]
    if expected_error is None:
        assert (result.valid, result.error_type, result.error_message) == (
            "VALID",
            None,
            None,
        )
    elif expected_error == PROCESSING_ERROR_PREFIX:
        assert (result.valid, result.error_type) == ("INVALID", "PROCESSING_ERROR")
        assert result.error_message.startswith(expected_error)
    else:
        assert (result.valid, result.error_type) == (
            "INVALID",
            "SCHEMA_VALIDATION_ERROR",
        )
        assert result.error_message == expected_error


@pytest.mark.parametrize("case", CASES)
def test_annotated_body_contains_validation_result_and_original_message(verdicts, case):
    result, (original, _) = verdicts[case], CASES[case]
    document = json.loads(result.body)
    assert [document.pop(key) for key in ("valid", "error_type", "error_message")] == [
        result.valid,
        result.error_type,
        result.error_message,
    ]
    metadata = document.pop("metadata")
    assert metadata["message_id"] == result.message_id
    if result.error_type == "SCHEMA_VALIDATION_ERROR":
        assert "processed_at" not in metadata
    else:
        assert datetime.fromisoformat(metadata["processed_at"]) == datetime(
            2025, 1, 20, 9, 0, 0, 250_000
        )
    assert document == (
        {"raw_data": original}
        if result.error_type == "PROCESSING_ERROR"
        else json.loads(original)
    )


def test_annotation_overwrites_previous_result_and_preserves_other_fields(spark):
    existing_fields = {
        "valid": "INVALID",
        "metadata": {"processed_at": "then", "via": [1]},
        'no"te': "x",
        "gap": None,
    }
    [result] = annotate(spark, body([], extra=existing_fields, product_id=7.0))
    keys = [key for key, _ in json.loads(result.body, object_pairs_hook=list)]
    document = json.loads(result.body)
    assert len(keys) == len(set(keys))
    assert (document["valid"], document['no"te'], document["gap"]) == (
        "VALID",
        "x",
        None,
    )
    assert (
        document["metadata"]["via"] == [1]
        and document["metadata"]["processed_at"] != "then"
    )
    assert isinstance(document["payload"]["product_id"], float)


def test_annotation_is_idempotent(spark):
    [first_pass] = annotate(spark, body())
    [second_pass] = annotate(spark, first_pass.body)
    first, second = (
        sorted(json.loads(row.body, object_pairs_hook=list))
        for row in (first_pass, second_pass)
    )
    assert first == second


def test_fast_path_matches_full_validation(spark, odd_dir, monkeypatch):
    messages_df = read_table(spark, odd_dir, "raw_messages")
    fast_path_rows = collect_sorted_rows(
        validation.annotate_messages(messages_df, now=lit(at()))
    )
    monkeypatch.setattr(validation, "_is_routine", lambda _: lit(False))
    assert (
        collect_sorted_rows(validation.annotate_messages(messages_df, now=lit(at())))
        == fast_path_rows
    )


def test_mistyped_fields_decode_as_null_without_affecting_other_fields(spark):
    text = body(
        product_id="10",
        category_id=2**63,
        user_id=1.0,
        brand=5,
        price="NaN",
        user_session=ABSENT,
    )
    decoded = (
        decode_messages(make_df(spark, MESSAGE_SCHEMA, [make_message(1, text)]))
        .select(*EVENT_FIELDS)
        .first()
    )
    non_null_fields = {
        name: value for name, value in decoded.asDict().items() if value is not None
    }
    assert non_null_fields == {
        name: DEFAULT_EVENT[name]
        for name in ("event_time", "event_type", "category_code")
    }


def test_cdc_row_validation_matches_message_validation(spark, odd_dir):
    upserts_df = changes.extract_upserts(read_table(spark, odd_dir, "change_records"))
    upserts_df = upserts_df.filter(isnull("price") | (F.abs("price") < float("inf")))
    validated_messages_df = validation.validate_messages(
        changes.encode_rows(upserts_df, "any")
    )
    assert_same_rows(
        collect_sorted_rows(
            validation.validate_captured_rows(upserts_df).select(
                "change_seq", "valid", "error_message"
            )
        ),
        collect_sorted_rows(
            validated_messages_df.select("message_id", "valid", "error_message")
        ),
    )


def test_nan_price_is_accepted_as_null_on_both_cdc_paths(spark):
    row = {**DEFAULT_EVENT, "event_time": "2025-01-20T09:00:00Z", "price": float("nan")}
    change = {
        "change_seq": 1,
        "source_table": changes.EVENTS_TABLE,
        "op": "c",
        "after_row": row,
    }
    upserts_df = changes.extract_upserts(make_df(spark, "change_records", [change]))
    [(status, text)] = collect_sorted_rows(
        validation.validate_messages(changes.encode_rows(upserts_df, "any")).select(
            "valid", "body"
        )
    )
    assert (
        status == validation.validate_captured_rows(upserts_df).first().valid == "VALID"
    )
    assert json.loads(text)["payload"]["price"] is None


def test_alert_severity_depends_on_error_type(spark):
    bodies = [
        '{"error_type": "SCHEMA_VALIDATION_ERROR", "error_message": "why"}',
        '{"error_type": "PROCESSING_ERROR", "error_message": null}',
        "{}",
        '{"error_type": null}',
        "oops",
    ]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        (make_message(message_id, text) for message_id, text in enumerate(bodies)),
    )
    assert collect_sorted_rows(
        validation.invalid_event_alerts(messages_df).drop("alerted_at")
    ) == [
        (0, "HIGH", "SCHEMA_VALIDATION_ERROR", "why", None),
        (1, "MEDIUM", "PROCESSING_ERROR", None, None),
        (2, "MEDIUM", "UNKNOWN", "No error message", None),
        (3, "LOW", "PROCESSING_ERROR", None, '{"error_type": null}'),
        (4, "LOW", "PROCESSING_ERROR", None, "oops"),
    ]
