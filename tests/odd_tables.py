"""Generate small source tables consisting largely of edge cases. All values, including corrupt text, are synthetic."""

import csv
import io
import json
from datetime import datetime
from math import inf, nan
from pathlib import Path
from random import Random

from clickmill.operators.envelopes import CDC_FIELDS, CLIENT_FIELDS
from clickmill.operators.exports import CSV_HEADER
from clickmill.sources.datasets import SCHEMAS
from tests.builders import at, feature, make_request, write_tables

# Maps each event field to (typical values, edge-case values).
FIELD_VALUES = {
    "event_time": (
        [
            f"2025-01-{day} {time_of_day}"
            for day in (19, 20, 22)
            for time_of_day in ("00:00:00 UTC", "09:30:00", "23:59:59Z")
        ]
        + [
            "2025-01-20T09:30:00.999999Z",
            "2025-01-20 15:00:00+0530",
            "2025-01-19 23:00:00.5-18:00",
        ],
        [
            None,
            "",
            " ",
            "2025",
            "2025-01-20",
            "2025-02-30 00:00:00",
            "2025-01-20 24:00:00",
            "2025-01-20T09:30:00",
        ]
        + [
            "2025-01-20 09:30:60",
            "2025-01-20 09:30:00.5",
            "2025-01-20 09:30:00 UTC\n",
            " 2025-01-20 09:30:00",
        ]
        + [
            "2025-01-20T09:30:00+01:00",
            "2025-01-20 09:30:00+18:01",
            "2025-01-20 09:30:00.1234567Z",
        ]
        + [
            "٢٠٢٥-01-20 09:30:00",
            "1969-12-31 23:59:59.5Z",
            "1500-03-01 12:00:00",
            "2024-02-29 00:00:00",
        ],
    ),
    "event_type": (
        ["view", "cart", "purchase", "remove_from_cart"],
        [None, "", " ", "PURCHASE", "cart ", "null"],
    ),
    "product_id": (list(range(1, 12)), [None, 0, -3, 2**63 - 1]),
    "category_id": ([2**60 + offset for offset in range(12)], [None, 0, -(2**63)]),
    "category_code": (
        ["a.b", "a.b.c", "A.b.c.d.e", "größe.\U0001f6d2", "nunullll.xnull"],
        [
            None,
            "",
            ".",
            "a",
            "a.",
            ".b",
            "a..c",
            "null.b",
            "a. ",
            "a.null.null",
            "a.\tb c",
        ],
    ),
    "brand": (
        ["acme", "Acme", " acme", 'a,"b"\\', "￮", "\U0001f6d2"],
        [None, "", "  ", "\t", "#", "x" * 5000],
    ),
    "price": (
        [0.005, 1.005, 49.999, 50.0, 249.995, 999.9999, 1000.0],
        [None, nan, 0.0, -0.004, -2.675, 99999999.994, 99999999.995, 1e15, 1e-7],
    ),
    "user_id": ([2**33 + offset for offset in range(4)], [None, 0, -1]),
    "user_session": (["s1", "S1", "s2", "s2 ", "s3"], [None, "", "  "]),
}

WRONG_JSON_VALUES = [
    None,
    True,
    False,
    0,
    -1,
    7,
    7.0,
    1e30,
    "7",
    "",
    "NaN",
    [],
    ["view"],
    {},
    {"a": 1},
]
EDGE_CASE_TYPES = [
    "string",
    "long",
    "int64",
    "double",
    "boolean",
    "int32",
    None,
    [],
    ["null"],
    ["long", "null"],
    [{"a": 1}],
]
LOGICAL_TYPES = [
    f"io.debezium.time.{type_name}"
    for type_name in ("MicroTimestamp", "Timestamp", "ZonedTimestamp", "Date")
]
MALFORMED_MESSAGES = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{}",
    "{'a': 1}",
    '{"a": 1,}',
    "oops",
    '{"payload": 5}',
]
MALFORMED_MESSAGES += [
    '{"schema": {"fields": {}}, "payload": {}}',
    '{"schema": {"fields": []}, "payload": null}',
]
MALFORMED_MESSAGES += [
    '{"schema": [], "payload": {}}',
    '{"payload": {"price": 12x, "user_id": 1}}',
    '{"payload": ""}',
]

NUMBER_TEXTS = [
    "+5",
    "-0",
    "007",
    "1.0",
    "1e3",
    "1.",
    ".5",
    "1e",
    "NaN",
    "Infinity",
    "0x1F",
    "5d",
    "9" * 19,
    "٣",
]
TIME_TEXTS = [
    "0",
    "1737365400123456",
    "253402300799999999",
    "253402300800000000",
    "9" * 25,
    "-5",
]

LOG_TIMES = [
    "2025-02-02T21:00:00" + suffix
    for suffix in ("", "Z", "z", ".5", ".123456789Z", "+05", "-0530", "+05:45")
]
LOG_TIMES += [
    "2025-02-30T21:00:00Z",
    "2025-02-02T24:00:00Z",
    "2025-02-02T21:00:00+25:00",
    "2025-02-02 21:00:00",
]
LOG_TIMES += [
    "2025-02-02T21:00:00" + zone
    for zone in ("+05:", "-18:00", "+18:01", "-2359", "+24", "+05:60", "+5")
]
LOG_NAMES = [
    "serving",
    "signoz-frontend",
    "signoz-clickhouse-2",
    "signoz-other",
    "Signoz-frontend",
    "xsignoz-frontend",
]
LOG_SUFFIXES = [
    " - - text",
    " - -",
    " - - ",
    " - -  padded ",
    " - -x",
    " -",
    " - - \U0001f6d2 \u0085   - - z",
]

HISTOGRAMS = [
    ([1, 2, 4, 8, inf], [1, 5, 8, 10, 14]),
    ([inf, 4, 1, 2], [8, 8, 4, 3]),
    ([1, 1, 2, inf, inf], [1, 1, 4, 2, 2]),
    ([-1, 2, inf], [3, 4, 4]),
    ([-0.0, 0.0, inf], [1, 1, 2]),
    ([1, 2, 4], [1, 2, 3]),
    ([1, inf], [0, 0]),
    ([inf], [5]),
    ([1, None, inf], [1, 2, 3]),
    ([1, inf], [nan, 3]),
    ([1, inf], [1]),
    ([1, inf], None),
    ([], []),
    (None, [1]),
]


class EdgeCaseRowGenerator:
    """Seeded random row generator for each source table."""

    def __init__(self, seed: int, size: int):
        self.random = Random(seed)
        self.size = size

    def pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def ids(self, scale: float = 1) -> list[int]:
        """Return unique, widely spaced IDs that are uncorrelated with timestamps."""
        return [
            n * 2**50 + 1
            for n in self.random.sample(range(-4000, 4000), int(self.size * scale))
        ]

    def moment(self) -> datetime:
        return at(
            hours=self.pick(0, 1, 24, 25),
            seconds=self.pick(0, 0.000001, 3.999999, 4, 3599.999999),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + [row for row in rows if self.chance(0.2)]

    def event(self) -> dict:
        return {
            name: self.pick(*values[self.chance(0.12)])
            for name, values in FIELD_VALUES.items()
        }

    def document(self) -> dict:
        payload = {
            name: None if value is nan else value
            for name, value in self.event().items()
        }
        fields = [
            dict(field)
            for field in self.pick(CLIENT_FIELDS, CLIENT_FIELDS, CDC_FIELDS, [])
        ]
        if self.chance(0.3):
            payload[self.pick(*payload)] = self.pick(*WRONG_JSON_VALUES)
        if self.chance(0.1):
            del payload[self.pick(*payload)]
        if self.chance(0.1):
            self.random.shuffle(fields)
        for field in fields:
            if self.chance(0.03):
                field["type"] = self.pick(*EDGE_CASE_TYPES)
            if self.chance(0.03):
                field["optional"] = self.pick(True, False, None, "true", 1)
            if self.chance(0.02):
                field["name"] = self.pick(*LOGICAL_TYPES, "a.b")
        if self.chance(0.05):
            fields.insert(
                self.pick(0, 4, 9),
                self.pick(7, None, [], {}, {"name": 5}, {"field": "", "name": "price"}),
            )
        return {"schema": {"type": "struct", "fields": fields}, "payload": payload}

    def routed_document(self) -> dict:
        validation_fields = {
            "valid": self.pick(*["VALID"] * 12, "valid", "INVALID", None, True),
            "error_type": self.pick(
                "SCHEMA_VALIDATION_ERROR", "bad Schema", "PROCESSING_ERROR", "", None, 5
            ),
            "error_message": self.pick("Field x is required", "", None, 5, {"a": 1}),
            "metadata": self.pick(
                {"processed_at": "2025-01-20T09:00:00"},
                {"processed_at": 5, "via": "x"},
                None,
                5,
            ),
        }
        return self.document() | {
            key: value for key, value in validation_fields.items() if self.chance(0.9)
        }

    def text(self, document: object, indents: tuple = (None, None, None, 1)) -> str:
        text = json.dumps(
            document, ensure_ascii=self.chance(0.5), indent=self.pick(*indents)
        )
        if self.chance(0.85):
            return text
        malformed_variants = [
            text[:-1],
            text[:60],
            text + " x",
            text + text,
            f"{text},{text}",
            text + "]",
            text + ',"a":1',
        ]
        return self.pick(
            f" {text}\t\r",
            self.pick(*malformed_variants),
            self.pick(*MALFORMED_MESSAGES),
        )

    def messages(self, topics: tuple[str, ...], routed_fraction: float) -> list[dict]:
        def make_body() -> str | None:
            document = (
                self.routed_document()
                if self.chance(routed_fraction)
                else self.document()
            )
            return None if self.chance(0.02) else self.text(document)

        return [
            {
                "message_id": message_id,
                "topic": self.pick(*topics),
                "received_at": self.moment(),
                "body": make_body(),
            }
            for message_id in self.ids()
        ]

    def shop_events(self) -> list[dict]:
        def make_event() -> dict:
            return self.event() | (
                {"event_time": self.pick(*TIME_TEXTS)} if self.chance(0.02) else {}
            )

        return [
            {"ingest_seq": seq, "received_at": self.moment(), **make_event()}
            for seq in self.ids(2)
        ]

    def dump_lines(self) -> list[dict]:
        def make_csv_line() -> str:
            fields = [
                None if value is None else str(value).strip("\n")
                for value in self.event().values()
            ]
            if self.chance(0.3):
                fields[self.pick(2, 3, 6, 7)] = self.pick(*NUMBER_TEXTS)
            if self.chance(0.2):
                fields[0] = self.pick(*TIME_TEXTS, "#comment")
            buffer = io.StringIO()
            writer = csv.writer(
                buffer,
                lineterminator="",
                quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
            )
            writer.writerow(self.pick(*[fields] * 8, fields[:8], [*fields, ""]))
            return (
                self.pick(CSV_HEADER, "", " ", "," * 8, "," * 30_000)
                if self.chance(0.1)
                else buffer.getvalue()
            )

        file_names = ("a.csv", "", "_hidden", "../up/a b:c.csv")
        return [
            {
                "line_id": line_id,
                "file_name": self.pick(*file_names),
                "line_text": make_csv_line(),
            }
            for line_id in self.ids()
        ]

    def raw_messages(self) -> list[dict]:
        return self.messages(
            ("tracking.raw", "tracking.raw", "tracking.cdc", "tracking.validated", ""),
            0.15,
        )

    def routed_messages(self) -> list[dict]:
        return self.messages(
            ("tracking.validated", "tracking.validated", "tracking.invalid", "other"), 1
        )

    def lake_objects(self) -> list[dict]:
        def make_record() -> dict:
            payload = self.document()["payload"]
            return self.pick(
                self.routed_document(),
                self.routed_document(),
                payload,
                {**payload, "payload": 5},
            )

        def make_json_line() -> str:
            return self.text(
                self.pick(
                    *[make_record()] * 5,
                    [make_record(), make_record(), make_record()],
                    [make_record(), 5],
                    [[make_record()]],
                ),
                (None,),
            )

        def make_object_key(object_id: int) -> str:
            partition_path = self.pick(
                "month=01/day=20/hour=09",
                "month=01/day=20/hour=23",
                "month=02/day=30/hour=09",
            )
            file_prefix = self.pick(
                "a+1",
                "_a",
                ".a",
                "a b",
                "a%41",
                "a:b",
                "größe",
                "[a]*",
                "\U0001f6d2",
                "{a,b}",
                "語" * 60,
            )
            return f"topics/{self.pick('tracking.validated', '_other')}/year=2025/{partition_path}/{file_prefix}{object_id}.json"

        def make_body() -> str:
            text = "\n".join(make_json_line() for _ in range(self.pick(0, 1, 3, 20)))
            return self.pick("", "", "\ufeff") + text + self.pick("", "\n")

        return [
            {
                "object_key": make_object_key(n),
                "modified_at": self.moment(),
                "body": make_body(),
            }
            for n in self.ids(0.1)
        ]

    def change_records(self) -> list[dict]:
        def make_row_image() -> dict | None:
            return (
                None
                if self.chance(0.1)
                else self.event() | ({"price": -inf} if self.chance(0.05) else {})
            )

        changes = [
            {
                "change_seq": seq,
                "committed_at": self.moment(),
                "source_table": self.pick(*["public.events"] * 6, "PUBLIC.EVENTS"),
                "op": self.pick("c", "c", "r", "u", "u", "d", "d", "C", "t", None),
                "before_row": make_row_image(),
                "after_row": make_row_image(),
            }
            for seq in self.ids()
        ]
        return self.with_copies(changes)

    def stored_products(self) -> list[dict]:
        return [
            {"product_id": product_id, "price_tier": "low"}
            for product_id in (0, 1, 2, 99)[: self.size]
        ]

    def pair(self) -> dict:
        return {
            "user_id": self.pick(1, 1, 2, 3, -1),
            "product_id": self.pick(*range(12)),
        }

    def feature_history(self) -> list[dict]:
        def make_feature_values() -> dict:
            event = self.event()
            return {
                "brand": event["brand"],
                "category_code_level1": event["category_code"],
                "category_code_level2": self.pick("x", "null", None),
                "user_session": self.pick("", *map(str, range(40))),
                "price": self.pick(0.0, 40.0, 40.0, 7.5, 1e20, inf),
                "event_weekday": self.pick(0, 2, 6),
                "activity_count": self.pick(1, 2**40),
                "is_purchased": self.pick(0, 0, 1),
            }

        return [
            feature(
                seq,
                self.moment(),
                self.moment(),
                **self.pair(),
                **make_feature_values(),
            )
            for seq in self.ids(0.5)
        ]

    def prediction_requests(self) -> list[dict]:
        return [
            make_request(request_id, self.moment(), **self.pair())
            for request_id in self.ids()
        ]

    def trace_spans(self) -> list[dict]:
        def make_resource_attrs() -> dict | None:
            names = (
                "service_namespace",
                "deployment_environment",
                "service_version",
                "host_name",
            )
            return (
                None
                if self.chance(0.5)
                else {name: self.pick(None, "default", "") for name in names}
            )

        spans = [
            {
                "trace_id": f"t{index // 40}",
                "span_id": f"s{index % 40}",
                "parent_span_id": self.pick(
                    *[f"s{index % 40 - 1}"] * 12,
                    None,
                    "",
                    "S1",
                    f"s{self.pick(*range(40))}",
                ),
                "service_name": self.pick("a", ""),
                "span_name": self.pick("get", "put"),
                "span_kind": "SERVER",
                "status_code": self.pick("OK", "ERROR", "error"),
                "started_at": self.moment(),
                "duration_ns": self.pick(
                    None, -5, 0, 100_000, 100_001, 7_000_000, 60 * 10**9, 2**63 - 1
                ),
                "resource_attrs": make_resource_attrs(),
            }
            for index in range(self.size)
        ]
        return self.with_copies(spans)

    def metric_points(self) -> list[dict]:
        points = [
            {
                "host_name": self.pick("a", "a", "A", ""),
                "metric_name": self.pick(
                    *["system_cpu_load_average_1m"] * 3, "request_duration"
                ),
                "sampled_at": at(minutes=7 * index, microseconds=1),
                "gauge_value": self.pick(
                    None, nan, 0.1, 0.10000001, -1.0, 0.5, 0.7, inf
                ),
                **dict(zip(("bucket_bounds", "bucket_counts"), self.pick(*HISTOGRAMS))),
            }
            for index in range(self.size)
        ]
        return self.with_copies(points)

    def container_lines(self) -> list[dict]:
        def make_syslog_line() -> str:
            text = f"<14>1 {self.pick(*LOG_TIMES)} ä1 {self.pick(*LOG_NAMES)} 42{self.pick(*LOG_SUFFIXES)}"
            return self.pick(*[text] * 8, "", f" {text}", text.replace(" 42", "  42"))

        return [
            {
                "line_id": line_id,
                "received_at": self.moment(),
                "line_text": make_syslog_line(),
            }
            for line_id in self.ids()
        ]

    def live_requests(self) -> list[dict]:
        def make_request_time() -> datetime:
            return at(days=self.pick(-2, -1, 0, 1, 2), microseconds=self.pick(-1, 0, 1))

        def make_entity_keys() -> dict:
            return {
                name: self.pick(*FIELD_VALUES[name][0], 0)
                for name in ("user_id", "product_id")
            }

        return [
            make_request(request_id, make_request_time(), **make_entity_keys())
            for request_id in self.ids(2)
        ]

    def change_messages(self) -> list[dict]:
        def corrupt_fields(document: dict) -> dict:
            retained_fields = {
                key: value for key, value in document.items() if self.chance(0.97)
            }
            return {
                key: self.pick(*WRONG_JSON_VALUES) if self.chance(0.04) else value
                for key, value in retained_fields.items()
            }

        def make_body() -> str | None:
            source = corrupt_fields(
                {
                    "schema": "public",
                    "table": "events",
                    "lsn": self.pick(5, 2**63 - 1),
                    "ts_ms": 2**62,
                }
            )
            row_images = {
                name: self.document()["payload"] for name in ("before", "after")
            }
            change = corrupt_fields(
                {**row_images, "source": source, "op": self.pick(*"ccrudC")}
            )
            edge_cases = [
                None,
                {"payload": None},
                {**change, "payload": 5},
                [change],
                json.dumps(change),
                row_images["after"],
            ]
            document = self.pick(
                change,
                {"payload": change},
                {"schema": {}, "payload": change},
                self.pick(*edge_cases),
            )
            return None if self.chance(0.05) else self.text(document)

        return [
            {
                "message_id": message_id,
                "received_at": self.moment(),
                "body": make_body(),
            }
            for message_id in self.ids()
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 0, size: int = 400) -> str:
    """Write all source tables, with about ``size`` rows each."""
    generator = EdgeCaseRowGenerator(seed, size)
    return write_tables(
        output_dir, **{name: getattr(generator, name)() for name in SCHEMAS}
    )
