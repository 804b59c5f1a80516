"""Generate a small snapshot of edge cases that still satisfy the table constraints.

All names, messages, log lines and corrupted texts here are synthetic test data. Values come from
small pools, so ties, duplicates, orphan rows and boundary values are common.
"""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tertulia.clock import LOAD_TIME, SNAPSHOT_TIME
from tertulia.model import service
from tertulia.model.entities import ENTITIES, MESSAGES, Entity
from tertulia.model.table import Table
from tests.helpers import at, write_snapshot

_EDGE_CASE_IDS = [0, -7, 2**53 + 1, 2**63 - 1]
_USER_IDS = [*range(1, 22), *_EDGE_CASE_IDS]
_CHAT_IDS = [*range(1, 12), *_EDGE_CASE_IDS]
_MESSAGE_IDS = [*range(1, 500), *_EDGE_CASE_IDS]
_BOOKING_IDS = [*range(1, 60), *_EDGE_CASE_IDS]
_UNKNOWN_ID = 9999

_TIMES = [
    at(text) + timedelta(microseconds=offset)
    for text in ("2023-01-31", "2023-11-08", "2024-01-01", "2024-01-24", "2024-01-31")
    for offset in (-1, 0, 120_000, 45_296_000_000)
] + [at("2023-11-05T04:10:00"), at("2024-01-15T23:59:59"), at("2024-02-09T10:00:00")]

_TIMESTAMP_STRINGS = [
    "2024-01-31",
    "2024-01-30T23:59:59.999999",
    "2024-01-31 00:00:00Z",
    "2024-01-31T01:30:00.5+02:00",
    "2024-01-30 20:00:00-05:30",
    "2024-01-30T23:45:00-00:30",
    "2024-02-01T12:00:00+19:00",
    "2024-03-10T02:30:00",
    "1969-12-31T23:59:59.5",
]
_INVALID_TIMESTAMP_STRINGS = [
    "",
    "sin fecha",
    "2024",
    "2024-02-30",
    "2024-01-31T24:00:00",
    "2024-01-31T10:00",
    "2024-01-31Z",
    " 2024-01-31",
    "2024-01-31\n",
    "2024-01-31T10:00:00.1234567",
]

_NAMES = [
    "ana",
    "Ana",
    " ana\t",
    "\u00a0Íñigo\u2003",
    "",
    "banana",
    "a%_b",
    "x" * 40,
    "y" * 121,
]
_EMOJI = [
    "👍",
    " 👍",
    "👍\u00a0",
    "❤️",
    "❤",
    "",
    " ",
    "\uff5e",
    "a",
    "Otros",
    "🎉" * 17,
    "😮",
]
_PHRASES = [
    "",
    "hola",
    "NOTEBOOK",
    "Necesito SALA",
    "necesito otra sala",
    "NECESITO HABITACIÓN",
    "necesito habitacio\u0301n",
    "a tour and a table",
    "MAÑANA",
    "2024-02-30",
    "12024-02-100",
    "118:30",
    "24:00",
    "9:15",
    "٩:١٥",
    'say "hi"\\ /\n\tnow\x01',
    "👨\u200d👩\u200d👧" * 10,
    "z" * 500,
]

_VALUE_POOLS = {
    "chat_id": [*_CHAT_IDS, *[1] * 10, _UNKNOWN_ID],
    "user_id": [*_USER_IDS, *[2] * 8, _UNKNOWN_ID],
    "message_id": [*_MESSAGE_IDS[:12], *_EDGE_CASE_IDS, *[3] * 6, _UNKNOWN_ID],
    "reply_to_id": [*_MESSAGE_IDS, *[5] * 60, *[None] * 100, _UNKNOWN_ID],
    "booking_id": [*_BOOKING_IDS, _UNKNOWN_ID],
    "handle": _NAMES,
    "type": ["dm", "dm", "dm", "group", "group", "DM", ""],
    "title": ["", " team ", "team", "t" * 200, "t" * 201],
    "role": ["member", "admin", "admin", " admin", "", "r" * 21],
    "emoji": _EMOJI,
    "booking_type": ["room", "Room", "", "Sin tipo", 'a"b\n'],
    "status": ["PENDING", "CONFIRMED", "CANCELLED", "confirmed", ""],
    "event_type": ["created", "confirmed", " created", "", "e" * 31],
}
_VALUE_POOLS |= {"sender_id": _VALUE_POOLS["user_id"], "display_name": _NAMES}

_PROPS = {
    "login": {
        "handle": [*_NAMES, "new", "New", "other", "n" * 41],
        "display_name": _NAMES,
    },
    "logout": {},
    "page_view": {"page_name": ["home", ""]},
    "search": {
        "query": [
            *_NAMES,
            "A",
            "AN",
            "nan",
            "anana",
            "ÍÑ",
            "%",
            " ",
            "\u00a0",
            "x" * 41,
        ]
    },
    "identify": {"plan": ["free", ""], "Plan": ["paid"]},
    "open_chat": {},
    "create_chat": {"type": _VALUE_POOLS["type"], "title": _VALUE_POOLS["title"]},
    "send_message": {"body": _PHRASES},
    "add_reaction": {"emoji": _EMOJI[:2]},
    "remove_reaction": {"emoji": _EMOJI[:2]},
    "toggle_reaction": {"emoji": _EMOJI[:2]},
}

_DATABASES = [
    {"datname": name} for name in ("app", "postgres", "postgres_reports", "template0")
]
_SERIES = {
    "http_requests_total": [
        {"method": "GET", "handler": "/chats", "status": "2xx"},
        {"method": "GET", "handler": "/chats/{id}", "status": "5xx"},
        {"method": "POST", "handler": "/users", "status": "503"},
        {"handler": "/chats", "status": "5xxx"},
        {},
    ],
    "http_request_duration_seconds_bucket": [
        *(
            {"handler": "/chats", "le": le}
            for le in ("0.1", "1", "1.0", "1e1", "+Inf", "big")
        ),
        {"le": "+Inf"},
        {"handler": "/users", "le": "0.5"},
    ],
    "metabase_query_duration_seconds_bucket": [{"le": "2"}, {"le": "+Inf"}],
    "metabase_queries_total": [{"status": "error"}, {"status": "ok"}],
    "pg_stat_database_xact_commit": [*_DATABASES, {}],
    "pg_stat_database_xact_rollback": _DATABASES,
    "pg_stat_database_blks_hit": _DATABASES,
    "pg_stat_database_blks_read": _DATABASES[:2],
    "pg_stat_database_numbackends": _DATABASES,
    "pg_stat_activity_count": [{"state": "active"}, {"state": "inactive"}],
    "node_cpu_seconds_total": [
        {"cpu": "0", "mode": "idle"},
        {"cpu": "0", "mode": "user"},
    ],
    "node_memory_MemAvailable_bytes": [{}, {"zone": "a"}],
    "node_memory_MemTotal_bytes": [{}],
    "websocket_active_connections": [{"chat_id": "1"}, {}],
    "spark_master_workers": [{}],
}

_LOG_TEXTS = [
    '{"attrs":{"tag":"svc","level":"info","message":"stored \\"4\\""}}\n',
    '{"attrs":{"level":"ERROR","message":null}}\n',
    '{"attrs":{"message":""}}\n',
    '{"attrs":{"message":"cut off"}\n',
    '{"attrs":{"message":"early"}} and more\n',
    '{"attrs":"flat"}\n',
    "2024-01-30 10:00:00,250 - app.chats - INFO - slow - 50 ms\ntrace\n\n",
    "2024-02-30 10:00:00,250 - app - ERROR - \n",
    "2024-01-30T10:00:00,250 -  - CRITICAL - odd time",
    "2024-01-30 10:00:00,250 - app - info - lower case\n",
    "2024-01-30 10:00:00,250 - app - WARNING\n",
    "",
]


class _EdgeCaseGenerator(Random):
    def maybe(self, value: object, probability: float = 0.85) -> object:
        return value if self.random() < probability else None

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            all_rows := rows + self.choices(rows, k=len(rows) // 5), len(all_rows)
        )

    def value(self, name: str, dtype: str) -> object:
        if name == "body":
            return " ".join(self.sample(_PHRASES, self.choice([1, 1, 2, 4])))
        return self.choice(_TIMES if dtype == "timestamp" else _VALUE_POOLS[name])

    def table(self, entity: Entity, ids: Sequence[int]) -> list[dict]:
        rows_by_key = {}
        for row_id in ids:
            row = {"id": row_id}
            for name, dtype in entity.source.columns.items():
                if name != "id":
                    non_null_rate = 1.0 if name in entity.not_null else 0.9
                    row[name] = self.maybe(self.value(name, dtype), non_null_rate)
            rows_by_key[tuple(row[name] for name in entity.source.key)] = row
        return list(rows_by_key.values())

    def item(self, entity: Entity, error_rate: float) -> dict:
        item = {}
        for name, dtype in entity.source.columns.items():
            if name == "id":
                item[name] = self.choice(
                    [*range(1, 14), *_EDGE_CASE_IDS, 7001, 7002, 7003]
                )
            elif dtype == "timestamp":
                is_invalid = self.random() < 2 * error_rate
                item[name] = self.choice(
                    _INVALID_TIMESTAMP_STRINGS if is_invalid else _TIMESTAMP_STRINGS
                )
            else:
                item[name] = self.value(name, dtype)
            if self.random() < error_rate:
                item[name] = None
        return {
            name: value
            for name, value in item.items()
            if self.random() >= error_rate / 2
        }

    def mangled(self, text: str, probability: float = 0.2) -> str | None:
        corrupted = [
            None,
            "",
            "<html>",
            text[:-1],
            text + "}",
            f"[{text}]",
            '{"detail":"no"}',
        ]
        return self.choice(corrupted) if self.random() < probability else text

    def pages(self) -> Iterator[dict]:
        for fetch_id in self.sample(range(1, 421), 420):
            listing_id = self.randrange(140)
            entity = ENTITIES[listing_id % len(ENTITIES)]
            error_rate = 0.1 * (listing_id % 2)
            items = [
                self.item(entity, error_rate) for _ in range(self.choice([0, 2, 3, 6]))
            ]
            if self.random() < error_rate:
                items.insert(1, self.choice([None, 5, "text"]))
            envelope = {
                "items": items,
                "total_pages": self.choice([None, 0, 2, 3, 3, 9]),
            }
            yield {
                "fetch_id": fetch_id,
                "listing_id": listing_id,
                "entity": "polls" if listing_id == 0 else entity.name,
                "chat_id": self.maybe(self.choice(_VALUE_POOLS["chat_id"])),
                "message_id": self.maybe(self.choice(_VALUE_POOLS["message_id"])),
                "page": self.choice([0, 1, 1, 1, 2, 2, 3]),
                "fetched_at": LOAD_TIME - timedelta(days=self.randint(1, 2)),
                "status": self.choice([200, 200, 200, 500, None]),
                "body": self.mangled(
                    json.dumps(envelope, ensure_ascii=self.random() < 0.5)
                ),
            }

    def action(self, action_id: int, kind: str) -> dict:
        props = {
            name: self.maybe(self.choice(pool))
            for name, pool in _PROPS.get(kind, {}).items()
        }
        members = self.choices([*_VALUE_POOLS["user_id"], None], k=self.randrange(4))
        offset = timedelta(
            minutes=30 * self.randrange(-20, 20), seconds=self.choice([0, 0, 1])
        )
        return {
            "action_id": action_id,
            "kind": kind,
            "ts": SNAPSHOT_TIME + offset,
            "members": self.maybe(members),
            "props": self.maybe(props, 0.95),
            **{
                name: self.maybe(self.choice(_VALUE_POOLS[name]), 0.93)
                for name in ("user_id", "chat_id", "message_id")
            },
        }

    def actions(self) -> list[dict]:
        kinds = (
            self.choices(list(_PROPS), k=900)
            + ["add_reaction", "remove_reaction"] * 150
        )
        kinds += ["delete_user", "delete_message"] * 4 + ["delete_chat"] * 2
        return [self.action(action_id, kind) for action_id, kind in enumerate(kinds)]

    def socket_events(self) -> Iterator[dict]:
        for event_id in range(400):
            kind = self.choice(
                ["connected"] * 3 + ["frame"] * 4 + ["disconnected", "send_failed"]
            )
            message = self.choice([self.item(MESSAGES, 0.1)] * 6 + ["listening", None])
            payload = {
                "type": self.choice(["new_message"] * 5 + ["pong"]),
                "message": message,
            }
            yield {
                "event_id": event_id,
                "connection_id": self.randrange(70),
                "chat_id": self.choice(_VALUE_POOLS["chat_id"]),
                "user_id": self.maybe(self.choice(_VALUE_POOLS["user_id"])),
                "kind": kind,
                "ts": self.choice(_TIMES[8:]),
                "frame": self.mangled(json.dumps(payload)),
            }

    def readings(self, start: datetime, count: int) -> Iterator[tuple[datetime, float]]:
        ts, value = start, self.choice([0.0, 1.0, 400.0])
        for _ in range(count):
            yield ts, self.choice(
                [value] * 12 + [float("nan"), float("inf"), -float("inf")]
            )
            ts += timedelta(
                seconds=self.choice([0, 15, 15, 30, 30, 60, 60, 44.37, 301])
            )
            value = self.choice([value + self.random() * 40] * 8 + [value, 0.0, 2.0])

    def samples(self) -> Iterator[tuple]:
        segments = (
            (SNAPSHOT_TIME - timedelta(minutes=12), 22),
            (at("2024-01-22T15:59:30"), 4),
        )
        for metric, label_sets in _SERIES.items():
            for labels, instance in (
                (labels, host) for labels in label_sets for host in "ab"
            ):
                for ts, value in (
                    r for segment in segments for r in self.readings(*segment)
                ):
                    entries = [*labels.items(), *self.choice([[], [("unset", None)]])]
                    job = self.choice(["api", "api", "postgres-dw", "other"])
                    yield metric, job, instance, self.sample(
                        entries, len(entries)
                    ), ts, value

    def logs(self) -> Iterator[dict]:
        for log_id in range(400):
            text = self.choice(_LOG_TEXTS)
            ts = self.choice(_TIMES[12:])
            json_line = json.dumps(
                {"log": self.maybe(text), "stream": self.maybe("stdout")}
            )
            yield {
                "log_id": log_id,
                "container": self.choice(["/api-1", "//api-1", "db/1", ""]),
                "service": self.choice(
                    ["api"] * 5 + ["db", "etl-worker", "API", "api-2", None]
                ),
                "ts": ts,
                "arrived_at": ts
                + timedelta(hours=168, microseconds=self.choice([-1, 0, 0, 1])),
                "line": self.mangled(json_line) or text,
            }


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list]:
    generator = _EdgeCaseGenerator(seed)
    ids = (
        _USER_IDS,
        _CHAT_IDS,
        range(60),
        _MESSAGE_IDS,
        range(600),
        _BOOKING_IDS,
        range(150),
    )
    tables = {
        entity.source: generator.table(entity, row_ids)
        for entity, row_ids in zip(ENTITIES, ids, strict=True)
    }
    for message, parent in zip(
        tables[service.MESSAGES][20:], (21, 23, 24, 22, 22), strict=False
    ):
        message["reply_to_id"] = parent
    return tables | {
        service.MESSAGES: generator.with_copies(tables[service.MESSAGES]),
        service.REACTIONS: generator.with_copies(tables[service.REACTIONS]),
        service.API_PAGES: list(generator.pages()),
        service.USER_ACTIONS: generator.with_copies(generator.actions()),
        service.SOCKET_EVENTS: generator.with_copies(list(generator.socket_events())),
        service.METRIC_SAMPLES: generator.with_copies(list(generator.samples())),
        service.CONTAINER_LOGS: generator.with_copies(list(generator.logs())),
    }


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> str:
    return write_snapshot(folder, generate_edge_case_tables(seed))
