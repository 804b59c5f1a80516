"""SQL fragments shared by the ``expected_sql`` modules.

Those modules define the expected result of each named query in DuckDB SQL, written for clarity
rather than scale. They require a snapshot's tables to be registered as views of the same name, and
return naive UTC timestamps. The tests compare every query against its reference SQL.
"""

LOAD_TIME = "TIMESTAMP '2024-02-04'"
SNAPSHOT_TIME = "TIMESTAMP '2024-01-31'"


def _replace_with_utc(*columns: str) -> str:
    return (
        "REPLACE ("
        + ", ".join(f"{name} AT TIME ZONE 'UTC' AS {name}" for name in columns)
        + ")"
    )


TABLE_CTES = f"""
WITH RECURSIVE
dim_users AS (SELECT id AS user_id, * EXCLUDE (id) {_replace_with_utc("created_at")} FROM app_users),
dim_chats AS (SELECT id AS chat_id, * EXCLUDE (id) {_replace_with_utc("created_at")} FROM chats),
memberships AS (SELECT * {_replace_with_utc("joined_at")} FROM chat_members),
fact_messages AS (
    SELECT DISTINCT id AS message_id, * EXCLUDE (id) {_replace_with_utc("created_at", "edited_at")} FROM messages
),
fact_reactions AS (SELECT DISTINCT * {_replace_with_utc("created_at")} FROM reactions),
all_bookings AS (
    SELECT id AS booking_id, * EXCLUDE (id) {_replace_with_utc("created_at", "booking_date")} FROM bookings
),
fact_bookings AS (FROM all_bookings WHERE status <> '' AND created_at IS NOT NULL),
all_events AS (SELECT id AS event_id, * EXCLUDE (id) {_replace_with_utc("created_at")} FROM booking_events),
actions AS (SELECT DISTINCT ON (action_id) * {_replace_with_utc("ts")} FROM user_actions),
sockets AS (SELECT DISTINCT * {_replace_with_utc("ts")} FROM socket_events),
logs AS (SELECT DISTINCT * {_replace_with_utc("ts", "arrived_at")} FROM container_logs),
bodies AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS content FROM api_pages),
envelopes AS (
    SELECT *, CASE WHEN json_type(content, '$.items') = 'ARRAY'
        THEN json_extract(content, '$.items[*]') END AS elements
    FROM bodies
),
items AS (
    SELECT entity, fetch_id, listing_id, chat_id AS listed_chat, message_id AS listed_message,
        generate_subscripts(elements, 1) AS item_no,
        unnest(list_transform(elements, lambda element: from_json(element, '{{
            "id": "BIGINT", "chat_id": "BIGINT", "user_id": "BIGINT", "sender_id": "BIGINT",
            "message_id": "BIGINT", "booking_id": "BIGINT", "reply_to_id": "BIGINT",
            "handle": "VARCHAR", "display_name": "VARCHAR", "type": "VARCHAR", "title": "VARCHAR",
            "role": "VARCHAR", "body": "VARCHAR", "emoji": "VARCHAR", "booking_type": "VARCHAR",
            "status": "VARCHAR", "event_type": "VARCHAR", "created_at": "VARCHAR",
            "joined_at": "VARCHAR", "edited_at": "VARCHAR", "booking_date": "VARCHAR"
        }}')), max_depth := 2)
    FROM envelopes
)"""

DAY_AND_HOUR = (
    "created_at::DATE AS created_day, hour(created_at)::SMALLINT AS created_hour"
)


def parsed(text: str) -> str:
    """Build SQL that parses an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    hh_mm = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = rf"\d{{4}}-\d\d-\d\d([T ]{hh_mm}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{hh_mm})?)?"
    return rf"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' THEN
        try_cast(regexp_extract({text}, '^.{{10}}([T ][0-9:.]+)?') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract({text}, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
        + coalesce(try_cast(regexp_extract({text}, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s') END"""


def trimmed(text: str) -> str:
    whitespace = r"[\p{Z}\x{9}-\x{d}\x{85}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def format_iso_timestamp(ts: str) -> str:
    return f"replace(strftime({ts}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers, rounding half away from zero to two decimal places."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)::HUGEINT"
    return f"((sign({num}) * ((200 * abs({num}) + {denom}) // (2 * {denom})))::BIGINT / 100)"


def percent(part: str, total: str) -> str:
    return ratio(f"100 * ({part})", total)


def body_contains_any(*keywords: str) -> str:
    return f"regexp_matches(lower(body), '{'|'.join(keywords)}')"


HAS_BOOKING_INTENT = body_contains_any(
    "reserva|book|agenda|cita",
    "disponible|disponibilidad",
    "necesito (sala|habitación)",
)
