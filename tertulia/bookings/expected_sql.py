"""DuckDB SQL that computes the expected results of the booking queries."""

from tertulia.model.expected_sql import (
    HAS_BOOKING_INTENT,
    SNAPSHOT_TIME,
    TABLE_CTES,
    body_contains_any,
    parsed,
    percent,
)

UNBOOKED_MESSAGES = f"""{TABLE_CTES},
unbooked AS (
    SELECT message_id, xor(message_id, 6::BIGINT << 50) AS booking_id, chat_id,
        sender_id AS user_id, body
    FROM fact_messages ANTI JOIN all_bookings USING (message_id) WHERE sender_id <> 1
)"""

_TOMORROW = (
    f"if({body_contains_any('mañana', 'tomorrow')}, TIMESTAMP '2024-02-01', NULL)"
)

BOOK_FROM_MESSAGES = f"""{UNBOOKED_MESSAGES}
SELECT * EXCLUDE (body),
    CASE WHEN {body_contains_any("sala", "room")} THEN 'room' WHEN {body_contains_any("tour")} THEN 'tour'
        WHEN {body_contains_any("mesa", "table")} THEN 'table' ELSE 'generic' END AS booking_type,
    {_TOMORROW} AS booking_date, 'PENDING' AS status,
    ' Booking #' || booking_id || ' creado exitosamente.' AS confirmation
FROM unbooked
"""

EXTRACT_BOOKING_DETAILS = rf"""{TABLE_CTES},
found AS (
    SELECT message_id, chat_id, sender_id AS user_id,
        CASE WHEN {body_contains_any("sala", "room")} THEN 'room'
            WHEN {body_contains_any("mesa", "table")} THEN 'table'
            WHEN {body_contains_any("tour")} THEN 'tour' END AS booking_type,
        regexp_extract(body, '\d\d\d\d-\d\d-\d\d') AS date_text,
        coalesce({parsed("date_text")}, {_TOMORROW}) AS day,
        regexp_extract(body, '\d\d?:\d\d') AS clock
    FROM fact_messages
)
SELECT message_id, chat_id, user_id, booking_type, 'PENDING' AS status, if(
    regexp_full_match(clock, '([01]?\d|2[0-3]):[0-5]\d'),
    coalesce(day, {SNAPSHOT_TIME}) + try_cast(clock || ':00' AS INTERVAL),
    day
) AS booking_date
FROM found WHERE booking_type IS NOT NULL AND user_id IS NOT NULL
"""

BOOK_DETAILED_REQUESTS = f"""{UNBOOKED_MESSAGES}
SELECT message_id, booking_id, u.chat_id, u.user_id, booking_type, booking_date, status
FROM unbooked u JOIN ({EXTRACT_BOOKING_DETAILS}) USING (message_id)
"""

BOOKING_FUNNEL = f"""{TABLE_CTES},
staged AS (
    SELECT date_trunc('week', m.created_at)::DATE AS week_start, type AS chat_type,
        sender_id <> 1 AND {HAS_BOOKING_INTENT} AS intent,
        message_id IN (SELECT message_id FROM fact_bookings) AS has_booking,
        message_id IN (SELECT message_id FROM fact_bookings WHERE status = 'CONFIRMED') AS is_sure
    FROM fact_messages m JOIN dim_chats USING (chat_id)
)
SELECT week_start, chat_type, count(*) AS message_count, count(*) FILTER (intent) AS with_intent,
    count(*) FILTER (intent AND has_booking) AS booked,
    count(*) FILTER (intent AND is_sure) AS confirmed,
    {percent("booked", "with_intent")} AS booked_pct
FROM staged GROUP BY week_start, chat_type
"""
