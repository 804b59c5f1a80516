"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from tertulia.bookings.expected_sql import UNBOOKED_MESSAGES
from tertulia.model.expected_sql import (
    LOAD_TIME,
    HAS_BOOKING_INTENT,
    TABLE_CTES,
    format_iso_timestamp,
    parsed,
)
from tertulia.monitoring.expected_sql import SERIES_CTES, SERVER_ERROR
from tertulia.plans.expected_sql import VALID_ITEMS

PUBLISH_MESSAGE_EVENTS = f"""{TABLE_CTES}
SELECT message_id, chat_id, json_object('type', 'new_message', 'message', json_object(
    'id', message_id, 'chat_id', chat_id, 'sender_id', sender_id, 'body', body,
    'created_at', {format_iso_timestamp("created_at")}, 'edited_at', {format_iso_timestamp("edited_at")},
    'reply_to_id', reply_to_id
))::VARCHAR AS frame
FROM fact_messages
"""

LIVE_MESSAGE_INGEST = f"""{TABLE_CTES},
frames AS (
    SELECT event_id, if(json_valid(frame), frame, NULL) AS content FROM sockets WHERE kind = 'frame'
),
pushed AS (
    SELECT event_id, unnest(from_json(content -> '$.message', '{{
        "id": "BIGINT", "chat_id": "BIGINT", "sender_id": "BIGINT", "reply_to_id": "BIGINT",
        "body": "VARCHAR", "created_at": "VARCHAR", "edited_at": "VARCHAR"
    }}'))
    FROM frames WHERE (content ->> '$.type') = 'new_message'
)
SELECT DISTINCT ON (id) id AS message_id, event_id, chat_id, sender_id, reply_to_id,
    coalesce(body, '') AS body, length(coalesce(body, ''))::INT AS message_length,
    coalesce({parsed("created_at")}, {LOAD_TIME}) AS created_at, {parsed("edited_at")} AS edited_at
FROM pushed WHERE id <> 0 AND chat_id <> 0 AND pushed.created_at <> '' ORDER BY id, event_id
"""

STREAM_MESSAGE_LOAD = f"""{VALID_ITEMS}
SELECT created_at::DATE AS created_day, count(*) AS message_count, count(edited_at) AS edited,
    sum(length(body))::BIGINT AS total_length
FROM (
    SELECT DISTINCT ON (id) * FROM valid WHERE entity = 'messages'
    ORDER BY id, fetch_id DESC, item_no DESC
) GROUP BY ALL
"""

STREAM_KEYWORD_BOOKINGS = f"""{UNBOOKED_MESSAGES}
SELECT * EXCLUDE (body), 'room' AS booking_type, NULL::TIMESTAMP AS booking_date,
    'PENDING' AS status
FROM unbooked WHERE {HAS_BOOKING_INTENT}
"""

_SESSIONS = f"""{TABLE_CTES},
openings AS (
    SELECT DISTINCT ON (connection_id) connection_id, chat_id, user_id, ts AS opened_at
    FROM sockets WHERE kind = 'connected' ORDER BY connection_id, ts, event_id
),
closings AS (
    SELECT DISTINCT ON (connection_id) connection_id, ts AS closed_at, kind
    FROM sockets WHERE kind IN ('disconnected', 'send_failed') ORDER BY connection_id, ts, kind DESC
),
sessions AS (FROM openings LEFT JOIN closings USING (connection_id)),
delivered AS (
    FROM fact_messages JOIN sessions USING (chat_id)
    WHERE opened_at <= created_at AND (closed_at IS NULL OR closed_at > created_at)
)"""

CONNECTION_SESSIONS = f"""{_SESSIONS}
SELECT * EXCLUDE (kind), coalesce(kind, 'open') AS end_reason,
    (epoch_us(closed_at) - epoch_us(opened_at)) / 1000000 AS duration_seconds
FROM sessions
"""

ACTIVE_CONNECTIONS = f"""{_SESSIONS}
SELECT 'chat' AS scope, chat_id AS scope_id, count(*) - count(closed_at) AS open_connections
FROM sessions GROUP BY chat_id
UNION ALL
SELECT 'user', user_id, count(*) - count(closed_at)
FROM sessions WHERE user_id <> 0 GROUP BY user_id
"""

CONNECTION_COUNTERS = f"""{_SESSIONS}
FROM (
    SELECT 'connections' AS counter, 'connected' AS label, count(*) AS total FROM sessions
    UNION ALL SELECT 'connections', 'disconnected', count(closed_at) FROM sessions
    UNION ALL SELECT 'deliveries', chat_id::VARCHAR, count(*) FROM delivered GROUP BY chat_id
) WHERE total > 0
"""

MESSAGE_FAN_OUT = f"""{_SESSIONS}
SELECT message_id, chat_id, count(*) AS deliveries,
    count(*) FILTER (coalesce(user_id, 0) = 0) AS anonymous_deliveries
FROM delivered GROUP BY message_id, chat_id
"""

SINGLE_DELIVERIES = f"""{_SESSIONS}
SELECT message_id, connection_id, chat_id, user_id, created_at FROM delivered
"""

LIVE_DELIVERY_COUNTERS = f"""{_SESSIONS}
SELECT chat_id, count(*) AS message_count,
    (SELECT count(*) FROM delivered WHERE chat_id = m.chat_id) AS deliveries
FROM fact_messages m GROUP BY chat_id
"""

REQUESTED_CHAT_CONNECTIONS = f"""{_SESSIONS}
SELECT action_id, chat_id, ts, (
    SELECT count(*) FROM sessions
    WHERE chat_id = a.chat_id AND opened_at <= a.ts AND (closed_at IS NULL OR closed_at > a.ts)
) AS open_connections
FROM actions a WHERE kind = 'open_chat'
"""

LOG_INGEST = f"""{TABLE_CTES},
layers AS (
    SELECT *, CASE
        WHEN service IN ('api', 'metabase') THEN service
        WHEN service IN ('db', 'dw', 'metabase-db', 'temporal-postgres') THEN 'postgres'
        WHEN service IN ('spark-master', 'spark-worker') THEN 'spark'
        WHEN service IN ('temporal', 'etl-worker') THEN 'temporal' END AS job,
        if(json_valid(line), line, NULL) AS wrapper, wrapper ->> '$.log' AS text,
        if(json_valid(text), text, NULL) -> '$.attrs' AS attrs
    FROM logs WHERE ts >= arrived_at - INTERVAL 168 HOURS
)
SELECT log_id, job, service, regexp_replace(container, '^/', '') AS container, ts,
    wrapper ->> '$.stream' AS stream, if(job = 'api', attrs ->> '$.level', NULL) AS level,
    if(job = 'api', attrs ->> '$.tag', NULL) AS tag,
    coalesce(attrs ->> '$.message', line) AS message
FROM layers WHERE job IS NOT NULL
"""

STREAM_ERROR_RATE = f"""{SERIES_CTES}
SELECT t, sum(rate) AS error_rate, CASE WHEN round(error_rate, 9) >= 1 THEN 'red'
    WHEN round(error_rate, 9) >= 0.1 THEN 'yellow' ELSE 'green' END AS status
FROM rates WHERE metric = 'http_requests_total' AND {SERVER_ERROR} GROUP BY t
"""

STREAM_VISIT_SESSIONS = f"""{TABLE_CTES},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES AS is_new
    FROM actions WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS action_count,
    count(*) FILTER (kind = 'page_view') AS page_views,
    count(*) FILTER (kind = 'send_message') AS messages_sent
FROM numbered GROUP BY user_id, visit
"""
