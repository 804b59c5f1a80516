"""DuckDB reference SQL defining the expected results of the service queries."""

from tertulia.model.expected_sql import TABLE_CTES, format_iso_timestamp, trimmed

REGISTER_USERS = f"""{TABLE_CTES},
logins AS (
    SELECT action_id, ts, props['handle'] AS handle, props['display_name'] AS name
    FROM actions WHERE kind = 'login'
),
resolved AS (
    SELECT action_id, handle,
        (SELECT min(id) FROM app_users WHERE handle = l.handle) AS known_user_id,
        first_value(if(length(handle) <= 40 AND length(name) <= 120, action_id, NULL) IGNORE NULLS)
            OVER (PARTITION BY handle ORDER BY ts, action_id) AS creator
    FROM logins l
)
SELECT action_id, handle,
    CASE WHEN known_user_id IS NOT NULL OR creator <> action_id THEN 'existing'
        WHEN creator = action_id THEN 'created' ELSE 'rejected' END AS outcome,
    known_user_id, if(known_user_id IS NULL, creator, NULL) AS created_by,
    coalesce(
        (SELECT display_name FROM app_users WHERE id = known_user_id),
        (SELECT name FROM logins WHERE action_id = creator)
    ) AS display_name
FROM resolved
"""

CREATE_CHATS = f"""{TABLE_CTES},
decided AS (
    SELECT action_id, props['type'] AS type, props['title'] AS title, members, CASE
        WHEN coalesce(props['type'], '') NOT IN ('dm', 'group') THEN 'bad_type'
        WHEN length(props['title']) > 200 THEN 'title_too_long'
        WHEN EXISTS (FROM (SELECT unnest(members) AS id) ANTI JOIN app_users USING (id))
            THEN 'unknown_member'
        WHEN list_unique(members) < len(members) THEN 'repeated_member'
        ELSE 'created' END AS outcome
    FROM actions WHERE kind = 'create_chat'
)
SELECT *, if(member_id IS NULL, NULL, 'member') AS role FROM (
    SELECT action_id,
        unnest(if(outcome = 'created' AND len(members) > 0, members, [NULL])) AS member_id,
        outcome, type, title
    FROM decided
)
"""

APPEND_MESSAGES = f"""{TABLE_CTES}
SELECT action_id, CASE
        WHEN user_id IS NULL OR chat_id IS NULL OR props['body'] IS NULL THEN 'invalid'
        WHEN chat_id NOT IN (SELECT id FROM chats) THEN 'unknown_chat'
        WHEN user_id NOT IN (SELECT id FROM app_users) THEN 'unknown_sender'
        WHEN message_id IS NOT NULL AND message_id NOT IN (SELECT id FROM messages)
            THEN 'unknown_parent'
        ELSE 'accepted' END AS outcome,
    chat_id, user_id AS sender_id, message_id AS reply_to_id, ts AS created_at,
    length(props['body'])::INT AS message_length
FROM actions WHERE kind = 'send_message'
"""

_REACTION_REQUESTS = f"""{TABLE_CTES},
clicks AS (
    SELECT action_id, kind, ts, message_id, user_id, props['emoji'] AS emoji, EXISTS (
        FROM fact_reactions r
        WHERE r.message_id = a.message_id AND r.user_id = a.user_id AND r.emoji = props['emoji']
    ) AS was_present
    FROM actions a
)"""

APPLY_REACTION_REQUESTS = f"""{_REACTION_REQUESTS},
checked AS (
    SELECT *, CASE
        WHEN message_id IS NULL OR user_id IS NULL OR emoji IS NULL THEN 'invalid'
        WHEN kind = 'remove_reaction' THEN NULL
        WHEN message_id NOT IN (SELECT id FROM messages) THEN 'unknown_message'
        WHEN user_id NOT IN (SELECT id FROM app_users) THEN 'unknown_user' END AS refusal
    FROM clicks WHERE kind IN ('add_reaction', 'remove_reaction')
),
replayed AS (
    SELECT *, coalesce(lag(if(refusal IS NULL, kind = 'add_reaction', NULL) IGNORE NULLS) OVER (
        PARTITION BY message_id, user_id, emoji ORDER BY ts, action_id
    ), was_present) AS present
    FROM checked
)
SELECT action_id, kind, message_id, user_id, emoji, coalesce(refusal, if(
    kind = 'add_reaction', if(present, 'duplicate', 'added'), if(present, 'removed', 'not_found')
)) AS outcome
FROM replayed
"""

TOGGLE_REACTIONS = f"""{_REACTION_REQUESTS}
SELECT message_id, user_id, emoji, count(*) AS toggles, was_present,
    (toggles + was_present::INT) % 2 = 1 AS is_present, if(is_present, max(ts), NULL) AS created_at
FROM clicks SEMI JOIN fact_messages USING (message_id)
WHERE kind = 'toggle_reaction' AND user_id IS NOT NULL AND emoji IS NOT NULL
GROUP BY message_id, user_id, emoji, was_present
"""

_DELETE_EFFECTS = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS rows_before, count(*) FILTER (goes) AS deleted,
        count(*) FILTER (changes AND NOT goes) AS nulled, count(*) FILTER (NOT goes) AS rows_after
    FROM (SELECT coalesce({delete_condition}, false) AS goes, {set_null_condition} AS changes FROM {source})"""
    for table_name, source, delete_condition, set_null_condition in (
        ("app_users", "dim_users", "user_id IN (FROM u)", "false"),
        ("chats", "dim_chats", "chat_id IN (FROM c)", "false"),
        (
            "chat_members",
            "memberships",
            "chat_id IN (FROM c) OR user_id IN (FROM u)",
            "false",
        ),
        (
            "messages",
            "fact_messages",
            "message_id IN (FROM m)",
            "sender_id IN (FROM u) OR reply_to_id IN (FROM m)",
        ),
        (
            "reactions",
            "fact_reactions",
            "message_id IN (FROM m) OR user_id IN (FROM u)",
            "false",
        ),
        (
            "bookings",
            "all_bookings",
            "booking_id IN (FROM b)",
            "message_id IN (FROM m)",
        ),
        ("booking_events", "all_events", "booking_id IN (FROM b)", "false"),
    )
)

DELETE_CASCADE = f"""{TABLE_CTES},
u AS (SELECT id FROM app_users SEMI JOIN actions ON kind = 'delete_user' AND user_id = id),
c AS (SELECT id FROM chats SEMI JOIN actions ON kind = 'delete_chat' AND chat_id = id),
m AS (
    SELECT id FROM messages
    WHERE chat_id IN (FROM c)
        OR id IN (SELECT message_id FROM actions WHERE kind = 'delete_message')
),
b AS (SELECT id FROM bookings WHERE chat_id IN (FROM c) OR user_id IN (FROM u))
{_DELETE_EFFECTS}
"""

LOOKUP_REQUESTS = f"""{TABLE_CTES}
SELECT action_id, chat_id, user_id, c.id IS NOT NULL AS chat_found, type AS chat_type, title,
    u.id IS NOT NULL AS user_found, handle, display_name
FROM actions LEFT JOIN chats c ON c.id = chat_id LEFT JOIN app_users u ON u.id = user_id
WHERE kind = 'open_chat'
"""

CLASSIFY_SUBSCRIPTIONS = f"""{TABLE_CTES}
SELECT event_id, connection_id, chat_id, user_id, CASE
        WHEN type IS NULL THEN 'rejected' WHEN coalesce(user_id, 0) = 0 THEN 'anonymous'
        WHEN role IS NULL THEN 'non_member' ELSE 'member' END AS outcome,
    outcome <> 'rejected' AS admitted
FROM sockets LEFT JOIN dim_chats USING (chat_id) LEFT JOIN memberships USING (chat_id, user_id)
WHERE kind = 'connected'
"""

CHAT_DISPLAY_NAMES = f"""{TABLE_CTES},
viewers AS (
    SELECT chat_id, user_id AS viewer_id, type, title, (
        SELECT other.user_id FROM memberships other
        WHERE type = 'dm' AND other.chat_id = v.chat_id AND other.user_id <> v.user_id
        ORDER BY other.joined_at DESC, other.user_id DESC LIMIT 1
    ) AS partner
    FROM memberships v JOIN dim_chats USING (chat_id)
)
SELECT chat_id, viewer_id, if(
    type = 'dm',
    coalesce(nullif(u.display_name, ''), 'Usuario desconocido'),
    coalesce(nullif(title, ''), 'Grupo sin título')
) AS display_name
FROM viewers LEFT JOIN app_users u ON u.id = partner
"""

REACTION_TALLY = f"""{TABLE_CTES},
viewer AS (
    SELECT user_id FROM fact_reactions GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT message_id, emoji, count(*) AS reaction_count,
    bool_or(user_id = (FROM viewer)) AS viewer_reacted
FROM fact_reactions GROUP BY message_id, emoji
"""

LOOKUP_HANDLES = f"""{TABLE_CTES}
SELECT DISTINCT ON (action_id) action_id, props['handle'] AS handle, u.user_id IS NOT NULL AS found,
    u.user_id, display_name, created_at
FROM actions LEFT JOIN dim_users u ON u.handle = props['handle']
WHERE kind = 'login' ORDER BY action_id, u.user_id
"""

SEARCH_USERS = f"""{TABLE_CTES},
searches AS (
    SELECT action_id, user_id AS searcher, props['query'] AS query,
        if({trimmed("query")} = '', NULL, lower(query)) AS needle
    FROM actions WHERE kind = 'search'
)
SELECT action_id, query, count(id) AS results_count,
    first(id ORDER BY created_at DESC, id DESC) AS first_user_id
FROM searches LEFT JOIN app_users ON id IS DISTINCT FROM searcher
    AND (contains(lower(handle), needle) OR contains(lower(display_name), needle))
GROUP BY action_id, query
"""


def _pagination_sql(
    source: str, columns: str, partition_by: str, order_by: str, page_size: int = 50
) -> str:
    return f"""
    SELECT {columns}, (place - 1) // {page_size} + 1 AS page, ((place - 1) % {page_size} + 1)::INT AS item_no,
        total, ceil(total / {page_size})::BIGINT AS total_pages
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place,
            count(*) OVER (PARTITION BY {partition_by}) AS total
        FROM {source}
    )"""


def _envelope_columns_sql(id_col: str, min_pages: int) -> str:
    return f"""coalesce(page, 1) AS page, count({id_col})::INT AS item_count,
        arg_min({id_col}, item_no) AS first_{id_col},
        arg_max({id_col}, item_no) AS last_{id_col},
        coalesce(total, 0) AS total, coalesce(total_pages, {min_pages}) AS total_pages"""


LIST_USER_PAGES = TABLE_CTES + _pagination_sql(
    "dim_users", "user_id, handle", "NULL", "created_at DESC, user_id DESC"
)

LIST_CHAT_PAGES = TABLE_CTES + _pagination_sql(
    "dim_chats", "chat_id, type, title", "NULL", "created_at DESC, chat_id DESC"
)

LIST_MEMBER_PAGES = TABLE_CTES + _pagination_sql(
    "memberships SEMI JOIN dim_chats USING (chat_id)",
    "chat_id, user_id, role",
    "chat_id",
    "joined_at DESC, user_id DESC",
)

LIST_REACTION_PAGES = TABLE_CTES + _pagination_sql(
    "fact_reactions SEMI JOIN fact_messages USING (message_id)",
    "message_id, user_id, emoji",
    "message_id",
    "created_at DESC, user_id DESC, emoji DESC",
)

_PAGED_MESSAGES = _pagination_sql(
    "fact_messages",
    "chat_id, message_id",
    "chat_id",
    "created_at DESC, message_id DESC",
)

LIST_MESSAGE_PAGES = f"""{TABLE_CTES}
SELECT chat_id, {_envelope_columns_sql("message_id", 0)}
FROM dim_chats LEFT JOIN ({_PAGED_MESSAGES}) USING (chat_id) GROUP BY ALL
"""

LIST_BOOKING_PAGES = f"""{TABLE_CTES}
SELECT {_envelope_columns_sql("booking_id", 1)} FROM (SELECT 1)
LEFT JOIN ({_pagination_sql("all_bookings", "booking_id", "NULL", "booking_id", 250)}) ON true GROUP BY ALL
"""

LIST_BOOKING_EVENT_PAGES = f"""{TABLE_CTES}
SELECT {_envelope_columns_sql("event_id", 1)} FROM (SELECT 1)
LEFT JOIN ({_pagination_sql("all_events", "event_id", "NULL", "event_id", 250)}) ON true GROUP BY ALL
"""

RECENT_MESSAGES = f"""{TABLE_CTES},
latest AS (
    FROM fact_messages
    WINDOW newest_first AS (PARTITION BY chat_id ORDER BY created_at DESC, message_id DESC)
    QUALIFY row_number() OVER newest_first <= 100
)
SELECT message_id, chat_id,
    (row_number() OVER (PARTITION BY chat_id ORDER BY created_at, message_id))::INT AS item_no,
    sender_id, body, created_at
FROM latest
"""

MESSAGES_AFTER_CURSOR = f"""{TABLE_CTES},
cursors AS (
    SELECT chat_id, min(coalesce(message_id, 0)) AS last_id
    FROM actions WHERE kind = 'open_chat' GROUP BY chat_id
)
SELECT message_id, chat_id, last_id,
    (row_number() OVER (PARTITION BY chat_id ORDER BY message_id))::INT AS item_no,
    sender_id, created_at
FROM fact_messages JOIN cursors USING (chat_id) WHERE message_id > last_id QUALIFY item_no <= 5000
"""

REPLY_THREADS = f"""{TABLE_CTES},
thread AS (
    SELECT message_id, message_id AS root_id, 0 AS depth FROM fact_messages
    WHERE reply_to_id IS NULL OR reply_to_id NOT IN (SELECT id FROM messages)
    UNION ALL
    SELECT m.message_id, root_id, depth + 1
    FROM thread t JOIN fact_messages m ON m.reply_to_id = t.message_id
)
SELECT message_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM fact_messages LEFT JOIN thread USING (message_id)
"""

EXPORT_BOOKINGS_JSON = f"""{TABLE_CTES},
histories AS (
    SELECT booking_id, count(*) AS event_count, list(
        {{'id': event_id, 'event_type': event_type, 'created_at': {format_iso_timestamp("created_at")}}}
        ORDER BY event_id
    ) AS history
    FROM all_events GROUP BY booking_id
)
SELECT booking_id, coalesce(event_count, 0) AS event_count, json_object(
    'id', booking_id, 'message_id', message_id, 'user_id', user_id, 'chat_id', chat_id,
    'booking_type', booking_type, 'booking_date', {format_iso_timestamp("booking_date")}, 'status', status,
    'created_at', {format_iso_timestamp("created_at")}, 'events', coalesce(history, [])
)::VARCHAR AS record
FROM all_bookings LEFT JOIN histories USING (booking_id)
"""
