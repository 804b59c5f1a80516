"""DuckDB reference SQL for the expected results of the load and audit queries."""

from collections.abc import Callable

from tertulia.model.expected_sql import (
    DAY_AND_HOUR,
    LOAD_TIME,
    SNAPSHOT_TIME,
    TABLE_CTES,
    parsed,
    trimmed,
)

VALID_ITEMS = f"""{TABLE_CTES},
judged AS (
    SELECT *, CASE
        WHEN entity NOT IN ('members', 'reactions') AND coalesce(id, 0) = 0 THEN 'id'
        WHEN entity = 'bookings' AND coalesce(status, '') = '' THEN 'status'
        WHEN entity = 'bookings' AND coalesce(created_at, '') = '' THEN 'created_at'
        WHEN entity IN ('members', 'messages', 'bookings') AND coalesce(chat_id, 0) = 0
            THEN 'chat_id'
        WHEN entity = 'messages' AND coalesce(created_at, '') = '' THEN 'created_at'
        WHEN entity = 'reactions' AND coalesce(message_id, 0) = 0 THEN 'message_id'
        WHEN entity IN ('members', 'reactions', 'bookings') AND coalesce(user_id, 0) = 0
            THEN 'user_id'
        WHEN entity = 'reactions' AND coalesce({trimmed("emoji")}, '') = '' THEN 'emoji'
        WHEN entity = 'booking_events' AND coalesce(booking_id, 0) = 0 THEN 'booking_id'
        WHEN entity = 'booking_events' AND coalesce(event_type, '') = '' THEN 'event_type'
    END AS missing
    FROM items
),
entities AS (
    SELECT unnest(
        ['users', 'chats', 'members', 'messages', 'reactions', 'bookings', 'booking_events']
    ) AS entity
),
valid AS (
    SELECT * REPLACE (
        {trimmed("emoji")} AS emoji,
        coalesce(body, '') AS body,
        coalesce({parsed("created_at")}, {LOAD_TIME}) AS created_at,
        coalesce({parsed("joined_at")}, {LOAD_TIME}) AS joined_at,
        {parsed("edited_at")} AS edited_at,
        {parsed("booking_date")} AS booking_date
    ), CASE entity
        WHEN 'members' THEN {parsed("judged.joined_at")}
        WHEN 'messages' THEN greatest({parsed("judged.created_at")}, {parsed("judged.edited_at")})
        ELSE {parsed("judged.created_at")}
    END AS changed_at
    FROM judged WHERE missing IS NULL
)"""


def _merge_cte(stored_sql: str, items_sql: str, key: str, *set_once: str) -> str:
    """Build the ``merged`` CTE: the last row per key, with ``set_once`` columns from the first."""
    first_values = ", ".join(
        f"first_value({name}) OVER arrival AS {name}" for name in set_once
    )
    return f"""merged AS (
        SELECT * {f"REPLACE ({first_values})" if set_once else ""}
        FROM (({stored_sql}) UNION ALL BY NAME ({items_sql}))
        WINDOW arrival AS (PARTITION BY {key} ORDER BY fetch_id NULLS FIRST, item_no)
        QUALIFY lead(1) OVER arrival IS NULL
    )"""


_USER_ITEMS = f"""
    SELECT id AS user_id, coalesce({trimmed("handle")}, '') AS handle,
        coalesce({trimmed("display_name")}, '') AS display_name, created_at, fetch_id, item_no
    FROM valid WHERE entity = 'users'"""

LOAD_USERS = f"""{VALID_ITEMS}, {_merge_cte("FROM dim_users", _USER_ITEMS, "user_id")}
SELECT user_id, handle, display_name, created_at FROM merged
"""

_CHAT_ITEMS = """
    SELECT id AS chat_id, coalesce(type, '') AS type, title, created_at, fetch_id, item_no
    FROM valid WHERE entity = 'chats'"""

LOAD_CHATS = f"""{VALID_ITEMS}, {_merge_cte("FROM dim_chats", _CHAT_ITEMS, "chat_id")}
SELECT chat_id, type, title, created_at FROM merged
"""

_MEMBER_ITEMS = """
    SELECT chat_id, user_id, coalesce(nullif(role, ''), 'member') AS role, joined_at, fetch_id,
        item_no
    FROM valid WHERE entity = 'members'"""

LOAD_MEMBERS = f"""{VALID_ITEMS}, {_merge_cte("FROM memberships", _MEMBER_ITEMS, "chat_id, user_id")}
SELECT chat_id, user_id, role, joined_at FROM merged
"""

_MESSAGE_ITEMS = (
    "SELECT * REPLACE (id AS message_id) FROM valid WHERE entity = 'messages'"
)
_MESSAGE_FACTS = f"""
SELECT message_id, chat_id, sender_id, body, length(body)::INT AS message_length, created_at,
    {DAY_AND_HOUR}, edited_at, reply_to_id
FROM merged
"""

LOAD_MESSAGES = f"""{VALID_ITEMS},
{_merge_cte("FROM fact_messages", _MESSAGE_ITEMS, "message_id", "chat_id", "sender_id")}
{_MESSAGE_FACTS}
"""

_STRICT_ITEMS = f"""
    SELECT * REPLACE (
        id AS message_id, {parsed("created_at")} AS created_at, {parsed("edited_at")} AS edited_at
    )
    FROM items WHERE entity = 'messages' AND listing_id NOT IN (
        SELECT listing_id FROM items WHERE entity = 'messages' AND (
            id IS NULL OR chat_id IS NULL OR body IS NULL OR {parsed("created_at")} IS NULL
            OR (edited_at IS NOT NULL AND {parsed("edited_at")} IS NULL)
        )
    )"""

REPLACE_MESSAGES_STRICT = f"""{TABLE_CTES},
{_merge_cte("FROM fact_messages", _STRICT_ITEMS, "message_id")}
{_MESSAGE_FACTS}
"""

_REACTION_ITEMS = "SELECT * EXCLUDE (chat_id) FROM valid WHERE entity = 'reactions'"

LOAD_REACTIONS = f"""{VALID_ITEMS},
{_merge_cte("FROM fact_reactions", _REACTION_ITEMS, "message_id, user_id, emoji")},
homes AS (
    SELECT DISTINCT ON (message_id) message_id, chat_id
    FROM (FROM fact_messages UNION ALL BY NAME {_MESSAGE_ITEMS})
    ORDER BY message_id, fetch_id NULLS FIRST, item_no
)
SELECT message_id, user_id, emoji, chat_id, created_at, {DAY_AND_HOUR}
FROM merged JOIN homes USING (message_id)
"""

_BOOKING_ITEMS = (
    "SELECT * REPLACE (id AS booking_id) FROM valid WHERE entity = 'bookings'"
)

LOAD_BOOKINGS = f"""{VALID_ITEMS},
{_merge_cte("FROM fact_bookings", _BOOKING_ITEMS, "booking_id", "chat_id", "user_id", "message_id")}
SELECT booking_id, chat_id, user_id, message_id, booking_type, booking_date, status, created_at,
    {DAY_AND_HOUR}
FROM merged
"""

_STORED_EVENTS = f"""
    SELECT * REPLACE (coalesce(created_at, {LOAD_TIME}) AS created_at)
    FROM all_events WHERE event_type <> ''"""
_EVENT_ITEMS = "SELECT *, id AS event_id FROM valid WHERE entity = 'booking_events'"

LOAD_BOOKING_EVENTS = f"""{VALID_ITEMS}, {_merge_cte(_STORED_EVENTS, _EVENT_ITEMS, "event_id")}
SELECT event_id, booking_id, event_type, created_at, {DAY_AND_HOUR} FROM merged
"""

_ITEM_KEY = """CASE entity
    WHEN 'members' THEN concat_ws(' ', chat_id, user_id)
    WHEN 'reactions' THEN concat_ws(' ', message_id, user_id, emoji)
    ELSE id::VARCHAR END"""

_PARENTS = f"""{VALID_ITEMS},
u AS (FROM valid WHERE entity = 'users'),
c AS (FROM valid WHERE entity = 'chats'),
of_users AS (FROM valid WHERE user_id IN (SELECT id FROM u)),
m AS (
    FROM valid WHERE entity = 'messages' AND chat_id IN (SELECT id FROM c)
        AND (sender_id IS NULL OR sender_id IN (SELECT id FROM u))
),
b AS (
    FROM of_users WHERE entity = 'bookings' AND chat_id IN (SELECT id FROM c)
        AND (message_id IS NULL OR message_id IN (SELECT id FROM m))
)"""

REJECTED_ITEMS = f"""{_PARENTS},
checked AS (
    SELECT *, CASE
        WHEN missing IS NOT NULL THEN NULL
        WHEN entity IN ('members', 'messages', 'bookings') AND chat_id NOT IN (SELECT id FROM c)
            THEN ('chat_id', chat_id)
        WHEN entity = 'messages' AND sender_id IS NOT NULL AND sender_id NOT IN (SELECT id FROM u)
            THEN ('sender_id', sender_id)
        WHEN entity = 'reactions' AND message_id NOT IN (SELECT id FROM m)
            THEN ('message_id', message_id)
        WHEN entity IN ('members', 'reactions', 'bookings') AND user_id NOT IN (SELECT id FROM u)
            THEN ('user_id', user_id)
        WHEN entity = 'bookings' AND message_id IS NOT NULL AND message_id NOT IN (SELECT id FROM m)
            THEN ('message_id', message_id)
        WHEN entity = 'booking_events' AND booking_id NOT IN (SELECT id FROM b)
            THEN ('booking_id', booking_id)
    END AS broken
    FROM judged SEMI JOIN entities USING (entity)
)
SELECT fetch_id, item_no::INT AS item_no, entity,
    if(missing IS NULL, 'orphan', 'invalid') AS outcome, coalesce(missing, broken[1]) AS reason,
    broken[2] AS missing_parent
FROM checked WHERE reason IS NOT NULL
"""

FULL_LOAD = f"""{_PARENTS},
loaded AS (
    FROM u UNION ALL FROM c UNION ALL FROM m UNION ALL FROM b
    UNION ALL FROM of_users WHERE entity = 'members' AND chat_id IN (SELECT id FROM c)
    UNION ALL FROM of_users WHERE entity = 'reactions' AND message_id IN (SELECT id FROM m)
    UNION ALL FROM valid WHERE entity = 'booking_events' AND booking_id IN (SELECT id FROM b)
),
counts AS (
    SELECT entity,
        (SELECT count(*) FROM judged WHERE entity = e.entity) AS extracted,
        (SELECT count(missing) FROM judged WHERE entity = e.entity) AS invalid,
        (SELECT count(*) FROM loaded WHERE entity = e.entity) AS submitted,
        (SELECT count(DISTINCT {_ITEM_KEY}) FROM loaded WHERE entity = e.entity) AS stored
    FROM entities e
)
SELECT entity, extracted, invalid, extracted - invalid - submitted AS orphans, submitted, stored
FROM counts
"""

INCREMENTAL_LOAD = f"""{VALID_ITEMS},
cutoffs AS (
    SELECT entity, if(entity = 'reactions', TIMESTAMP '1970-01-01', {SNAPSHOT_TIME}) AS cutoff
    FROM entities WHERE entity NOT LIKE 'booking%'
),
due AS (
    SELECT entity, {_ITEM_KEY} AS key, changed_at
    FROM valid JOIN cutoffs USING (entity) WHERE changed_at >= cutoff
),
held AS (
    SELECT 'users' AS entity, user_id::VARCHAR AS key FROM dim_users
    UNION ALL SELECT 'chats', chat_id::VARCHAR FROM dim_chats
    UNION ALL SELECT 'members', concat_ws(' ', chat_id, user_id) FROM memberships
    UNION ALL SELECT 'messages', message_id::VARCHAR FROM fact_messages
    UNION ALL SELECT 'reactions', concat_ws(' ', message_id, user_id, emoji) FROM fact_reactions
)
SELECT entity, cutoff, count(changed_at) AS submitted,
    count(DISTINCT key) - count(key) FILTER (changed_at IS NULL) AS inserted,
    count(DISTINCT key) AS stored,
    least(coalesce(max(changed_at), cutoff), {LOAD_TIME}) AS watermark
FROM cutoffs LEFT JOIN (FROM due UNION ALL BY NAME FROM held) USING (entity)
GROUP BY entity, cutoff
"""

_LOADABLE_REACTIONS = f"""loadable AS (
    SELECT message_id, user_id, {trimmed("emoji")} AS emoji
    FROM fact_reactions WHERE user_id <> 0 AND {trimmed("emoji")} <> ''
)"""

BACKFILL_CHAT_PAGES = f"""{TABLE_CTES}, {_LOADABLE_REACTIONS},
paged AS (
    SELECT *, (row_number() OVER (ORDER BY created_at DESC, message_id DESC) + 49) // 50 AS page
    FROM fact_messages WHERE chat_id = (
        SELECT chat_id FROM fact_messages GROUP BY chat_id ORDER BY count(*) DESC, chat_id LIMIT 1
    )
)
SELECT message_id, chat_id, page::INT AS page, length(body)::INT AS message_length, {DAY_AND_HOUR},
    (SELECT count(*) FROM (SELECT DISTINCT * FROM loadable) WHERE message_id = p.message_id)
        AS reactions_stored
FROM paged p WHERE page BETWEEN 2 AND 4 AND message_id <> 0 AND chat_id <> 0
"""

RELOAD_CHATS = f"""{TABLE_CTES}, {_LOADABLE_REACTIONS},
failed AS (
    SELECT DISTINCT chat_id FROM api_pages
    WHERE entity = 'messages' AND status IS DISTINCT FROM 200 AND chat_id IS NOT NULL
),
loaded AS (FROM fact_messages WHERE message_id <> 0 AND chat_id <> 0)
SELECT chat_id,
    (SELECT count(*) FROM fact_messages WHERE chat_id = f.chat_id) AS messages_processed,
    (SELECT (count(*) + 249) // 250 FROM fact_messages WHERE chat_id = f.chat_id) AS total_pages,
    (SELECT count(*) FROM loaded WHERE chat_id = f.chat_id) AS messages_loaded,
    (SELECT count(*) FROM loaded JOIN loadable USING (message_id) WHERE chat_id = f.chat_id)
        AS reactions_loaded
FROM failed f
"""

BASIC_LOAD = f"""{TABLE_CTES}
SELECT 'dim_users' AS table_name, count(*) AS loaded, count(*) AS stored,
    min(created_at) AS first_at, max(created_at) AS last_at, NULL::BIGINT AS total_length
FROM dim_users
UNION ALL
SELECT 'dim_chats', count(*), count(*), min(created_at), max(created_at), NULL FROM dim_chats
UNION ALL
SELECT 'bridge_chat_members', count(*), count(*), min(joined_at), max(joined_at), NULL
FROM memberships SEMI JOIN dim_chats USING (chat_id)
UNION ALL
SELECT 'fact_messages', (SELECT count(*) FROM messages SEMI JOIN dim_chats USING (chat_id)),
    count(*), min(created_at), max(created_at), coalesce(sum(length(body)), 0)::BIGINT
FROM fact_messages SEMI JOIN dim_chats USING (chat_id)
"""


def _reconciliation_sql(entity: str, table: str, key: str, columns: str) -> str:
    def build_source_expr(name: str) -> str:
        if name in ("handle", "display_name", "emoji"):
            return trimmed(name)
        return parsed(name) if name.endswith(("_at", "_date")) else name

    def build_stored_expr(name: str) -> str:
        return f"{name} AT TIME ZONE 'UTC'" if name.endswith(("_at", "_date")) else name

    def build_row(build_expr: Callable[[str], str], names: str) -> str:
        return f"row({', '.join(map(build_expr, names.split()))})"

    has_key = " AND ".join(
        f"{build_source_expr(name)} <> ''" if name == "emoji" else f"{name} <> 0"
        for name in key.split()
    )
    return f"""
    SELECT '{entity}' AS entity, count(*) FILTER (held IS NULL) AS only_source,
        count(*) FILTER (item IS NULL) AS only_stored,
        count(held) FILTER (item IS NOT NULL AND item IS DISTINCT FROM held) AS differing,
        count(*) FILTER (item IS NOT DISTINCT FROM held) AS matching
    FROM (
        SELECT DISTINCT ON (key) {build_row(build_source_expr, key)} AS key,
            {build_row(build_source_expr, columns)} AS item
        FROM items WHERE entity = '{entity}' AND {has_key} ORDER BY key, fetch_id DESC, item_no DESC
    ) FULL JOIN (
        SELECT DISTINCT {build_row(build_stored_expr, key)} AS key, {build_row(build_stored_expr, columns)} AS held FROM {table}
    ) USING (key)"""


RECONCILE_WAREHOUSE = TABLE_CTES + " UNION ALL ".join(
    _reconciliation_sql(*entity)
    for entity in (
        ("users", "app_users", "id", "handle display_name created_at"),
        ("chats", "chats", "id", "type title created_at"),
        ("members", "chat_members", "chat_id user_id", "role joined_at"),
        (
            "messages",
            "messages",
            "id",
            "chat_id sender_id body created_at edited_at reply_to_id",
        ),
        ("reactions", "reactions", "message_id user_id emoji", "created_at"),
        (
            "bookings",
            "bookings",
            "id",
            "chat_id user_id message_id booking_type booking_date status created_at",
        ),
        ("booking_events", "booking_events", "id", "booking_id event_type created_at"),
    )
)

LOAD_PLANNED_PAGES = f"""{VALID_ITEMS},
planned AS (
    SELECT chat_id, unnest(range(1, (count(*) + 49) // 50 + 1))::INT AS page
    FROM fact_messages SEMI JOIN dim_chats USING (chat_id)
    WHERE greatest(created_at, edited_at) >= '2024-01-21' GROUP BY chat_id
),
tries AS (
    SELECT *, row_number() OVER (PARTITION BY chat_id, page ORDER BY fetch_id) AS attempt
    FROM envelopes WHERE entity = 'messages' QUALIFY attempt <= 5
),
answers AS (
    SELECT DISTINCT ON (chat_id, page) * FROM tries WHERE elements IS NOT NULL
    ORDER BY chat_id, page, fetch_id
)
SELECT chat_id, page, coalesce(
        attempt, (SELECT count(*) FROM tries WHERE chat_id = p.chat_id AND page = p.page)
    )::INT AS attempts,
    fetch_id, coalesce(len(elements), 0) AS item_count,
    (SELECT count(*) FROM valid WHERE fetch_id = answers.fetch_id) AS submitted,
    count(fetch_id) OVER chat = count(*) OVER chat
        AND coalesce(max((content ->> 'total_pages')::BIGINT) OVER chat, 0) <= count(*) OVER chat
        AS chat_complete
FROM planned p LEFT JOIN answers USING (chat_id, page) WINDOW chat AS (PARTITION BY chat_id)
"""

PLAN_MESSAGE_PAGES = f"""{TABLE_CTES},
paged AS (
    SELECT chat_id, (row_number() OVER (PARTITION BY chat_id) + 249) // 250 AS page
    FROM fact_messages SEMI JOIN dim_chats USING (chat_id)
    WHERE greatest(created_at, edited_at) >= '2024-01-01'
)
SELECT chat_id, page::INT AS page, count(*)::INT AS expected_items FROM paged GROUP BY ALL
"""

READ_PAGED_LISTINGS = f"""{TABLE_CTES},
answers AS (
    SELECT DISTINCT ON (listing_id, page) listing_id, page, len(elements) AS size,
        len(elements) = 0 OR page >= coalesce((content ->> 'total_pages')::BIGINT, 1) AS is_last
    FROM envelopes WHERE elements IS NOT NULL ORDER BY listing_id, page, fetch_id
),
walk AS (
    FROM answers WHERE page = 1
    UNION ALL
    SELECT a.* FROM walk w JOIN answers a ON a.listing_id = w.listing_id AND a.page = w.page + 1
    WHERE NOT w.is_last
),
listings AS (
    SELECT listing_id, arg_min(entity, fetch_id) AS entity,
        count(*) - count(elements) AS failed_fetches
    FROM envelopes GROUP BY listing_id
)
SELECT listing_id, entity, count(page) AS pages_read, coalesce(sum(size), 0)::BIGINT AS item_count,
    coalesce(bool_or(is_last), false) AS complete, failed_fetches
FROM listings LEFT JOIN walk USING (listing_id) GROUP BY ALL
"""

READ_CHILD_LISTINGS = f"""{TABLE_CTES},
starts AS (SELECT DISTINCT id AS start FROM items WHERE entity = 'chats' AND id <> 0),
m AS (FROM items WHERE entity = 'messages'),
r AS (
    SELECT parent.listed_chat
    FROM (SELECT DISTINCT listed_chat, id FROM m) parent
    JOIN items ON entity = 'reactions' AND listed_message = parent.id
)
SELECT start AS chat_id,
    (SELECT count(*) FROM items WHERE entity = 'members' AND listed_chat = start) AS member_items,
    (SELECT count(*) FROM m WHERE listed_chat = start) AS message_items,
    (SELECT count(DISTINCT id) FROM m WHERE listed_chat = start) AS distinct_messages,
    (SELECT count(*) FROM r WHERE listed_chat = start) AS reaction_items
FROM starts
"""

NORMALIZE_TIMESTAMPS = f"""{TABLE_CTES},
texts AS (
    SELECT fetch_id, item_no, if(entity = 'members', joined_at, created_at) AS raw_time FROM items
)
SELECT fetch_id, item_no::INT AS item_no, raw_time,
    CASE WHEN coalesce(raw_time, '') = '' THEN 'missing'
        WHEN {parsed("raw_time")} IS NULL THEN 'unreadable' ELSE 'parsed' END AS outcome,
    coalesce({parsed("raw_time")}, {LOAD_TIME}) AS ts,
    ts::DATE AS created_day, hour(ts)::SMALLINT AS created_hour
FROM texts
"""

VALIDATION_REPORT = f"""{VALID_ITEMS},
reasons AS (
    SELECT entity, missing, CASE
        WHEN missing IS NOT NULL THEN missing
        WHEN entity = 'users' AND concat(handle, display_name) = '' THEN 'name'
        WHEN entity = 'chats' AND coalesce(type, '') = '' THEN 'type'
        WHEN entity = 'messages' AND coalesce(body, '') = '' THEN 'body'
        ELSE 'none' END AS reason,
        count(*) OVER (PARTITION BY entity) AS entity_total,
        entity_total - count(missing) OVER (PARTITION BY entity) AS entity_kept
    FROM judged SEMI JOIN entities USING (entity)
)
SELECT entity,
    CASE WHEN missing IS NOT NULL THEN 'rejected' WHEN reason = 'none' THEN 'ok' ELSE 'warned' END
        AS outcome,
    reason, count(*) AS item_count, entity_total, entity_kept
FROM reasons GROUP BY ALL
"""

CHECK_CONSTRAINTS = f"""{VALID_ITEMS},
known AS (
    SELECT *, CASE entity
        WHEN 'members' THEN chat_id || ' ' || user_id
        WHEN 'reactions' THEN message_id || ' ' || user_id || ' ' || emoji
        ELSE id::VARCHAR END AS key
    FROM items SEMI JOIN entities USING (entity)
)
FROM (
    SELECT entity, 'null_field' AS rule, count(*) AS violations FROM known
    WHERE key || CASE entity
        WHEN 'users' THEN handle || display_name || created_at
        WHEN 'chats' THEN type || created_at
        WHEN 'members' THEN role || joined_at
        WHEN 'messages' THEN chat_id || body || created_at
        WHEN 'reactions' THEN created_at
        WHEN 'bookings' THEN chat_id || ' ' || user_id || message_id
        ELSE booking_id::VARCHAR END IS NULL
    GROUP BY entity
    UNION ALL
    SELECT entity, 'repeated_key', count(key) - count(DISTINCT key) FROM known GROUP BY entity
    UNION ALL
    SELECT entity, 'too_long', count(*) FROM known
    WHERE length(handle) > 40 OR length(display_name) > 120 OR length(title) > 200
        OR length(role) > 20 OR length(emoji) > 16 OR length(booking_type) > 50
        OR length(status) > 20 OR length(event_type) > 30
    GROUP BY entity
    UNION ALL
    SELECT 'chats', 'bad_type', count(*) FROM known
    WHERE entity = 'chats' AND type NOT IN ('dm', 'group')
    UNION ALL
    SELECT 'users', 'shared_handle', count(handle) FROM (
        SELECT handle FROM known WHERE entity = 'users'
        GROUP BY handle HAVING count(DISTINCT id) > 1
    )
) WHERE violations > 0
"""

_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}.{column}' AS foreign_key, count({column}) AS checked,
        count({column}) FILTER (parent IS NULL) AS broken,
        count(DISTINCT {column}) FILTER (parent IS NULL) AS missing_parents
    FROM {child_table} LEFT JOIN (SELECT DISTINCT id AS parent FROM {parent_table}) ON {column} = parent"""
    for name, child_table, column, parent_table in (
        ("chat_members", "memberships", "chat_id", "chats"),
        ("chat_members", "memberships", "user_id", "app_users"),
        ("messages", "fact_messages", "chat_id", "chats"),
        ("messages", "fact_messages", "sender_id", "app_users"),
        ("reactions", "placed", "chat_id", "chats"),
        ("reactions", "placed", "user_id", "app_users"),
        ("reactions", "placed", "message_id", "messages"),
        ("bookings", "all_bookings", "chat_id", "chats"),
        ("bookings", "all_bookings", "user_id", "app_users"),
        ("bookings", "all_bookings", "message_id", "messages"),
        ("booking_events", "all_events", "booking_id", "bookings"),
    )
)

CHECK_FOREIGN_KEYS = f"""{TABLE_CTES},
placed AS (FROM fact_reactions LEFT JOIN fact_messages USING (message_id))
{_CHECKS}
"""
