"""DuckDB SQL that defines the expected results of the product analytics queries."""

from tertulia.model.expected_sql import TABLE_CTES, trimmed
from tertulia.service.expected_sql import SEARCH_USERS

PRODUCT_EVENT_FEED = f"""{TABLE_CTES}
SELECT 'Chat Created' AS event, NULL::BIGINT AS user_id, created_at AS ts,
    'chat_id=' || chat_id || ',chat_type=' || type AS properties
FROM dim_chats
UNION ALL
SELECT 'Message Sent', sender_id, created_at, 'chat_id=' || chat_id || ',has_reply='
    || (reply_to_id IS NOT NULL) || ',message_length=' || length(body)
FROM fact_messages
UNION ALL
SELECT 'Reaction Added', user_id, created_at, 'emoji=' || emoji || ',message_id=' || message_id
FROM fact_reactions
UNION ALL
SELECT 'Booking Created', user_id, created_at,
    'booking_id=' || booking_id || ',booking_type=' || coalesce(nullif(booking_type, ''), 'room')
FROM all_bookings
UNION ALL
SELECT 'Reaction Removed', user_id, ts,
    concat_ws(',', 'emoji=' || props['emoji'], 'message_id=' || message_id)
FROM actions WHERE kind = 'remove_reaction'
UNION ALL
SELECT 'User Search', user_id, ts, coalesce('query_length=' || length(props['query']), '')
FROM actions WHERE kind = 'search'
UNION ALL
SELECT 'Page View', user_id, ts, coalesce('page_name=' || props['page_name'], '')
FROM actions WHERE kind = 'page_view'
UNION ALL
SELECT 'Chat Selected', user_id, ts, coalesce('chat_id=' || chat_id, '')
FROM actions WHERE kind = 'open_chat'
UNION ALL
SELECT 'User Logged In', user_id, ts,
    'login_method=' || if(props['handle'] IN (SELECT handle FROM app_users), 'existing', 'new')
FROM actions WHERE kind = 'login'
UNION ALL
SELECT 'User Logged Out', user_id, ts, '' FROM actions WHERE kind = 'logout'
UNION ALL
SELECT if(kind = 'connected', 'WebSocket Connected', 'WebSocket Disconnected'), user_id, ts,
    'chat_id=' || chat_id
FROM sockets WHERE kind IN ('connected', 'disconnected')
"""

USER_PROPERTIES = f"""{TABLE_CTES},
settings AS (
    SELECT user_id, ts, action_id, unnest(map_keys(props)) AS property,
        unnest(map_values(props)) AS value
    FROM actions WHERE kind = 'identify' AND user_id IS NOT NULL
)
SELECT user_id, property, last(value ORDER BY ts, action_id) AS property_value, max(ts) AS set_at,
    count(*) AS times_set
FROM settings WHERE value IS NOT NULL GROUP BY user_id, property
"""

SEARCH_EVENTS = f"""{TABLE_CTES}
SELECT action_id, 'User Search' AS event, user_id, ts, length(query)::INT AS query_length,
    results_count
FROM actions JOIN ({SEARCH_USERS}) USING (action_id) WHERE {trimmed("query")} <> ''
"""
