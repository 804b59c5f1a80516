"""DuckDB reference SQL that defines the expected results of the report queries."""

from tertulia.model.expected_sql import TABLE_CTES, percent, ratio

_FIGURES = f"""{TABLE_CTES},
message_figures AS (
    SELECT *, length(body)::INT AS message_length,
        (SELECT count(*) FROM fact_reactions WHERE message_id = m.message_id) AS reaction_count,
        (SELECT title FROM dim_chats WHERE chat_id = m.chat_id) AS chat_title,
        (SELECT handle FROM dim_users WHERE user_id = m.sender_id) AS sender_handle
    FROM fact_messages m
),
user_figures AS (
    SELECT user_id, handle, display_name,
        (SELECT count(*) FROM fact_messages WHERE sender_id = u.user_id) AS message_count,
        (SELECT count(DISTINCT chat_id) FROM fact_messages WHERE sender_id = u.user_id)
            AS chats_posted,
        (SELECT count(DISTINCT message_id) FROM fact_reactions WHERE user_id = u.user_id)
            AS reacted_messages,
        (SELECT count(*) FROM fact_bookings WHERE user_id = u.user_id) AS booking_count
    FROM dim_users u
),
chat_figures AS (
    SELECT chat_id, type, title, count(message_id) AS message_count,
        count(DISTINCT sender_id) AS senders,
        count(*) FILTER (reaction_count > 0) AS reacted_messages,
        max(m.created_at) AS last_message_at
    FROM dim_chats LEFT JOIN message_figures m USING (chat_id) GROUP BY ALL
),
pairs AS (
    SELECT r.message_id AS reply_id, p.message_id AS parent_id, p.chat_id,
        p.sender_handle AS parent_handle, r.sender_handle AS reply_handle,
        epoch_us(r.created_at) - epoch_us(p.created_at) AS delay
    FROM message_figures r JOIN message_figures p ON r.reply_to_id = p.message_id
    WHERE r.created_at < p.created_at + INTERVAL 7 DAYS
)"""

_WEEK = "date_trunc('week', created_at)::DATE"
_BY_STATUS = """count(*) AS booking_count, count(*) FILTER (status = 'CONFIRMED') AS confirmed,
    count(*) FILTER (status = 'PENDING') AS pending"""


def _bucket_columns_sql(value: str, unit: str, labels: str, bounds: list[int]) -> str:
    bucket_no = f"len(list_filter({bounds}, lambda bound: {value} > bound))::INT + 1"
    return f"{labels.split()}[{bucket_no}] || ' {unit}' AS bucket, {bucket_no} AS bucket_no"


OVERVIEW_TOTALS = f"""{TABLE_CTES}
SELECT (SELECT count(*) FROM dim_users) AS total_users,
    (SELECT count(*) FROM dim_chats) AS total_chats,
    count(*) AS total_messages,
    (SELECT count(*) FROM fact_reactions) AS total_reactions,
    (SELECT count(*) FROM fact_bookings) AS total_bookings,
    {ratio("count(*)", "count(DISTINCT chat_id)")} AS avg_messages_per_chat
FROM fact_messages
"""

QUALITY_CARDS = f"""{_FIGURES}
SELECT count(*) - count(sender_id) AS no_sender,
    {percent("no_sender", "count(*)")} AS no_sender_pct,
    (SELECT count(*) FROM chat_figures WHERE message_count = 0) AS empty_chats,
    (SELECT count(*) FROM user_figures WHERE message_count + reacted_messages = 0)
        AS inactive_users,
    count(*) FILTER (chat_id NOT IN (SELECT id FROM chats)) AS orphan_chat_messages,
    count(sender_id) FILTER (sender_id NOT IN (SELECT id FROM app_users))
        AS orphan_sender_messages,
    (SELECT count(*) FROM fact_reactions ANTI JOIN fact_messages USING (message_id))
        AS orphan_reactions
FROM fact_messages
"""

DAILY_MESSAGES_AND_REACTIONS = f"""{_FIGURES}
SELECT created_at::DATE AS created_day, count(*) AS message_count,
    count(*) FILTER (reaction_count > 0) AS reacted_messages,
    sum(reaction_count)::BIGINT AS reaction_count
FROM message_figures WHERE created_at >= '2024-01-01' GROUP BY ALL
"""

MESSAGES_PER_HOUR = f"""{TABLE_CTES}
SELECT hour(created_at)::SMALLINT AS created_hour, count(*) AS message_count
FROM fact_messages WHERE created_at >= '2024-01-24' GROUP BY ALL
"""

WEEKDAY_ACTIVITY = f"""{TABLE_CTES}
SELECT *, {ratio("sum(message_count) OVER ()", "count(*) OVER ()")} AS mean_count FROM (
    SELECT dayofweek(created_at)::INT AS weekday_no,
        rpad(dayname(created_at), 9, ' ') AS weekday_name, count(*) AS message_count
    FROM fact_messages WHERE created_at >= '2024-01-01' GROUP BY ALL
)
"""

WEEKLY_COMPARISON = f"""{TABLE_CTES}
SELECT {_WEEK} AS week_start, count(message_id) AS message_count,
    count(DISTINCT reacted) AS reacted_messages, count(booking_id) AS booking_count
FROM (
    SELECT created_at, message_id FROM fact_messages
    UNION ALL BY NAME SELECT created_at, message_id AS reacted FROM fact_reactions
    UNION ALL BY NAME SELECT created_at, booking_id FROM fact_bookings
) WHERE created_at >= '2023-11-08' GROUP BY ALL
"""

PERIOD_CHANGE = f"""{TABLE_CTES},
counted AS (
    SELECT 'users' AS measure, {_WEEK} AS week_start, 1 AS one FROM dim_users
    UNION ALL SELECT 'chats', {_WEEK}, 1 FROM dim_chats
    UNION ALL SELECT 'messages', {_WEEK}, 1 FROM fact_messages
    UNION ALL SELECT 'reactions', {_WEEK}, 1 FROM fact_reactions
    UNION ALL SELECT 'bookings', {_WEEK}, 1 FROM fact_bookings
),
weeks AS (
    SELECT measure,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
            AS week_start
    FROM counted GROUP BY measure
),
compared AS (
    SELECT measure, week_start, count(one) AS current_count,
        lag(count(one)) OVER (PARTITION BY measure ORDER BY week_start) AS previous_count
    FROM weeks LEFT JOIN counted USING (measure, week_start) GROUP BY measure, week_start
)
SELECT *, current_count - previous_count AS delta, {percent("delta", "previous_count")} AS delta_pct
FROM compared
"""

SCOPED_DAILY_ACTIVITY = f"""{TABLE_CTES}
SELECT created_at::DATE AS created_day, count(*) FILTER (kind = 'message') AS message_count,
    count(*) FILTER (kind = 'reaction') AS reaction_count,
    count(*) FILTER (kind = 'booking') AS booking_count, count(DISTINCT user_id) AS active_users
FROM (
    SELECT 'message' AS kind, created_at, chat_id, sender_id AS user_id FROM fact_messages
    UNION ALL SELECT 'reaction', r.created_at, chat_id, user_id
        FROM fact_reactions r JOIN fact_messages USING (message_id)
    UNION ALL SELECT 'booking', created_at, chat_id, user_id FROM fact_bookings
)
WHERE created_at::DATE BETWEEN '2023-12-01' AND '2024-01-15'
    AND chat_id IN (SELECT id FROM chats WHERE type = 'group')
    AND user_id IN (SELECT user_id FROM chat_members WHERE role = 'admin')
GROUP BY ALL
"""

MESSAGE_ACTIVITY_EXPORT = f"""{TABLE_CTES}
SELECT 'messages_by_user' AS report, sender_id AS group_key, count(*) AS message_count
FROM fact_messages GROUP BY sender_id
UNION ALL
SELECT 'messages_by_hour', hour(created_at), count(*) FROM fact_messages GROUP BY hour(created_at)
"""

USER_GROWTH = f"""{TABLE_CTES}
SELECT created_at::DATE AS created_day, count(*) AS new_users,
    (sum(count(*)) OVER (ORDER BY created_day))::BIGINT AS running_total
FROM dim_users WHERE created_at >= '2023-11-02' GROUP BY created_day
"""

NEW_USERS_PER_MONTH = f"""{TABLE_CTES}
SELECT strftime(created_at, '%Y-%m') AS signup_month, count(*) AS new_users
FROM dim_users WHERE created_at >= '2023-01-31' GROUP BY ALL
"""

TOP_USERS = f"""{_FIGURES}
SELECT * EXCLUDE (booking_count) FROM user_figures ORDER BY message_count DESC, user_id LIMIT 10
"""

USER_MESSAGE_BUCKETS = f"""{_FIGURES}
SELECT {_bucket_columns_sql("n", "mensajes", "0 1-10 11-50 51-100 101-500 500+", [0, 10, 50, 100, 500])},
    count(*) AS user_count
FROM (SELECT message_count AS n FROM user_figures) GROUP BY 1, 2
"""

ENGAGEMENT_SCORE = f"""{_FIGURES}
SELECT *, message_count + reacted_messages / 2 + 2 * chats_posted + 3 * booking_count AS score
FROM user_figures WHERE message_count + reacted_messages > 0 ORDER BY score DESC, user_id LIMIT 20
"""

TOP_CHATS = (
    f"{_FIGURES} FROM chat_figures ORDER BY message_count DESC, chat_id LIMIT 10"
)

RECENTLY_ACTIVE_CHATS = f"""{TABLE_CTES}
SELECT chat_id, title, type, count(*) AS message_count, max(m.created_at) AS last_message_at,
    count(DISTINCT sender_id) AS senders
FROM dim_chats JOIN fact_messages m USING (chat_id) WHERE m.created_at >= '2024-01-24'
GROUP BY ALL ORDER BY message_count DESC, chat_id LIMIT 20
"""

_CHAT_SIZES = "0 1-50 51-200 201-500 501-1000 1000+"

CHAT_SIZE_BUCKETS = f"""{_FIGURES}
SELECT {_bucket_columns_sql("message_count", "mensajes", _CHAT_SIZES, [0, 50, 200, 500, 1000])},
    count(*) AS chat_count
FROM chat_figures GROUP BY 1, 2
"""

CHAT_PARTICIPATION = f"""{_FIGURES}
SELECT chat_id, title, type, count(*) AS member_count, senders, message_count,
    {percent("senders", "count(*)")} AS participation_pct,
    {ratio("message_count", "count(*)")} AS messages_per_member
FROM chat_figures JOIN memberships USING (chat_id)
GROUP BY chat_id, title, type, senders, message_count
ORDER BY participation_pct DESC, chat_id LIMIT 20
"""

CHAT_TYPE_COMPARISON = f"""{_FIGURES},
types AS (
    SELECT type, count(*) AS chat_count, sum(message_count)::BIGINT AS total,
        (SELECT count(DISTINCT user_id) FROM memberships JOIN dim_chats USING (chat_id)
            WHERE type = c.type) AS member_count,
        count(nullif(message_count, 0)) AS used, min(nullif(message_count, 0)) AS min_messages,
        max(nullif(message_count, 0)) AS max_messages
    FROM chat_figures c GROUP BY type
)
SELECT type, chat_count, {percent("chat_count", "sum(chat_count) OVER ()")} AS chat_pct,
    total AS message_count, member_count, {ratio("total", "used")} AS avg_messages,
    min_messages, max_messages, {ratio("total", "chat_count")} AS messages_per_chat,
    {ratio("total", "member_count")} AS messages_per_member
FROM types
"""

MESSAGE_STATS = f"""{_FIGURES}
SELECT count(*) AS message_count, {ratio("sum(message_length)", "count(*)")} AS avg_length,
    min(message_length) AS min_length, max(message_length) AS max_length,
    count(reply_to_id) AS replies, count(*) - replies AS non_replies,
    {percent("replies", "count(*)")} AS reply_pct,
    count(edited_at) AS edited, {percent("edited", "count(*)")} AS edited_pct,
    count(*) FILTER (reaction_count > 0) AS reacted_messages,
    {percent("reacted_messages", "count(*)")} AS reacted_pct,
    {ratio("sum(reaction_count)", "count(*)")} AS reactions_per_message
FROM message_figures
"""

_LENGTHS = "0 1-50 51-100 101-200 201-500 500+"

MESSAGE_LENGTH_BUCKETS = f"""{TABLE_CTES}
SELECT *, {percent("message_count", "sum(message_count) OVER ()")} AS pct FROM (
    SELECT {_bucket_columns_sql("length(body)", "caracteres", _LENGTHS, [0, 50, 100, 200, 500])},
        count(*) AS message_count
    FROM fact_messages GROUP BY 1, 2
)
"""

LONGEST_MESSAGES = f"""{_FIGURES}
SELECT message_id, chat_id, chat_title, sender_handle, message_length, left(body, 100) AS preview
FROM message_figures ORDER BY message_length DESC, message_id LIMIT 20
"""

FASTEST_REPLIES = f"""{_FIGURES}
SELECT * EXCLUDE (delay), delay / 60000000 AS delay_minutes
FROM pairs ORDER BY delay, reply_id LIMIT 50
"""

AVG_REPLY_TIME = f"""{_FIGURES}
SELECT count(*) AS pair_count, {ratio("sum(delay)", "count(*) * 60000000")} AS avg_minutes,
    {ratio("sum(delay)", "count(*) * 3600000000")} AS avg_hours
FROM pairs
"""

# The next two queries compute the exact values used to validate the approximate reports.
SORTED_REPLY_DELAYS = f"""{_FIGURES}
SELECT type AS chat_type, list(delay / 60000000 ORDER BY delay) AS minutes
FROM pairs JOIN dim_chats USING (chat_id) GROUP BY type
"""

EXACT_ACTIVE_USERS = f"""{TABLE_CTES},
active AS (
    SELECT created_at::DATE AS day, sender_id AS user_id FROM fact_messages
    WHERE sender_id IS NOT NULL
    UNION SELECT created_at::DATE, user_id FROM fact_reactions
)
SELECT activity_day, count(DISTINCT user_id) FILTER (day = activity_day) AS daily_users,
    count(DISTINCT user_id) FILTER (day > activity_day - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users
FROM (SELECT DISTINCT day AS activity_day FROM active)
JOIN active ON day BETWEEN activity_day - 29 AND activity_day GROUP BY activity_day
"""

TOP_EMOJIS = f"""{TABLE_CTES}
SELECT emoji, count(*) AS uses, count(DISTINCT message_id) AS distinct_messages,
    count(DISTINCT user_id) AS distinct_users
FROM fact_reactions GROUP BY emoji ORDER BY uses DESC, emoji LIMIT 20
"""

EMOJI_SHARE_WITH_OTHER = f"""{TABLE_CTES},
ranked AS (
    SELECT emoji, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, emoji) AS place
    FROM fact_reactions GROUP BY emoji
)
SELECT least(place, 9)::INT AS slice_no, if(place < 9, emoji, 'Otros') AS label,
    sum(n)::BIGINT AS uses, {percent("sum(n)", "(SELECT count(*) FROM fact_reactions)")} AS pct
FROM ranked GROUP BY 1, 2
"""

MOST_REACTED_MESSAGES = f"""{_FIGURES}
SELECT message_id, chat_id, chat_title, sender_handle, left(body, 80) AS preview,
    count(DISTINCT user_id) AS reactors, reaction_count, count(DISTINCT emoji) AS distinct_emojis
FROM message_figures JOIN fact_reactions USING (message_id)
GROUP BY ALL ORDER BY reaction_count DESC, message_id LIMIT 20
"""

REACTIONS_PER_DAY = f"""{TABLE_CTES}
SELECT created_at::DATE AS created_day, count(*) AS reaction_count,
    count(DISTINCT message_id) AS distinct_messages, count(DISTINCT user_id) AS distinct_users
FROM fact_reactions WHERE created_at >= '2024-01-01' GROUP BY ALL
"""

BOOKINGS_BY_STATUS = f"""{TABLE_CTES}
SELECT status, count(*) AS booking_count, {percent("count(*)", "sum(count(*)) OVER ()")} AS pct
FROM fact_bookings GROUP BY status
"""

BOOKINGS_BY_TYPE = f"""{TABLE_CTES}
SELECT booking_type, coalesce(booking_type, 'Sin tipo') AS label, {_BY_STATUS},
    count(*) FILTER (status = 'CANCELLED') AS cancelled
FROM fact_bookings GROUP BY booking_type
"""

BOOKINGS_PER_DAY = f"""{TABLE_CTES}
SELECT created_at::DATE AS created_day, {_BY_STATUS}
FROM fact_bookings WHERE created_at >= '2024-01-01' GROUP BY ALL
"""

TOP_BOOKING_USERS = f"""{TABLE_CTES}
SELECT user_id, handle, display_name, {_BY_STATUS}
FROM dim_users JOIN fact_bookings USING (user_id)
GROUP BY ALL ORDER BY booking_count DESC, user_id LIMIT 10
"""

BOOKING_EVENTS_BY_TYPE = """
SELECT event_type, count(*) AS event_count, count(DISTINCT booking_id) AS distinct_bookings
FROM booking_events WHERE event_type <> '' GROUP BY event_type
"""

SIGNUP_RETENTION = f"""{TABLE_CTES},
cohorts AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM dim_users
),
activity AS (
    SELECT sender_id AS user_id, created_at FROM fact_messages
    UNION ALL SELECT user_id, created_at FROM fact_reactions
)
SELECT cohort_week, ((created_at::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT user_id) AS active_users,
    {percent("active_users", "cohort_size")} AS retained_pct
FROM cohorts JOIN activity USING (user_id) WHERE created_at >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
"""
