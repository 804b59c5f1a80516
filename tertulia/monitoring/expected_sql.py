"""DuckDB reference SQL for the expected results of the monitoring queries."""

from tertulia.model.expected_sql import SNAPSHOT_TIME, TABLE_CTES, parsed

_USER_DATABASE = (
    "NOT regexp_matches(coalesce(labels['datname'], ''), '^(template|postgres$)')"
)
_CHAT_ROUTE = "labels['handler'] LIKE '/chats%'"
SERVER_ERROR = "labels['status'] LIKE '5__'"
_ROUTE = "coalesce(labels['endpoint'], labels['handler'])"
_STATUS = "coalesce(labels['status_code'], labels['status'])"
_ANY_CHAT_ROUTE = f"{_ROUTE} LIKE '/chats%'"


def _format_labels(labels: str, where: str = "true") -> str:
    entries = (
        f"list_filter(map_entries({labels}), lambda e: e.value IS NOT NULL AND {where})"
    )
    pairs = f"list_transform(list_sort({entries}), lambda e: e.key || '=' || e.value)"
    return f"coalesce(array_to_string({pairs}, ','), '')"


def _windows_sql(seconds: int) -> str:
    """Build SQL that collects the samples in the lookback window for each series and minute.

    Sample times are returned as ages, in seconds before that minute.
    """
    return f"""
    SELECT metric, instance, label_text, any_value(labels) AS labels, t, max(ts) AS sampled_at,
        list(value ORDER BY ts) AS vs,
        list((epoch_us(t) - epoch_us(ts))::DECIMAL(18, 0) * 0.000001 ORDER BY ts) AS ages
    FROM (
        SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS t FROM samples
    ) WHERE ts <= t AND ts > t - INTERVAL {seconds} SECONDS
    GROUP BY metric, instance, label_text, t"""


def _rates_sql(seconds: int) -> str:
    return f"""
    SELECT metric, instance, label_text, labels, t, len(vs) - 1 AS steps,
        list_sum(list_transform(
            range(1, len(vs)), lambda i: if(vs[i + 1] < vs[i], vs[i + 1], vs[i + 1] - vs[i])
        )) AS increase,
        ages[1] - ages[-1] AS span, {seconds} - ages[1] AS head, ages[-1] AS tail,
        if(head * steps < 1.1 * span, head, span / steps / 2) AS lead_gap,
        if(increase > 0, least(lead_gap, span * vs[1] / increase), lead_gap)
            + if(tail * steps < 1.1 * span, tail, span / steps / 2) AS gaps,
        increase * (span + gaps) / span / {seconds} AS rate
    FROM ({_windows_sql(seconds)}) WHERE len(vs) >= 2"""


SERIES_CTES = f"""
WITH finite AS (
    SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts), {_format_labels("labels")} AS label_text
    FROM metric_samples WHERE isfinite(value)
),
samples AS (
    SELECT metric, instance, label_text, any_value(labels) AS labels, ts, max(value) AS value
    FROM finite GROUP BY metric, instance, label_text, ts
),
gauges AS (SELECT *, vs[-1] AS value FROM ({_windows_sql(300)})),
rates AS ({_rates_sql(300)})"""

METRIC_INGEST = f"""{SERIES_CTES},
targets(job, service, target_type, database_name) AS (VALUES
    ('api', 'api', 'application', NULL),
    ('postgres-db', 'db', 'database', 'messaging'),
    ('postgres-dw', 'dw', 'database', 'warehouse'),
    ('postgres-metabase-db', 'metabase-db', 'database', 'metabase'),
    ('spark-master', 'spark-master', 'spark', NULL),
    ('metabase', 'metabase', 'application', NULL),
    ('node-exporter', 'node', 'system', NULL)
)
SELECT metric, job, instance, label_text, service, target_type, database_name,
    count(DISTINCT ts) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
    last(value ORDER BY ts, value) AS latest_value
FROM finite LEFT JOIN targets USING (job)
WHERE ts >= {SNAPSHOT_TIME} - INTERVAL 200 HOURS GROUP BY ALL
"""

COUNTER_RATES = f"""{SERIES_CTES}
SELECT metric, instance, label_text, t, rate FROM rates WHERE ends_with(metric, '_total')
"""

REQUEST_RATES = f"""{SERIES_CTES}
SELECT t, coalesce(labels['method'], '') AS method, coalesce(labels['handler'], '') AS handler,
    sum(rate) AS rate, count(*) AS series_count
FROM rates WHERE metric = 'http_requests_total' GROUP BY ALL
"""

SERVICE_TRAFFIC = f"""{SERIES_CTES.replace("isfinite(value)", "isfinite(value) AND job = 'api'")},
requests AS (FROM rates WHERE metric = 'http_requests_total')
SELECT 'requests' AS panel, '' AS method, '' AS route, t, sum(rate) AS rate FROM requests GROUP BY t
UNION ALL
SELECT 'errors', '', '', t, sum(rate) FROM requests
WHERE {_STATUS} LIKE '5__' GROUP BY t
UNION ALL
SELECT 'routes', coalesce(labels['method'], ''), coalesce({_ROUTE}, ''), t, sum(rate)
FROM requests GROUP BY ALL
"""

CHAT_ERROR_PERCENT = f"""{SERIES_CTES}
SELECT t, sum(rate) AS total_rate, coalesce(sum(rate) FILTER ({SERVER_ERROR}), 0) AS error_rate,
    100 * error_rate / nullif(total_rate, 0) AS error_pct
FROM rates WHERE metric = 'http_requests_total' AND {_CHAT_ROUTE} GROUP BY t
"""


def _quantiles_sql(buckets: str, by: str) -> str:
    """Build SQL for p50, p95 and p99 per ``t`` and ``by`` from the rates in ``buckets``."""
    quantile_exprs = ", ".join(
        f"""first(if(isinf(le), below, coalesce(below, 0) + (le - coalesce(below, 0))
            * ({quantile}::DOUBLE * total - under) / (n - under)) ORDER BY le)
            FILTER (n >= {quantile}::DOUBLE * total) AS {name}"""
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))
    )
    return rf"""
    SELECT t, {by}, {quantile_exprs} FROM (
        SELECT *, lag(le) OVER rising AS below, lag(n, 1, 0) OVER rising AS under,
            max(n) FILTER (le = 'inf') OVER (PARTITION BY t, {by}) AS total
        FROM (
            SELECT t, {by}, try_cast(labels['le'] AS DOUBLE) AS le, sum(rate) AS n FROM ({buckets})
            WHERE regexp_full_match(labels['le'], '\+Inf|[-+0-9.eE]+') AND le IS NOT NULL
            GROUP BY ALL
        ) WINDOW rising AS (PARTITION BY t, {by} ORDER BY le)
    ) WHERE total > 0 GROUP BY t, {by}"""


_REQUEST_BUCKETS = "FROM rates WHERE metric = 'http_request_duration_seconds_bucket'"

LATENCY_QUANTILES = SERIES_CTES + _quantiles_sql(
    f"SELECT *, coalesce(labels['handler'], '') AS handler {_REQUEST_BUCKETS}",
    "handler",
)

_LATENCY_SERIES = f"""
    SELECT 'request_latency' AS panel, '' AS legend, * {_REQUEST_BUCKETS}
    UNION ALL SELECT 'chat_request_latency', '', * {_REQUEST_BUCKETS} AND {_CHAT_ROUTE}
    UNION ALL
    SELECT 'report_latency', instance || '{{' || {_format_labels("labels", "e.key <> 'le'")} || '}}', *
    FROM rates WHERE metric = 'metabase_query_duration_seconds_bucket'"""

LATENCY_PANELS = f"""{SERIES_CTES}
SELECT panel, legend, t, p50, p95, p99 FROM ({_quantiles_sql(_LATENCY_SERIES, "panel, legend")})
"""

TRANSACTION_RATE = f"""{SERIES_CTES},
own AS (FROM rates WHERE {_USER_DATABASE})
SELECT instance, label_text, t, c.rate AS commit_rate, r.rate AS rollback_rate,
    c.rate + r.rate AS total_rate
FROM own c JOIN own r USING (instance, label_text, t)
WHERE c.metric = 'pg_stat_database_xact_commit' AND r.metric = 'pg_stat_database_xact_rollback'
"""

CACHE_HIT_RATIO = f"""{SERIES_CTES}
SELECT t, sum(rate) FILTER (metric = 'pg_stat_database_blks_hit') AS hit_rate,
    sum(rate) FILTER (metric = 'pg_stat_database_blks_read') AS read_rate,
    hit_rate / nullif(hit_rate + read_rate, 0) AS hit_ratio,
    CASE WHEN hit_ratio >= 0.95 THEN 'green' WHEN hit_ratio >= 0.8 THEN 'yellow'
        WHEN hit_ratio < 0.8 THEN 'red' END AS status
FROM rates WHERE {_USER_DATABASE} GROUP BY t HAVING hit_rate + read_rate IS NOT NULL
"""

CPU_PERCENT = f"""{SERIES_CTES}
SELECT t, count(*) AS series_count,
    100 - 100 * avg(if(vs[-1] < vs[-2], vs[-1], vs[-1] - vs[-2]) / (ages[-2] - ages[-1])) AS cpu_pct
FROM gauges WHERE metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle' AND len(vs) >= 2
GROUP BY t
"""

MEMORY_PERCENT = f"""{SERIES_CTES}
SELECT instance, label_text, t, 100 * (1 - a.value / nullif(b.value, 0)) AS memory_pct
FROM gauges a JOIN gauges b USING (instance, label_text, t)
WHERE a.metric = 'node_memory_MemAvailable_bytes' AND b.metric = 'node_memory_MemTotal_bytes'
"""

DATABASE_GAUGES = f"""{SERIES_CTES}
SELECT metric, instance, label_text, t, value, sampled_at FROM gauges
WHERE metric IN ('pg_stat_database_numbackends', 'pg_database_size_bytes') AND {_USER_DATABASE}
    OR metric = 'pg_stat_activity_count' AND labels['state'] = 'active'
    OR metric IN ('pg_stat_user_tables_n_dead_tup', 'pg_replication_lag')
"""

GAUGE_TOTALS = f"""{SERIES_CTES}
SELECT metric,
    coalesce(if(metric = 'websocket_active_connections', labels['chat_id'], ''), '') AS chat_label,
    t, sum(value) AS total, count(*) AS series_count,
    CASE WHEN metric NOT LIKE 'pg%' THEN NULL WHEN total >= 100 THEN 'red'
        WHEN total >= 50 THEN 'yellow' ELSE 'green' END AS status
FROM gauges
WHERE metric IN ('http_requests_in_progress', 'websocket_active_connections')
    OR metric = 'pg_stat_database_numbackends' AND {_USER_DATABASE}
GROUP BY metric, chat_label, t
"""

SERIES_SUMMARY = f"""{SERIES_CTES}
SELECT metric, instance, label_text, count(*) AS points, arg_max(value, t) AS latest_value,
    avg(value) AS mean_value, max(value) AS max_value
FROM gauges GROUP BY ALL
"""

_SERIES_LEGEND = "instance || '{' || label_text || '}'"


def _panel_sql(
    name: str, source: str, metric: str, legend: str = "''", where: str = "true"
) -> str:
    value_column = "value" if source == "gauges" else "rate"
    return f"""
    SELECT '{name}' AS panel, coalesce({legend}, '') AS legend, t, sum({value_column}) AS value
    FROM {source} WHERE metric = '{metric}' AND {where} GROUP BY ALL"""


_REQUESTS = ("rates", "http_requests_total")
_SOCKETS = ("rates", "websocket_connections_total")
_DELIVERIES = ("rates", "websocket_messages_sent_total")
_REPORTS = ("rates", "metabase_queries_total", _SERIES_LEGEND)

RATE_PANELS = f"{SERIES_CTES}, bursts AS ({_rates_sql(60)})" + " UNION ALL ".join(
    [
        _panel_sql("requests", *_REQUESTS),
        _panel_sql("requests_by_status", *_REQUESTS, _STATUS),
        _panel_sql("server_errors", *_REQUESTS, where=f"{_STATUS} LIKE '5__'"),
        _panel_sql("chat_requests", *_REQUESTS, where=_ANY_CHAT_ROUTE),
        _panel_sql("chat_requests_by_route", *_REQUESTS, _ROUTE, _ANY_CHAT_ROUTE),
        _panel_sql("socket_connections_by_status", *_SOCKETS, "labels['status']"),
        _panel_sql("socket_deliveries", *_DELIVERIES),
        _panel_sql("socket_deliveries_by_chat", *_DELIVERIES, "labels['chat_id']"),
        _panel_sql("report_queries", *_REPORTS),
        _panel_sql("report_errors", *_REPORTS, "labels['status'] = 'error'"),
        _panel_sql(
            "dashboard_views", "rates", "metabase_dashboard_views_total", _SERIES_LEGEND
        ),
        _panel_sql(
            "report_queries_last_minute",
            "bursts",
            "metabase_queries_total",
            _SERIES_LEGEND,
        ),
    ]
)

GAUGE_PANELS = SERIES_CTES + " UNION ALL ".join(
    [
        _panel_sql("requests_served", "gauges", "http_requests_total"),
        _panel_sql("open_sockets", "gauges", "websocket_active_connections"),
        _panel_sql(
            "report_sessions", "gauges", "metabase_active_sessions", _SERIES_LEGEND
        ),
        _panel_sql(
            "report_connections",
            "gauges",
            "metabase_database_connections_active",
            _SERIES_LEGEND,
        ),
        _panel_sql(
            "cluster_applications", "gauges", "spark_master_apps_active", _SERIES_LEGEND
        ),
        _panel_sql("cluster_workers", "gauges", "spark_master_workers", _SERIES_LEGEND),
        _panel_sql(
            "cluster_free_cores",
            "gauges",
            "spark_master_cores_available",
            _SERIES_LEGEND,
        ),
        _panel_sql(
            "cluster_free_memory",
            "gauges",
            "spark_master_memory_available_bytes",
            _SERIES_LEGEND,
        ),
        _panel_sql(
            "worker_memory", "gauges", "spark_worker_memory_used_bytes", _SERIES_LEGEND
        ),
        _panel_sql("worker_cores", "gauges", "spark_worker_cores_used", _SERIES_LEGEND),
        _panel_sql(
            "application_executors",
            "gauges",
            "spark_application_executor_count",
            _SERIES_LEGEND,
        ),
        _panel_sql(
            "job_duration", "gauges", "spark_job_duration_seconds", _SERIES_LEGEND
        ),
    ]
)

STRUCTURE_APP_LOGS = rf"""{TABLE_CTES},
split AS (
    SELECT log_id, ts, string_split(regexp_replace(
        coalesce(if(json_valid(line), line, NULL) ->> '$.log', line), '\n\z', ''
    ), ' - ') AS pieces, replace(pieces[1], ',', '.') AS clock
    FROM logs WHERE service = 'api'
)
SELECT log_id, ts,
    if(regexp_full_match(pieces[1], '.{{10}} .{{8}},\d\d\d'), {parsed("clock")}, NULL) AS logged_at,
    pieces[2] AS logger, pieces[3] AS level, array_to_string(pieces[4:], ' - ') AS message
FROM split WHERE len(pieces) >= 4 AND pieces[3] IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')
"""

SELECT_LOGS = f"""{TABLE_CTES}
SELECT log_id, service,
    (row_number() OVER (PARTITION BY service ORDER BY ts DESC, log_id DESC))::INT AS line_no,
    ts, line
FROM logs WHERE service IN ('api', 'db', 'dw', 'spark-master', 'spark-worker', 'metabase')
    AND ts >= arrived_at - INTERVAL 168 HOURS
QUALIFY line_no <= 1000
"""
