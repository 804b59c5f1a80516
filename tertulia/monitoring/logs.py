"""Route, parse and filter container logs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    map_from_entries,
    pmod,
    regexp_replace,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tertulia.functions.json_text import with_json_object
from tertulia.functions.logic import case_when
from tertulia.functions.times import to_micros, micros_between, parse_time
from tertulia.operators.ordered import first_per_group

MAX_LOG_AGE = timedelta(hours=168)

API = "api"

# Maps each log job to the services it collects logs from.
LOG_JOBS = {
    API: ("api",),
    "postgres": ("db", "dw", "metabase-db", "temporal-postgres"),
    "spark": ("spark-master", "spark-worker"),
    "metabase": ("metabase",),
    "temporal": ("temporal", "etl-worker"),
}

WATCHED_SERVICES = ("api", "db", "dw", "spark-master", "spark-worker", "metabase")
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")

_ATTRS = {"attrs": "struct<tag: string, level: string, message: string>"}
_LOG_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\z"


def is_stale() -> Column:
    """Return whether a log line was older than ``MAX_LOG_AGE`` on arrival."""
    return micros_between("ts", "arrived_at") > to_micros(MAX_LOG_AGE)


def route_logs_to_jobs(logs: DataFrame) -> DataFrame:
    """Filter logs to the services in ``LOG_JOBS`` and add the matching ``job`` column."""
    services = [service for members in LOG_JOBS.values() for service in members]
    job = case_when(
        (col("service").isin(*members), job) for job, members in LOG_JOBS.items()
    )
    return logs.where(col("service").isin(services)).withColumns(
        {"job": job, "container": regexp_replace("container", r"\A/", "")}
    )


def parse_json_logs(logs: DataFrame) -> DataFrame:
    """Parse ``stream``, ``level``, ``tag`` and ``message`` from each line's nested JSON.

    Level and tag are only set for API logs. A missing message falls back to the raw line.
    """
    outer_parsed = with_json_object(
        logs, "outer", "line", {"log": "string", "stream": "string"}
    )
    is_api = col("job") == API
    return (
        with_json_object(outer_parsed, "inner", "outer.log", _ATTRS)
        .withColumns(
            {
                "stream": col("outer.stream"),
                "level": when(is_api, col("inner.attrs.level")),
                "tag": when(is_api, col("inner.attrs.tag")),
                "message": coalesce("inner.attrs.message", "line"),
            }
        )
        .drop("outer", "inner")
    )


def structure_app_logs(logs: DataFrame) -> DataFrame:
    """Parse the API's ``time - logger - level - message`` lines into columns; drop other lines."""
    api_logs = logs.where(col("service") == API)
    lines = with_json_object(api_logs, "outer", "line", {"log": "string"})
    text = regexp_replace(coalesce("outer.log", "line"), r"\n\z", "")
    time, logger, level, message = (get("pieces", index) for index in range(4))
    iso_time = when(time.rlike(_LOG_TIMESTAMP_PATTERN), translate(time, ",", "."))
    return (
        lines.withColumn("pieces", split(text, " - ", 4))
        .where(level.isin(*LEVELS) & message.isNotNull())
        .select(
            "log_id",
            "ts",
            iso_time.alias("logged_at"),
            logger.alias("logger"),
            level.alias("level"),
            message.alias("message"),
        )
        .withColumn("logged_at", parse_time("logged_at"))
        .distinct()
    )


def _prefilter_recent_logs(logs: DataFrame, limit: int) -> DataFrame:
    """Return candidates for each service's latest ``limit`` lines without shuffling log text.

    Lines are hash-bucketed by ID, so duplicates never span buckets. If ``limit`` buckets each have
    a line at or after some timestamp, all earlier lines can safely be dropped.
    """
    bucket = pmod(xxhash64("log_id"), 2 * limit)
    bucket_max_ts = logs.groupBy("service", bucket.alias("cell")).agg(
        F.max("ts").alias("cutoff")
    )
    cutoffs = (
        first_per_group(bucket_max_ts, ["service"], [desc("cutoff"), "cell"], limit)
        .where(col("position") == limit)
        .agg(map_from_entries(collect_list(struct("service", "cutoff"))))
    )
    # One map entry per selected service. A scalar subquery filters at the scan and avoids a join.
    cutoff = cutoffs.scalar()[col("service")]
    return logs.where(col("ts") >= coalesce(cutoff, "ts"))


def select_logs(
    logs: DataFrame, services: Sequence[str] = WATCHED_SERVICES, limit: int = 1000
) -> DataFrame:
    """Return the latest ``limit`` non-stale lines per service, numbered newest first."""
    accepted = logs.where(col("service").isin(*services) & ~is_stale())
    lines = (
        _prefilter_recent_logs(accepted, limit)
        .select("log_id", "service", "ts", "line")
        .distinct()
    )
    latest = first_per_group(lines, ["service"], [desc("ts"), desc("log_id")], limit)
    return latest.select(
        "log_id", "service", col("position").alias("line_no"), "ts", "line"
    )
