"""CLI entry points for the jobs. Each function's parameters become its command-line options."""

import inspect
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

from tertulia.bookings import rules
from tertulia.bookings.opening import create_bookings
from tertulia.catalog import discover_queries
from tertulia.model.service import (
    API_PAGES,
    MAX_PAGE_SIZE,
    MESSAGES,
    METRIC_SAMPLES,
    REACTIONS,
    USER_ACTIONS,
)
from tertulia.model.star import FACT_MESSAGES
from tertulia.monitoring import ingest, panels, signals
from tertulia.monitoring.series import Grid
from tertulia.plans import (
    database_sync,
    full,
    incremental,
    listings,
    plain,
    reloads,
    targeted,
)
from tertulia.plans.reconcile import reconcile as reconcile_star
from tertulia.reports.dashboards import refresh_dashboards
from tertulia.reports.scope import Scope
from tertulia.runtime import written
from tertulia.service import accounts, chats, deletes, messages, reactions
from tertulia.sources import rest
from tertulia.sources.database import Database
from tertulia.sources.recorded import RecordedService
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming.jobs import STREAMS

BOOKING_RULES = {
    "keyword": lambda df, _: rules.build_keyword_requests(df),
    "detailed": rules.detailed_requests,
    "all": rules.classified_requests,
}

SIGNALS = {
    signal.__name__: signal
    for signal in (
        signals.counter_rates,
        signals.request_rates,
        signals.service_traffic,
        signals.server_error_rate,
        signals.chat_error_percent,
        signals.latency_quantiles,
        signals.transaction_rate,
        signals.cache_hit_ratio,
        signals.cpu_percent,
        signals.memory_percent,
        signals.database_gauges,
        signals.gauge_totals,
        signals.series_summary,
        panels.rate_panels,
        panels.gauge_panels,
        panels.latency_panels,
    )
}


def _open_source(spark: SparkSession, source: str) -> Snapshot | Database:
    return (
        Database(spark, source)
        if source.startswith("jdbc:")
        else Snapshot(spark, source)
    )


def _load_star(spark: SparkSession, warehouse: str) -> Star:
    return Star(Warehouse(spark, warehouse, read_only=True).read)


def _build_id_df(
    spark: SparkSession, name: str, ids: list[int] | None
) -> DataFrame | None:
    return spark.range(1).select(explode(lit(ids)).alias(name)) if ids else None


def _next_fetch_id(snapshot: Snapshot) -> int:
    if not snapshot.has(API_PAGES):
        return 1
    max_id = greatest(F.max("fetch_id"), F.max("listing_id"), lit(0))
    return snapshot.read(API_PAGES).agg(max_id).first()[0] + 1


def queries(spark: SparkSession) -> DataFrame:
    """List the named queries."""
    query_docs = [
        (name, inspect.getdoc(function))
        for name, function in discover_queries().items()
    ]
    return spark.createDataFrame(query_docs, "name string, purpose string")


def query(spark: SparkSession, name: str, snapshot: str) -> DataFrame:
    """Run a named query over a snapshot."""
    return discover_queries()[name](spark, snapshot)


def sql(spark: SparkSession, statement: str, warehouse: str) -> DataFrame:
    """Run Spark SQL over the warehouse's star schema."""
    _load_star(spark, warehouse).register_views()
    return spark.sql(statement)


def extract(
    spark: SparkSession,
    api: str,
    snapshot: str,
    page_size: int = MAX_PAGE_SIZE,
    connections: int = rest.Api.connections,
) -> DataFrame:
    """Append all of the service's API listings to a snapshot, and report any incomplete ones."""
    target = Snapshot(spark, snapshot)
    pages = rest.extract(
        spark, rest.Api(api, page_size, connections), _next_fetch_id(target)
    )
    target.append(API_PAGES, pages, "entity")
    return listings.listing_outcomes(pages).where(~col("complete"))


def load_pages(
    spark: SparkSession,
    api: str,
    plan: str,
    snapshot: str,
    warehouse: str,
    run_time: datetime,
    cutoff: datetime | None = None,
    page_size: int = MAX_PAGE_SIZE,
    connections: int = rest.Api.connections,
) -> DataFrame:
    """Fetch the planned message pages and their reactions into a snapshot, and merge them."""
    archive = Snapshot(spark, snapshot)
    target = Warehouse(spark, warehouse)
    client = rest.Api(api, page_size, connections)
    plan_df = spark.read.parquet(plan)
    service = rest.LiveService(client, _next_fetch_id(archive))
    pages = written(service.message_pages(plan_df, page_size, cutoff))
    archive.append(API_PAGES, pages)
    outcomes = targeted.load_planned_pages(
        RecordedService(pages), plan_df, target, run_time
    )

    reaction_pages = written(
        rest.extract_reactions(client, pages, _next_fetch_id(archive))
    )
    archive.append(API_PAGES, reaction_pages)
    targeted.load_reaction_lists(reaction_pages, target, run_time)
    return outcomes


def full_load(
    spark: SparkSession, snapshot: str, warehouse: str, run_time: datetime
) -> DataFrame:
    """Load all seven entities from the snapshot's API pages."""
    pages = Snapshot(spark, snapshot).read(API_PAGES)
    return full.full_load(pages, Warehouse(spark, warehouse), run_time)


def incremental_load(
    spark: SparkSession,
    snapshot: str,
    warehouse: str,
    run_time: datetime,
    since: str | None = None,
) -> DataFrame:
    """Merge new and updated records from the snapshot's API pages, and advance the watermarks."""
    pages = Snapshot(spark, snapshot).read(API_PAGES)
    return incremental.incremental_load(
        pages, Warehouse(spark, warehouse), run_time, since
    )


def basic_load(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Copy users, chats, members and messages without validation."""
    return plain.basic_load(
        _open_source(spark, source).star(), Warehouse(spark, warehouse)
    )


def backfill(
    spark: SparkSession,
    source: str,
    warehouse: str,
    chat_id: int,
    first_page: int = 1,
    last_page: int = 1,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Reload a range of one chat's message pages, newest first, with their reactions."""
    service = _open_source(spark, source)
    return reloads.backfill_chat_pages(
        service.read(MESSAGES),
        service.read(REACTIONS),
        Warehouse(spark, warehouse),
        chat_id=chat_id,
        first_page=first_page,
        last_page=last_page,
        page_size=page_size,
    )


def reload_chats(
    spark: SparkSession,
    snapshot: str,
    warehouse: str,
    chat_ids: list[int] | None = None,
) -> DataFrame:
    """Reload the given chats, defaulting to those with failed fetches."""
    read = Snapshot(spark, snapshot).read
    chat_ids_df = _build_id_df(spark, "chat_id", chat_ids)
    if chat_ids_df is None:
        chat_ids_df = reloads.chats_with_failed_fetches(read(API_PAGES))
    target = Warehouse(spark, warehouse)
    return reloads.reload_chats(read(MESSAGES), read(REACTIONS), target, chat_ids_df)


def apply_requests(
    spark: SparkSession, snapshot: str, warehouse: str, batch: str
) -> None:
    """Apply the snapshot's client requests one type at a time: logins first and deletes last."""
    actions = Snapshot(spark, snapshot).read(USER_ACTIONS)
    target = Warehouse(spark, warehouse)
    for job in (
        accounts.register_users,
        chats.create_chats,
        messages.append_messages,
        reactions.apply_reaction_requests,
        reactions.toggle_reactions,
        deletes.delete_cascade,
    ):
        job(actions, target, batch)


def book(
    spark: SparkSession,
    warehouse: str,
    rule: str,
    run_time: datetime,
    confirm: bool = False,
) -> DataFrame:
    """Create bookings for the warehouse's unbooked messages that match a rule."""
    target = Warehouse(spark, warehouse)
    requests = BOOKING_RULES[rule](target.read(FACT_MESSAGES), run_time)
    return create_bookings(requests, target, run_time, confirm=confirm)


def dashboards(
    spark: SparkSession,
    warehouse: str,
    reports: str,
    run_time: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
    chat_ids: list[int] | None = None,
    user_ids: list[int] | None = None,
) -> DataFrame:
    """Refresh all dashboard reports as of the run date, with optional filters."""
    id_filters = _build_id_df(spark, "chat_id", chat_ids), _build_id_df(
        spark, "user_id", user_ids
    )
    star = Scope(first_day, last_day, *id_filters).apply(_load_star(spark, warehouse))
    return refresh_dashboards(star, Warehouse(spark, reports), run_time.date())


def reconcile(
    spark: SparkSession, snapshot: str, warehouse: str, reports: str
) -> DataFrame:
    """Compare the warehouse with the snapshot's API pages, and list the mismatched keys."""
    pages = Snapshot(spark, snapshot).read(API_PAGES)
    return reconcile_star(
        pages, _load_star(spark, warehouse), Warehouse(spark, reports)
    )


def sync_database(spark: SparkSession, origin: str, url: str) -> DataFrame:
    """Upsert changed rows from a warehouse or the service's database into the reporting database."""
    if origin.startswith("jdbc:"):
        return database_sync.sync_from_service(
            Database(spark, origin), Database(spark, url)
        )
    return database_sync.sync_database(_load_star(spark, origin), Database(spark, url))


def ingest_metrics(
    spark: SparkSession, snapshot: str, warehouse: str, run_time: datetime
) -> None:
    """Ingest the snapshot's metric samples, and delete expired samples from the warehouse."""
    samples = Snapshot(spark, snapshot).read(METRIC_SAMPLES)
    ingest.ingest_metrics(samples, Warehouse(spark, warehouse), run_time)


def monitor(
    spark: SparkSession,
    signal: str,
    warehouse: str,
    run_time: datetime,
    hours: float = 1.0,
) -> DataFrame:
    """Evaluate a signal over the stored samples, for each minute of the lookback window."""
    samples = ingest.read_samples(Warehouse(spark, warehouse, read_only=True))
    return SIGNALS[signal](
        samples, Grid(start=run_time - timedelta(hours=hours), end=run_time)
    )


def stream(
    spark: SparkSession,
    job: str,
    snapshot: str,
    warehouse: str,
    every: str | None = None,
) -> None:
    """Run a streaming job over the files that arrive in a snapshot."""
    STREAMS[job](
        Snapshot(spark, snapshot), Warehouse(spark, warehouse), every
    ).awaitTermination()


COMMANDS = (
    queries,
    query,
    sql,
    extract,
    load_pages,
    full_load,
    incremental_load,
    basic_load,
    backfill,
    reload_chats,
    apply_requests,
    book,
    dashboards,
    reconcile,
    sync_database,
    ingest_metrics,
    monitor,
    stream,
)
