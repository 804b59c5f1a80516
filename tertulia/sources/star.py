"""Read access to the star schema, independent of the underlying source."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import cache, partial, wraps
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tertulia.model.entities import ENTITY_BY_TABLE
from tertulia.model.star import (
    BRIDGE_CHAT_MEMBERS,
    DIM_CHATS,
    DIM_USERS,
    FACT_BOOKING_EVENTS,
    FACT_BOOKINGS,
    FACT_MESSAGES,
    FACT_REACTIONS,
    STAR_TABLES,
)
from tertulia.model.table import Table
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import run_in_parallel, scratch_folder, written
from tertulia.sources.files import Files

Scan = Callable[[Table], DataFrame]
Summary = Callable[["Star"], DataFrame]


def summary(build: Summary) -> Summary:
    """Mark an intermediate result used by several reports, so a ``shared`` star computes it once.

    On any other star it is inlined in the report's query plan, where unused joins are pruned.
    """
    return wraps(build)(lambda star: star.summarised(build))


def with_message_chat(
    reactions: DataFrame, messages: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the message's ``chat_id`` to each reaction. ``messages`` must be unique by id."""
    return skew_aware_join(
        reactions, messages.select("message_id", "chat_id"), "message_id", how
    )


class Star:
    """The seven star schema tables, unique by key. ``Star(warehouse.read)`` reads a warehouse.

    Each table's files are listed once, so all queries built from one ``Star`` see the same data.

    Args:
        scan: Function that returns the rows of a table.
        repeated: Tables for which ``scan`` may return duplicate rows.
        texts: Function that returns the messages with their bodies, if ``scan`` omits them.
    """

    def __init__(
        self, scan: Scan, repeated: Collection[Table] = (), texts: Scan | None = None
    ):
        self.scan = cache(scan)
        self._repeated = repeated
        self._texts = texts or self.scan

    @classmethod
    def of_service(cls, read_source: Scan, repeated: Collection[Table] = ()) -> "Star":
        """Create a star schema view of the service tables returned by ``read_source``."""

        def scan(table: Table) -> DataFrame:
            entity = ENTITY_BY_TABLE[table]
            return entity.to_star(read_source(entity.source))

        return cls(scan, repeated)

    def rows(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Return the rows of ``table``, applying ``predicate`` at the scan, before deduplication."""
        df = (
            self.scan(table) if predicate is None else self.scan(table).where(predicate)
        )
        return df.dropDuplicates(list(table.key)) if table in self._repeated else df

    def full_rows(self, table: Table) -> DataFrame:
        """Return ``rows`` with all warehouse columns, adding the ``chat_id`` source reactions lack."""
        df = self.rows(table)
        if table is FACT_REACTIONS and "chat_id" not in df.columns:
            return with_message_chat(df, self.messages())
        return df

    def users(self) -> DataFrame:
        return self.rows(DIM_USERS)

    def chats(self) -> DataFrame:
        return self.rows(DIM_CHATS)

    def members(self) -> DataFrame:
        return self.rows(BRIDGE_CHAT_MEMBERS)

    def messages(self, predicate: Column | None = None) -> DataFrame:
        return self.rows(FACT_MESSAGES, predicate)

    def reactions(self, predicate: Column | None = None) -> DataFrame:
        return self.rows(FACT_REACTIONS, predicate)

    def bookings(self) -> DataFrame:
        """Return valid bookings. A load would reject those without a status or creation time."""
        return self.rows(
            FACT_BOOKINGS, (col("status") != "") & col("created_at").isNotNull()
        )

    def booking_events(self) -> DataFrame:
        """Return valid booking events. A load would reject those without a type."""
        return self.rows(FACT_BOOKING_EVENTS, col("event_type") != "")

    def bodies(self) -> DataFrame:
        """Return ``message_id`` and ``body`` directly from the scan, without deduplication."""
        return self._texts(FACT_MESSAGES).select("message_id", "body")

    def summarised(self, build: Summary) -> DataFrame:
        return build(self)

    def narrowed(self, scan: Scan) -> "Star":
        """Return a star backed by ``scan``, which must return a subset of this star's rows."""
        return Star(scan, self._repeated, self._texts)

    @contextmanager
    def shared(self) -> Iterator["Star"]:
        """Yield a star optimized for reuse across reports, valid within the ``with`` block.

        All table files are listed up front. Tables with duplicates are deduplicated once into
        scratch files, without message bodies; the rest are cheaper to read in place. Each
        ``summary`` is also materialized to the scratch folder on first use.
        """
        tables = {table: self.rows(table) for table in STAR_TABLES}
        spark = tables[DIM_USERS].sparkSession
        folder = scratch_folder(spark, "star")

        def deduplicate(table: Table) -> None:
            tables[table] = written(
                tables[table].drop("body"), f"{folder}/{table.name}"
            )

        try:
            run_in_parallel(
                spark, *(partial(deduplicate, table) for table in self._repeated)
            )
            yield _SharedStar(tables.__getitem__, self._texts, folder)
        finally:
            Files(spark, folder).remove(folder)

    def register_views(self) -> None:
        """Register the tables as temp views for ``spark.sql`` under their warehouse names."""
        for table in STAR_TABLES:
            table.project(self.full_rows(table)).createOrReplaceTempView(table.name)


class _SharedStar(Star):
    """A star that materializes its summaries in ``folder`` for reuse by concurrent reports."""

    def __init__(self, scan: Scan, texts: Scan, folder: str):
        super().__init__(scan, texts=texts)
        self._folder = folder
        self._turns: dict[Summary, Lock] = {}
        self._summaries: dict[Summary, DataFrame] = {}

    def summarised(self, build: Summary) -> DataFrame:
        with self._turns.setdefault(build, Lock()):
            if build not in self._summaries:
                path = f"{self._folder}/{build.__name__}-{uuid4().hex}"
                self._summaries[build] = written(build(self), path)
        return self._summaries[build]
