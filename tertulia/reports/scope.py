"""Dashboard filters, applied once to the star schema so that every report honours them."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tertulia.functions.times import created_since, created_until
from tertulia.model.star import (
    FACT_BOOKING_EVENTS,
    FACT_BOOKINGS,
    FACT_MESSAGES,
    FACT_REACTIONS,
)
from tertulia.model.table import Table
from tertulia.operators.joins import skew_aware_join
from tertulia.sources.star import Star


@dataclass(frozen=True)
class Scope:
    """Optional filters on date range (inclusive), chats (``chat_id``) and users (``user_id``).

    The date range filters each fact table on its own date. Chat and user filters apply to every
    table that references a chat or user. Messages are attributed to their sender, reactions to
    their message's chat, and events to their booking.
    """

    first_day: date | None = None
    last_day: date | None = None
    chats: DataFrame | None = None
    users: DataFrame | None = None

    def apply(self, star: Star) -> Star:
        return star.narrowed(partial(self._scan, star))

    def _scan(self, star: Star, table: Table) -> DataFrame:
        df = self._owned(star, table)
        if table.day and self.first_day:
            df = df.where(created_since(self.first_day))
        if table.day and self.last_day:
            df = df.where(created_until(self.last_day))
        return df

    def _owned(self, star: Star, table: Table) -> DataFrame:
        df = star.scan(table)
        if self.chats is None and self.users is None:
            return df
        if table is FACT_BOOKING_EVENTS:
            booking_ids = self._owned(star, FACT_BOOKINGS).select("booking_id")
            return skew_aware_join(df, booking_ids, "booking_id", "semi")
        if (
            table is FACT_REACTIONS
            and self.chats is not None
            and "chat_id" not in df.columns
        ):
            message_ids = (
                self._of_chats(star.scan(FACT_MESSAGES)).select("message_id").distinct()
            )
            df = skew_aware_join(df, message_ids, "message_id", "semi")
        return self._of_users(self._of_chats(df))

    def _of_chats(self, df: DataFrame) -> DataFrame:
        if self.chats is None or "chat_id" not in df.columns:
            return df
        return skew_aware_join(
            df, self.chats.select("chat_id").distinct(), "chat_id", "semi"
        )

    def _of_users(self, df: DataFrame) -> DataFrame:
        join_key = "sender_id" if "sender_id" in df.columns else "user_id"
        if self.users is None or join_key not in df.columns:
            return df
        user_ids = self.users.select(col("user_id").alias(join_key)).distinct()
        return skew_aware_join(df, user_ids, join_key, "semi")
