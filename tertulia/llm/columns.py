"""Text column expressions, and helpers for joining per-row results back to full documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tertulia.functions.logic import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Null becomes an empty string."""
    text = null_to_empty(text)
    # For pure ASCII, ``lower`` gives the same result as ``translate`` and is many times faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def row_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, to allow duplicate or null ids."""
    return struct("doc_id", xxhash64(*columns).alias("content")).alias("row_key")


def repeat_documents(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate each full document row by the count for its ``row_key`` in ``copy_counts``.

    ``copy_counts`` must have at most one row per key. ``docs`` is first deduplicated on ``key``.
    """
    # Flat join keys let the join reuse the deduplication shuffle; a struct key would add another.
    join_keys = {"id": zeroifnull("row_key.doc_id"), "digest": xxhash64("row_key")}
    keyed_docs = docs.select(key, struct("*").alias("doc")).withColumns(join_keys)
    positive_counts = copy_counts.where(col("copies") > 0).withColumns(join_keys)
    return (
        keyed_docs.dropDuplicates(list(join_keys))
        .join(positive_counts, list(join_keys))
        .select("doc", explode(sequence(lit(1), "copies")))
        .select("doc.*")
    )
