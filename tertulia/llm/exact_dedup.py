"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame APIs.

The leading bits of a text's 64-bit hash key select a *directory* slot, which points to a *bucket*:
a key range stored as a folder of Parquet pages. A bucket that exceeds its capacity splits on its
next bit, and the directory doubles if its depth does not yet cover that bit. Each bucket is
assigned to an *owner* task, which chains the distinct texts for a key and compares them byte by
byte, so a hash collision never merges two texts.

Splitting cannot separate duplicates of the same text. A bucket that overflows with duplicates is
salted across several owners, and only one copy per owner is compared again in a second pass.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    desc,
    explode,
    get,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tertulia.llm.columns import ascii_lower, null_to_empty
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import scratch_folder, size_setting_bytes
from tertulia.sources.files import Files

# Caps the directory at about a million slots. Buckets at this depth are salted instead of split.
MAX_DEPTH = 20
# Smaller buckets are not worth the overhead of a task, a folder and a file each.
MIN_BUCKET_BYTES = 8 << 20

_ROW_OVERHEAD_BYTES = 100
_PAGE_SCHEMA = (
    "owner int, key bigint, link int, shared boolean, is_new boolean, doc_id bigint, "
    "keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
)
_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _bucket_at(depth: int) -> Column:
    """Return the id of the bucket at ``depth`` whose range contains ``key``."""
    return shiftrightunsigned("key", 64 - depth) + (1 << depth) if depth else lit(1)


def _int_array(values: Iterable[int]) -> Column:
    """Build a constant array from a single string to avoid one JVM call per value."""
    return F.split(lit(",".join(map(str, values))), ",").cast("array<int>")


@dataclass
class BucketDirectory:
    """Maps each slot to a bucket, and each bucket to the generation that wrote its pages.

    A bucket id is a 1 bit followed by the key prefix, so ``b`` splits into ``2b`` and ``2b + 1``.
    """

    slots: list[int] = field(default_factory=lambda: [1])
    written_in: dict[int, str] = field(default_factory=dict)

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def split(self, bucket: int) -> None:
        """Split ``bucket`` in two, unless it has already been split."""
        local_depth = bucket.bit_length() - 1
        if local_depth == self.depth:
            self.slots = [target for target in self.slots for _ in range(2)]
        half = 1 << (self.depth - local_depth - 1)
        start = 2 * bucket * half - len(self.slots)
        if self.slots[start] == bucket:
            self.slots[start : start + 2 * half] = [2 * bucket] * half + [
                2 * bucket + 1
            ] * half
            self.written_in.pop(bucket, None)

    def look_up(self, value_fn: Callable[[int], int] = int) -> Column:
        """Look up the bucket id for ``key``, optionally mapped through ``value_fn``."""
        slot = _bucket_at(self.depth) - len(self.slots)
        return get(_int_array(map(value_fn, self.slots)), slot.cast("int"))


class HashIndex:
    """A hash index persisted in ``folder`` that stores one full row per distinct text.

    Texts are duplicates if they match after lowercasing A-Z; null is treated as empty. The row with
    the largest ``doc_id`` in each duplicate group is kept. Null ids sort lowest, and exactly one
    row is kept when several have the same id and text.

    An insert rewrites only the affected buckets as a new generation and commits the directory last,
    so an interrupted insert leaves the index unchanged. Concurrent writers are not supported.

    Args:
        bucket_bytes: Bucket capacity. Defaults to the session's advisory partition size, but at
            least ``MIN_BUCKET_BYTES``. Should exceed one millionth of the corpus size.
        key_of: 64-bit hash function for normalized text. Must not change for a given folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int | None = None,
        key_of: Callable[[Column], Column] = xxhash64,
    ):
        self._spark = spark
        self._folder = folder
        self._key_of = key_of
        self._files = Files(spark, folder)
        advisory_bytes = size_setting_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        self._capacity = bucket_bytes or max(advisory_bytes, MIN_BUCKET_BYTES)
        self._load()

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert ``docs`` and return a deduplication result for each input row.

        ``docs`` must have the same columns as earlier inserts. Each result has the ``doc_id``, the
        ``keep_id`` of the retained row, the ``group_size`` across all inserts, a ``kept`` flag and
        the ``text_sha256`` of the normalized text. Full texts are compared and shuffled once. Empty
        input produces an empty result.
        """
        self._load()
        self._columns = docs.schema
        df = docs.select(
            struct("*").alias("doc"),
            self._key_of(ascii_lower("text")).cast("bigint").alias("key"),
            lit(1).cast("bigint").alias("group_size"),
            lit(True).alias("is_new"),
        )
        existing = self._pages(self._touched_buckets(df)).where("kept")
        df = df.unionByName(
            existing.withColumn("is_new", lit(False)).select(*df.columns)
        )

        oversized = self._overfull_ranges(df)
        for stats in oversized:
            if (
                stats.divisible > self._capacity
                and stats.bucket.bit_length() <= MAX_DEPTH
            ):
                self.directory.split(stats.bucket)
        n_owners = {
            stats.bucket: math.ceil(stats.bytes / self._capacity) for stats in oversized
        }

        generation = f"{self._n_generations + 1:06d}-{uuid4().hex}"
        pages_dir = f"{self._folder}/{generation}/pages"
        _build_hash_chains(self._dealt_to_owners(df, n_owners)).write.partitionBy(
            "bucket"
        ).parquet(pages_dir)
        partitions = (
            path.rpartition("/")[2].partition("=")
            for path in self._files.children(pages_dir)
        )
        rewritten = [
            int(bucket) for column, _, bucket in partitions if column == "bucket"
        ]
        self.directory.written_in.update(dict.fromkeys(rewritten, generation))
        self._save(generation)
        return (
            _reconcile_shared_buckets(self._pages(rewritten))
            .where("is_new")
            .select(*_RESULT_COLUMNS)
        )

    def documents(self) -> DataFrame:
        """Return the deduplicated rows from all inserts, with their original columns."""
        return (
            _reconcile_shared_buckets(self._pages(self.directory.written_in))
            .where("kept")
            .select("doc.*")
        )

    def _touched_buckets(self, df: DataFrame) -> list[int]:
        if not self.directory.written_in:
            return []
        bucket_rows = df.select(self.directory.look_up()).distinct().collect()
        return [
            bucket for (bucket,) in bucket_rows if bucket in self.directory.written_in
        ]

    def _overfull_ranges(self, df: DataFrame) -> list[Row]:
        """Return the key ranges at any depth whose ``bytes`` exceed the capacity, widest first.

        Each key contributes at most a quarter of the capacity to ``divisible``. Otherwise a hot key
        would repeatedly double the directory without reducing the skew.
        """
        row_bytes = octet_length(null_to_empty("doc.text")) + _ROW_OVERHEAD_BYTES
        sum_exprs = [F.sum(name).alias(name) for name in ("bytes", "divisible")]
        prefixes = array(
            *(shiftright("bucket", shift) for shift in range(MAX_DEPTH + 1))
        )
        range_sizes = (
            df.groupBy("key")
            .agg(F.sum(row_bytes).alias("bytes"))
            .withColumn("divisible", least("bytes", lit(self._capacity // 4)))
            .groupBy(_bucket_at(MAX_DEPTH).alias("bucket"))
            .agg(*sum_exprs)
            .withColumn("bucket", explode(prefixes))
            .groupBy("bucket")
            .agg(*sum_exprs)
        )
        return sorted(range_sizes.where(col("bytes") > self._capacity).collect())

    def _dealt_to_owners(self, df: DataFrame, n_owners: Mapping[int, int]) -> DataFrame:
        counts = {bucket: n_owners.get(bucket, 1) for bucket in self.directory.slots}
        owner_offsets = dict(
            zip(counts, accumulate(counts.values(), initial=0), strict=False)
        )
        # The partition id spreads equal or null ids and, unlike a row number, is stable on retry.
        salt = pmod(
            F.hash("doc.doc_id").cast("bigint") + spark_partition_id(), "n_owners"
        )
        return (
            df.withColumn("bucket", self.directory.look_up())
            .withColumn("n_owners", self.directory.look_up(counts.get))
            .withColumn(
                "owner", self.directory.look_up(owner_offsets.get) + salt.cast("int")
            )
            .repartitionById(sum(counts.values()), "owner")
        )

    def _pages(self, buckets: Iterable[int]) -> DataFrame:
        paths = [
            f"{self._folder}/{self.directory.written_in[bucket]}/pages/bucket={bucket}"
            for bucket in buckets
        ]
        schema = StructType.fromDDL(_PAGE_SCHEMA).add("doc", self._columns)
        return self._spark.read.schema(schema).parquet(*paths)

    def _save(self, generation: str) -> None:
        state = {**vars(self.directory), "columns": self._columns.jsonValue()}
        self._files.write_text(
            f"{self._folder}/{generation}/directory.json", json.dumps(state)
        )
        self._files.write_text(f"{self._folder}/{generation}/complete")

    def _load(self) -> None:
        generations = self._files.children(self._folder)
        committed = sorted(
            path for path in generations if self._files.exists(f"{path}/complete")
        )
        self._n_generations = len(committed)
        self.directory = BucketDirectory()
        self._columns = StructType.fromDDL("doc_id bigint, text string")
        if committed:
            state = json.loads(self._files.read_text(f"{committed[-1]}/directory.json"))
            bucket_generations = {
                int(bucket): name for bucket, name in state["written_in"].items()
            }
            self.directory = BucketDirectory(state["slots"], bucket_generations)
            self._columns = StructType.fromJson(state["columns"])


def _build_hash_chains(partitioned: DataFrame) -> DataFrame:
    """Deduplicate per owner, adding the chain position ``link`` and nulling duplicates' ``doc``."""
    key_window = Window.partitionBy("bucket", "owner", "key").orderBy("content")
    text_window = Window.partitionBy("bucket", "owner", "key", "content").orderBy(
        desc("doc_id")
    )
    full_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = partitioned.withColumns(
        {"doc_id": col("doc.doc_id").cast("bigint"), "content": ascii_lower("doc.text")}
    ).withColumns(
        {
            "keep_id": F.max("doc_id").over(full_text_window),
            "group_size": F.sum("group_size").over(full_text_window),
            "kept": row_number().over(text_window) == 1,
        }
    )
    return flagged.withColumns(
        {
            "link": dense_rank().over(key_window),
            "shared": col("n_owners") > 1,
            "text_sha256": sha2("content", 256),
            "doc": when(col("kept"), col("doc")),
        }
    ).drop("content", "n_owners")


def _reconcile_shared_buckets(pages: DataFrame) -> DataFrame:
    """Merge the per-owner deduplication results in ``pages`` for buckets with multiple owners."""
    entry_keys = ["owner", "key", "link"]
    text_keys = ["key", "content"]
    shared = pages.where("shared")
    candidates = shared.where("kept").withColumn("content", ascii_lower("doc.text"))
    groups = candidates.groupBy(*text_keys).agg(
        F.max(struct("keep_id", "owner")).alias("winner"),
        F.sum("group_size").alias("total"),
    )
    winners = skew_aware_join(candidates, groups, text_keys, "inner").select(
        *entry_keys, "winner", "total"
    )
    reconciled = skew_aware_join(shared, winners, entry_keys, "inner").withColumns(
        {
            "keep_id": col("winner.keep_id"),
            "group_size": col("total"),
            "kept": col("kept") & (col("owner") == col("winner.owner")),
        }
    )
    return pages.where(~col("shared")).unionByName(reconciled.drop("winner", "total"))


def _create_index(docs: DataFrame) -> HashIndex:
    return HashIndex(docs.sparkSession, scratch_folder(docs.sparkSession, "hash-index"))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Index ``doc_id`` and ``text`` in a new ``HashIndex`` and return the result for each row."""
    return _create_index(docs).insert(docs.select("doc_id", "text"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with a new ``HashIndex`` and return the retained rows unchanged."""
    index = _create_index(docs)
    index.insert(docs)
    return index.documents()
