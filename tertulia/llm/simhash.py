"""Near-deduplication using SimHash fingerprints and BK-tree search.

Identical fingerprints are deduplicated before the search. Probing every tree with every fingerprint
would still be quadratic, so the trees are sharded by the pigeonhole principle: if 64 bits are split
into ``r + k`` blocks, fingerprints within Hamming distance ``r`` match on ``k`` whole blocks. Each
choice of blocks and their bit values is a *cell* with its own tree, and a *shard* is a set of cells.
A shard that is too large for one task is split into parts, and each part probes the others' trees.
A skewed cell whose near-duplicates would span many parts is first subdivided by the same rule.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tertulia.llm.bk_tree import BkForest
from tertulia.llm.columns import repeat_documents, row_key
from tertulia.llm.components import connected_components, union_components
from tertulia.llm.workers import as_bytes, prepare_workers, make_text_udf
from tertulia.operators.joins import skew_aware_join, union_all
from tertulia.runtime import shuffle_partitions, size_setting_bytes, written

HASH_SEED = 42

_HASHES_AT_ONCE = (1 << 16) - 1
_TYPICAL_CELL = 256
_MAX_AGREEING_BLOCKS = 3
_MAX_PARTS_PER_CELL = 4
_MIN_BITS_PER_BLOCK = 3
_BYTES_PER_NODE = 8 * len(BkForest._fields)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed fingerprint as the bitwise strict majority of the text's shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match on at least one.

    Larger inputs get more and wider masks, which keeps the cells small.
    """
    for n_matching in range(1, _MAX_AGREEING_BLOCKS + 1):
        n_blocks = radius + n_matching
        if n_fingerprints <= _TYPICAL_CELL * 2 ** (64 * n_matching / n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(members: DataFrame, masks: Column) -> DataFrame:
    """Emit each ``fingerprint`` once per mask, rehashing ``cell`` with the mask and the masked bits."""
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return members.withColumn("mask", explode(masks)).select(
        "fingerprint", xxhash64("cell", "mask", masked_bits).alias("cell")
    )


def _split_bits_into_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_blocks`` masks."""
    single_bit_masks = array(
        *(shiftleft(lit(1).cast("bigint"), shift) for shift in range(64))
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(n_blocks))), build_mask)


def _split_oversized_cells(
    members: DataFrame, shard: Column, radius: int, limit: int
) -> DataFrame:
    """Repeatedly split the cells of ``members`` that have more than ``limit`` rows.

    Near-duplicates match on one of ``radius + 1`` blocks of the bits that vary in their cell, so they
    still share a cell after the split. Cells with too few varying bits to benefit are left intact.
    """
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    is_splittable = bit_count("varying") >= _MIN_BITS_PER_BLOCK * (radius + 1)
    is_oversized = col("count") > limit
    finalized = []
    while not (
        hot_shards := written(members.groupBy(shard).count().where(is_oversized))
    ).isEmpty():
        candidates = skew_aware_join(
            members.select("*", shard), hot_shards.select("shard"), "shard", "semi"
        )
        cell_stats = candidates.groupBy("cell").agg(
            count("*").alias("count"), varying_bits
        )
        masks = _split_bits_into_masks(col("varying"), radius + 1).alias("masks")
        hot_cells = written(
            cell_stats.where(is_oversized & is_splittable).select("cell", masks)
        )
        finalized.append(skew_aware_join(members, hot_cells, "cell", "anti"))
        members = written(
            _assign_cells(
                skew_aware_join(members, hot_cells, "cell", "inner"), col("masks")
            )
        )
    return union_all([*finalized, members])


def _build_forest(key: tuple, members: pa.Table) -> pa.Table:
    forest = BkForest.build(
        members["cell"].to_numpy(), members["fingerprint"].to_numpy()
    )
    return pa.table(
        {"shard": [key[0]], "part": [key[1]], "trees": [np.stack(forest).tobytes()]}
    )


def _deserialize_forest(stored: pa.BinaryScalar) -> BkForest:
    return BkForest(
        *np.frombuffer(stored.as_py(), np.int64).reshape(len(BkForest._fields), -1)
    )


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search the trees and reduce matching pairs to one edge per fingerprint, preserving connectivity."""
    for batch in batches:
        for serialized_pair in zip(batch["probes"], batch["trees"], strict=True):
            probes, trees = map(_deserialize_forest, serialized_pair)
            all_fingerprints = np.concatenate([probes.fingerprints, trees.fingerprints])
            distinct, inverse = np.unique(all_fingerprints, return_inverse=True)
            probe_ids, node_ids = np.split(inverse, [len(probes.fingerprints)])
            roots = np.arange(len(distinct))
            for probe, node in trees.search(probes.cells, probes.fingerprints, radius):
                union_components(roots, probe_ids[probe], node_ids[node])
            non_root = roots != np.arange(len(distinct))
            yield pa.record_batch(
                {"node": distinct[non_root], "lower": distinct[roots[non_root]]}
            )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = 16384
) -> DataFrame:
    """Return (``node``, ``lower``) edges with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must have a ``fingerprint`` column of distinct values. A task holds trees and
    probes of about ``tree_size`` nodes each, regardless of cell skew. The trees are broadcast if they
    fit within the session's broadcast threshold; otherwise they are shuffle-joined to the probes.
    """
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    n_fingerprints = fingerprints.count()
    masks = _block_masks(n_fingerprints, radius)

    def assign_shard(n_members: int) -> Column:
        return pmod("cell", lit(math.ceil(2 * n_members / tree_size) or 1)).alias(
            "shard"
        )

    members = _assign_cells(fingerprints.withColumn("cell", lit(0)), lit(masks))
    max_cell_size = _MAX_PARTS_PER_CELL * tree_size
    members = _split_oversized_cells(
        members, assign_shard(n_fingerprints * len(masks)), radius, max_cell_size
    )
    n_nodes = members.count()
    members = members.select("*", assign_shard(n_nodes))
    part_counts = members.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("parts")
    )
    trees = written(
        skew_aware_join(members, written(part_counts.where(col("parts") > 1)), "shard")
        .withColumn("part", zeroifnull(pmod(xxhash64("fingerprint"), "parts")))
        .groupBy("shard", "part")
        .applyInArrow(_build_forest, "shard bigint, part bigint, trees binary")
    )

    target_parts = explode(sequence(lit(0), "part")).alias("part")
    probes = trees.select("shard", target_parts, col("trees").alias("probes"))
    if n_nodes * _BYTES_PER_NODE <= size_setting_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    ):
        trees = broadcast(trees)
    # These rows are few but expensive, so repartition explicitly to prevent size-based coalescing.
    return (
        probes.repartition(shuffle_partitions(spark), "shard", "part")
        .join(trees, ["shard", "part"])
        .mapInArrow(
            partial(_search_forests, radius=radius), "node bigint, lower bigint"
        )
    )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and ``root`` (its component's lowest fingerprint)."""
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 31 bits"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    fingerprint = make_text_udf(docs.sparkSession, compute_fingerprints, "bigint")(
        "text"
    )
    fingerprints = written(
        docs.select(row_key("text"), fingerprint.alias("fingerprint"))
    )
    edges = find_near_duplicate_edges(
        written(fingerprints.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = skew_aware_join(fingerprints, roots, "fingerprint")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its full ``text``, and its ``component_id``.

    Fingerprints are connected if at most ``max_distance`` bits differ, and no such pair is missed.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.

    Every input row produces one output row, including duplicates and rows with a null id. Null and
    blank texts have the fingerprint 0, which is matched like any other. Empty input produces no rows.
    """
    with_roots = written(_with_component_roots(docs, shingle_words, max_distance))
    components = with_roots.groupBy("root").agg(
        F.min("row_key.doc_id").alias("component_id")
    )
    return skew_aware_join(with_roots, components, "root").select(
        "row_key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each ``find_near_duplicates`` component."""
    nulls_last = struct(col("row_key.doc_id").isNull(), "row_key")
    representatives = (
        _with_component_roots(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min(nulls_last)["row_key"].alias("row_key"))
        .select("row_key", lit(1).alias("copies"))
    )
    return repeat_documents(docs, row_key("text"), representatives)
