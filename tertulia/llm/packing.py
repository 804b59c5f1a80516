"""Pack documents into training sequences that each follow the target source mixture.

Each source's documents form a token queue. Deficit round-robin merges the queues into one stream,
which is split into windows, so only the last window needs padding. Texts are tokenized once. A
table of token counts per source and partition then gives each task the queue offsets of its
documents, so tasks can split them independently.

Scheduling has two levels, which preserves proportions for any number of sources. The largest or
explicitly weighted sources are scheduled directly. The rest are scheduled within *bands*: groups of
sources whose token counts fall between the same powers of two. Each band is one top-level queue.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    length,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tertulia.functions.logic import case_when
from tertulia.llm.arrays import expand_ranges, lengths_to_offsets
from tertulia.llm.round_robin import DeficitRoundRobin, split_into_band_turns
from tertulia.llm.tokenizing import broadcast_tokenizer, encoder_for
from tertulia.llm.workers import as_bytes, prepare_workers
from tertulia.operators.ordered import with_running_sums
from tertulia.runtime import written

TOKEN_ID_DTYPE = np.dtype("<u4")

_TOKENIZED_SCHEMA = "doc_id bigint, source string, block int, block_start bigint, doc_tokens bigint, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, source string, queue_start bigint, doc_tokens bigint, start bigint, "
    "length bigint, sequence_id bigint, offset bigint, ids binary"
)
_BAND_COLUMNS = ("size", "before", "total", "rounds")


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize)
    buffers = [None, offsets, pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition (a *block*) and assign each document a per-source offset within it."""
    encoder = encoder_for(tokenizer.value)
    storage_dtype = np.min_scalar_type(
        max(encoder.vocabulary_size, end_id)
    ).newbyteorder("<")
    partition_id = TaskContext.get().partitionId()
    rng = np.random.default_rng([seed, partition_id])
    tokens_by_source = Counter()
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy().astype(storage_dtype), ends, end_id)
        lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        sources = batch["source"].to_pylist()
        starts = np.empty_like(lengths)
        # Upsampled duplicates arrive in adjacent rows, so randomize the order to separate them.
        for row_idx in rng.permutation(len(batch)):
            starts[row_idx] = tokens_by_source[sources[row_idx]]
            tokens_by_source[sources[row_idx]] += lengths[row_idx]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "block": np.full(len(batch), partition_id, np.int32),
                "block_start": starts,
                "doc_tokens": lengths,
                "ids": _as_binary(ids, lengths),
            }
        )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges at multiples of ``step`` and return each part's range index, start and length."""
    ends = starts + lengths
    range_idx, bucket = expand_ranges(
        starts // step, (ends - 1) // step - starts // step + 1
    )
    part_starts = np.maximum(bucket * step, starts[range_idx])
    return (
        range_idx,
        part_starts,
        np.minimum((bucket + 1) * step, ends[range_idx]) - part_starts,
    )


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: DeficitRoundRobin
) -> pa.RecordBatch:
    """Split documents at window boundaries and at the end of each source's or band's turn."""
    doc_sizes = batch["doc_tokens"].to_numpy()
    band_kwargs = {name: batch[name].to_numpy() for name in _BAND_COLUMNS}
    doc_idx, starts, lengths = split_into_band_turns(
        batch["queue_start"].to_numpy(), doc_sizes, **band_kwargs
    )
    turn_idx, starts, lengths = _split_at_multiples(starts, lengths, schedule.packet)
    doc_idx = doc_idx[turn_idx]
    queues = batch["queue"].to_numpy()
    positions = np.empty_like(starts)
    for queue in np.unique(queues):
        in_queue = (queues == queue)[doc_idx]
        positions[in_queue] = schedule.stream_positions(queue, starts[in_queue])

    is_contiguous = (doc_idx[1:] == doc_idx[:-1]) & (
        positions[1:] == (positions + lengths)[:-1]
    )
    run_starts = np.flatnonzero(np.concatenate([[True], ~is_contiguous]))
    run_idx, positions, lengths = _split_at_multiples(
        positions[run_starts], np.add.reduceat(lengths, run_starts), schedule.window
    )
    doc_idx = doc_idx[run_starts][run_idx]

    id_bytes = b"".join(as_bytes(batch["ids"]))
    ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // doc_sizes.sum()}").astype(
        TOKEN_ID_DTYPE
    )
    passthrough_columns = ("doc_id", "source", "queue_start", "doc_tokens")
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_idx) for name in passthrough_columns},
            "start": lengths_to_offsets(lengths)[:-1]
            - lengths_to_offsets(doc_sizes)[doc_idx],
            "length": lengths,
            "sequence_id": positions // schedule.window,
            "offset": positions % schedule.window,
            "ids": _as_binary(ids, lengths),
        }
    )


def _get_largest_sources(sources: DataFrame, count: int) -> list[str | None]:
    return [
        row.source
        for row in sources.orderBy(desc("size"), "source").limit(count).collect()
    ]


def _assign_queues(
    sources: DataFrame, direct_sources: Sequence[str | None]
) -> DataFrame:
    """Add the top-level ``queue`` index: one per direct source, then one per power-of-two band."""
    direct_cases = [
        (col("source").eqNullSafe(source), queue)
        for queue, source in enumerate(direct_sources)
    ]
    band = length(F.bin("size")) - 1
    return sources.withColumn(
        "queue", case_when(direct_cases, otherwise=len(direct_sources) + band)
    )


def _queue_sizes(sources: DataFrame) -> list[int]:
    tokens_by_queue = dict(sources.groupBy("queue").agg(F.sum("size")).collect())
    return [
        tokens_by_queue.get(queue, 0)
        for queue in range(max(tokens_by_queue, default=-1) + 1)
    ]


def _queue_weights(
    queue_sizes: Sequence[int], weights: Mapping[str | None, float] | None
) -> list[float]:
    """Return each queue's weight, which must be positive even if the queue is empty."""
    size_weights = [max(size, 1) for size in queue_sizes]
    if not weights:
        return size_weights
    weight_per_token = min(weights.values()) / max(sum(queue_sizes[len(weights) :]), 1)
    band_weights = [size * weight_per_token for size in size_weights[len(weights) :]]
    return [*weights.values(), *band_weights][: len(queue_sizes)]


def _with_band_position(
    sources: DataFrame,
    queue_sizes: Sequence[int],
    n_direct: int,
    window: int,
    packet_size: int,
) -> DataFrame:
    """Add the columns required by ``split_into_band_turns``.

    A directly scheduled source is treated as its own band with a single round.
    """
    if len(queue_sizes) <= n_direct:
        return sources.withColumns(
            {"before": lit(0), "total": col("size"), "rounds": lit(1)}
        )
    # Use one round per window, or fewer if that would make a turn smaller than a packet.
    n_windows = -(-sum(queue_sizes) // window)
    rounds = [1] * n_direct + [
        min(max(2**band // packet_size, 1), n_windows)
        for band in range(len(queue_sizes) - n_direct)
    ]
    cumulative = with_running_sums(
        sources.withColumn("before", col("size")), ["queue"], ["source"], ["before"]
    )
    return cumulative.withColumns(
        {
            "before": col("before") - col("size"),
            "total": lit(list(queue_sizes))[col("queue")],
            "rounds": lit(rounds)[col("queue")],
        }
    )


def pack_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    packet: int = 16,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack (``doc_id``, ``source``, ``text``) rows, returning one row per piece.

    A piece holds ``length`` token ids from position ``start`` of a document with ``doc_tokens``
    tokens, and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores them as
    little-endian 32-bit integers. Every token belongs to exactly one piece, regardless of text
    length. Null or empty text is encoded as just ``end_id``. Null is treated as a regular source.
    Duplicate rows are each packed once, and rows with equal or null ids can be distinguished by
    ``source`` or ``queue_start``. Empty input produces empty output.

    Args:
        tokenizer_path: Local path or URL of a ``tokenizers`` file. Executors need no access to it.
        end_id: Token id appended to each document.
        window: Sequence length in tokens.
        weights: Target proportions by source. An exhausted source's share is redistributed to the
            others. Unlisted sources split the smallest weight in proportion to their sizes. By
            default, each sequence follows the token proportions of the whole input, so no source
            is exhausted early.
        packet: Minimum number of tokens a queue emits per turn. Larger packets produce longer
            pieces for small sources, but proportions take more windows to converge.
        max_queues: Without ``weights``, the source at this size rank and all smaller ones are
            scheduled within bands. Source proportions are preserved for any value.
        seed: Random seed. Together with the input partitioning, it determines the order of
            documents within a queue.
    """
    if min(window, packet, max_queues, *(weights or {}).values()) <= 0:
        raise ValueError(
            "The window, the packet, max_queues and all weights must be positive"
        )
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"), col("source").cast("string"), "text"
    )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    tokenize = partial(_tokenize, tokenizer=tokenizer, end_id=end_id, seed=seed)
    tokenized = written(texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA))

    block_sizes = written(
        tokenized.groupBy("source", "block").agg(F.sum("doc_tokens").alias("tokens"))
    )
    sources = block_sizes.groupBy("source").agg(F.sum("tokens").alias("size"))
    direct_sources = (
        list(weights) if weights else _get_largest_sources(sources, max_queues - 1)
    )
    sources = _assign_queues(sources, direct_sources)
    queue_sizes = _queue_sizes(sources)
    schedule = DeficitRoundRobin(
        queue_sizes, _queue_weights(queue_sizes, weights), window, packet
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("named")
    sources = _with_band_position(
        sources, queue_sizes, len(direct_sources), window, packet
    ).select(source_key, "queue", *(col(name).cast("bigint") for name in _BAND_COLUMNS))
    block_key = struct("block", "source").alias("place")
    running_total = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
    offsets = block_sizes.select(
        block_key, source_key, (running_total - col("tokens")).alias("ahead")
    )
    # Materialize the offsets so Spark has accurate size statistics when deciding whether to broadcast.
    offsets = written(offsets.join(sources, "named").drop("named"))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_into_pieces(batch, schedule) for batch in batches if len(batch))

    return (
        tokenized.select("*", block_key)
        .join(offsets, "place")
        .withColumn("queue_start", col("ahead") + col("block_start"))
        .select(
            "doc_id",
            "source",
            "queue",
            "queue_start",
            "doc_tokens",
            "ids",
            *_BAND_COLUMNS,
        )
        .mapInArrow(split_batches, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Concatenate ``pieces`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and ``ids``. A short sequence is
    padded to ``window`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )
