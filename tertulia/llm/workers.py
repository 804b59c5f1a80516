"""Helpers for running Python text UDFs on executors in chunks of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import tertulia
from tertulia.functions.logic import ColumnOrName
from tertulia.llm.arrays import lengths_to_offsets
from tertulia.runtime import scratch_folder
from tertulia.sources.files import Files

CHUNK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size if not already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    package = Path(tertulia.__file__).parent
    if (
        not package.is_dir()
    ):  # Imported from a --py-files archive, which executors already have.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = scratch_folder(spark, package.name) + ".zip"
    Files(spark, path).write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of ``texts``, replacing nulls with empty strings.

    Texts are never split, so a chunk can exceed ``max_bytes`` by up to one text.
    """
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(offsets // max_bytes)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop]
    # Workers are reused across tasks, and Arrow's pool would otherwise hold on to freed memory.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession, chunk_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF from ``chunk_fn``, which maps a chunk of texts to one result per text."""
    prepare_workers(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([chunk_fn(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(process_batch, result_type)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
