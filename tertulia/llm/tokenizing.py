"""Encode texts to token ids with a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tertulia.llm.arrays import as_list_array, lengths_to_offsets
from tertulia.llm.workers import BATCH_BYTES, as_bytes, iter_text_chunks
from tertulia.sources.files import Files

MAX_CACHED_WORDS = 1_000_000
MAX_DEFINITION_CHARS = 128 << 20

_WORDS_PER_CALL = 256
_SEPARATOR = "\0"
_PROBE_TEXT = " Two  words,\tit's\n\n 3.50 más \r\n"
_ID_LIST_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Caching encoder that returns the tokenizer's ids, without special tokens, several times faster.

    A tokenizer spends most of its time on repeated words. If it discards whitespace, a text's ids are
    the concatenation of its words' ids, so each distinct word is encoded once and cached. Other
    tokenizers fall back to encoding whole texts. ``definition`` is the content of the tokenizer file.
    """

    def __init__(self, definition: str, max_cached_words: int = MAX_CACHED_WORDS):
        # Spark has already allocated the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_words = max_cached_words
        self._words = pa.array([], pa.string())
        self._ids_of_word = pa.array([], _ID_LIST_TYPE)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        probe_ids, self._separator, *word_ids = self._call(
            [_PROBE_TEXT, _SEPARATOR, *_PROBE_TEXT.split()]
        )
        self._word_by_word = (
            probe_ids == list(chain(*word_ids)) and len(self._separator) == 1
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce no ids."""
        encode = self._encode_by_word if self._word_by_word else self._encode_whole
        return pa.concat_arrays(list(map(encode, iter_text_chunks(texts, BATCH_BYTES))))

    def _call(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encoded = (
            self._call([text.decode(errors="replace")])[0] for text in as_bytes(texts)
        )
        return pa.array([np.array(ids, np.uint32) for ids in encoded], _ID_LIST_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > self._max_words:
            # Evict the newest cache entries, since the words seen first tend to be the most frequent.
            self._words = self._words[: self._max_words * 3 // 4]
        n_cached = len(self._words)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        new_ids = [
            self._encode_words(dict_encoded.dictionary[start : start + _WORDS_PER_CALL])
            for start in range(n_cached, len(dict_encoded.dictionary), _WORDS_PER_CALL)
        ]
        self._ids_of_word = pa.concat_arrays([self._ids_of_word[:n_cached], *new_ids])
        self._words = dict_encoded.dictionary
        word_ids = self._ids_of_word.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(word_lists.offsets), word_ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode ``words`` as one delimited text, which is faster than encoding each separately."""
        joined = f" {_SEPARATOR} ".encode().join(
            [*words.view(pa.binary()).to_pylist(), b""]
        )
        ids = np.array(self._call([joined.decode(errors="replace")])[0], np.uint32)
        is_separator = ids == self._separator[0]
        if is_separator.sum() != len(words):  # A word contains the separator itself.
            return self._encode_whole(words)
        ends = lengths_to_offsets(~is_separator)[1:][is_separator]
        return as_list_array(ids[~is_separator], np.diff(ends, prepend=0))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer definition from a local file or a URL that Spark can read."""
    is_url = bool(urlsplit(path).scheme)
    definition = (
        Files(spark, path).read_text(path) if is_url else Path(path).read_text("utf-8")
    )
    if len(definition) > MAX_DEFINITION_CHARS:
        raise ValueError(
            f"{path} is too large for a tokenizer that every executor holds"
        )
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the per-process encoder, so that a worker reuses its word cache across tasks."""
    return TextEncoder(definition)
