"""Flat-array representation of the lines and words in a batch of texts, plus array utilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def expand_ranges(
    first: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[first, first + count)`` into flat arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (first - lengths_to_offsets(counts)[:-1])[range_idx],
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based integer code, in order of first appearance."""
    pairs = left.astype(np.int64) << 32 | right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class SplitTexts:
    """Texts split into lines on line feeds, and lines split into words on ASCII whitespace."""

    n_texts: int
    lines: pa.Array
    text_of_line: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    line_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SplitTexts":
        lines = pc.split_pattern(texts, "\n")
        tokens = pc.ascii_split_whitespace(lines.flatten())
        encoded = tokens.flatten().dictionary_encode()
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        return cls(
            n_texts=len(texts),
            lines=lines.flatten(),
            text_of_line=pc.list_parent_indices(lines).to_numpy(),
            vocabulary=encoded.dictionary,
            words=encoded.indices.to_numpy()[is_word],
            line_of_word=pc.list_parent_indices(tokens).to_numpy()[is_word],
        )

    def per_line(self, word_values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``word_values`` per line, or count the words per line if omitted."""
        return np.bincount(self.line_of_word, word_values, len(self.lines))

    def per_text(self, line_values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``line_values`` per text, or count the lines per text if omitted."""
        return np.bincount(self.text_of_line, line_values, self.n_texts)

    def word_lengths(self) -> np.ndarray:
        return pc.utf8_length(self.vocabulary).to_numpy()[self.words]

    def repeated_lines(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line in the same text."""
        line_codes = self.lines.dictionary_encode().indices.to_numpy()
        _, first_idx = np.unique(
            _factorize_pairs(self.text_of_line, line_codes), return_index=True
        )
        is_duplicate = np.ones(len(self.lines), bool)
        is_duplicate[first_idx] = False
        return is_duplicate

    def repeated_words(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words in any n-gram that occurs more than once in the same text."""
        text_ids = self.text_of_line[self.line_of_word]
        n_ngrams = max(len(self.words) - ngram_size + 1, 0)
        ngram_ids = text_ids[:n_ngrams]
        for offset in range(ngram_size):
            ngram_ids = _factorize_pairs(
                ngram_ids, self.words[offset : offset + n_ngrams]
            )
        in_same_text = text_ids[:n_ngrams] == text_ids[ngram_size - 1 :]
        is_duplicate = in_same_text & (
            np.bincount(ngram_ids, in_same_text)[ngram_ids] > 1
        )
        covered = np.zeros(len(self.words), bool)
        for offset in range(ngram_size):
            covered[offset : offset + n_ngrams] |= is_duplicate
        return covered
