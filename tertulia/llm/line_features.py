"""Line-level features for the quality model. None depends on a language-specific vocabulary."""

import numpy as np
import pyarrow.compute as pc

from tertulia.llm.arrays import SplitTexts, as_numpy

# Word shape patterns. Each feature is the fraction of a line's words that match the pattern.
WORD_SHAPES = {
    "short": r"^\p{Ll}{1,3}$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "upper_case": r"^\p{Lu}{2}\P{Ll}*$",
    "no_letter": r"^\PL+$",
    "digit": r"\pN",
    "symbol": r"[#*$%&|<>{}=^~\\]",
    "stacked_marks": r"[\pP\pS]{2}",
    "ends_clause": r"\pL[.,;:?!]$",
}
FEATURES = (
    *WORD_SHAPES,
    "same_as_previous_word",
    "in_repeated_phrase",
    "word_length",
    "length",
    "repeated_line",
)

_LONG_WORD_LENGTH = 20
_PHRASE_WORDS = 3


def extract_line_features(split: SplitTexts) -> np.ndarray:
    """Return one row of ``FEATURES`` per line, with values roughly between 0 and 1."""
    shape_masks = [
        as_numpy(pc.match_substring_regex(split.vocabulary, pattern))[split.words]
        for pattern in WORD_SHAPES.values()
    ]
    same_as_previous = np.zeros(len(split.words), bool)
    same_as_previous[1:] = (np.diff(split.words) == 0) & (
        np.diff(split.line_of_word) == 0
    )
    scaled_lengths = np.minimum(split.word_lengths() / _LONG_WORD_LENGTH, 1)
    word_features = (
        *shape_masks,
        same_as_previous,
        split.repeated_words(_PHRASE_WORDS),
        scaled_lengths,
    )
    n_words = split.per_line()
    # Add 1 to the denominator to smooth extreme values on lines with only one or two words.
    means = [split.per_line(values) / (n_words + 1) for values in word_features]
    return np.column_stack(
        [*means, np.minimum(np.log1p(n_words) / 5, 1), split.repeated_lines()]
    )


def add_neighbour_features(features: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Concatenate a bias term with the features of the current, previous and next line.

    At chain boundaries, the line's own features replace those of the missing neighbour.
    """
    line_idx = np.arange(len(features))
    has_previous = position > 0
    prev_idx = line_idx - has_previous
    next_idx = line_idx + np.roll(has_previous, -1)
    return np.column_stack(
        [np.ones(len(line_idx)), features, features[prev_idx], features[next_idx]]
    )
