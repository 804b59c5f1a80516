"""Detect license text in documents by template matching."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, greatest, lit, struct

from tertulia.llm.license_templates import TEMPLATES, LicenseTemplate
from tertulia.llm.token_automaton import TokenAutomaton, split_words
from tertulia.llm.workers import as_bytes, make_text_udf

_SCAN_SCHEMA = "n_words bigint, matches array<struct<start bigint, end bigint, label string, kind string>>"
_MATCH_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "label": pa.string(),
    "kind": pa.string(),
}
_SCAN_ARROW_TYPE = pa.struct(
    {"n_words": pa.int64(), "matches": pa.list_(pa.struct(_MATCH_FIELDS))}
)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["end"])
        added_words = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + added_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Match ``templates`` against the full ``text`` of each row, in one pass without a shuffle.

    Returns one row per input row, including duplicates and rows with a null id. Empty input
    produces empty output. The columns are:

    - ``doc_id``, and ``n_words``, which is 0 for null or empty text;
    - ``matches``: the zero-based word offsets ``start`` and ``end`` (exclusive), and the template's
      ``label`` and ``kind``, sorted by those fields. Matches of different templates may overlap;
    - ``coverage``: the fraction of words covered by a match. It is close to 1 for a license file
      and 0 for text with no words.
    """
    automata = [(TokenAutomaton(template.markup), template) for template in templates]
    mandatory_words = {
        word for automaton, _ in automata for word in automaton.mandatory
    }

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        present_words = mandatory_words.intersection(words)
        matches = [
            (start, end, template.label, template.kind)
            for automaton, template in automata
            if automaton.mandatory <= present_words
            for start, end in automaton.matches(words, lazy=True)
        ]
        return len(words), sorted(matches)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text) for text in as_bytes(texts)], _SCAN_ARROW_TYPE)

    scan_result = make_text_udf(docs.sparkSession, scan_batch, _SCAN_SCHEMA)("text")
    coverage = _count_covered_words(col("matches")) / greatest("n_words", lit(1))
    return (
        docs.select("doc_id", scan_result.alias("scan"))
        .select("doc_id", "scan.*")
        .withColumn("coverage", coverage)
    )
