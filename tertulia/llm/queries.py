"""Queries that run each operator on a full table in a corpus folder and summarize its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tertulia.llm import recipe
from tertulia.llm.exact_dedup import find_exact_duplicates
from tertulia.llm.html_text import extract_main_text
from tertulia.llm.license_scan import scan_licenses
from tertulia.llm.mixing import plan_mix
from tertulia.llm.quality_classifier import score_quality
from tertulia.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from tertulia.llm.recipe import read_table
from tertulia.llm.secret_scan import scan_secrets
from tertulia.llm.simhash import find_near_duplicates
from tertulia.llm.url_filter import classify_urls, url_path
from tertulia.operators.joins import skew_aware_join

# Secret kinds that are reported regardless of their verdict.
_ALWAYS_REPORTED_KINDS = ("assign", "access", "hex")


def _count_occurrences(items: Column, value: str) -> Column:
    return size(F.filter(items, lambda item: item == value)).cast("bigint")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license phrase positions, license labels and license coverage."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    phrases = F.filter("matches", lambda match: match["kind"] == "phrase")
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(phrases).cast("bigint").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        col("coverage").alias("score"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    return recipe.pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    model = recipe.train_quality_model(spark, folder)
    return score_quality(read_table(spark, folder, "documents"), model).select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.QUALITY_THRESHOLD).cast("int").alias("predicted"),
        _count_occurrences(col("line_labels"), "good").alias("n_good_lines"),
        _count_occurrences(col("line_labels"), "bad").alias("n_bad_lines"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the secrets detected in each document as ``kind:start:end`` spans.

    Each source is treated as an owner, and its documents in one language as a repository. In
    addition to the spans of the three base patterns, each candidate that looks real and has a
    single owner gets a ``live`` span. A base pattern's span covers the full match, so an assignment
    span starts at its keyword. ``live`` spans and ``examples`` cover only the candidate.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(array_distinct(formatted), ",")

    def make_span(kind: Column, start: Column, end: Column) -> Column:
        order = array_position(lit([*_ALWAYS_REPORTED_KINDS, "live"]), kind).alias(
            "order"
        )
        return struct(start.alias("start"), order, end.alias("end"), kind.alias("kind"))

    base_findings = F.filter(
        "findings", lambda f: f["kind"].isin(*_ALWAYS_REPORTED_KINDS)
    )
    live_findings = F.filter("findings", lambda f: f["verdict"] == "live")
    base_spans = transform(
        base_findings, lambda f: make_span(f.kind, f.match_start, f.end)
    )
    live_spans = transform(
        live_findings, lambda f: make_span(lit("live"), f.start, f.end)
    )
    docs = read_table(spark, folder, "documents")
    return scan_secrets(docs, owner="source", repository="lang").select(
        "doc_id",
        *(
            _count_occurrences(base_findings["kind"], kind).alias(f"n_{kind}")
            for kind in _ALWAYS_REPORTED_KINDS
        ),
        sha2(format_spans(sort_array(base_spans)), 256).alias("base_sha256"),
        format_spans(sort_array(concat(base_spans, live_spans))).alias("spans"),
        format_spans(F.filter("findings", lambda f: f.verdict == "example")).alias(
            "examples"
        ),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation.

    A page's URL path ends with the id of its document, whose label is used as the page's outcome.
    Unlabelled pages are still classified but do not contribute to host reputation.
    """
    doc_id = regexp_extract(url_path("url"), r"/(\d+)(?:\.html|/)?$", 1).try_cast(
        "bigint"
    )
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = read_table(spark, folder, "labels")
    outcomes = labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("is_bad"))
    return classify_urls(skew_aware_join(pages, outcomes, "doc_id"), recipe.URL_RULES)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    docs = read_table(spark, folder, "documents")
    near_duplicates = find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return near_duplicates.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, rule results and domain verdict, using ``source`` as the domain."""
    return apply_quality_rules(
        read_table(spark, folder, "documents"), domain="source"
    ).select(
        "doc_id",
        *METRIC_COLUMNS,
        col("fatal").alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "domain",
        "domain_failure_rate",
        "domain_verdict",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    return plan_mix(
        read_table(spark, folder, "documents"), recipe.default_mixture()
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "source",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
