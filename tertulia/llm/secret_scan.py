"""Detect credentials and classify them by prevalence, using only DataFrame operations.

A key from a tutorial appears under many owners, while a leaked key appears under only one. Every
candidate is therefore hashed, and the repositories and owners of each hash are counted across the
corpus. The secrets themselves are never shuffled, stored or returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tertulia.functions.logic import ColumnOrName, as_column, case_when
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import written


@dataclass(frozen=True)
class SecretDetector:
    """Rule for one kind of secret. The candidate is the ``group`` ending each leftmost ``regex`` match.

    Attributes:
        min_length: Minimum candidate length. Shorter groups are ignored, but their matches still
            consume the text.
        min_entropy: Minimum entropy, in bits per character, for a candidate to be considered live.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 3.0


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{14,}"),
    SecretDetector("hex", r"[0-9a-f]{16,}"),
    SecretDetector(
        "url",
        r"://[^\s:/@]++:([^\s:/@]++)(?=@)",
        group=1,
        min_length=8,
        min_entropy=2.7,
    ),
    SecretDetector(
        "random",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*[0-9])(?=[\w-]*[A-Z])(?=[\w-]*[a-z])[\w-]+",
        min_entropy=4.0,
    ),
)

# Common placeholders used instead of real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|placeholder|change_?me|dummy|redacted|your[_-]|xxxx|12345678"
)


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of the characters of ``value``, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(value, char)) / length(value)
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)


def _find_matches(text: Column, rank: int, detector: SecretDetector) -> Column:
    """Return the detector's matches in order. ``advance`` is the distance between match ends.

    Spark does not report match offsets, so they are computed later as a running sum of the match
    and gap lengths.
    """
    regex = lit(detector.regex)
    parts = arrays_zip(
        split(text, detector.regex).alias("gap"),
        regexp_extract_all(text, regex, 0).alias("whole"),
        regexp_extract_all(text, regex, detector.group).alias("value"),
    )

    def build_match_struct(part: Column) -> Column:
        value = part["value"]
        is_candidate = length(value) >= detector.min_length
        is_high_entropy = _entropy(value) >= detector.min_entropy
        return struct(
            lit(rank).alias("rank"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole"]).alias("match_length"),
            length(value).alias("length"),
            when(is_candidate, sha2(value, 256)).alias("digest"),
            when(
                is_candidate, is_high_entropy & ~value.rlike(PLACEHOLDER_PATTERN)
            ).alias("looks_live"),
        )

    matches = transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), build_match_struct
    )
    return when(text.rlike(detector.regex), matches).otherwise(array())


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    matches = scanned.select("row", posexplode("matches").alias("number", "match"))
    match_window = Window.partitionBy("row", "rank").orderBy("number")
    return (
        matches.select("row", "number", "match.*")
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .where(col("digest").isNotNull())
    )


def _count_repos_and_owners(scanned: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per hash, with partial aggregation before each shuffle."""
    return (
        scanned.select("home.*", explode("matches.digest").alias("digest"))
        .dropna(subset="digest")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )


def scan_secrets(
    docs: DataFrame,
    owner: ColumnOrName,
    repository: ColumnOrName,
    *,
    detectors: Sequence[SecretDetector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Scan each row's full ``text`` for secrets and return its ``doc_id`` and ``findings``.

    A finding has its ``start`` and exclusive ``end`` in code points, its detector's ``kind``, the
    SHA-256 ``digest`` of the candidate, the ``n_repositories`` and ``n_owners`` it appears under, and
    a ``verdict``. Findings are sorted by start, then in the order of ``detectors``. The verdict is

    - ``example`` if it appears under at least ``example_owners`` owners, or in at least
      ``example_repositories`` repositories across more than one owner;
    - otherwise ``weak`` if it is a placeholder or has low entropy;
    - otherwise ``live`` for a single owner, in any number of repositories, or ``shared`` for several.

    ``start`` is the offset of the candidate itself. The full regex match, which may include a prefix
    such as ``token =``, runs from the finding's ``match_start`` to the same ``end``.

    Repository names are scoped to their owner, and null counts as a distinct owner or repository.
    Every input row produces one output row, including duplicates and rows with a null id; duplicates
    never inflate the counts. Null or empty text has no findings, and empty input produces no rows.
    """
    text = col("text")
    matches = [
        _find_matches(text, rank, detector) for rank, detector in enumerate(detectors)
    ]
    repo_key = struct(
        as_column(owner).alias("owner"), as_column(repository).alias("repository")
    )
    # Materialize so that texts are scanned only once and the generated row ids are stable.
    scanned = written(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            repo_key.alias("home"),
            concat(*matches).alias("matches"),
        )
    )

    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    verdict = case_when(
        [
            (n_owners >= example_owners, "example"),
            ((n_owners > 1) & (n_repos >= example_repositories), "example"),
            (~col("looks_live"), "weak"),
            (n_owners == 1, "live"),
        ],
        otherwise="shared",
    ).alias("verdict")
    kind = get(lit([detector.kind for detector in detectors]), "rank").alias("kind")
    finding = struct(
        "start", "end", kind, "digest", n_repos, n_owners, verdict, "match_start"
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rank", finding.alias("finding")))
    )
    findings = (
        skew_aware_join(
            _extract_candidates(scanned),
            _count_repos_and_owners(scanned),
            "digest",
            "inner",
        )
        .groupBy("row")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )
