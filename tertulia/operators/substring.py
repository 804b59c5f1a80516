"""Multi-pattern substring search using equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    left,
    lit,
    sequence,
    sort_array,
    substring,
    transform,
)

from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import shuffle_partitions, written

_ANCHOR_LENGTH = 3


def _suffixes(text: Column, max_length: Column) -> Column:
    starts = sequence(lit(1), greatest(F.length(text), lit(1)))
    return transform(starts, lambda start: substring(text, start, max_length))


def substring_matches(
    texts_df: DataFrame, patterns_df: DataFrame, id_column: str
) -> DataFrame:
    """Return distinct (``needle``, ID) pairs where the pattern occurs in any of the ID's ``texts``.

    Patterns are never compared with full texts. Each suffix is joined to the lengths of the
    patterns that share its leading characters, and its prefixes of those lengths are then joined to
    the patterns. The cost per text depends only on its length, not on the number of patterns.
    Suffixes are sorted per ID, so matches are deduplicated against the previous suffix without a
    shuffle. ``texts_df`` must have one row per ``id_column`` value. Empty patterns never match.
    """
    patterns_df = written(
        patterns_df.select("needle").where(col("needle") != "").distinct()
    )
    lengths_df = patterns_df.groupBy(
        substring("needle", 1, _ANCHOR_LENGTH).alias("anchor")
    ).agg(collect_set(F.length("needle")).alias("lengths"))
    max_length = lit(patterns_df.agg(F.max(F.length("needle"))).first()[0] or 0)

    all_suffixes = flatten(transform("texts", lambda text: _suffixes(text, max_length)))
    adjacent_suffixes = arrays_zip("rest", array_prepend("rest", "").alias("before"))
    anchors = [substring("rest", 1, size + 1) for size in range(_ANCHOR_LENGTH)]
    # Each text explodes into about a hundred rows, so the input splits would be far too coarse.
    suffixes_df = (
        texts_df.repartition(shuffle_partitions(texts_df.sparkSession), id_column)
        .select(id_column, sort_array(array_compact(all_suffixes)).alias("rest"))
        .select(id_column, inline(adjacent_suffixes))
        .where(col("rest") != col("before"))
        .withColumn("anchor", explode(array_distinct(array(*anchors))))
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("rest"))
    # Spark underestimates the size of exploded rows. An outer join keeps it from broadcasting them.
    candidates_df = (
        skew_aware_join(suffixes_df, written(lengths_df), "anchor")
        .withColumn("length", explode(valid_lengths))
        .withColumn("needle", left("rest", "length"))
        .where(~col("before").startswith(col("needle")))
    )
    return skew_aware_join(
        candidates_df.select("needle", id_column), patterns_df, "needle", "semi"
    )
