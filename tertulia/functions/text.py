"""Text cleaning, matching and formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat_ws,
    exists,
    lit,
    lower,
    map_entries,
    sort_array,
    transform,
    when,
)

from tertulia.functions.logic import ColumnOrName, any_of, as_column

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    text = as_column(text)
    return when(text != "", text).otherwise(default)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    return any_of(as_column(text).contains(substring) for substring in substrings)


def contains_any_ignore_case(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether lowercased ``text`` contains any of ``substrings``."""
    # Wrap the text in an array to lowercase it once; in a filter, Spark would do so per substring.
    return exists(
        array(lower(text)), lambda lowercased: contains_any(lowercased, substrings)
    )


def sorted_map_entries(map_col: ColumnOrName) -> Column:
    """Return a map's entries in canonical form: sorted by key, with null values dropped."""
    entries = F.filter(map_entries(map_col), lambda entry: entry["value"].isNotNull())
    return sort_array(entries)


def format_map_entries(entries: ColumnOrName) -> Column:
    """Format map entries as comma-separated ``key=value`` pairs."""
    pairs = transform(
        entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return array_join(pairs, ",")
