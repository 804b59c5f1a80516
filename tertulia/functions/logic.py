"""Build predicates and CASE WHEN expressions from collections of conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)
