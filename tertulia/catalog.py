"""Discover named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tertulia.bookings import queries as bookings
from tertulia.monitoring import queries as monitoring
from tertulia.plans import queries as plans
from tertulia.product import queries as product
from tertulia.reports import queries as reports
from tertulia.service import queries as service
from tertulia.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            plans,
            reports,
            service,
            bookings,
            product,
            monitoring,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
