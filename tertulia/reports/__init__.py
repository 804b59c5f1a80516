"""Reports for the warehouse dashboards.

Each report takes a ``Star`` and, if it uses a lookback window, the reporting date ``as_of``.
"The last N days" start N days before ``as_of`` and have no upper bound. Facts are aggregated before
joins, so a high-volume chat or user is reduced to one row and does not skew the join. Rankings
break ties by ascending id.
"""
