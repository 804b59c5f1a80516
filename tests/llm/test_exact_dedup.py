import hashlib

import duckdb
import pytest

from tertulia.llm.exact_dedup import BucketDirectory
from tertulia.llm.expected_sql import EXACT_COPIES
from tertulia.llm.queries import exact_copies


def test_directory_doubles_only_when_local_depth_equals_global_depth():
    directory, states = BucketDirectory(), []
    for bucket in (1, 3, 2, 1, 5):
        directory.split(bucket)
        states.append(list(directory.slots))
    assert states == [
        [2, 3],
        [2, 2, 6, 7],
        [4, 5, 6, 7],
        [4, 5, 6, 7],
        [4, 4, 10, 11, 6, 6, 7, 7],
    ]
