import math
import re

import pytest

from tertulia.llm.mixing import (
    MixtureConfig,
    compute_source_targets,
    round_robin_weights,
)
from tertulia.llm.queries import source_mix
from tests.helpers import frame, collect_rows


def redistribute_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if budget_per_weight * weights[name] > 2 * sizes[name]
        ]
        for name in over_cap or list(weights):
            targets[name] = min(budget_per_weight * weights.pop(name), 2 * sizes[name])
    return targets


def test_redistributes_targets_across_thousands_of_sources(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {None: 70, **{f"host{n}": 10**7 // n for n in range(1, 5000)}}
    mixture = MixtureConfig(
        round_robin_weights(5, 2, 1), total_ratio=1.5, max_repeats=2
    )
    targets = compute_source_targets(
        frame(spark, "source string, size bigint", sizes.items()), mixture
    )
    assert dict(collect_rows(targets, "source", "target")) == pytest.approx(
        redistribute_targets(sizes)
    )
