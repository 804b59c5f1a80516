import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tertulia.llm.chain_crf import ChainCrf
from tertulia.llm.line_features import add_neighbour_features
from tertulia.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id bigint, quality int"
POSITION = np.array([0, 1, 2, 3, 0, 0, 1])


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.random((7, 3))
    expected = []
    for emission_scores in np.split(features @ crf.weights, [4, 5]):
        label_sequences = np.array(list(product((0, 1), repeat=len(emission_scores))))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(seq))
            for seq in label_sequences
        ]
        potentials = np.exp(label_sequences @ emission_scores + transition_scores)
        expected += list(potentials @ label_sequences / potentials.sum())
    assert crf.marginals(features, POSITION) == pytest.approx(expected)


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    params = rng.normal(size=7)
    features = rng.random((7, 3))
    labels = rng.integers(2, size=7)

    def loss(theta):
        return ChainCrf(theta[:3], theta[3:].reshape(2, 2)).loss(
            features, POSITION, labels
        )

    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_neighbour_features_do_not_cross_sequence_boundaries():
    features = add_neighbour_features(np.arange(7.0)[:, None], POSITION)
    assert features[:, 2].tolist() == [0, 0, 1, 2, 4, 5, 5]
    assert features[:, 3].tolist() == [1, 2, 3, 3, 4, 6, 6]
