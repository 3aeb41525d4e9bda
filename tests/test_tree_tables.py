from math import inf

import numpy as np

from riskspark.operators.explanations import Leaf, merged_tables


def test_merged_tables_sum_up_the_leaves():
    rng, leaves = np.random.default_rng(9), []
    for _ in range(30):
        a, b, c = rng.integers(0, 6, 3) / 6
        leaves.append(Leaf(float(rng.normal()), {0: (a, inf, 0.3), 2: (-inf, b, 0.6), 1: (c, c + 0.4, 0.5)}))
    tables = merged_tables(leaves)
    assert len(tables) < len(leaves)
    for x in rng.random((40, 3)):
        wanted, found = np.zeros(3), np.zeros(3)
        for leaf in leaves:
            met = sum((over < x[f] <= up_to) << i for i, (f, (over, up_to, _)) in enumerate(leaf.limits.items()))
            wanted[list(leaf.limits)] += leaf.contributions()[met]
        for cuts, sums in tables:
            outcome = sum(int(x[f] > cut) << i for i, (f, cut) in enumerate(cuts))
            for f, part in sums.items():
                found[f] += part[outcome]
        assert np.allclose(found, wanted)
