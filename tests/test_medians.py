import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators.quantiles import medians_outside


@pytest.mark.parametrize("n", [1, 2, 7, 40, 5001, 30000])
def test_medians_outside_parts_are_exact(spark, n):
    rng = np.random.default_rng(n)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 3, n), np.full(n, 4.0), np.arange(n) / 7, np.full(n, np.nan)])
    x[rng.random(x.shape) < 0.1] = np.nan
    # The parts of the fourth column do not overlap.
    part = np.arange(n) * 3 // n
    names = list("abcde")
    rows = spark.createDataFrame([(int(p), *map(float, r)) for p, r in zip(part, x)],
                                 "part int, " + ", ".join(f"{c} double" for c in names)).persist()
    for found, used in [*zip(medians_outside(rows, names, F.col("part"), 3), (part != k for k in range(3))),
                        (medians_outside(rows, names)[0], part >= 0)]:
        for value, column in zip(found, x[used].T):
            known = column[~np.isnan(column)]
            assert value is None if not len(known) else value == pytest.approx(np.median(known), rel=1e-12)
    rows.unpersist()
