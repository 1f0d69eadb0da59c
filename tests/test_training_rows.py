"""Training rows are spread so that no task reads too much of them."""

from __future__ import annotations

from tamis.operators import ml as M


def test_wide_training_rows_are_spread(spark):
    rows = M.assemble(spark.range(0, 5000, 1, 2).selectExpr(*[f"double(id % {k + 2}) c{k}" for k in range(100)]),
                      [f"c{k}" for k in range(100)]).select("features")
    assert M.spread_rows(rows).rdd.getNumPartitions() == 2
    spread = M.spread_rows(rows.repartition(1), megabytes=1)
    assert spread.rdd.getNumPartitions() == 2 and spread.count() == 5000
    assert M.spread_rows(rows.limit(0)).count() == 0
