"""Each job with reference SQL returns exactly what the SQL returns, on two data sets."""

from __future__ import annotations

import pytest

from rosterkit.plans import jobs
from rosterkit.plans.sql import oracle_queries
from tests.compare import assert_same, duck

ORACLES = oracle_queries()
PLACES = {"penalty_rollup": 2, "lookback_sensitivity": 2, "state_penalty_trend": 2}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, which):
    import os
    data_dir = os.path.join(data_root, which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), ORACLES[name], PLACES.get(name, 6))
