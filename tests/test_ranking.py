"""Both ranking plans against pandas, on groups with ties, signed zeros and one dominant value."""

import numpy as np
import pandas as pd
import pytest

from alphaframe.operators.ranking import average_rank, row_positions


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    group = rng.choice(["a", "b", "c"], 600, p=[0.8, 0.19, 0.01])
    value = rng.integers(-4, 40, 600) / 4
    value[:200] = 2.5
    value[200:210] = [0.0, -0.0] * 5
    return pd.DataFrame({"id": range(600), "group": group, "value": value})


@pytest.mark.parametrize("pooled", [False, True])
def test_average_rank_matches_pandas(spark, values, pooled):
    got = average_rank(spark.createDataFrame(values), ["group"], "value", "rank", pooled).toPandas()
    want = values.assign(rank=values.groupby("group")["value"].rank())
    got = got.sort_values("id")["rank"].to_numpy()
    assert np.array_equal(got, want["rank"].to_numpy())


def test_row_positions_break_ties_by_the_next_column(spark, values):
    got = row_positions(spark.createDataFrame(values), ["group"], ["value", "id"]).toPandas().sort_values("id")
    want = values.sort_values(["value", "id"]).groupby("group").cumcount().sort_index() + 1
    assert np.array_equal(got["position"].to_numpy(), want.to_numpy())
