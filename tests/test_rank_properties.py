"""Property tests: bucketed ranks and running totals equal pandas on generated data with heavy ties."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from foldwise.operators.ranking import average_rank, running_totals

values = st.sampled_from([-1e300, -2.5, -1.0, -0.0, 0.0, 1e-310, 0.1, 0.5, 0.5000000000000001, 1.0, 3.0, 4.0, 1e300])
rows = st.lists(st.tuples(st.integers(0, 3), values, st.integers(0, 5)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_average_rank_matches_pandas(spark, data):
    df = spark.createDataFrame(data, "g int, v double, w int")
    got = average_rank(df, ["g"], "v").toPandas()
    want = pd.DataFrame(data, columns=["g", "v", "w"])
    want["rank"] = want.groupby("g")["v"].rank(method="average")
    key = ["g", "v", "w", "rank"]
    a = got[key].sort_values(key).reset_index(drop=True)
    b = want[key].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_running_totals_match_cumulative_sums(spark, data):
    agg = pd.DataFrame(data, columns=["g", "v", "w"]).groupby(["g", "v"], as_index=False)["w"].sum()
    df = spark.createDataFrame(agg, "g int, v double, w long")
    got = running_totals(df, ["g"], ["v"], ["w"]).toPandas()
    agg = agg.sort_values(["g", "v"])
    agg["w_before"] = agg.groupby("g")["w"].cumsum() - agg["w"]
    key = ["g", "v", "w", "w_before"]
    a = got[key].sort_values(key).reset_index(drop=True)
    b = agg[key].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
