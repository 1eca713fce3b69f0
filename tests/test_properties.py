"""Property checks of the custom operators against brute-force definitions."""

import json
import math
import random

import numpy as np
from hypothesis import strategies as st
from loomstat.operators.quantiles import ceil_rank, interpolated_quantiles, rank_statistics


def _discrete(values, p):
    v = sorted(values)
    return v[max(1, math.ceil(p * len(v))) - 1] if v else None


def test_exact_quantiles_match_definitions_across_group_sizes(spark):
    rng = random.Random(7)
    rows, groups = [], {}
    # sizes straddle the whole-group threshold (1,500 values) and include tiny groups
    for g, n in enumerate([1, 2, 3, 7, 1499, 1500, 1501, 6000, 25000]):
        vals = [float(rng.choice([rng.randint(0, 50), rng.random() * 1e6])) for _ in range(n)]
        groups[f"g{g}"] = vals
        rows += [(f"g{g}", x) for x in vals] + [(f"g{g}", None)] * (n % 3)
    rows += [(None, 5.0), (None, 5.0), (None, 1.0), ("empty", None)]
    groups[None] = [5.0, 5.0, 1.0]
    groups["empty"] = []
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    got = {r["k"]: r for r in rank_statistics(
        df, ["k"], "v", {n: (p, ceil_rank(p)) for n, p in probs.items()}).collect()}
    interp = {r["k"]: r for r in interpolated_quantiles(
        df, ["k"], "v", {"a": 0.25, "b": 0.5, "c": 0.75}).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["n"] == len(vals)
        for name, p in probs.items():
            assert got[k][name] == _discrete(vals, p), (k, name)
        for name, p in {"a": 0.25, "b": 0.5, "c": 0.75}.items():
            want = float(np.quantile(vals, p)) if vals else None
            assert (interp[k][name] is None and want is None) or \
                math.isclose(interp[k][name], want, rel_tol=1e-12, abs_tol=1e-9), (k, name)


_members = st.dictionaries(
    st.sampled_from(["mass", "product", "countryFabric", "fabricProcess", "yarnSize", "é"]),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32),
              st.text(max_size=5), st.integers(-1000, 1000)), max_size=6)
