"""Garments clustered by the make-up of their indicators."""

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from loomstat.operators import profiles as P
from loomstat.plans import profiles, statistics
from loomstat.schemas import INDICATORS
from loomstat.sources import versioned as V


def test_clusters_match_their_mean_profiles(spark, sf_dir, tmp_path):
    rows = {r.md5_id: r for r in profiles.impact_profiles(spark, sf_dir, str(tmp_path)).collect()}
    docs = {r.md5_id: [r.impacts[c] for c in INDICATORS]
            for r in statistics._docs(spark, sf_dir, "impacts").collect()}
    docs = {k: v for k, v in docs.items() if None not in v and v[INDICATORS.index("ecs")] > 0}
    assert rows.keys() == docs.keys()
    keys = sorted(docs)
    data = np.array([docs[k] for k in keys])
    data = data / data[:, [INDICATORS.index("ecs")]]
    used = data.mean(axis=0) != 0
    data = data[:, used] / data[:, used].mean(axis=0)
    cluster = np.array([rows[k].cluster for k in keys])
    means = np.array([data[cluster == c].mean(axis=0) for c in range(1, 9)])
    away = np.sqrt(((data[:, None] - means[None]) ** 2).sum(axis=2))
    own = away[np.arange(len(keys)), cluster - 1]
    assert np.allclose(own, [rows[k].distance for k in keys], rtol=1e-6, atol=1e-9)
    assert (own > away.min(axis=1) * (1 + 1e-9)).mean() <= 0.001
    first = {c: min(k for k in keys if rows[k].cluster == c) for c in range(1, 9)}
    sizes = Counter(cluster.tolist())
    assert sorted(sizes, key=lambda c: (-sizes[c], first[c])) == list(range(1, 9))
    saved = defaultdict(list)
    for r in V.read_current(spark, os.path.join(str(tmp_path), profiles.MEANS_TABLE)).collect():
        saved[r.cluster].append((np.array(INDICATORS)[used].tolist().index(r.impact_type), r.mean))
    assert np.allclose([[m for _, m in sorted(saved[c])] for c in range(1, 9)], means, rtol=1e-6, atol=1e-9)


def test_clusters_do_not_depend_on_partitions(spark, small_dir):
    docs, _ = P.impact_profiles(statistics._docs(spark, small_dir, "impacts"))
    once, again = (P.cluster_profiles(docs.repartition(n))[0].select("md5_id", "cluster").collect() for n in (2, 5))
    assert sorted(once) == sorted(again)


def test_fewer_profiles_make_fewer_clusters(spark):
    df = spark.createDataFrame([(f"k{i}", [float(i % 3), 1.0]) for i in range(10)],
                               "md5_id string, profile array<double>")
    rows, means = P.cluster_profiles(df)
    found = {r.md5_id: r for r in rows.collect()}
    assert len(means) == 3 and all(r.distance == 0 for r in found.values())
    assert [found[f"k{i}"].cluster for i in range(4)] == [1, 2, 3, 1]
    assert P.cluster_profiles(df.where(F.lit(False)))[0].collect() == []
