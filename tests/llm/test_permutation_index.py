import numpy as np
from pyspark.sql import functions as F

from adrecon.llm import permutation_index


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK_ROWS", 700)
    monkeypatch.setattr(permutation_index, "QUERY_ROWS", 40)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 32))
    vectors[500:900] = vectors[500] + rng.normal(scale=0.01, size=(400, 32))  # many near copies
    vectors[10:14] = vectors[9]  # and exact ones
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 32, [nan] * 32, [inf] * 32, [None] * 32, [1.0] * 5]
    rows += [(20 * (200 + i), v, 1.0) for i, v in enumerate(odd)] + [(None, [1.0] * 32, 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found = permutation_index.search(table, F.col("vec_id") % 20 == 0, 20).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 2000, 20))
    hits = 0
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        exact = vectors @ vectors[query]
        assert group["rank"].tolist() == list(range(1, 21))
        assert query not in set(group["vec_id"])
        assert np.allclose(group["score"], exact[group["vec_id"]], rtol=1e-12)
        order = list(zip(-group["score"], group["vec_id"]))
        assert order == sorted(order)
        exact[query] = -np.inf
        hits += len(set(group["vec_id"]) & set(np.argsort(-exact)[:20]))
    assert hits >= 0.93 * len(found)


def test_few_rows_give_all_others(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    found = permutation_index.search(table, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert permutation_index.search(table.where("false"), F.lit(True), 20).count() == 0
