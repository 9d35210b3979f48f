from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adrecon.llm import mixing
from adrecon.llm.running import running_total


def test_targets_share_out_what_small_sources_cannot_give():
    given = mixing.targets({"a": 100, "b": 1000, None: 1000}, {"a": 3, "b": 1, None: 2}, 2000)
    assert given == {"a": 200, "b": 600, None: 1200}
    assert mixing.targets({"a": 10}, {"a": 1}, 1000) == {"a": 20}
    assert mixing.targets({"a": 0, "b": 0}, {"a": 1, "b": 1}, 0) == {"a": 0, "b": 0}


def test_mix_meets_targets_and_interleaves_by_weight(spark):
    # Half the rows come from one source; sizes, ids and sources include odd ones.
    rows = [(i, "big" if i % 2 else ("small", None, "mid")[i % 3], (i * 37) % 90) for i in range(4000)]
    rows += [(5000, "mid", None), (5000, "mid", 11), (None, "mid", 11)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, start long")
    weights = {"big": 3, "mid": 1, "small": 2, None: 1}
    size = F.coalesce("start", F.lit(0))
    plan = mixing.schedule(docs, weights, 1.5, size)
    found = plan.collect()
    assert len(found) == len(rows)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for row in found:
        assert 0 <= row["passes"] <= 2
        taken[row["source"]] += row["passes"] * row["size"]
        largest[row["source"]] = max(largest[row["source"]], row["size"])
        target[row["source"]] = row["target"]
    assert abs(sum(target.values()) - 1.5 * sum(row["size"] for row in found)) < 1
    for source in weights:
        assert abs(taken[source] - target[source]) <= largest[source]
    again = mixing.schedule(docs.repartition(7), weights, 1.5, size)
    columns = ["doc_id", "source", "size", "passes"]
    assert sorted(map(str, again.select(columns).collect())) == sorted(map(str, plan.select(columns).collect()))

    served = defaultdict(int)
    for row in mixing.mixed_order(plan).limit(500).collect():
        served[row["source"]] += row["size"]
    assert abs(served["big"] / 3 - served["small"] / 2) < 90
    assert mixing.schedule(docs.where("false"), {}, 1.5, size).count() == 0


def served_by_fair_queue(queues, weights, budget):
    """How often a queue-by-queue server takes each document: always the one that
    would finish first, until the budget is spent."""
    waiting = {source: [doc for _ in range(mixing.MAX_PASSES) for doc in docs] for source, docs in queues.items()}
    served, taken = dict.fromkeys(queues, 0), defaultdict(int)
    while any(waiting.values()):
        finish, source = min(
            ((served[source] + docs[0][1]) / weights[source], source) for source, docs in waiting.items() if docs
        )
        doc, size = waiting[source].pop(0)
        if size > budget:
            break
        budget -= size
        served[source] += size
        taken[doc] += 1
    return taken


@pytest.mark.parametrize("share", [0, 0.3, 1.5, 1.9, 2.5])
def test_documents_are_taken_as_by_a_fair_queue(spark, monkeypatch, share):
    monkeypatch.setattr(mixing, "PASSES_PER_BLOCK", 100)
    rows = [(i, "abca"[i % 4], 1 + i * i % 97) for i in range(600)]
    weights = {"a": 3.1, "b": 1.7, "c": 2.3}
    plan = mixing.schedule(spark.createDataFrame(rows, "doc_id long, source string, words long"), weights, share, F.col("words"))
    queues = defaultdict(list)
    found = plan.orderBy("start").collect()
    for row in found:
        queues[row["source"]].append((row["doc_id"], row["size"]))
    expected = served_by_fair_queue(queues, weights, share * sum(size for _, _, size in rows))
    assert {row["doc_id"]: row["passes"] for row in found if row["passes"]} == expected


def test_running_total_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr("adrecon.llm.running.BLOCKS_PER_LEVEL", 3)
    rows = spark.createDataFrame([(i, i % 7 == 0, 1) for i in range(3000)], "id long, key boolean, n int")
    got = defaultdict(list)
    for row in running_total(rows, "key", ["id"], F.col("n"), "before").collect():
        got[row["key"]].append(row["before"])
    assert {key: sorted(found) == list(range(len(found))) for key, found in got.items()} == {True: True, False: True}
