import random
import zlib
from collections import defaultdict

from adrecon.llm import sharding


def plain_best_fit(sizes, capacity):
    rooms, chosen = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        i = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(capacity)
        rooms[i] -= size
        chosen.append(i)
    return chosen


def test_search_tree_finds_the_tightest_shard():
    rng = random.Random(5)
    for _ in range(30):
        sizes = sorted((rng.randint(1, 60) for _ in range(200)), reverse=True)
        assert sharding.pack(sizes, 100) == plain_best_fit(sizes, 100)


def test_even_packing_gives_oversized_groups_their_own_shard():
    chosen = sharding.pack_evenly([1000, 10, 10, 10, 10, 10, 10], 3)
    assert chosen[0] == 0 and sorted(chosen[1:]) == [1, 1, 1, 2, 2, 2]
    assert sharding.pack_evenly([], 3) == []
    assert sharding.pack_evenly([5], 3) == [0]


def test_shards_are_even_whole_and_numbered(spark):
    texts = ["text %d " % (i % 3000) * (1 + i % 50) for i in range(4000)]
    texts += ["copy"] * 300 + [None, "", "éè", "\U0001f600"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs, 10).collect()
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    weight, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for row in rows:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        weight[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        shard_of[data].add(row["shard"])
    assert set(weight) == set(range(10))
    assert max(weight.values()) < 1.01 * min(weight.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in shard_of.values())
    assert sharding.assign_shards(docs.where("false"), 10).count() == 0
