import random
import re

import pytest

from adrecon.llm import shingle_join, words
from adrecon.llm.components import connected_components


def plain_sets(texts, width):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("É", "\0").lower().replace("\0", "É"))
        sets.append({tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set())
    return sets


def plain_groups(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def made_up_texts():
    """Invented texts: near copies, chains of them, shared passages, odd ones."""
    rng = random.Random(4)

    def sentence(count):
        return ["".join(rng.choices("abcdefg", k=4)) for _ in range(count)]

    passage = sentence(40)
    texts = [None, "", " \n\t ", "One", "one", "One two", "É x y z", "é x y z", "a b c d", "A B C D", "a b c d e"]
    for _ in range(12):
        base = sentence(rng.randint(20, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            base[rng.randrange(len(base))] = "edit%d" % rng.randrange(1000)
            texts.append("\n".join(base).upper())
    texts += [" ".join(sentence(rng.randint(1, 15)) + passage) for _ in range(40)]
    return texts + texts[20:30]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_match_comparison_of_all_pairs(spark, width, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, set_id int")
    sets = plain_sets(texts, width)
    want = plain_groups(sets, percent)
    rows = shingle_join.link_documents(docs.repartition(5), width=width, percent=percent).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == want[row["doc_id"]], row
    assert len(set(want)) < len(texts) - 30


def test_large_group_of_copies_around_the_limit(spark):
    # Invented words; each copy has up to nine of them replaced.
    rng = random.Random(9)
    base = ["".join(rng.choices("abcdefg", k=5)) for _ in range(150)]
    texts = []
    for i in range(150):
        copy = list(base)
        for place in rng.sample(range(150), rng.randint(1, 9)):
            copy[place] = "edit%d" % rng.randrange(10**6)
        texts.append(" ".join(copy))
    want = plain_groups(plain_sets(texts, 4), 85)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in shingle_join.link_documents(docs).collect()}
    assert found == dict(enumerate(want))
    assert 20 < len(set(want)) < 130


def test_repeated_rows_null_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    rows = sorted(map(tuple, shingle_join.link_documents(docs).collect()), key=str)
    assert rows == [(1, 1, 1), (1, 1, 1), (None, 0, None), (None, 1, 1)]
    assert shingle_join.link_documents(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 9), (5, 5)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in rows} == {i: 100 for i in range(100, 161)} | {3: 3, 7: 3, 9: 3, 5: 5}


def test_word_hashes_across_long_texts():
    text = b" ".join(b"w%d" % (i % 5000) for i in range(700_000)) + b" " + b"x" * 3_000_000
    found, begins = words.word_hashes([b"", text, b"w1"])
    assert begins.tolist() == [0, 0, 700_001, 700_002]
    assert found[1] == found[5001] == found[-1]
    assert len(set(found.tolist())) == 5001
