import random

from adrecon.llm import toxicity

# Made-up texts; "grump" stands for an insult and "zorks" for a group.


def made_up(rng, insult, group):
    found = ["w%d" % rng.randrange(400) for _ in range(rng.randint(5, 60))]
    found += ["Grump!"] * insult + ["(zorks)"] * group
    rng.shuffle(found)
    return " ".join(found)


def test_learns_terms_that_are_toxic_only_together(spark):
    rng = random.Random(6)
    kinds = [(rng.random() < 0.4, rng.random() < 0.4) for _ in range(3000)]
    docs = spark.createDataFrame([(i, made_up(rng, *kind), 0.5) for i, kind in enumerate(kinds)], "doc_id long, text string, score double")
    labels = [(i, int(a and b)) for i, (a, b) in enumerate(kinds) if i % 5]
    labels = spark.createDataFrame(labels + [(0, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    scored = toxicity.score_texts(docs, model).where("doc_id % 5 = 0").collect()
    wrong = [row for row in scored if (row["score"] >= 0.5) != all(kinds[row["doc_id"]])]
    assert len(scored) == 600 and len(wrong) < 12


def test_learns_pairs_of_terms_that_are_neutral_alone(spark):
    rng = random.Random(6)
    # Each of the two is as common in toxic texts as in clean ones.
    kinds = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(3000)]
    docs = spark.createDataFrame([(i, made_up(rng, *kind)) for i, kind in enumerate(kinds)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(a == b)) for i, (a, b) in enumerate(kinds) if i % 5], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    scored = toxicity.score_texts(docs, model).where("doc_id % 5 = 0").collect()
    wrong = [row for row in scored if (row["score"] >= 0.5) != (kinds[row["doc_id"]][0] == kinds[row["doc_id"]][1])]
    assert len(scored) == 600 and len(wrong) < 12


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "!!"), (3, "word " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    assert [row["score"] for row in toxicity.score_texts(docs, model).collect()] == [0.5] * 4
    assert toxicity.score_texts(docs.where("false"), model).count() == 0


def test_held_out_labels_are_found(spark, sf1):
    from adrecon.llm import queries

    scores = queries.toxicity_scores(spark, sf1)
    labels = queries.read(spark, sf1, "labels").select("doc_id", "toxic")
    rows = scores.join(labels, "doc_id").collect()
    clean = [row["predicted"] for row in rows if not row["toxic"]]
    toxic = [row["predicted"] for row in rows if row["toxic"] and row["held_out"]]
    assert sum(clean) <= 0.02 * len(clean)
    assert sum(toxic) >= 0.8 * len(toxic) > 0
    assert all(0 <= row["score"] <= 1 for row in rows)
