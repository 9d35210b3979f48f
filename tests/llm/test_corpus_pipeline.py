import corpus_pipeline
from adrecon.llm.queries import read


def test_every_stage_on_odd_rows(spark, odd):
    docs = read(spark, odd, "documents")
    # Made-up rows: no id, a repeated row, and nulls everywhere.
    docs = docs.union(docs.where("doc_id = 1")).union(docs.where("doc_id = 7").selectExpr("null", *docs.columns[1:]))
    docs = docs.union(docs.limit(1).selectExpr(*["null"] * 5)).checkpoint()
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, odd)
        assert done.columns == docs.columns, name
        docs = done.checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 100
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == counts[4]


def test_stages_accept_an_empty_table(spark, odd):
    empty = read(spark, odd, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd).count() == 0, name
