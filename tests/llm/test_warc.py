import hashlib

from pyspark.sql import functions as F

from adrecon.llm import warc

DATE = "2026-01-01T00:00:00Z"


def stored_pages(spark, count):
    rows = [(i, "http://a.example/%d" % i, "body é %d " % i * (i % 90), "x") for i in range(count)]
    rows += [(count, None, None, "x"), (count + 1, "http://b\r\n.example", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, archive string")
    record = warc.response_record(F.col("page_id"), F.col("url"), F.lit(DATE), F.col("html"))
    records = pages.select("page_id", record.alias("record"))
    return records, records.join(warc.lay_out(records, "page_id", archive_bytes=400_000), "page_id")


def test_archives_have_no_gaps_and_valid_records(spark):
    records, stored = stored_pages(spark, 1500)
    ends = {}
    for row in stored.orderBy("archive", "offset").collect():
        assert row["offset"] == ends.get(row["archive"], 0)
        ends[row["archive"]] = row["offset"] + len(row["record"])
        head, _, body = bytes(row["record"]).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and len(body) == length + 4
        assert head.count(b"\r\n") == 6
    assert len(ends) > 1


def test_audit_finds_exactly_the_damage(spark):
    _, stored = stored_pages(spark, 1500)
    ours = warc.record_digests(stored, "page_id")
    assert warc.audit_replicas(ours, ours, "page_id").count() == 0
    flipped = F.when(F.col("page_id").isin(7, 800), F.lit(b"?")).otherwise(F.col("record"))
    theirs = stored.where("page_id != 42").withColumn("record", flipped)
    found = warc.audit_replicas(ours, warc.record_digests(theirs, "page_id"), "page_id").collect()
    assert {(row["page_id"], row["problem"]) for row in found} == {(7, "changed"), (800, "changed"), (42, "missing")}
    back = warc.audit_replicas(warc.record_digests(theirs, "page_id"), ours, "page_id").collect()
    assert {row["problem"] for row in back if row["page_id"] == 42} == {"extra"}
    empty = ours.where("false")
    assert warc.audit_replicas(empty, empty, "page_id").count() == 0
    assert warc.audit_replicas(ours, empty, "page_id").count() == 1502


def test_range_digest_depends_on_order_and_content(spark):
    rows = [(0, 0, "a"), (0, 10, "b"), (0, warc.RANGE_BYTES, "c")]
    digests = spark.createDataFrame(rows, "archive int, offset long, digest string")
    narrow, root = (table.orderBy("node").collect() for table in warc.build_tree(digests, 1))
    assert narrow[0]["digest"] == hashlib.sha256(b"0:a 10:b").hexdigest()
    assert len(narrow) == 2 and len(root) == 1


def test_records_without_an_own_key_keep_their_place(spark):
    rows = [(None if i % 3 else 7, b"record %d" % i) for i in range(60)]
    records = spark.createDataFrame(rows, "page_id long, record binary")
    digest = warc.content_digest(F.col("record")).alias("digest")
    placed = warc.lay_out(records.select("*", digest), "page_id", archive_bytes=200).collect()
    assert len({(row["archive"], row["offset"]) for row in placed}) == 60
    want = sorted((hashlib.sha256(record).hexdigest(), len(record)) for _, record in rows)
    assert sorted((row["digest"], row["length"]) for row in placed) == want
