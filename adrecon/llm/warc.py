"""WARC records and the fixity audit of their replicas by Merkle trees.

Archives are cut into ranges of offsets.  A range's digest covers the offset
and digest of each of its records in order; ``FANOUT`` neighbouring ranges form
a wider one, whose digest covers theirs, up to one root per archive.  Two
replicas with the same root are alike.  Where roots differ, only the differing
branches are followed down to the damaged records.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.running import running_total
from adrecon.llm.staging import staged

RANGE_BYTES = 64 * 1024
FANOUT = 16
ARCHIVE_BYTES = 1 << 30


def response_record(record_id: Column, url: Column, date: Column, body: Column) -> Column:
    """A WARC/1.1 resource record as bytes; a null url or body counts as empty.

    ``record_id`` names the record within its collection and ``date`` is a UTC
    timestamp text like ``2026-01-31T00:00:00Z``.
    """
    data = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x-record:"),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nWARC-Date: "),
        date,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(data).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), data, F.lit("\r\n\r\n").cast("binary"))


def lay_out(records: DataFrame, key: str, record: str = "record", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Place every record in an archive: one row (key, archive, offset, length)
    per record, with the other columns of ``records`` but not the record.

    Archives have about ``archive_bytes`` bytes and no gaps.  Keys may be null or
    repeated; what has to stay with its place, such as a digest, comes as a column.
    """
    others = [name for name in records.columns if name not in (key, record)]
    sized = records.select(F.col(key), F.octet_length(record).cast("long").alias("length"), *others)
    total = sized.agg(F.sum("length")).first()[0] or 0
    archives = max(1, math.ceil(total / archive_bytes))
    placed = staged(sized.withColumn("archive", F.pmod(F.xxhash64(key), F.lit(archives))))
    return running_total(placed, "archive", [key, "length"], F.col("length"), "offset").select(
        key, "archive", "offset", "length", *others
    )


def content_digest(record: Column) -> Column:
    """Digest of a record; a null one has the digest of no bytes."""
    return F.sha2(F.coalesce(record, F.lit("").cast("binary")), 256)


def record_digests(records: DataFrame, key: str, record: str = "record") -> DataFrame:
    """One row (key, archive, offset, digest) per stored record.  A record that
    is null has the digest of no bytes."""
    return staged(records.select(F.col(key), "archive", "offset", content_digest(F.col(record)).alias("digest")))


def _combined(rows: DataFrame, node: Column, place: str) -> DataFrame:
    """Digest of the digests below each node, in order.  A node covers a fixed
    range of bytes or ``FANOUT`` nodes, so few rows meet."""
    ordered = F.array_sort(F.collect_list(F.struct(place, "digest")))
    text = F.array_join(F.transform(ordered, lambda row: F.concat_ws(":", row[place], row["digest"])), " ")
    return rows.groupBy("archive", node.alias("node")).agg(F.sha2(text, 256).alias("digest"))


def build_tree(digests: DataFrame, levels: int) -> list[DataFrame]:
    """Tables (archive, node, digest) from the narrowest ranges to the roots."""
    tree = [staged(_combined(digests, F.expr("offset div {0}".format(RANGE_BYTES)), "offset"))]
    for _ in range(levels):
        tree.append(staged(_combined(tree[-1], F.expr("node div {0}".format(FANOUT)), "node")))
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, on: list[str]) -> DataFrame:
    """Keys whose digest differs between the sides or that one side lacks."""
    other = theirs.withColumnRenamed("digest", "other")
    return ours.join(other, on, "full").where(~F.col("digest").eqNullSafe(F.col("other")))


def audit_replicas(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    """One row (archive, offset, key, problem) for each record on which two
    replicas disagree: ``changed``, ``missing`` or ``extra`` on their side.

    Both tables have the columns of ``record_digests``.  Equal replicas, empty ones
    included, give no rows.  Archives and offsets must not be null, and an
    offset holds one record.
    """
    last = ours.union(theirs).agg(F.max("offset")).first()[0] or 0
    levels = 0
    while last // RANGE_BYTES >= FANOUT**levels:
        levels += 1
    our_tree, their_tree = build_tree(ours, levels), build_tree(theirs, levels)
    suspects = staged(_differing(our_tree[-1], their_tree[-1], ["archive", "node"]).select("archive", "node"))
    for level in range(levels - 1, -1, -1):
        parents = suspects.withColumnRenamed("node", "parent")

        def below(nodes: DataFrame) -> DataFrame:
            parent = F.expr("node div {0}".format(FANOUT))
            return nodes.withColumn("parent", parent).join(parents, ["archive", "parent"], "left_semi").drop("parent")

        differing = _differing(below(our_tree[level]), below(their_tree[level]), ["archive", "node"])
        suspects = staged(differing.select("archive", "node"))

    def suspected(digests: DataFrame) -> DataFrame:
        placed = digests.withColumn("node", F.expr("offset div {0}".format(RANGE_BYTES)))
        return placed.join(suspects, ["archive", "node"], "left_semi").drop("node")

    other = suspected(theirs).withColumnRenamed(key, "other_key")
    problem = F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return _differing(suspected(ours), other, ["archive", "offset"]).select(
        "archive", "offset", F.coalesce(key, "other_key").alias(key), problem.alias("problem")
    )
