"""Tokenised documents as plain binary files with keyed access.

``write_shards`` makes a folder of

* ``shard-<number>-<attempt>.ids``: the token ids of one document after the other,
  as little-endian numbers of 2 or 4 bytes and nothing else, ready to be mapped
  into memory;
* ``shard-<number>-<attempt>.ends``: for each document, where its ids end in
  the file, in tokens, as little-endian 64-bit numbers;
* ``shards``: a Parquet table of the files that count.  A task that is repeated
  writes files of its own, and only those of the attempt that ended well are listed;
* ``index``: a Parquet table with a row for each bucket of keys: a minimal perfect
  hash, and for each key in its order a fingerprint, the number of its first
  document and how many follow it.

A key is found in constant time, however many there are: its hash names the bucket,
the perfect hash the place in it, and the document's number the shard.

The folder must be on storage that pyarrow's file systems and all executors reach.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.llm.perfect_hash import PerfectHash, fingerprints
from adrecon.llm.shipping import ship_package
from adrecon.llm.staging import staged
from adrecon.llm.word_tokens import shared_encoder
from adrecon.storage import join_path

TEXT_PER_SHARD = 1 << 26  # bytes
KEYS_PER_BUCKET = 50_000
DOCUMENTS_PER_READ = 1000
READ_AHEAD = 4 << 20  # bytes


def _shard_file(folder: str, shard: int, attempt: int, kind: str) -> str:
    return join_path(folder, "shard-{0:06d}-{1}.{2}".format(shard, attempt, kind))


def _write_payload(texts: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode and write a shard for each partition of ``texts``, with ``end_id``
    after each text; one row per document with its key and place: shard,
    attempt, document and end within the shard."""
    # The size of a vocabulary, whatever the number of documents.
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard, attempt = task.partitionId(), task.taskAttemptId()
        batch = next(batches, None)
        if batch is None:
            return
        encoder = shared_encoder(shared.value)
        end_mark = end_id.to_bytes(encoder.width, "little")
        store, path = fs.FileSystem.from_uri(_shard_file(folder, shard, attempt, "ids"))
        ends_path = path.removesuffix("ids") + "ends"
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        documents = end = 0
        with store.open_output_stream(path) as payload, store.open_output_stream(ends_path) as ends_file:
            while batch is not None:
                ends = []
                # Text by text, so that no more than one is held encoded.
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py()) + end_mark
                    payload.write(ids)
                    end += len(ids) // encoder.width
                    ends.append(end)
                ends = np.array(ends, dtype="<i8")
                ends_file.write(ends.tobytes())
                numbers = np.arange(documents, documents + len(ends))
                same = [pa.array(np.full(len(ends), value)) for value in (shard, attempt)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), *same, pa.array(numbers), pa.array(ends)], ["key", "shard", "attempt", "document", "end"]
                )
                documents += len(ends)
                batch = next(batches, None)

    return texts.select("key", "text").mapInArrow(write, "key long, shard long, attempt long, document long, end long")


def write_shards(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode all documents and write them in ascending order of ``key``, a
    whole number, into the new folder ``folder``.

    Documents without a key come first.  Documents that share a key, or have
    none, stand side by side, and the index leads to all of them.
    Null texts count as empty.
    """
    spark = docs.sparkSession
    width = shared_encoder(tokenizer_json).width
    ship_package(spark)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The digest spreads a key that many documents share over shards.  Texts are
    # put in order before they are encoded, so no encoded copy has to be kept.
    ranged = texts.withColumn("digest", F.xxhash64("text")).repartitionByRange(1 + size // TEXT_PER_SHARD, "key", "digest")
    ordered = ranged.sortWithinPartitions("key", "digest", "text")
    places = staged(_write_payload(ordered, folder, tokenizer_json, end_id))

    # One row per shard.
    files = places.groupBy("shard", "attempt").agg(F.count("*").alias("documents"), F.max("end").alias("tokens")).orderBy("shard").collect()
    rows, document, token = [], 0, 0
    for file in files:
        rows.append((*file, document, token, width))
        document, token = document + file["documents"], token + file["tokens"]
    schema = "shard long, attempt long, documents long, tokens long, first_document long, first_token long, width int"
    shards = spark.createDataFrame(rows, schema).coalesce(1)
    shards.write.parquet(join_path(folder, "shards"))

    numbered = places.join(F.broadcast(shards), "shard").select("key", (F.col("first_document") + F.col("document")).alias("document"))
    keys = staged(numbered.groupBy("key").agg(F.min("document").alias("first"), F.count("*").alias("copies")))
    buckets = 1 + keys.count() // KEYS_PER_BUCKET
    index = _with_bucket(keys, buckets).groupBy("bucket").applyInPandas(_build_bucket, _INDEX)
    index.withColumn("buckets", F.lit(buckets)).write.parquet(join_path(folder, "index"))


_INDEX = "bucket long, hash binary, fingerprints binary, firsts binary, copies binary"


def _with_bucket(keys: DataFrame, buckets: int) -> DataFrame:
    """Add ``code``, different for every key, and the bucket it names."""
    code = F.xxhash64("key")
    return keys.withColumn("code", code).withColumn("bucket", F.pmod(F.xxhash64(code), F.lit(buckets)))


def _build_bucket(keys: pd.DataFrame) -> pd.DataFrame:
    codes = keys["code"].to_numpy(dtype=np.int64).view(np.uint64)
    found = PerfectHash.build(codes)
    order = np.argsort(found.numbers(codes))
    columns = [fingerprints(codes), keys["first"].to_numpy(dtype="<u8"), keys["copies"].to_numpy(dtype="<u8")]
    row = [keys["bucket"].iloc[0], found.to_bytes(), *(column[order].tobytes() for column in columns)]
    return pd.DataFrame([row], columns=["bucket", "hash", "fingerprints", "firsts", "copies"])


def _look_up(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """First document and number of documents of each key that is there."""
    if asked.empty or index.empty:
        return pd.DataFrame({"key": [], "first": [], "copies": []})
    row = index.iloc[0]
    codes = asked["code"].to_numpy(dtype=np.int64).view(np.uint64)
    numbers = PerfectHash.from_bytes(row["hash"]).numbers(codes)
    known = (numbers >= 0) & (np.frombuffer(row["fingerprints"], "<u4")[numbers] == fingerprints(codes))
    places = numbers[known]
    firsts, copies = np.frombuffer(row["firsts"], "<u8")[places], np.frombuffer(row["copies"], "<u8")[places]
    return pd.DataFrame({"key": asked["key"].array[known], "first": firsts.astype(np.int64), "copies": copies.astype(np.int64)})


class _Window:
    """A file read a few megabytes ahead, for places that mostly follow each other."""

    def __init__(self, store: fs.FileSystem, path: str):
        self._file = store.open_input_file(path)
        self._start, self._data = 0, b""

    def read(self, start: int, length: int) -> bytes:
        if start < self._start or start + length > self._start + len(self._data):
            self._start, self._data = start, self._file.read_at(max(length, READ_AHEAD), start)
        return self._data[start - self._start : start - self._start + length]


@dataclass
class ShardReader:
    """Reads documents by their number in the whole folder."""

    folder: str
    shards: list[tuple]  # rows of the table ``shards``, in order

    def __post_init__(self):
        self._firsts = [row[4] for row in self.shards]
        self._open = None, None, None

    def read(self, document: int) -> tuple[int, bytes]:
        """How many tokens stand before the document, and its ids."""
        place = bisect_right(self._firsts, document) - 1
        shard, attempt, _, _, first_document, first_token, width = self.shards[place]
        if self._open[0] != place:
            store, path = fs.FileSystem.from_uri(_shard_file(self.folder, shard, attempt, "ids"))
            self._open = place, _Window(store, path), _Window(store, path.removesuffix("ids") + "ends")
        _, payload, ends = self._open
        number = document - first_document
        borders = np.frombuffer(ends.read(8 * max(number - 1, 0), 8 * min(number + 1, 2)), "<u8").tolist()
        start, end = borders if number else (0, borders[0])
        return first_token + start, payload.read(width * start, width * (end - start))


def read_documents(spark: SparkSession, folder: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of the given keys from a folder that ``write_shards`` made.

    One row per document: key, start (the tokens of all documents before it)
    and token_ids, as little-endian unsigned 32-bit integers.  A key that
    several documents share gives all of them, however often it is asked for.
    Of keys that are not there, one in four billion gives a wrong document.
    """
    ship_package(spark)
    index = spark.read.parquet(join_path(folder, "index"))
    # One row per shard.
    shards = [tuple(row) for row in spark.read.parquet(join_path(folder, "shards")).orderBy("shard").collect()]
    buckets = index.select("buckets").first()
    asked = _with_bucket(keys.select(F.col(key).cast("long").alias("key")).distinct(), buckets[0] if buckets else 1)
    found = asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(_look_up, "key long, first long, copies long")
    # Long rows of documents with one key are read by many tasks.
    skipped = F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(DOCUMENTS_PER_READ))).alias("skipped")
    runs = found.select("key", "first", "copies", skipped).select(
        "key",
        (F.col("first") + F.col("skipped")).alias("document"),
        F.least(F.col("copies") - F.col("skipped"), F.lit(DOCUMENTS_PER_READ)).alias("documents"),
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ShardReader(folder, shards)
        for batch in batches:
            for begin in range(0, len(batch), DOCUMENTS_PER_READ):
                part = batch.iloc[begin : begin + DOCUMENTS_PER_READ]
                part = part.loc[part.index.repeat(part["documents"])]
                numbers = part["document"] + part.groupby(level=0).cumcount()
                rows = [reader.read(number) for number in numbers.tolist()]
                wide = [np.frombuffer(ids, "<u%d" % shards[0][6]).astype("<u4").tobytes() for _, ids in rows]
                yield pd.DataFrame({"key": part["key"].array, "start": [start for start, _ in rows], "token_ids": wide})

    ordered = staged(runs).repartitionByRange("document").sortWithinPartitions("document")
    return ordered.mapInPandas(read, "key long, start long, token_ids binary").withColumnRenamed("key", key)
