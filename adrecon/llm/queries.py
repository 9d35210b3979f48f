"""The corpus operators with production parameters, over a folder of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.llm import (
    byte_bpe,
    centroids,
    licenses,
    mixing,
    permutation_index,
    phrases,
    quality,
    sharding,
    shingle_join,
    token_shards,
    toxicity,
    url_filter,
)
from adrecon.llm.columns import word_count
from adrecon.storage import join_path, new_run_dir

SHARDS = 40
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END = 2
MIX_SHARE = 1.5
MIX_WEIGHTS = (3, 1, 2)

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, name + ".parquet"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts found in the documents."""
    return licenses.find_licenses(read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in shards of near equal size, copies kept together."""
    placed = sharding.assign_shards(read(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = read(spark, tables_dir, "documents")
    order = quality.order_rules(docs)
    measured = quality.add_measures(docs)
    base_failed = F.lit(False)
    for rule in quality.BASE_RULES.values():
        base_failed = base_failed | rule(F.col)
    rejected = quality.first_rejection(F.col, order)
    return measured.select(
        "doc_id",
        *quality.MEASURES,
        base_failed.alias("base_failed"),
        rejected.isNull().alias("kept"),
        rejected.alias("rejected_by"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_weights(docs: DataFrame) -> dict[str | None, int]:
    """The weights 3, 1, 2, repeating, over the sources in code point order,
    null last."""
    names = [row[0] for row in docs.select("source").distinct().collect()]
    names.sort(key=lambda name: (name is None, name or ""))
    return {name: MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i, name in enumerate(names)}


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    docs = read(spark, tables_dir, "documents")
    scheduled = mixing.schedule(docs, source_weights(docs), MIX_SHARE, word_count(F.col("text")))
    taken = (F.col("passes") * F.col("size")).alias("taken")
    return scheduled.select("doc_id", "size", "source_size", "target", taken, "source")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by similar sets of four-word shingles."""
    return shingle_join.link_documents(read(spark, tables_dir, "documents"), width=4, percent=85)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the
    bytes that they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, VOCABULARY))
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.encode_and_decode(docs, ranks)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return permutation_index.search(vectors, F.col("vec_id") % 20 == 0, 20)


def is_held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.FactorizationMachine:
    """The model fitted on the labels that are not held out."""
    labels = read(spark, tables_dir, "labels").where(~is_held_out())
    return toxicity.fit_on_labels(read(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    scored = toxicity.score_texts(read(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector after ten rounds around eight centroids."""
    return centroids.cluster_vectors(read(spark, tables_dir, "embeddings"), clusters=8, rounds=10, size=64, seed=3)


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents tokenised into binary files, and what their ids lead to
    there: place, number and checksum of the tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        tokenizer_json = file.read()
    docs = read(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "token-files")
    token_shards.write_shards(docs, folder, tokenizer_json, DOCUMENT_END)
    stored = token_shards.read_documents(spark, folder, docs)
    count = F.expr("octet_length(token_ids) div 4").alias("n_tokens")
    return stored.select("doc_id", "start", count, F.crc32("token_ids").alias("ids_crc32"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that belong together in each language of the documents."""
    found = phrases.find_collocations(read(spark, tables_dir, "documents"))
    return found.select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
