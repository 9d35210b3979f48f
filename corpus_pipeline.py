"""Turn raw documents into a tokenised training mix, stage by stage.

Every stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept.  ``run`` writes each stage's result as Parquet to the
session's shared folder and reads it back, so a lost executor costs at most
one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.llm import byte_bpe, mixing, quality, shingle_join, toxicity
from adrecon.llm.columns import word_count
from adrecon.llm.queries import MIX_SHARE, VOCABULARY, read, source_weights, toxicity_model
from adrecon.storage import join_path, new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not find toxic."""
    scored = toxicity.score_texts(docs, toxicity_model(spark, tables_dir), score="_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies: sets of
    five-word shingles with a similarity of 0.8 or more, directly or through
    others.  Of repeated rows one stays."""
    groups = shingle_join.link_documents(docs, width=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    single = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return single.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the order of the weighted mix, repeated as often as it
    takes them.  Documents that share an id, or lack one, are taken alike."""
    scheduled = mixing.schedule(docs, source_weights(docs), MIX_SHARE, word_count(F.col("text")))
    place = F.struct("passes", "start", "size", "source_size", "weight")
    plan = scheduled.groupBy("doc_id").agg(F.max(place).alias("plan")).select("doc_id", "plan.*").where("passes > 0")
    whole = docs.select(F.struct("*").alias("doc"))
    return mixing.mixed_order(whole.join(plan, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = byte_bpe.encode_texts(docs, ranks)
    count = F.expr("octet_length(token_ids) div 4").alias("n_tokens")
    return encoded.select("doc_id", "source", count, "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
