"""Whole-table runs of the training-data jobs, from a folder of Parquet tables.

Each function reads its table, applies one job with its production settings and returns a compact
result: positions, counts and checksums in place of long texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.centroids import cluster_vectors
from lodestar.llm.language import held_out, identify_language, learn_languages
from lodestar.llm.leaks import find_leaks
from lodestar.llm.merges import decode_documents, encode_documents, load_pieces, measure_documents
from lodestar.llm.neighbours import nearest_neighbours
from lodestar.llm.packing import pack_documents
from lodestar.llm.pages import extract_text
from lodestar.llm.repeats import remove_repeats
from lodestar.llm.secrets import BASE_RULES, find_secrets, span_list
from lodestar.llm.sharding import list_slots, plan_blocks, rewrite_shards
from lodestar.llm.similar import link_similar
from lodestar.llm.token_counts import count_tokens, load_vocabulary
from lodestar.operators.joins import materialize
from lodestar.session import work_dir
from lodestar.sources.tables import read_table

SHARDS = 8
CLUSTERS = 40
DIMENSION = 64
VECTOR_SCALE = 256  # components are clustered as integers, in steps of 1/256
QUERY_EVERY = 100  # vectors whose id this divides are searched for


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each base kind, where they are, and all spans with the further kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    kinds = tuple(r.kind for r in BASE_RULES)
    return found.select("doc_id", *[count(k) for k in kinds],
                        F.sha2(span_list(F.col("secrets"), kinds), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of an earlier document, and a checksum of what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
        F.size("removed").alias("n_passages"))


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents lie in shards by source, which are as uneven as the sources; moves the fewest bytes to even them out.

    The shards that change are written anew, and the places are read from the files.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.pmod(
        F.crc32(F.coalesce(F.col("source"), F.lit("")).cast("binary")), F.lit(SHARDS)).cast("int").alias("old_shard"))
    plan = plan_blocks(docs, SHARDS)
    return list_slots(rewrite_shards(docs, plan, work_dir(spark, "shards")), plan).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences, measured in tokens of a public vocabulary."""
    return pack_documents(measure_documents(read_table(spark, data_dir, "documents"), load_pieces()), F.col("n_tokens"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of texts that share 90% of their 3-word shingles, and how many differing ones it links to."""
    return link_similar(read_table(spark, data_dir, "documents"), size=3, percent=90).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names and units."""
    return find_leaks(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "benchmark")).where("certain").drop("text_key", "certain")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a public vocabulary, found in the folder ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, data_dir, "documents"), load_vocabulary())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many tokens a public merge-based vocabulary makes, and checksums of the tokens and their text."""
    pieces = load_pieces()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), pieces)
    return decode_documents(encoded, pieces).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of the usual dimension, and how far each cluster is spread."""
    number = lambda x: F.floor(x.cast("double") * VECTOR_SCALE)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, data_dir, "embeddings")
               .where((F.size("embedding") == DIMENSION) & F.coalesce(finite, F.lit(False)))
               .select("vec_id", F.transform("embedding", number).alias("vector")))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)  # a fixed random order
    first = vectors.orderBy(drawn, "vec_id").limit(CLUSTERS).select("vector").collect()
    found, centres = cluster_vectors(vectors, np.array([r.vector for r in first], np.int64).reshape(-1, DIMENSION))
    found = materialize(found, "clustered_vectors")
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centres.tolist())], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select(  # one row a cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
