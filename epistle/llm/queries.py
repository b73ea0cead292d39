"""Runnable jobs over the documents, embeddings and pages of a folder of tables.

Each takes (spark, folder) and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.centroids import cluster_vectors
from epistle.llm.fill_in_middle import fill_in_middle, original_text
from epistle.llm.language import identify, train
from epistle.llm.leaks import benchmark_leaks
from epistle.llm.licenses import find_licenses
from epistle.llm.main_text import extract_main_text
from epistle.llm.near_copies import near_copy_groups
from epistle.llm.neighbours import nearest
from epistle.llm.repeated_bytes import remove_repeated_bytes
from epistle.llm.repeated_lines import without_repeated_lines
from epistle.llm.unigram import Vocabulary, encode_texts
from epistle.llm.url_rules import judge_urls

CONTEXT_TOKENS = 4096
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model; its folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models that a quarter of the documents (`held_out`) never taught."""
    docs = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies (four-word shingles, four bits)."""
    return near_copy_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in which documents; one row per document and item found."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the runs of lines that stand in an earlier document or place."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as unigram pieces of the SentencePiece vocabulary, decoded again as a check."""
    return encode_texts(_table(spark, folder, "documents"), Vocabulary.read(piece_model()))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices and headers stand in which documents; one row per document and licence found."""
    return find_licenses(_table(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once; the rest as a digest."""
    return remove_repeated_bytes(_table(spark, folder, "documents"), span=200).drop("kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the sums of these distances and a digest of the centroid."""
    rows, centroids = cluster_vectors(_table(spark, folder, "embeddings"))
    sums = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("n"))
    inertia = {r.cluster: int(r.n) for r in sums.collect()}  # one number per centroid
    named = [(i, inertia[i], sum(inertia.values()), ",".join(map(str, centroids[i]))) for i in inertia]
    per_cluster = spark.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, components string")
    per_cluster = per_cluster.withColumn("centroid_sha256", F.sha2("components", 256)).drop("components")
    return rows.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is allowed, and the rule that says so."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut into a fill-in-the-middle example, with digests of the example and of the text it gives back."""
    found = fill_in_middle(_table(spark, folder, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
