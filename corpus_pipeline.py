"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of `documents`; the last returns their vocabulary pieces.  Between
stages the documents are a Parquet table, so a lost executor never sets the
work back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.language import identify, train
from epistle.llm.leaks import benchmark_leaks
from epistle.llm.near_copies import near_copy_groups
from epistle.llm.queries import piece_model
from epistle.llm.repeated_lines import without_repeated_lines
from epistle.llm.storage import stored
from epistle.llm.unigram import Vocabulary, encode_texts


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts that are null, without letters or gibberish go."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return identify(whole, train(docs), key="doc").where(~F.col("rejected")).select("doc.*")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier; those with no other text go."""
    kept = without_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies (four-word shingles, four bits)."""
    groups = near_copy_groups(docs, shingle_words=4, max_bits=4)
    later = stored(groups.where("doc_id > component_id").select("doc_id").distinct(), "later-near-copies")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item stands, word for word or nearly."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = stored(benchmark_leaks(docs, items).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, restored): every document as pieces, each decoded again as a check."""
    return encode_texts(docs, Vocabulary.read(piece_model()))


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("delete_repeated_lines", delete_repeated_lines),
    ("keep_one_near_copy", keep_one_near_copy),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
