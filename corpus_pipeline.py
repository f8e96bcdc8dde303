"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import jobs
from eventflow.llm.contamination import find_test_items
from eventflow.llm.languages import UNKNOWN, fit_languages, label_languages
from eventflow.llm.near_duplicates import linked_documents
from eventflow.llm.packing import pack_documents
from eventflow.llm.shared import new_folder
from eventflow.llm.substrings import drop_repeated_passages
from eventflow.llm.subwords import read_vocabulary


def carried(docs: DataFrame) -> DataFrame:
    """doc_id, text and all columns but the text in one struct, so that none clashes with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("own"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents from rows that carry them."""
    return rows.select([F.col("text") if c == "text" else F.col("own").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is missing or has no letter, so no language can be told."""
    model = fit_languages(docs)
    if not model.languages:  # without labels to learn from, every text would be unknown
        return docs.where(F.col("text").rlike("\\p{L}"))
    return restored(label_languages(carried(docs), model).where(F.col("lang_pred") != UNKNOWN), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    linked = linked_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(linked, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; documents left without a word go."""
    cleaned = drop_repeated_passages(carried(docs), length=50, keep_columns=True).where("n_removed < n_words").withColumn("text", F.col("kept_text"))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("own.n_chars"))
    return restored(cleaned.withColumn("own", F.col("own").withField("n_chars", n_chars)), docs)


def drop_leaked_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return restored(find_test_items(carried(docs), jobs.benchmark_items(spark, sf_dir)).where("size(matches) = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their tokens."""
    return pack_documents(docs, read_vocabulary(jobs.vocabulary_path()))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("leaked benchmark items", drop_leaked_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
