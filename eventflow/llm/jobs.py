"""The corpus operators applied to a folder of tables, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.attention import fit_language_model, score_texts
from eventflow.llm.centroids import cluster_vectors
from eventflow.llm.contamination import find_test_items
from eventflow.llm.grades import fit_grades, predict_grades
from eventflow.llm.hard_negatives import mine_negatives
from eventflow.llm.languages import fit_languages, label_languages
from eventflow.llm.license_texts import LICENSE_TEXTS
from eventflow.llm.licenses import find_licenses
from eventflow.llm.near_duplicates import linked_documents
from eventflow.llm.packing import pack_documents
from eventflow.llm.quality_rules import judge_quality
from eventflow.llm.simhash import fingerprint_groups
from eventflow.llm.substrings import drop_repeated_passages
from eventflow.llm.subwords import read_vocabulary
from eventflow.llm.word_counts import score_by_counts
from eventflow.sources.tables import read_table


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


BLANK_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same 13 words, and a digest of what is left."""
    cleaned = drop_repeated_passages(read_table(spark, data_dir, "documents"), length=13)
    kept = F.trim(F.regexp_replace("kept_text", BLANK_RUN, " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, and the one of each that stays."""
    linked = linked_documents(read_table(spark, data_dir, "documents"), size=3, similarity=0.85)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary(vocabulary_path()))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it stays."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"), "failed",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(documents.where(~held_out).select("text", "lang"))
    labelled = label_languages(documents.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document (0 toxic, 1 poor, 2 good) and whether it is more likely good than not."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    rated = documents.join(read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade")), "doc_id")
    graded = predict_grades(documents, fit_grades(rated), wanted=2)
    return graded.select("doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark texts as questions and answers: the last sentence is the answer."""
    text, last = F.trim(F.regexp_replace("text", BLANK_RUN, " ")), "[^.!?]*[.!?]*$"
    return read_table(spark, data_dir, "benchmark").select(
        "item_id", F.regexp_replace(text, last, "").alias("question"), F.regexp_extract(text, last, 0).alias("answer")
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is there."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_test_items(documents, benchmark_items(spark, data_dir))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return find_licenses(read_table(spark, data_dir, "documents"), LICENSE_TEXTS)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under word counts and under an attention model, both learned from nine tenths."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    vocabulary = read_vocabulary(vocabulary_path())
    model = fit_language_model(documents.where("training"), vocabulary)
    scored = score_texts(score_by_counts(documents, "training"), vocabulary, model)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("count_score").alias("base_score"), F.col("lm_score").alias("score"), "lm_tokens",
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest document in reach over fingerprints up to 4 bits apart."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"), size=4, limit=4)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after ten rounds from eight of them, with a digest of its centroid."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), order)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred; one in seven has its label moved on by one, as a wrong label would be."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(read_table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
