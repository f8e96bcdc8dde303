"""Scoring texts by how often their words occur in the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.llm.exchange import GROUP_BYTES, SENT, answer, answers_of, deal_groups, find, send
from eventflow.llm.words import split_words

ADDED = "n_tokens long, n_known long, count_score double"


def score_by_counts(documents: DataFrame, training: str, smoothing: float = 0.1, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Add each text's log10 probability under smoothed word counts of the training texts.

    ``training`` names a boolean column. A text's tokens are its words, with A-Z folded, and one end.
    Added are n_tokens, n_known (tokens seen in training), count_score and train_tokens. Every
    distinct word of every text is counted and looked up; frequent words cost no more than rare ones.
    Null and empty texts are just an end. Without training texts, no token is known.
    """
    rows = documents.drop("n_tokens", "n_known", "count_score", "train_tokens", "group_no")
    dealt = deal_groups(rows, group_bytes)
    ends = rows.where(training).count()

    def send_words(texts: pa.Table) -> pa.Table:
        words = split_words(texts["text"], lower=True)
        learned = texts[training].combine_chunks().fill_null(False).to_numpy(zero_copy_only=False)
        keys, place = np.unique(words.hashes, return_inverse=True)
        counts = np.bincount(place, weights=learned[words.text], minlength=len(keys))
        return send(texts, keys, counts)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(texts["text"], lower=True)
        known, counts = answers_of(answers)
        at, found = find(known, words.hashes)
        seen = np.zeros(len(at))
        seen[found] = counts[at[found]]
        total = np.bincount(words.text, weights=np.log10(seen + smoothing), minlength=texts.num_rows) + np.log10(ends + smoothing)
        known_words = np.bincount(words.text[found], minlength=texts.num_rows) + (ends > 0)
        values = [pa.array(words.counts + 1), pa.array(known_words.astype(np.int64)), pa.array(total)]
        return pa.table([*(texts[name] for name in names[:-3]), *values], names=names)

    schema = StructType(rows.schema.fields + StructType.fromDDL(ADDED).fields)
    names = schema.names
    texts = dealt.groupBy("group_no")
    sent = texts.applyInArrow(send_words, SENT)
    scored = texts.cogroup(answer(sent, F.sum("fact"), F.col("fact") > 0).groupBy("group_no")).applyInArrow(score, schema)
    totals = sent.where("fact > 0").groupBy("key").agg(F.sum("fact").alias("n")).agg(
        (F.coalesce(F.sum("n"), F.lit(0)) + ends).alias("train_tokens"), (F.count("*") + int(ends > 0)).alias("distinct")
    )
    norm = F.log10(F.col("train_tokens") + smoothing * (F.col("distinct") + 1))
    # One row of totals goes to every task.
    return scored.join(F.broadcast(totals)).withColumn("count_score", F.col("count_score") - F.col("n_tokens") * norm).drop("distinct")
