"""Looking up corpus-wide facts about hashed keys, a group of documents at a time.

Documents are dealt into groups of a bounded number of text bytes. A group sends each of its
distinct keys once, with a fact about it. Spark brings together what all groups sent about a
key, and the groups that should know get the answer. A key that occurs in a third of all
documents counts once per group, and the rows grow in proportion to the text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENT = "group_no int, key long, fact long"
GROUP_BYTES = 8 << 20


def deal_groups(documents: DataFrame, group_bytes: int = GROUP_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``group_no``, a hash of the key, so that a group holds about ``group_bytes`` of text."""
    total = documents.agg(F.sum(F.octet_length(text)).alias("n")).first().n or 0
    groups = max(1, math.ceil(total / group_bytes))
    spread = F.xxhash64(F.coalesce(F.col(key), F.xxhash64(text)))  # rows without a key are dealt by their text
    return documents.withColumn("group_no", F.pmod(spread, F.lit(groups)).cast("int"))


def send(texts: pa.Table, keys: np.ndarray, facts: np.ndarray) -> pa.Table:
    """Rows of SENT for a group's distinct 64-bit keys."""
    group_no = texts["group_no"][0].as_py() if texts.num_rows else 0
    return pa.table({"group_no": pa.array(np.full(len(keys), group_no, np.int32)), "key": pa.array(keys.view(np.int64)), "fact": pa.array(facts.astype(np.int64))})


def answer(sent: DataFrame, fact: Column, wanted: Column, tell: Column | None = None) -> DataFrame:
    """Combine what all groups sent about a key and send it back, as rows of SENT.

    ``fact`` aggregates the sent facts; ``wanted`` picks keys by that and ``groups``, the array of groups that have the
    key, and ``tell`` picks among these groups by their ``own`` fact.
    """
    # A key comes once from each group, so summing up before the shuffle saves no rows; plain ones take less disk than begun lists.
    met = sent.repartition("key").groupBy("key").agg(F.collect_list(F.struct("group_no", F.col("fact").alias("own"))).alias("groups"), fact.alias("fact"))
    told = met.where(wanted).select("key", "fact", F.inline("groups"))
    return (told if tell is None else told.where(tell)).select("group_no", "key", "fact")


def answers_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A group's answered keys in order, and their facts."""
    keys, facts = rows["key"].to_numpy().view(np.uint64), rows["fact"].to_numpy()
    order = np.argsort(keys)
    return keys[order], facts[order]


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    order, at = np.argsort(wanted), np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)  # in order, neighbours are looked up in the same memory
    return at, keys[at] == wanted
