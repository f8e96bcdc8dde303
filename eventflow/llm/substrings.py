"""Removing passages that documents repeat from earlier documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.llm.exchange import GROUP_BYTES, SENT, answer, answers_of, deal_groups, find, send
from eventflow.llm.words import Words, split_words, window_hashes

ADDED = "n_words long, n_removed long, kept_text string"


def window_levels(length: int, shortest: int) -> list[int]:
    """Window lengths from short to ``length``, each at most twice the one before."""
    levels = [length]
    while (levels[0] + 1) // 2 >= shortest:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


def smallest_within(words: Words, short: int, long: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``long`` words the smallest hash among its ``short`` windows, and whether it lies in one text.

    Equal windows have equal smallest hashes and neighbouring windows mostly share theirs, so a
    text has several times fewer distinct values than windows.
    """
    hashes, _ = window_hashes(words, short)
    n = max(0, len(words.hashes) - long + 1)
    smallest = hashes[:n].copy()
    for k in range(1, long - short + 1):
        np.minimum(smallest, hashes[k : k + n], out=smallest)
    return smallest, words.text[:n] == words.text[long - 1 : long - 1 + n]


def level_keys(words: Words, levels: list[int], level: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that stand for windows at a level, and which of them lie in one text."""
    if level == 0:
        return smallest_within(words, levels[0], levels[min(1, len(levels) - 1)])
    return window_hashes(words, levels[level])


def extended(words: Words, levels: list[int], level: int, repeated: np.ndarray) -> np.ndarray:
    """Which windows of a level consist of windows that repeat at the level below."""
    below = find(repeated, level_keys(words, levels, level - 1)[0])[1]
    if level == 1:
        return below
    n, shift = max(0, len(words.hashes) - levels[level] + 1), levels[level] - levels[level - 1]
    return below[:n] & below[shift : shift + n]


def distinct(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key in order, with the smallest and largest document that has it."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    if not len(keys):
        return keys, ids, ids
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)


def in_several(sent: DataFrame) -> DataFrame:
    """Answers for keys that several groups sent or that one group marked as shared."""
    return answer(sent, F.max("fact"), (F.size("groups") > 1) | (F.col("fact") > 0))


def in_earlier(sent: DataFrame) -> DataFrame:
    """Answers with a key's smallest document, for groups whose own documents are all larger."""
    return answer(sent, F.min("fact"), F.size("groups") > 1, F.col("fact") < F.col("own"))


def document_ids(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids as integers, and which rows have one."""
    ids = table["doc_id"].combine_chunks()
    return ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)


def cut_words(text: str, starts: np.ndarray, gone: np.ndarray) -> str:
    """The text without some of its words and the blanks after them."""
    raw = np.frombuffer(text.encode(), np.uint8)
    bounds = np.r_[starts, len(raw)]
    return raw[bounds[0] :][np.repeat(~gone, np.diff(bounds))].tobytes().decode()


def drop_repeated_passages(documents: DataFrame, length: int = 13, shortest: int = 7, group_bytes: int = GROUP_BYTES, keep_columns: bool = False) -> DataFrame:
    """Remove each word covered by a window of ``length`` words that an earlier document also has.

    Earlier means a smaller ``doc_id``; windows are judged on the input texts and never span two
    documents. Returns doc_id (or all columns of the documents), n_words, n_removed and kept_text: the
    text without the removed words and the blanks after them, unchanged where nothing goes.

    Level-wise doubling: windows are first compared at a short length. Only those that repeat in
    several documents are extended to twice that length, and so on up to ``length``; where none
    survive, nothing more is sent. Null and empty texts have no words and give an empty text. Rows
    without a doc_id come back whole. Rows that share a doc_id don't remove words from each other.
    """
    levels = window_levels(length, shortest)
    rows = documents.withColumn("doc_id", F.col("doc_id").cast("long")).drop("n_words", "n_removed", "kept_text", "group_no")
    rows = rows if keep_columns else rows.select("doc_id", "text")
    dealt = deal_groups(rows, group_bytes)
    result = StructType((rows.schema if keep_columns else rows.select("doc_id").schema).fields + StructType.fromDDL(ADDED).fields)
    own_columns = result.names[:-3]

    def send_level(level: int, texts: pa.Table, repeated: pa.Table | None = None) -> pa.Table:
        words, (ids, known) = split_words(texts["text"]), document_ids(texts)
        keys, may = level_keys(words, levels, level)
        if level:
            may = may & extended(words, levels, level, answers_of(repeated)[0])
        text = words.text[: len(may)]
        may = may & known[text]
        own, low, high = distinct(keys[may], ids[text[may]])
        return send(texts, own, low if level == len(levels) - 1 else low != high)

    def finish(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        words, (ids, known) = split_words(texts["text"]), document_ids(texts)
        keys, may = window_hashes(words, length)
        text = words.text[: len(may)]
        at = np.flatnonzero(may & known[text])
        own, low, _ = distinct(keys[at], ids[text[at]])
        shared, smallest = answers_of(earlier)
        place, found = find(shared, own)
        low[found] = np.minimum(low[found], smallest[place[found]])
        starts = at[low[find(own, keys[at])[0]] < ids[text[at]]]
        edges = np.bincount(starts, minlength=len(words.hashes) + 1) - np.bincount(starts + length, minlength=len(words.hashes) + 1)
        gone = np.cumsum(edges)[:-1] > 0
        lost = np.bincount(words.text[gone], minlength=texts.num_rows)
        kept, bounds = texts["text"].to_pylist(), np.r_[0, np.cumsum(words.counts)]
        offsets = np.r_[0, np.cumsum([len(t.encode()) if t else 0 for t in kept])]
        for i in np.flatnonzero(lost):
            own_words = slice(bounds[i], bounds[i + 1])
            kept[i] = cut_words(kept[i], words.starts[own_words] - offsets[i], gone[own_words])
        return pa.table({name: texts[name] for name in own_columns} | {
            "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(lost, pa.int64()), "kept_text": pa.array([t or "" for t in kept], pa.string()),
        })

    def at_level(level: int):
        return lambda texts, repeated: send_level(level, texts, repeated)

    texts = dealt.groupBy("group_no")  # one shuffle of the texts serves every level
    replies = (in_several if len(levels) > 1 else in_earlier)(texts.applyInArrow(lambda t: send_level(0, t), SENT))
    for level in range(1, len(levels)):
        sent = texts.cogroup(replies.groupBy("group_no")).applyInArrow(at_level(level), SENT)
        replies = (in_several if level < len(levels) - 1 else in_earlier)(sent)
    return texts.cogroup(replies.groupBy("group_no")).applyInArrow(finish, result)
