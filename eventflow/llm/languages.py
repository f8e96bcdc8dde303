"""Labelling the language of each part of a text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.columns import add_text_columns
from eventflow.llm.words import mix, split_words, text_blocks, word_pieces

UNKNOWN = "und"
BUCKETS = 1 << 15

#: Writing systems and their code points beyond ASCII, in order.
SCRIPTS = (
    ("Latin", 0x00C0, 0x02AF), ("Greek", 0x0370, 0x03FF), ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x077F), ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF),
    ("Tamil", 0x0B80, 0x0BFF), ("Thai", 0x0E00, 0x0E7F), ("Georgian", 0x10A0, 0x10FF), ("Latin", 0x1E00, 0x1EFF),
    ("Greek", 0x1F00, 0x1FFF), ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF),
)
SCRIPT_NAMES = ("none", *dict.fromkeys(name for name, _, _ in SCRIPTS))


class LanguageModel(NamedTuple):
    """Log probabilities of hashed letter groups by language, and which languages use a script."""

    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    uses: np.ndarray  # scripts x languages


def script_table() -> np.ndarray:
    """Script number for each pair of a character's first two UTF-8 bytes; ASCII letters are Latin."""
    table = np.zeros((256, 256), np.uint8)
    for letter in b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[letter] = SCRIPT_NAMES.index("Latin")
    for name, low, high in SCRIPTS:
        for code in range(low, high + 1, 1 if low < 0x800 else 64):
            table[tuple(chr(code).encode()[:2])] = SCRIPT_NAMES.index(name)
    return table


def letter_groups(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hashed bucket and script of each letter byte, with up to one letter before and two after it in its word."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    letter = ((folded >= 97) & (folded <= 122)) | (folded >= 128)
    folded[~letter] = 0
    before, after, far = np.r_[np.uint64(0), folded[:-1]], np.r_[folded[1:], np.uint64(0)], np.r_[folded[2:], np.zeros(min(2, len(folded)), np.uint64)]
    far[after == 0] = 0
    place = np.flatnonzero(letter)
    group = (before | folded << np.uint64(8) | after << np.uint64(16) | far << np.uint64(24))[place]
    following = np.r_[data[1:], np.zeros(1, np.uint8)][: len(data)]
    return place, (mix(group) >> np.uint64(49)).astype(np.int64), script_table()[data[place], following[place]]


def fit_languages(labelled: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Learn from texts with a ``lang``; about ``max_rows`` of them, spread evenly, bound the work.

    Rows without a text or label teach nothing; with no labelled rows, every text stays unknown.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < round(share * (1 << 20)))

    def count(batches):
        for block in text_blocks(batches):
            words, langs = split_words(block["text"]), block["lang"].dictionary_encode()
            size = BUCKETS + len(SCRIPT_NAMES)
            counts = np.zeros(len(langs.dictionary) * size, np.int64)
            for first, last in word_pieces(words.starts, words.ends):
                begin = words.starts[first]
                place, bucket, script = letter_groups(words.data[begin : words.ends[last - 1]])
                word = np.searchsorted(words.starts, place + begin, side="right") - 1
                lang = langs.indices.to_numpy()[words.text[word]]
                counts += np.bincount(lang * size + bucket, minlength=len(counts)) + np.bincount(lang * size + BUCKETS + script, minlength=len(counts))
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(at // size)), pa.array((at % size).astype(np.int32)), pa.array(counts[at])], ["lang", "slot", "n"])

    rows = chosen.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    if languages:
        counts[rows["slot"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    groups, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    return LanguageModel(languages, np.log(groups / groups.sum(axis=0)).astype(np.float32), scripts >= 0.001 * scripts.sum(axis=0))


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word where a change of label within a text costs ``penalty``.

    Viterbi over all texts at once: step t treats the t-th word of every text that has one.
    """
    order = np.argsort(-counts, kind="stable")
    first, long = (np.cumsum(counts) - counts)[order], counts[order]
    labels = np.zeros(len(scores), np.int16)
    stay, top = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    active = np.searchsorted(-long, -np.arange(1, (long[0] if len(long) else 0) + 1), side="right")
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, best = first[:n] + t, value[:n].max(axis=1, keepdims=True) - penalty
        top[at] = value[:n].argmax(axis=1)
        stay[at] = value[:n] >= best
        value[:n] = np.maximum(value[:n], best) + scores[at]
    now = value.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = now[:n]
        now[:n] = np.where(stay[at, now[:n]], now[:n], top[at])
    return labels


def label_languages(documents: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Add lang_pred, lang_score and lang_spans (language, first word, number of words) to each text.

    A word's letters decide which languages are possible by their script; letter groups score those,
    and the best path over the words, with a cost for each change of language, gives the spans.
    lang_pred has the most letters, lang_score is its share. Texts that are null or have no letter
    are ``und`` with score 0, as is every text under a model without languages.
    """
    added = "lang_pred string, lang_score double, lang_spans array<struct<lang:string,first_word:int,words:int>>"
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])
    names, weights, uses = model

    def label(texts: pa.Array) -> list[pa.Array]:
        words, rows = split_words(texts), len(texts)
        n, scores = np.zeros(len(words.starts), np.int64), np.zeros((len(words.starts), len(names)), np.float32)
        for begin, end in word_pieces(words.starts, words.ends) if names else ():
            place, bucket, script = letter_groups(words.data[words.starts[begin] : words.ends[end - 1]])
            if not len(place):
                continue
            word = np.searchsorted(words.starts, place + words.starts[begin], side="right") - 1
            n += np.bincount(word, minlength=len(n))
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            own = np.add.reduceat(weights[bucket], first)
            possible = uses[np.maximum.reduceat(script, first)]
            own -= own.max(axis=1, keepdims=True) + np.where(possible | ~possible.any(axis=1, keepdims=True), 0, 1000).astype(np.float32)
            scores[word[first]] = own
        if not n.any():
            return [pa.array([UNKNOWN] * rows), pa.array(np.zeros(rows)), pa.array([[]] * rows, pa.list_(span))]
        labels = best_path(scores, words.counts, penalty)
        letters = np.bincount(words.text * len(names) + labels, weights=n, minlength=rows * len(names)).reshape(rows, -1)
        total = letters.sum(axis=1)
        share = np.where(total > 0, letters.max(axis=1) / np.maximum(total, 1), 0.0)
        starts = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (words.text[1:] != words.text[:-1])])
        offsets = np.r_[0, np.cumsum(np.bincount(words.text[starts], minlength=rows))]
        begin = np.cumsum(words.counts) - words.counts
        spans = pa.StructArray.from_arrays([
            pa.array(names).take(pa.array(labels[starts])), pa.array((starts - begin[words.text[starts]]).astype(np.int32)),
            pa.array(np.diff(np.r_[starts, len(labels)]).astype(np.int32)),
        ], fields=list(span))
        best = np.where(total > 0, letters.argmax(axis=1), len(names))
        return [pa.array([*names, UNKNOWN]).take(pa.array(best)), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)]

    found = add_text_columns(documents, added, label, block_bytes=4 << 20)  # each block takes as many steps as its longest text has words
    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN), "lang_score": F.when(letters, F.col("lang_score")).otherwise(0.0)})
