"""Finding test items that leaked into documents."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.columns import add_text_columns
from eventflow.llm.exchange import find
from eventflow.llm.words import Words, split_words, window_hashes

#: Items are indexed in parts that fit into half a passage, so some passage holds each part whole.
PART, PASSAGE = 64, 128
BLOCK = 32
K1, B = 1.2, 0.75

MATCHES = "matches array<struct<item_id:long,first_word:int,score:double,question_overlap:double,answer_overlap:double>>"


class Block(NamedTuple):
    """Postings of some parts: their terms, and for each term its share of each part's full score."""

    terms: np.ndarray
    shares: np.ndarray
    items: np.ndarray


class Index(NamedTuple):
    """BM25 shares of item parts by term, with the largest share over all parts and within each block."""

    terms: np.ndarray
    most: np.ndarray
    most_in_block: np.ndarray
    blocks: list[Block]
    questions: dict[int, tuple[int, np.ndarray]]  # words in a shingle, distinct shingles
    answers: dict[int, tuple[int, np.ndarray]]


def grams(texts: list[str | None], size: int) -> list[tuple[int, np.ndarray]]:
    """Distinct word shingles of each text; a shorter text is one shingle of all its words."""
    words = split_words(pa.array(texts, pa.string()), lower=True, letters=True)
    ends, out = np.cumsum(words.counts), []
    for end, count in zip(ends, words.counts):
        own = Words(*words[:3], words.hashes[end - count : end], words.text[end - count : end], words.counts)
        width = min(size, int(count))
        out.append((width, np.unique(window_hashes(own, width)[0]) if width else np.zeros(0, np.uint64)))
    return out


def build_index(items: list[tuple[int, str | None, str | None]]) -> Index:
    """Index the words of questions and answers by part; weights are divided by the part's own full score."""
    words = split_words(pa.array([f"{q or ''} {a or ''}" for _, q, a in items], pa.string()), lower=True, letters=True)
    place = np.arange(len(words.hashes)) - np.repeat(np.cumsum(words.counts) - words.counts, words.counts)
    keys = np.stack([words.text, place // PART], axis=1)
    parts, part = np.unique(keys, axis=0, return_inverse=True) if len(keys) else (keys, np.zeros(0, int))
    terms, term = np.unique(words.hashes, return_inverse=True)
    pairs, tf = np.unique(part.ravel() * len(terms) + term, return_counts=True)
    part, term = pairs // max(1, len(terms)), pairs % max(1, len(terms))
    length = np.bincount(part, weights=tf, minlength=len(parts))
    df = np.bincount(term, minlength=len(terms))
    idf = np.log(1 + (len(parts) - df + 0.5) / (df + 0.5))
    share = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[part] / max(1.0, length.mean() if len(length) else 1.0)))
    share /= np.bincount(part, weights=share, minlength=len(parts))[part]
    blocks, most_in_block = [], np.zeros((len(terms), math.ceil(len(parts) / BLOCK)), np.float32)
    for number in range(most_in_block.shape[1]):
        own = part // BLOCK == number
        rows, row = np.unique(term[own], return_inverse=True)
        shares = np.zeros((len(rows), min(BLOCK, len(parts) - number * BLOCK)), np.float32)
        shares[row, part[own] % BLOCK] = share[own]
        most_in_block[rows, number] = shares.max(axis=1)
        blocks.append(Block(rows, shares, np.array([items[i][0] for i in parts[number * BLOCK : (number + 1) * BLOCK, 0]])))
    ids = [i for i, _, _ in items]
    sides = [dict(zip(ids, grams([item[k] for item in items], 5))) for k in (1, 2)]
    return Index(terms, most_in_block.max(axis=1, initial=0), most_in_block, blocks, *sides)


def retrieve(words: Words, index: Index, least: float) -> list[tuple[int, int, int, float]]:
    """(text, item, first word of the passage, score) for passages that reach ``least`` of an item part's score.

    Block-max WAND: a passage's sum of largest shares bounds its score over all parts, then over each
    block of parts; only blocks whose bound reaches the threshold are scored.
    """
    at, known = find(index.terms, words.hashes)
    half, begin = PASSAGE // 2, np.cumsum(words.counts) - words.counts
    place = np.arange(len(at)) - np.repeat(begin, words.counts)
    steps = np.maximum(1, -(-words.counts // half) - 1)  # passages of a text: each starts half a passage after the last
    base = np.cumsum(steps) - steps
    word = np.flatnonzero(known)
    last = np.minimum(place[word] // half, steps[words.text[word]] - 1)
    passage = base[words.text[word]] + last
    earlier = (place[word] // half > 0) & (place[word] // half == last)
    pairs = np.r_[passage, passage[earlier] - 1] * len(index.terms) + np.r_[at[word], at[word][earlier]]
    bound = np.bincount(pairs // max(1, len(index.terms)), weights=index.most[pairs % max(1, len(index.terms))], minlength=steps.sum())
    pairs = np.unique(pairs[bound[pairs // max(1, len(index.terms))] >= least])
    if not len(pairs):
        return []
    passage, term = pairs // len(index.terms), pairs % len(index.terms)
    first = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    bounds = np.add.reduceat(index.most_in_block[term], first)
    found = []
    for number, block in enumerate(index.blocks):
        row, has = find(block.terms, term)
        has &= np.repeat(bounds[:, number] >= least, np.diff(np.r_[first, len(term)]))
        own = np.flatnonzero(has)
        if len(own):
            start = np.flatnonzero(np.r_[True, passage[own][1:] != passage[own][:-1]])
            scores = np.add.reduceat(block.shares[row[own]], start)
            for i, j in zip(*np.nonzero(scores >= least)):
                number_of = passage[own][start[i]]
                text = int(np.searchsorted(base, number_of, side="right")) - 1
                found.append((text, int(block.items[j]), int(number_of - base[text]) * half, float(scores[i, j])))
    return found


def overlap(wanted: np.ndarray, there: np.ndarray) -> float:
    """Share of the wanted shingles that are there; nothing wanted is all there."""
    return float(find(there, wanted)[1].mean()) if len(wanted) else 1.0


def find_test_items(documents: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.8, shard_bytes: int = 4 << 20) -> DataFrame:
    """Add ``matches`` to each document: the test items whose question and answer it contains.

    ``items`` has item_id, question and answer. Every passage of every text is looked up in a BM25 index
    of the items; each item found is confirmed if the text has at least ``least_overlap`` of the distinct
    five-word shingles of both its question and its answer. Case and punctuation don't count. Items go into
    indexes of about ``shard_bytes``, each sent to all tasks, and texts pass through one after the other.
    Null texts match nothing; items without a word or an id are left out, repeated ones are found once.
    """
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "question", "answer")
    size = items.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0))).alias("n")).first().n or 0
    shards = math.ceil(size / shard_bytes)
    rows = documents.drop("matches").withColumn("matches", F.array().cast(MATCHES.split(" ", 1)[1]))
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(shards)) == shard)
        rows = add_text_columns(rows, MATCHES.replace("matches", "found", 1), matcher(build_index([tuple(r) for r in own.collect()]), least_score, least_overlap))
        rows = rows.withColumn("matches", F.concat("matches", "found")).drop("found")
    return rows


def matcher(index: Index, least_score: float, least_overlap: float):
    """A function from texts to the items each contains."""
    def match(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, lower=True, letters=True)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, first, score in retrieve(words, index, least_score):
            best[text, item] = max(best.get((text, item), (0.0, 0)), (score, -first))
        ends, matches, there = np.cumsum(words.counts), [[] for _ in range(len(texts))], {}
        for (text, item), (score, first) in sorted(best.items()):
            own = slice(ends[text] - words.counts[text], ends[text])
            sides = []
            for size, wanted in (index.questions[item], index.answers[item]):
                if (text, size) not in there:
                    part = Words(*words[:3], words.hashes[own], words.text[own], words.counts)
                    there[text, size] = np.unique(window_hashes(part, size)[0])
                sides.append(overlap(wanted, there[text, size]))
            if min(sides) >= least_overlap:
                matches[text].append({"item_id": item, "first_word": -first, "score": score, "question_overlap": sides[0], "answer_overlap": sides[1]})
        fields = [("item_id", pa.int64()), ("first_word", pa.int32()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]
        return [pa.array(matches, pa.list_(pa.struct(fields)))]

    return match
