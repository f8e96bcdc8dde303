"""Mining hard negatives: vectors of another label that are nearly as close to an anchor as its positives."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.shared import shared_folder
from eventflow.llm.vectors import matrix, whole_numbers

#: Anchors searched for in one pass over the vectors; they travel with the tasks.
ANCHORS = 8192
#: Vectors indexed at once, and anchors compared with them at once.
ROWS, AT_ONCE = 2048, 512
#: Pairs whose exact scores are worked out at once.
PAIRS = 1 << 15
#: Vectors that give the first guess at how high a threshold still fills a window.
GUESS_ROWS = 4096
#: Each further threshold lets about so many times more vectors through.
WIDER = 16
NEVER = 1 << 62

FOUND = "anchor int, window int, vec_id long, score long"


class Anchors(NamedTuple):
    """Vectors to search for, each with windows of scores, from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray  # anchors x windows
    high: np.ndarray


class Index(NamedTuple):
    """Postings of some vectors by dimension, without those that cannot lift a score to the threshold alone."""

    postings: np.ndarray  # dimensions x vectors; zero where there is no posting
    left: np.ndarray  # norm of what each vector keeps out of the index
    dimensions: np.ndarray


def build_index(points: np.ndarray, least: float) -> Index:
    """Index vectors for unit-length queries that must score ``least``.

    Dimensions are taken from the heaviest on. Once the rest of a vector is shorter than the threshold,
    it cannot reach it without an indexed dimension, so the rest has no postings.
    """
    dimensions = np.argsort(-(points.astype(float) ** 2).sum(axis=0), kind="stable")
    ordered = points[:, dimensions].astype(float)
    rest = np.sqrt(np.cumsum(ordered[:, ::-1] ** 2, axis=1)[:, ::-1])
    kept = rest >= least
    left = np.where(kept, 0, rest).max(axis=1, initial=0)
    return Index(np.where(kept, ordered, 0).T.copy(), left, dimensions)


def best(anchor: np.ndarray, window: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The first ``most`` rows of each window, by falling score and then rising id."""
    order = np.lexsort([ids, -scores, window, anchor])
    anchor, window, ids, scores = (x[order] for x in (anchor, window, ids, scores))
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1])]) if len(anchor) else order
    rank = np.arange(len(anchor)) - np.repeat(new, np.diff(np.r_[new, len(anchor)]))
    return tuple(x[rank < most] for x in (anchor, window, ids, scores))


def join_block(ids: np.ndarray, labels: np.ndarray, points: np.ndarray, anchors: Anchors, same: bool, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The best vectors of a block in each window of each anchor, as (anchor, window, id, score).

    Partial scores come from the postings; a pair whose partial score and remaining norms together
    stay under the anchor's threshold is dropped, and the others get their exact score.
    """
    lengths, norms = (np.sqrt((x.astype(float) ** 2).sum(axis=1)) for x in (anchors.points, points))
    lowest = anchors.low.min(axis=1)
    order = np.argsort(lowest / np.maximum(lengths, 1e-9), kind="stable")  # anchors with like thresholds share an index
    for first in range(0, len(order), AT_ONCE):
        own = order[first : first + AT_ONCE]
        index = build_index(points, float((lowest[own] / np.maximum(lengths[own], 1e-9)).min()))
        bound = anchors.points[own][:, index.dimensions].astype(float) @ index.postings + lengths[own][:, None] * index.left
        rounding = 1 + 1e-9 * lengths[own][:, None] * norms
        near, row = np.nonzero(bound + rounding >= lowest[own][:, None])
        anchor = own[near]
        may = ((labels[row] == anchors.labels[anchor]) == same) & (ids[row] != anchors.ids[anchor])
        anchor, row = anchor[may], row[may]
        parts = [slice(i, i + PAIRS) for i in range(0, max(1, len(row)), PAIRS)]
        scores = np.concatenate([np.einsum("ij,ij->i", anchors.points[anchor[i]], points[row[i]]) for i in parts])
        for window in range(anchors.low.shape[1]):
            fits = (scores >= anchors.low[anchor, window]) & (scores <= anchors.high[anchor, window])
            if fits.any():
                yield best(anchor[fits], np.full(fits.sum(), window), ids[row[fits]], scores[fits], most)


def search(vectors: DataFrame, anchors: Anchors, dimensions: int, same: bool, most: int) -> DataFrame:
    """The best ``most`` vectors of each window over the whole table, as rows of FOUND."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting = [np.zeros(0, np.int64)] * 4, []
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                block = batch.slice(first, ROWS)
                waiting += join_block(block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["point"], dimensions), anchors, same, most)
                if sum(len(x[0]) for x in waiting) > max(1 << 20, len(kept[0])):
                    kept, waiting = best(*map(np.concatenate, zip(kept, *waiting)), most), []
        kept = best(*map(np.concatenate, zip(kept, *waiting)), most)
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(t)) for x, t in zip(kept, (np.int32, np.int32, np.int64, np.int64))], ["anchor", "window", "vec_id", "score"])

    ranked = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
    return vectors.mapInArrow(run, FOUND).withColumn("rank", ranked).where(F.col("rank") <= most)


def guess_thresholds(sample: Anchors, anchors: Anchors, same: bool, count: int, wanted: int) -> np.ndarray:
    """Scores that about ``wanted`` of ``count`` vectors in each window reach, judged by a sample of them."""
    place, out = wanted * len(sample.ids) // max(1, count), anchors.low.copy()
    for first in range(0, len(anchors.ids), AT_ONCE):
        own = slice(first, first + AT_ONCE)
        scores = anchors.points[own].astype(float) @ sample.points.T.astype(float)
        scores[(anchors.labels[own][:, None] == sample.labels) != same] = -np.inf
        for window in range(out.shape[1]):
            inside = np.where(scores <= anchors.high[own, window][:, None], scores, -np.inf)
            if place < inside.shape[1]:
                cut = -np.partition(-inside, place, axis=1)[:, place]
                out[own, window] = np.maximum(out[own, window], np.where(np.isfinite(cut), cut, -NEVER).astype(np.int64))
    return out


def fill_windows(vectors: DataFrame, sample: Anchors, anchors: Anchors, dimensions: int, count: int, same: bool, most: int) -> list[DataFrame]:
    """The best ``most`` vectors of each window: thresholds start high and fall until every window is full or wholly searched."""
    found, wanted, open_windows = [], 4 * most, anchors.low <= anchors.high
    while open_windows.any():
        low = np.where(open_windows, guess_thresholds(sample, anchors, same, count, wanted), NEVER)
        own = np.flatnonzero(open_windows.any(axis=1))
        part = Anchors(anchors.ids[own], anchors.labels[own], anchors.points[own], low[own], anchors.high[own])
        rows = search(vectors, part, dimensions, same, most).checkpoint()
        full = np.zeros(low.shape, bool)
        for row in rows.where(F.col("rank") == most).select("anchor", "window").collect():
            full[own[row.anchor], row.window] = True
        closed = open_windows & (full | (low == anchors.low))
        number = {int(i): n for n, i in enumerate(own)}
        done = vectors.sparkSession.createDataFrame([(number[int(i)], int(w), int(anchors.ids[i])) for i, w in zip(*np.nonzero(closed))], "anchor int, window int, anchor_id long")
        found.append(rows.join(F.broadcast(done), ["anchor", "window"]).select("anchor_id", "window", "vec_id", "score", "rank"))
        open_windows &= ~closed
        wanted *= WIDER
    return found


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, anchors_at_once: int = ANCHORS
) -> DataFrame:
    """For each anchor and each of its closest vectors of the same label, the closest of other labels within a window.

    Vectors have vec_id, label and embedding; ``is_anchor`` tells which rows are anchors. Components become
    whole numbers of 1/scale, and the score of two vectors is their inner product, exact in 64 bits. An anchor's
    positives are its first ``positives`` other vectors of its label, by falling score and then rising vec_id; its
    negatives for one are the first ``negatives`` of other labels whose score lies between ``low`` and ``high`` percent
    of the positive's. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Threshold joins over an inverted index: a block of vectors is indexed only as far as a threshold needs, partial
    scores are pruned by the norms left over, and thresholds fall until every window is full. All vectors are
    searched, for a bounded number of anchors at a time.

    Left out are rows without a vec_id or label and those whose vector is null or has a component that is null,
    not finite or beyond 2**27 / scale. Shorter vectors count as zero in further dimensions. Repeated rows count
    each, but an anchor only once.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    rows = whole_numbers(
        vectors.where("vec_id is not null and label is not null"),
        [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")], scale,
    ).checkpoint()
    facts = rows.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("point")).alias("dimensions")).first()
    dimensions = facts.dimensions or 1

    def read(some: DataFrame) -> Anchors:
        one = some.groupBy("vec_id").agg(F.min(F.struct("label", "point")).alias("row"))
        table = one.select("vec_id", "row.*").toArrow()
        own = np.zeros((table.num_rows, 1), np.int64)
        return Anchors(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["point"].combine_chunks(), dimensions), own - NEVER, own + NEVER)

    sample = read(rows.orderBy(F.xxhash64("vec_id")).limit(GUESS_ROWS))
    parts, out = -(-facts.anchors // anchors_at_once), []
    for part in range(parts):
        anchors = read(rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)))
        if not len(anchors.ids):
            continue
        closest = reduce(DataFrame.union, fill_windows(rows, sample, anchors, dimensions, facts.n, True, positives)).checkpoint()
        place = {int(i): n for n, i in enumerate(anchors.ids)}
        least, most = (np.full((len(anchors.ids), positives), edge) for edge in (NEVER, -NEVER))
        for row in closest.collect():
            at = place[row.anchor_id], row.rank - 1
            least[at], most[at] = -(-low * row.score // 100), high * row.score // 100
        windows = anchors._replace(low=least, high=most)
        for near in fill_windows(rows, sample, windows, dimensions, facts.n, False, negatives):
            chosen = closest.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            out.append(near.join(chosen, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    nothing = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, out, nothing)
