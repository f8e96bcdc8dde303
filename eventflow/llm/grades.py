"""Predicting graded ratings of texts with an ordinal regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.columns import add_text_columns
from eventflow.llm.words import split_words, text_blocks

BITS = 18
SIGNS = 128  # one feature for each ASCII character, after the word features


class GradeModel(NamedTuple):
    """One weight per feature for all grades, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct hashed words, its number of them, and its share of each ASCII character."""
    words = split_words(texts, lower=True, letters=True)
    tagged = np.unique((words.text.astype(np.int64) << BITS) | (words.hashes >> np.uint64(64 - BITS)).astype(np.int64))
    counts = np.bincount(tagged >> BITS, minlength=len(texts))
    lengths = np.array([len(t.encode()) if t else 0 for t in texts.to_pylist()])
    row = np.repeat(np.arange(len(texts)), lengths)
    plain = words.data < SIGNS
    signs = np.bincount(row[plain] * SIGNS + words.data[plain], minlength=len(texts) * SIGNS).reshape(-1, SIGNS)
    return tagged & ((1 << BITS) - 1), counts, 20 * signs / np.maximum(lengths, 1)[:, None]


def linear(weights: np.ndarray, slots: np.ndarray, counts: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The weighted sum of each text's features."""
    total = np.r_[0.0, np.cumsum(weights[slots])]
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts] + signs @ weights[1 << BITS :]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(rated: DataFrame, max_rows: int = 30_000, passes: int = 15, rate: float = 0.1, seed: int = 1) -> GradeModel:
    """Fit texts with an integer ``grade`` (0 is the worst) by a cumulative-link model.

    The chance of a grade above k is sigmoid(score - threshold k), with one score for all grades.
    About ``max_rows`` rated texts, spread evenly, are used. Rows without text or grade teach nothing.
    """
    known = rated.where("text is not null and grade is not null").select("text", F.col("grade").cast("int").alias("grade"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < round(share * (1 << 20)))

    def list_features(batches):
        for block in text_blocks(batches):
            slots, counts, signs = features(block["text"])
            offsets = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                block["grade"], pa.ListArray.from_arrays(offsets, pa.array(slots.astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * SIGNS, pa.int32()), pa.array(signs.ravel().astype(np.float32))),
            ], ["grade", "slots", "signs"])

    rows = chosen.mapInArrow(list_features, "grade int, slots array<int>, signs array<float>").toArrow()
    weights = np.zeros((1 << BITS) + SIGNS)
    if not rows.num_rows:
        return GradeModel(weights, np.zeros(1))
    grades = rows["grade"].to_numpy()
    top = max(1, int(grades.max()))
    slots, signs = rows["slots"].combine_chunks(), rows["signs"].combine_chunks()
    counts, flat = np.diff(slots.offsets.to_numpy()), slots.flatten().to_numpy()
    signs = signs.flatten().to_numpy().reshape(-1, SIGNS).astype(float)
    starts = np.cumsum(counts) - counts
    above = np.arange(top)[None, :] < grades[:, None]
    odds = np.clip(above.mean(axis=0), 0.001, 0.999)
    thresholds = np.maximum.accumulate(np.log((1 - odds) / odds))
    seen, random = np.full(len(weights), 1.0), np.random.default_rng(seed)
    # A word of few rated texts says little about others.
    frequent = np.bincount(flat, minlength=len(weights)) >= 5
    frequent[1 << BITS :] = True
    for _ in range(passes):
        for part in np.array_split(random.permutation(len(grades)), max(1, len(grades) // 128)):
            own = np.concatenate([flat[starts[i] : starts[i] + counts[i]] for i in part])
            score = linear(weights, own, counts[part], signs[part])
            # Slope of the likelihood of each grade with respect to the score.
            upper = np.where(grades[part] > 0, sigmoid(score - np.r_[thresholds, 0][np.maximum(grades[part] - 1, 0)]), 1.0)
            lower = np.where(grades[part] < top, sigmoid(score - np.r_[thresholds, 0][np.minimum(grades[part], top - 1)]), 0.0)
            slope = 1 - upper - lower
            step = np.bincount(own, np.repeat(slope, counts[part]), minlength=len(weights))
            step[1 << BITS :] = slope @ signs[part]
            step = np.where(frequent, step / len(part) - 1e-5 * weights, 0)
            seen += (step * len(part)) ** 2
            weights += rate * step * len(part) / np.sqrt(seen)
            chance = sigmoid(score[:, None] - thresholds)
            thresholds = np.maximum.accumulate(thresholds - 0.05 * (above[part] - chance).mean(axis=0))
    return GradeModel(weights, thresholds)


def predict_grades(documents: DataFrame, model: GradeModel, wanted: int) -> DataFrame:
    """Add expected_grade and tail_probability, the chance of grade ``wanted`` or better, to each text.

    Null and empty texts have no features, so they get the grades of an average text with score 0.
    """
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    def predict(texts: pa.Array) -> list[pa.Array]:
        chance = sigmoid(linear(weights, *features(texts))[:, None] - thresholds)
        tail = chance[:, wanted - 1] if 0 < wanted <= chance.shape[1] else np.full(len(texts), float(wanted <= 0))
        return [pa.array(chance.sum(axis=1)), pa.array(tail)]

    return add_text_columns(documents, "expected_grade double, tail_probability double", predict)
