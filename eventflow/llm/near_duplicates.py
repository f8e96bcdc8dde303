"""Finding documents whose word shingles are nearly the same."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import smallest_reachable
from eventflow.llm.shared import shared_folder
from eventflow.llm.words import mix, split_words, text_blocks, window_hashes

#: Permutations in a band of a signature; each gives a minimum and a maximum.
PERMUTATIONS = 3
#: Documents just similar enough miss each other in all bands at most once in so many pairs.
PAIRS_A_MISS = 80_000
HASH_BITS = 52

SIGNATURE = "doc_id long, n_shingles long, set_key binary, bands array<long>"
SHINGLES = "doc_id long, shingles array<long>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 52-bit hashes, and the number of the text they belong to.

    A text with fewer words than ``size`` has its whole word sequence as its one shingle.
    """
    words = split_words(texts, lower=True)
    hashes, whole = window_hashes(words, size)
    text = words.text[: len(hashes)][whole]
    hashes = hashes[whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        first = (np.cumsum(words.counts) - words.counts)[short]
        place = np.arange(len(words.hashes)) - np.repeat(np.cumsum(words.counts) - words.counts, words.counts)
        sums = np.add.reduceat(mix(words.hashes + place.astype(np.uint64)), np.r_[first])
        ends = first + words.counts[short]
        total = np.r_[np.uint64(0), np.cumsum(mix(words.hashes + place.astype(np.uint64)), dtype=np.uint64)]
        sums = total[ends] - total[first]
        text, hashes = np.r_[text, short], np.r_[hashes, mix(sums)]
    tagged = np.unique((text.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    return tagged & np.uint64(2**HASH_BITS - 1), (tagged >> np.uint64(HASH_BITS)).astype(np.int64)


def signatures(texts: pa.Array, size: int, bands: int, permutations: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts that have shingles, their number of shingles, 128-bit set keys and band keys."""
    shingles, text = shingle_sets(texts, size)
    if not len(text):
        return text, text, np.zeros((0, 2), np.uint64), np.zeros((0, bands), np.int64)
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    spread = mix(shingles)
    set_keys = np.stack([np.add.reduceat(spread, first), np.add.reduceat(mix(spread + np.uint64(1)), first)], axis=1)
    factors = mix(np.arange(1, bands * permutations + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(first), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(first), band, np.uint64)
        for factor in factors[band * permutations : (band + 1) * permutations]:
            order = spread * factor
            key = mix(key + np.minimum.reduceat(order, first))
            key = mix(key + np.maximum.reduceat(order, first))
        out[:, band] = key
    return text[first], np.diff(np.r_[first, len(text)]), set_keys, out.view(np.int64)


def bands_for(similarity: float, permutations: int = PERMUTATIONS) -> int:
    """Bands a signature needs: 24 for a similarity of 0.85, more for lower ones."""
    alike = min(similarity, 0.999) ** (2 * permutations)
    return math.ceil(-math.log(PAIRS_A_MISS) / math.log1p(-alike))


def linked_documents(documents: DataFrame, size: int = 5, similarity: float = 0.8, bands: int | None = None, permutations: int = PERMUTATIONS) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``similarity`` (intersection over union).

    Returns doc_id, n_shingles and component_id, the smallest doc_id in reach over such links.

    Min-max hashing: each permutation of the shingles gives both its smallest and its largest value,
    so a signature takes half as many hashes. Documents with equal sets are one candidate. Those that
    share a band are linked to the band's smallest member where their full sets confirm it; only
    members that this leaves apart are compared with each other. Unless given, the number of bands
    follows from the similarity.

    A-Z are folded. Null texts and texts without words have no shingles and link with nothing. Rows
    without a doc_id are left out; rows that repeat a doc_id count as one document with all their shingles' links.
    """
    shared_folder(documents.sparkSession)
    bands = bands or bands_for(similarity, permutations)
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, counts, set_keys, keys = signatures(block["text"], size, bands, permutations)
            n, at = np.zeros(block.num_rows, np.int64), np.full(block.num_rows, -1)
            n[text], at[text] = counts, np.arange(len(text))
            raw = [set_keys[i].tobytes() if i >= 0 else None for i in at]
            offsets = np.r_[0, np.cumsum(at >= 0)] * bands
            yield pa.RecordBatch.from_arrays([
                block["doc_id"], pa.array(n), pa.array(raw, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel())),
            ], ["doc_id", "n_shingles", "set_key", "bands"])

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, text = shingle_sets(block["text"], size)
            offsets = np.r_[0, np.cumsum(np.bincount(text, minlength=block.num_rows))]
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))], ["doc_id", "shingles"]
            )

    signed = rows.mapInArrow(sign, SIGNATURE).checkpoint()
    heads = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("head"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")).checkpoint()
    copies = signed.join(heads.where("copies > 1").select("set_key", "head"), "set_key").where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))

    members = heads.select(F.col("head").alias("doc_id"), F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    crowded = members.join(sizes, "band")
    # The text that others were copied from shares most bands with them, so it makes the best hub.
    reach = crowded.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    crowded = crowded.join(reach, "doc_id").select("band", "doc_id", "reach").checkpoint()
    hubs = crowded.groupBy("band").agg(F.max(F.struct("reach", -F.col("doc_id"))).alias("top")).select("band", (-F.col("top.col2")).alias("hub")).checkpoint()
    stars = crowded.join(hubs, "band").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"), "band").checkpoint()

    wanted = crowded.select("doc_id").distinct()
    sets = rows.join(wanted, "doc_id", "left_semi").mapInArrow(list_shingles, SHINGLES).checkpoint()

    def alike(x: str, y: str):
        both, least = F.size(F.array_intersect(x, y)), round(100 * similarity)
        near_size = 100 * F.least(F.size(x), F.size(y)) >= least * F.greatest(F.size(x), F.size(y))
        return F.when(near_size, 100 * both >= least * (F.size(x) + F.size(y) - both)).otherwise(False)

    links = (
        stars.select("a", "b").distinct()
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .where(alike("x", "y")).select("a", "b").checkpoint()
    )
    # Bands with members that no link ties to the hub: members of different groups are compared there,
    # each pair in the first band it shares. The comparison is part of the join, which gives only links.
    roots = smallest_reachable(links).withColumnRenamed("node", "doc_id")
    apart = stars.join(links, ["a", "b"], "left_anti").select("band").distinct()
    grouped = (
        crowded.join(apart, "band", "left_semi").join(roots, "doc_id", "left").join(sets, "doc_id")
        .join(heads.select(F.col("head").alias("doc_id"), "bands"), "doc_id")
        .select("band", "doc_id", F.coalesce("root", "doc_id").alias("root"), "shingles", "bands").checkpoint()
    )
    left, right = (grouped.select([F.col(c).alias(c + end) for c in grouped.columns]) for end in "ab")
    first_shared = F.element_at(F.array_intersect("bandsa", "bandsb"), 1) == F.col("banda")
    rest = left.join(right, (F.col("banda") == F.col("bandb")) & F.when((F.col("roota") > F.col("rootb")) & first_shared, alike("shinglesa", "shinglesb")).otherwise(False))
    every = links.union(rest.select(F.col("doc_ida").alias("a"), F.col("doc_idb").alias("b"))).union(copies)
    found = smallest_reachable(every)
    return (
        signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    )
