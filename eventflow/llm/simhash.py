"""Finding documents whose fingerprints differ in a few bits."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import smallest_reachable
from eventflow.llm.shared import shared_folder

BLANK_RUN = re.compile(rb"[ \t-\r]+")
SEED = 42
BYTES = 8
#: Fingerprints that differ in up to this many bits agree in at least four of their eight bytes.
LIMIT = 4
#: Shingles hashed at once, which bounds the memory that a long text takes.
AT_ONCE = 1 << 16
#: Lists with more members are looked up by one byte more.
CROWD = 4096

#: Three byte positions each, such that any four of the eight positions contain one of the triples:
#: positions lie on a cycle of three groups, and a triple lies within a group or takes two of one and one of the next.
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
TRIPLES = [
    t for t in itertools.combinations(range(BYTES), 3)
    if any(set(t) <= set(own) or len(set(t) & set(own)) == 2 and len(set(t) & set(GROUPS[(i + 1) % 3])) == 1 for i, own in enumerate(GROUPS))
]

SIGNED = "doc_id long, fingerprint long"
LINKS = "a long, b long"


def fingerprint(text: bytes | None, size: int) -> int:
    """The 64-bit fingerprint of a text: each bit as most of its word shingles' hashes have it."""
    from xxhash import xxh64_intdigest

    words = BLANK_RUN.sub(b" ", (text or b"").lower()).strip(b" ")
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(words)]
    size = min(size, len(starts))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(starts), AT_ONCE):
        part = slice(first, first + AT_ONCE)
        hashes = np.array([xxh64_intdigest(words[s:e], SEED) for s, e in zip(starts[part].tolist(), ends[part].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def alike(x: np.ndarray, y: np.ndarray, limit: int) -> np.ndarray:
    """Whether fingerprints differ in up to ``limit`` bits: only pairs with enough equal bytes have their bits counted."""
    apart = x ^ y
    equal = (apart.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    found = equal >= BYTES - limit
    found[found] = np.bitwise_count(apart[found]) <= limit
    return found


def link_small(values: np.ndarray, number: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the members of many short lists, told apart by their number."""
    a, b, at, step = [], [], np.arange(len(values)), 1
    while len(at := at[at + step < len(values)]) and len(at := at[number[at] == number[at + step]]):
        found = at[alike(values[at], values[at + step], limit)]
        a.append(values[found])
        b.append(values[found + step])
        step += 1
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def link_large(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members of one long list as all links would: each member is reached once."""
    a, b, left, reached = [], [], values, []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        near = alike(np.full(len(left), one), left, limit)
        a.append(np.full(near.sum(), one))
        b.append(left[near])
        reached.extend(left[near])
        left = left[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (values, values)


def fingerprint_groups(documents: DataFrame, size: int = 4, limit: int = LIMIT, crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``limit`` (up to 4) bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id in reach over such
    links. A fingerprint takes its bits from the shingles of ``size`` words, repeats included, with A-Z folded;
    a shorter text is one shingle. Null texts and texts without words have fingerprint zero and link like any other.

    Distinct fingerprints go into an inverted index by the bytes at three positions. Eight bytes with up to
    four bits changed agree in at least four places, so each such pair meets in some list; there its equal bytes
    are counted, and pairs with four or more have their bits compared. A long list is split by the byte at each
    further position, which loses no pair for the same reason. Rows without a doc_id are left out.
    """
    if not 0 <= limit <= LIMIT:
        raise ValueError(f"limit must lie between 0 and {LIMIT}")
    shared_folder(documents.sparkSession)
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([fingerprint(t.as_py(), size) for t in batch["text"]], pa.int64())], ["doc_id", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            lengths, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().view(np.uint64)
            number, short = np.repeat(np.arange(len(lengths)), lengths), np.repeat(lengths <= 64, lengths)
            found = [link_small(values[short], number[short], limit)]
            found += [link_large(values[number == i], limit) for i in np.flatnonzero(lengths > 64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])

    def byte(position: int):
        return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255)

    def places(positions: list[tuple[int, ...]]):
        """The lists that a fingerprint belongs to: position set and bytes."""
        return F.explode(F.array(*[
            F.struct(F.lit(sum(1 << p for p in own)).alias("positions"), sum((byte(p) * (1 << 8 * i) for i, p in enumerate(own)), F.lit(0).cast("long")).alias("bytes")) for own in positions
        ]))

    signed = rows.mapInArrow(sign, SIGNED).checkpoint()
    heads = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("head")).checkpoint()
    listed = heads.select("fingerprint", places(TRIPLES).alias("place"))
    long = listed.groupBy("place").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("place").checkpoint()
    split = listed.join(long, "place", "left_semi").select("fingerprint", F.explode(F.array(*[
        F.struct(F.col("place.positions").bitwiseOR(F.lit(1 << p)).alias("positions"), (F.col("place.bytes") * 256 + byte(p)).alias("bytes"), F.col("place.positions").alias("within")) for p in range(BYTES)
    ])).alias("place")).where("place.positions <> place.within")
    short = listed.join(long, "place", "left_anti").withColumn("place", F.struct("place.positions", "place.bytes", F.lit(0).alias("within")))
    met = short.unionByName(split).groupBy("place").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1").select("members")
    links = met.mapInArrow(link, LINKS).distinct()
    for side in ("a", "b"):
        links = links.join(heads.select(F.col("fingerprint").alias(side), F.col("head").alias("head_" + side)), side)
    found = smallest_reachable(links.select(F.col("head_a").alias("a"), F.col("head_b").alias("b")))
    groups = heads.join(found.withColumnRenamed("node", "head"), "head", "left").select("fingerprint", F.coalesce("root", "head").alias("component_id"))
    return signed.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
