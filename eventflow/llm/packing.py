"""Packing documents of any length into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.exchange import GROUP_BYTES, deal_groups
from eventflow.llm.subwords import encoder

PIECE = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, int]  # document, start in it, length


class Capacities:
    """A tournament tree over bins: each inner node knows the larger free space below it."""

    def __init__(self, bins: int, size: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [size] * (2 * self.leaves)

    def first_fit(self, length: int) -> int:
        """Put ``length`` into the first bin with room for it and return the bin."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < length:
                node += 1
        free[node] -= length
        found = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found


def first_fit_decreasing(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Bins of at most ``size`` that hold each piece whole, longest pieces placed first."""
    tree, bins = Capacities(len(pieces), size), []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0])):
        at = tree.first_fit(piece[2])
        if at == len(bins):
            bins.append([])
        bins[at].append(piece)
    return bins


def take(pieces: list[Piece], length: int) -> list[Piece]:
    """Move ``length`` tokens off the end of a list of pieces, cutting one if need be."""
    taken = []
    while length:
        doc, start, have = pieces.pop()
        if have > length:
            pieces.append((doc, start, have - length))
            start, have = start + have - length, length
        taken.append((doc, start, have))
        length -= have
    return taken


def fill_up(bins: list[list[Piece]], size: int) -> list[list[Piece]]:
    """Cut the emptiest bins to fill the others; what is left goes into sequences of a power of two."""
    bins = sorted(bins, key=lambda b: -sum(p[2] for p in b))
    free = [size - sum(p[2] for p in b) for b in bins]
    at, last = 0, len(bins) - 1
    while at < last:
        moved = min(free[at], size - free[last])
        bins[at] += take(bins[last], moved)
        free[at] -= moved
        free[last] += moved
        at += free[at] == 0
        last -= free[last] == size
    full = bins[:at]
    for rest in bins[at : last + 1]:
        left = sum(p[2] for p in rest)
        while left:
            part = 1 << (left.bit_length() - 1)
            full.append(take(rest, part))
            left -= part
    return full


def pack_lengths(lengths: Iterable[int], size: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of the given lengths once."""
    full, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length // size * size
        full += [[(doc, start, size)] for start in range(0, whole, size)]
        if length > whole:
            rests.append((doc, whole, length - whole))
    return full + fill_up(first_fit_decreasing(rests, size), size)


def pack_documents(documents: DataFrame, vocabulary: bytes, size: int = 2048, end_id: int = 1, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Cut and join documents into sequences of ``size`` tokens, all full but a few of a power of two.

    Documents are dealt at random into groups of about ``group_bytes`` of text, packed independently
    by first-fit decreasing. Returns one row per piece: doc_id, start and length in the document's ids,
    tokens (little-endian 32-bit ids), doc_tokens, sequence_id and offset in the sequence.

    Each document is followed by ``end_id``, so null and empty texts are one token. Every row is a
    document of its own, also without a doc_id or with a repeated one.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    dealt = deal_groups(rows, group_bytes)

    def pack(group: pa.Table) -> pa.Table:
        encode = encoder(vocabulary).encode
        ids = [np.array([*encode(text or "", allowed_special="all"), end_id], "<u4") for text in group["text"].to_pylist()]
        base = group["group_no"][0].as_py() << 32
        rows = []
        for number, pieces in enumerate(pack_lengths(map(len, ids), size)):
            offset = 0
            for doc, start, length in pieces:
                rows.append((doc, start, length, ids[doc][start : start + length].tobytes(), len(ids[doc]), base + number, offset))
                offset += length
        docs, *columns = zip(*rows)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [column.split()[0] for column in PIECE.split(", ")]
        return pa.table([group["doc_id"].take(pa.array(docs)), *map(pa.array, columns, kinds)], names=names)

    return dealt.groupBy("group_no").applyInArrow(pack, PIECE)
