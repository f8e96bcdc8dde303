"""Fingerprints and their groups against comparing all pairs."""

import itertools
import random

import numpy as np
from xxhash import xxh64_intdigest

from eventflow.llm.simhash import TRIPLES, alike, fingerprint_groups, link_large, link_small


def bits_of(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(bits):
    root = {i: i for i in bits}
    for a, b in itertools.combinations(sorted(bits), 2):
        if (bits[a] ^ bits[b]).bit_count() <= 4:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return root


def test_groups_are_those_of_comparing_all_pairs(spark, documents, texts):
    bits = {i: bits_of(t) for i, t in texts.items()}
    root = groups(bits)
    got = {tuple(r) for r in fingerprint_groups(documents).collect()}
    assert got == {(i, f"{b:016x}", root[i]) for i, b in bits.items()}
    assert root[9] == 1 and root[14] == root[15] == 13


def test_long_lists_lose_no_link(spark):
    base = "one two three four five six seven eight nine ten eleven twelve " * 3
    made = {i: base + " ".join(f"w{i * k}" for k in range(i % 4)) for i in range(60)}
    root = groups({i: bits_of(t) for i, t in made.items()})
    documents = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    for crowd in (1, 5, 4096):
        assert {(r.doc_id, r.component_id) for r in fingerprint_groups(documents, crowd=crowd).collect()} == set(root.items())


def test_pairs_within_four_bits_share_a_triple_of_bytes():
    for four in itertools.combinations(range(8), 4):
        assert any(set(t) <= set(four) for t in TRIPLES)


def test_either_way_through_a_list_connects_the_same_members():
    r = random.Random(2)
    values = np.array([sum(1 << r.randrange(64) for _ in range(r.randrange(4))) % 2**64 for _ in range(150)], np.uint64)
    values = np.unique(values)
    expected = groups(dict(enumerate(values.tolist())))
    for a, b in (link_small(values, np.zeros(len(values)), 4), link_large(values, 4)):
        assert alike(a, b, 4).all()
        root = {int(v): int(v) for v in values}
        for x, y in zip(a.tolist(), b.tolist()):
            old, new = root[x], root[y]
            root = {k: new if v == old else v for k, v in root.items()}
        assert len(set(root.values())) == len(set(expected.values()))


def test_nothing_in_an_empty_table(no_documents):
    assert fingerprint_groups(no_documents).count() == 0
