"""Near-duplicate groups and repeated passages against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from eventflow.llm.components import smallest_reachable
from eventflow.llm.exchange import SENT, answer
from eventflow.llm.near_duplicates import bands_for, linked_documents
from eventflow.llm.substrings import drop_repeated_passages, window_levels


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_groups_are_those_of_comparing_all_pairs(documents, texts):
    sets = {i: shingles(t, 3) for i, t in texts.items()}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in linked_documents(documents, size=3, similarity=0.85).collect()}
    assert got == {(i, len(s), root[i]) for i, s in sets.items()}
    assert root[9] == 1 and root[10] == 2


def test_pairs_are_missed_equally_rarely_at_any_similarity():
    assert bands_for(0.85) == 24
    for similarity in (0.6, 0.8, 0.85, 0.95, 1.0):
        assert (1 - similarity**6) ** bands_for(similarity) <= 1 / 80_000


def test_nothing_links_in_an_empty_table(no_documents):
    assert linked_documents(no_documents).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(5, 60)] + [(2, 2), (3, 1)], "a long, b long")
    assert {(r.node, r.root) for r in smallest_reachable(links).collect()} == {(i, 5) for i in range(6, 61)} | {(3, 1)}


def test_a_very_long_chain_in_no_order_is_one_component(spark):
    ids = list(range(1, 20_001))
    random.Random(4).shuffle(ids)
    found = smallest_reachable(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert found.where("root = 1").count() == found.count() == 19_999


def removed_words(texts, length):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k : k + length]), i)
    kept = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for k in range(len(own) - length + 1):
            if first[tuple(own[k : k + length])] < i:
                gone[k : k + length] = [True] * length
        kept[i] = (len(own), sum(gone), [w.decode() for w, g in zip(own, gone) if not g])
    return kept


def test_passages_go_from_later_documents_only(documents, texts):
    for length, group_bytes in ((13, 3000), (50, 1 << 20), (5, 3000)):
        rows = drop_repeated_passages(documents, length=length, group_bytes=group_bytes).collect()
        expected = removed_words(texts, length)
        for r in rows:
            if r.doc_id is None:
                assert r.n_removed == 0
            else:
                assert (r.n_words, r.n_removed, [w.decode() for w in r.kept_text.encode().split()]) == expected[r.doc_id]
                assert r.n_removed or r.kept_text == (texts[r.doc_id] or "")
        assert len(rows) == len(texts) + 3


def test_levels_double_up_to_the_length(no_documents):
    assert window_levels(50, 7) == [7, 13, 25, 50] and window_levels(13, 7) == [7, 13] and window_levels(5, 7) == [5]
    assert drop_repeated_passages(no_documents).count() == 0


def test_keys_are_shuffled_as_plain_rows(spark, capsys):
    sent = spark.createDataFrame([(0, 5, 3), (1, 5, 2), (1, 6, 1)], SENT)
    told = answer(sent, F.min("fact"), F.size("groups") > 1, F.col("fact") < F.col("own"))
    told.explain()
    below = capsys.readouterr().out.split("Exchange", 1)[1]
    assert "Aggregate" not in below  # begun lists take more disk than the rows they hold
    assert [tuple(r) for r in told.collect()] == [(0, 5, 2)]
