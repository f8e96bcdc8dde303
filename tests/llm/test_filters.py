"""Filters and scores on small made-up rows."""

import base64
import datetime as dt
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventflow.llm import attention
from eventflow.llm.attention import (
    SHARED, SINGLE, STRIDE, WINDOW, Subwords, Tokens, class_bounds, count_subwords, encode_texts, first_weights, fit_language_model, gradients, log_chances, score_texts,
    vectors_of, window_groups, windows,
)
from eventflow.llm.contamination import find_test_items
from eventflow.llm.grades import fit_grades, predict_grades
from eventflow.llm.languages import fit_languages, label_languages
from eventflow.llm.license_texts import LICENSE_TEXTS
from eventflow.llm.licenses import band_keys, find_licenses
from eventflow.llm.quality_rules import RULES, judge_quality
from eventflow.llm.subwords import encoder, read_vocabulary
from eventflow.llm.url_lists import judge_captures
from eventflow.llm.word_counts import score_by_counts


def test_quality_counts_match_plain_python(documents, no_documents, texts):
    for r in judge_quality(documents).where("doc_id is not null").collect():
        text, q = texts[r.doc_id] or "", r.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if counts[w] > 1 for k in range(3)}
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines) == (len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
    assert judge_quality(no_documents).count() == 0


def test_clean_text_stays_whatever_its_script(spark):
    """Made-up plain prose of over 50 words in three scripts, and a text of Latin words that are no language."""
    russian = " ".join(f"Утром номер {i} старый рыбак вышел к реке и долго смотрел как над водой медленно поднимается солнце." for i in range(4))
    greek = " ".join(f"Το πρωί με αριθμό {i} ο γέρος ψαράς πήγε στο ποτάμι και κοίταζε για ώρα τον ήλιο να ανεβαίνει." for i in range(4))
    english = " ".join(f"On morning {i} the old man went to the river and watched for a long time as the sun came up." for i in range(4))
    rows = judge_quality(spark.createDataFrame([(russian,), (greek,), (english,), (" ".join(f"zq{i}x" for i in range(60)),)], "text string"), tuple(r for r in RULES if r.measure != "repeat_word_ratio"))
    assert [r.failed for r in rows.select("quality.failed").collect()] == [[], [], [], ["stop_word_ratio"]]


def test_a_statement_with_half_of_a_windows_shingles_is_rarely_missed(spark):
    pairs = spark.range(20_000).select([F.transform(F.sequence(F.lit(0), F.lit(5)), lambda k: F.xxhash64("id", F.when(k < 3, k).otherwise(k + shift))).alias(side) for side, shift in (("a", 0), ("b", 10))])
    wide = pairs.select("*", F.monotonically_increasing_id().alias("n"))
    # Six shingles on each side, three of them the same: a third of all, which 14 bands miss in (2/3)^14 of pairs.
    left, right = (wide.select("n", band_keys(side).alias("b")) for side in "ab")
    met = left.join(right, ["n", "b"]).select("n").distinct().count() / 20_000
    assert abs(1 - met - (2 / 3) ** 14) < 0.001


def test_mixed_text_is_cut_into_language_spans(spark, documents, no_documents):
    known = [("the cat and the dog went with this house " * 9, "en"), ("der hund und die katze sind nicht im haus " * 9, "de"), ("кот и собака в доме " * 9, "ru"), (None, "en"), ("x", None)]
    model = fit_languages(spark.createDataFrame(known, "text string, lang string"))
    mixed = spark.createDataFrame([("the dog went with the cat " * 4 + "die katze und der hund sind nicht " * 4 + "собака",), (None,), ("12 !",)], "text string")
    rows = label_languages(mixed, model).collect()
    assert [s.lang for s in rows[0].lang_spans] == ["en", "de", "ru"]
    assert [(r.lang_pred, r.lang_score) for r in rows[1:]] == [("und", 0.0)] * 2
    assert label_languages(documents, model).count() == documents.count()
    assert label_languages(documents, fit_languages(no_documents)).where("lang_pred <> 'und'").count() == 0


def test_many_languages_and_long_texts(spark):
    """150 made-up languages, each with words of its own; one text is longer than a piece of work."""
    words = {f"l{i:03}": chr(97 + i % 26) * 3 + chr(97 + i // 26) * 3 for i in range(150)}
    model = fit_languages(spark.createDataFrame([(f"{w} " * 50, lang) for lang, w in words.items()], "text string, lang string"))
    texts = [(lang, f"{w} " * 20) for lang, w in words.items()] + [("l007", f"{words['l007']} " * 200_000)]
    rows = label_languages(spark.createDataFrame(texts, "lang string, text string"), model).select("lang", "lang_pred", "lang_spans").collect()
    assert all(r.lang == r.lang_pred and len(r.lang_spans) == 1 for r in rows)


def test_grades_follow_the_rated_words(spark, documents, no_documents):
    rated = [(f"plain words about topic number {i} " + w * 3, g) for i in range(120) for w, g in (("awful ", 0), ("dull ", 1), ("fine ", 2))]
    model = fit_grades(spark.createDataFrame(rated, "text string, grade int"))
    rows = predict_grades(spark.createDataFrame([("words that are awful",), ("words that are dull",), ("words that are fine",)], "text string"), model, 2).collect()
    assert rows[0].expected_grade < rows[1].expected_grade < rows[2].expected_grade
    assert predict_grades(documents, model, 2).count() == documents.count()
    assert predict_grades(no_documents, fit_grades(no_documents.withColumn("grade", F.lit(1))), 1).count() == 0


def test_leaked_items_are_found_whatever_their_case(spark, documents, no_documents, texts):
    own = [(1, " ".join(texts[5].split()[20:50]), " ".join(texts[5].split()[50:60])), (2, "never seen in any of these texts at all", "no"), (3, None, None), (None, "a", "b")]
    items = spark.createDataFrame(own + own[:1], "item_id long, question string, answer string")
    found = find_test_items(documents.withColumn("text", F.upper("text")), items)
    assert [(r.doc_id, r.item_id) for r in found.select("doc_id", F.explode("matches.item_id").alias("item_id")).collect()] == [(5, 1)]
    assert find_test_items(no_documents, items).count() == 0
    assert find_test_items(documents, items.limit(0)).where("size(matches) > 0").count() == 0


def test_licenses_are_found_between_other_words(spark, documents, no_documents):
    filler = "ba to ri nu " * 7
    stated = [(i, filler[: 3 * i] + text.upper() + " " + filler, name) for i, (name, text) in enumerate((n, t) for n, own in LICENSE_TEXTS.items() for t in own)]
    rows = find_licenses(spark.createDataFrame(stated, "doc_id long, text string, license string"), LICENSE_TEXTS).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(i, name) for i, _, name in stated}
    assert find_licenses(documents, LICENSE_TEXTS).count() == find_licenses(no_documents, LICENSE_TEXTS).count() == 0


def test_a_capture_is_judged_by_the_list_of_its_time(spark):
    day = lambda d, h=0: dt.datetime(2026, 1, d, h)
    entries = spark.createDataFrame(
        [("ads", "b.com", day(5, 6), True), ("ads", "b.com", day(9), False), ("bad", "a.b.com", day(7), True), ("ads", None, day(1), True)] * 2,
        "list_name string, domain string, changed_at timestamp, listed boolean",
    )
    cases = [("http://b.com/x", day(5, 5), []), ("http://b.com", day(5, 6), ["ads"]), ("https://u@A.b.com:8/", day(8), ["ads", "bad"]), ("http://a.b.com", day(20), ["bad"]),
             *[(u, day(8), ["ads"]) for u in ("http://b.com/a|b", "http://b.com/a b", "http://b.com/?q={x}", "http://b.com/100%", "http://a_b.b.com/x", "HTTP://b.com.?@c", "http://bücher.b.com#a")],
             ("http://xb.com", day(8), []), ("no url", day(8), []), (None, day(8), []), ("http://b.com", None, [])]
    captures = spark.createDataFrame([(i, u, t, "old") for i, (u, t, _) in enumerate(cases)], "id int, url string, fetched_at timestamp, host string")
    assert [r.blocked_by for r in judge_captures(captures, entries).orderBy("id").collect()] == [c[2] for c in cases]
    assert judge_captures(captures.limit(0), entries).count() == 0
    assert judge_captures(captures, entries.limit(0)).where("size(blocked_by) = 0").count() == len(cases)


def test_word_count_scores_match_the_formula(documents, no_documents, texts):
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    rows = documents.where("doc_id > 1").withColumn("training", F.col("doc_id") % 3 != 0)
    counts = Counter(w for i, own in words.items() if i > 1 and i % 3 for w in own)
    total = sum(counts.values())
    for r in score_by_counts(rows, "training", group_bytes=4000).collect():
        own = words[r.doc_id]
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.count_score, expected, rel_tol=1e-9)
    assert score_by_counts(no_documents.withColumn("training", F.lit(True)), "training").count() == 0


def test_learned_order_is_likelier_than_shuffled_words(spark, documents, no_documents):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = spark.createDataFrame([("red green blue white " * 30 + str(i),) for i in range(60)], "text string")
    model = fit_language_model(known, vocabulary, share=1.0)
    rows = score_texts(spark.createDataFrame([("red green blue white " * 40,), ("white blue green red " * 40,), (None,)], "text string"), vocabulary, model).collect()
    assert rows[0].lm_score > rows[1].lm_score and rows[2].lm_tokens == 1
    assert score_texts(documents, vocabulary, model).where("lm_score <= 0").count() == documents.count()
    assert score_texts(no_documents, vocabulary, fit_language_model(no_documents, vocabulary)).count() == 0


def test_every_text_trains_the_attention(spark):
    """The word after "and" depends on the one before it, which counts of neighbours cannot tell."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pairs = ["red and green", "blue and white"]
    known = spark.createDataFrame([(" ".join(pairs[(i >> k) % 2] for k in range(11)),) for i in range(2048)], "text string").coalesce(1)
    model = fit_language_model(known, vocabulary)
    right, wrong = score_texts(spark.createDataFrame([("red and green blue and white",), ("red and white blue and green",)], "text string").coalesce(1), vocabulary, model).collect()
    assert right.lm_score > wrong.lm_score + 1


def test_each_subword_is_scored_once_with_sixteen_before_it(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    subwords, _ = count_subwords(spark.createDataFrame([("red red red green green blue",)] * 3, "text string"), vocabulary)
    red, green, blue, end = encode_texts(pa.array(["red green blue"]), vocabulary).ids
    assert subwords.numbers[[red, green]].tolist() == [1, 2] and {*subwords.numbers[[blue, end]].tolist()} == {3, 4}
    _, at, scored, _ = windows(Tokens(np.full(300, red), np.array([1, 49, 250])), subwords)
    assert sorted(at[scored].tolist()) == list(range(300))
    assert (np.nonzero(scored)[1] >= np.minimum(at[scored] - np.repeat([0, 1, 50], [1, 49, 250])[at[scored]], 16)).all()


def test_slopes_match_small_changes_of_the_weights():
    """Texts of random numbers, one longer than a window; the last number has no share in its class."""
    pick, size = np.random.default_rng(0), 1 + SINGLE + 3 * SHARED
    log_share = np.r_[np.full(size - 1, -np.log(3)), -np.inf].astype(np.float32)
    inputs, at, used, _ = windows(Tokens(np.arange(260), np.array([10, 200, 50])), Subwords(numbers := pick.integers(1, size - 1, 260), log_share))
    weights = {k: (v + pick.normal(size=v.shape) * 0.2).astype(np.float32) for k, v in first_weights().items()}
    weights["pairs"] = np.log(pick.dirichlet(np.ones(SINGLE + SHARED), 1024) + 1e-6).astype(np.float32)

    def loss(w):
        return -log_chances(w, vectors_of(w["slots"], size), log_share, inputs, numbers[at], used).mean(dtype=float)

    for name, slope in gradients(weights, log_share, inputs, numbers[at], used).items():
        length = np.linalg.norm(slope)
        up, down = (loss(weights | {name: weights[name] + step * slope / length}) for step in (0.01, -0.01))
        assert abs((up - down) / 0.02 - length) < 0.02 * length + 1e-4, name


def test_windows_after_the_first_are_worked_on_only_where_they_score():
    _, _, used, _ = windows(Tokens(np.arange(140), np.array([10, 130])), Subwords(np.arange(140), np.zeros(1)))
    groups = [(low, row) for rows, low in window_groups(used) for row in rows.tolist()]
    assert groups == [(0, 0), (0, 1), (WINDOW - STRIDE, 2), (WINDOW - STRIDE, 3), (WINDOW - STRIDE, 4)]
    assert sum(used[row, low:].sum() for low, row in groups) == 140


def test_frequent_subwords_are_weighed_against_few_others():
    for size in (50, 1 + SINGLE + 10, 1 + SINGLE + SHARED, 50_001):
        bounds, classes = class_bounds(size)
        members = np.bincount(classes[1:size])
        assert len(members) == min(size - 1, SINGLE + SHARED) and members.sum() == size - 1 and members.min() == 1
        assert all((classes[low:high] == SINGLE + k).all() for k, (low, high) in enumerate(zip(bounds, bounds[1:])))
    assert members[classes[200]] < 60 and members[classes[1000]] < 170 and members.max() < 2400


def test_words_met_before_are_not_encoded_again(monkeypatch):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [pa.array([f"Unlikelihood{i} of words, in block{i % 3} and naïve others", None, ""]) for i in range(9)]
    monkeypatch.setattr(attention, "LATEST", {})
    alone = [encode_texts(text, vocabulary).ids.tolist() for text in texts if not attention.LATEST.clear()]
    assert [encode_texts(text, vocabulary).ids.tolist() for text in texts] == alone
    kept = len(attention.LATEST["spelled"].ids)
    assert [encode_texts(text, vocabulary).ids.tolist() for text in texts] == alone
    assert len(attention.LATEST["spelled"].ids) == kept
    monkeypatch.setattr(attention, "KEPT", 20)
    assert [encode_texts(text, vocabulary).ids.tolist() for text in texts] == alone
    assert len(attention.LATEST["spelled"].ids) < kept


def test_words_of_unusual_blanks_keep_their_own_ids():
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode, blanks, pick = encoder(vocabulary), "\u00a0\u2003\u3000\u0085ab.", random.Random(1)
    for _ in range(300):
        words = ["".join(pick.choices(blanks, k=pick.randint(1, 4))) for _ in range(12)]
        assert encode_texts(pa.array([" ".join(words)]), vocabulary).ids.tolist() == [i for w in words for i in encode.encode_ordinary(" " + w)] + [encode.eot_token]


def test_rare_subwords_announce_each_other(spark):
    """Four words rarer than 1,200 others, made up into two pairs: each first word tells its second."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = [base64.b64decode(line.split()[0]) for line in vocabulary.splitlines()]
    a, b, c, d, *others = [t[1:].decode() for t in tokens if re.fullmatch(rb" [a-z]{3,}", t)][:1204]
    known = [(" ".join(others[(i * 20 + k) % 1200] for k in range(20)),) for i in range(12_000)] + [(f"{a} {b}",), (f"{c} {d}",)] * 150
    random.Random(0).shuffle(known)
    model = fit_language_model(spark.createDataFrame(known, "text string").coalesce(1), vocabulary)
    asked = spark.createDataFrame([(f"{x} {y}",) for x, y in ((a, b), (c, d), (a, d), (c, b))], "text string").coalesce(1)
    scores = [r.lm_score for r in score_texts(asked, vocabulary, model).collect()]
    assert scores[0] + scores[1] > scores[2] + scores[3] + 0.1
