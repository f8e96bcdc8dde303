"""Stages of the corpus pipeline on small made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, cut_repeated_passages, drop_leaked_items, keep_known_languages, keep_one_of_near_duplicates, pack

ADDED = ("group_no", "matches", "n_words", "kept_text", "lang_pred", "component_id", "own")


@pytest.fixture(scope="module")
def docs(documents):
    """Documents with columns named like all that the operators add."""
    return documents.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumns({name: F.concat(F.lit(name), "doc_id") for name in ADDED})


def kept(stage, spark, docs, folder=""):
    """Texts by id of what a stage returns; all its other columns but n_chars must be as they were."""
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in ADDED)
    assert all(r.n_chars == len(r.text or "") for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return {r.doc_id: r.text for r in rows}


def test_unlabelled_texts_with_a_letter_stay(spark, docs, texts):
    for own in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert kept(keep_known_languages, spark, own) == {i: t for i, t in texts.items() if any(c.isalpha() for c in t or "")}


def test_one_of_each_group_of_copies_stays(spark, docs, texts):
    assert kept(keep_one_of_near_duplicates, spark, docs) == {i: t for i, t in texts.items() if i not in (9, 10)}


def test_a_repeated_passage_stays_in_the_first_text(spark, docs, texts):
    left = kept(cut_repeated_passages, spark, docs.where("doc_id not in (9, 10)"))
    assert set(left) == {i for i, t in texts.items() if i not in (9, 10) and (t or "").split()}
    changed = {i for i, t in left.items() if t != texts[i]}
    assert changed == {12} and left[12].split() == texts[12].split()[:10] + ["end"]


def test_texts_with_a_benchmark_item_go(spark, docs, texts, tmp_path):
    spark.createDataFrame([(1, " ".join(texts[5].split()[20:60]) + ".")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert kept(drop_leaked_items, spark, docs, str(tmp_path)) == {i: t for i, t in texts.items() if i != 5}


def test_packed_pieces_hold_every_text(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for r in pack(spark, docs, "").orderBy("doc_id", "start").collect():
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.tokens), "<u4").tolist())
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in pieces.items()} == {i: t or "" for i, t in texts.items()}


def test_stages_stand_in_order():
    assert [name for name, _ in STAGES] == ["language", "near duplicates", "repeated passages", "leaked benchmark items", "packing"]
