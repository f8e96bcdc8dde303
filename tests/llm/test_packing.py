"""Packing keeps every token once and wastes no room."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.llm.packing import pack_documents, pack_lengths
from eventflow.llm.subwords import read_vocabulary


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_every_token_lies_in_one_full_sequence(lengths):
    seen, sizes = set(), []
    for pieces in pack_lengths(lengths, 16):
        for doc, start, length in pieces:
            own = {(doc, t) for t in range(start, start + length)}
            assert length > 0 and not own & seen
            seen |= own
        sizes.append(sum(p[2] for p in pieces))
    assert seen == {(d, t) for d, n in enumerate(lengths) for t in range(n)}
    assert all(n <= 16 and n & (n - 1) == 0 for n in sizes)


def test_ids_are_those_of_the_tokenizer(documents, no_documents, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = pack_documents(documents.where("doc_id > 1"), vocabulary, group_bytes=5000).collect()
    for i in set(texts) - {1}:
        pieces = sorted((r.start, bytes(r.tokens)) for r in rows if r.doc_id == i)
        expected = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == expected
    assert pack_documents(no_documents, vocabulary).count() == 0


def test_a_named_end_of_text_token_is_that_token(spark):
    from tokenizers import Tokenizer

    folder, texts = os.environ["TOKENIZER_DIR"], ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", "x<|endoftext|>\ny "]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))).collect()
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.tokens) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
