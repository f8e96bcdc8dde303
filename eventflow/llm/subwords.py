"""Subword ids of texts under a byte-level vocabulary file."""

from __future__ import annotations

import base64

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: A text with this name in it has the token itself there, whose id follows the vocabulary's last.
END_OF_TEXT = "<|endoftext|>"


def read_vocabulary(path: str) -> bytes:
    """A rank file (one base64 token and its id a line), read once and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


#: The encoder made last, kept for the next groups of a task.
LATEST: dict = {}


def encoder(vocabulary: bytes):
    """The encoder of a vocabulary; its ``encode_ordinary`` reads the end-of-text token's name as plain text."""
    import tiktoken

    if LATEST.get("vocabulary") != vocabulary:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        LATEST.update(vocabulary=vocabulary, encoder=tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}))
    return LATEST["encoder"]
