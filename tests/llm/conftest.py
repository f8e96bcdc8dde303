"""Documents made up for these tests: clean, copied, odd and empty ones."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, group_no int, matches string, quality string"


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "to", "ri", "nu", "ke", "so"]) for _ in range(r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict:
    shared = sentence(1000, 60)
    found = {i: sentence(i, 80) for i in range(1, 9)}
    found[9] = found[1]
    found[10] = found[2].replace(" ", "\n", 3) + " extra"
    found[11] = sentence(50, 30) + "\t" + shared + "  " + sentence(51, 20)
    found[12] = sentence(52, 10) + " " + shared + " end "
    found[13], found[14], found[15], found[16] = None, "", " \n\t ", "one two"
    found[17] = "ba " * 30_000
    found[18] = "x" * 100_000
    found[19] = "Ünïcode \U0001f600 \x85 nbsp word ONE two"
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns named like those that operators add, a repeated row, and rows without an id or anything."""
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or ""), 1, "m", "q") for i, t in texts.items()]
    rows += [rows[0], (None, texts[3], None, None, None, None, None, None), (None,) * 8]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
