"""Finding licence statements in texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.quality_rules import let

#: Everything in ASCII but letters and digits, after folding.
BETWEEN_WORDS = "[\\x00-/:-`{-\\x7F]+"

#: A window has six three-word shingles and starts every four words, so each five words in a row lie in one.
SHINGLE, WINDOW, STEP = 3, 6, 4
#: A five-word statement shares half of its window's shingles, so all bands miss it once in 16,000 times at most.
BANDS = 14


def folded_words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def shingles(words: Column, size: int) -> Column:
    """Hashes of ``size`` words in a row from each word on; fewer words are one shingle."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.least(F.size(words), F.lit(1)))),
        lambda x, i: F.xxhash64(x, *[F.get(words, i + k) for k in range(1, size)]),
    )


def starts_around(hashes: Column, wanted: list[int]) -> Column:
    """First words of the windows that hold a wanted shingle; no other window can agree in a band."""
    places = F.array_compact(F.transform(hashes, lambda x, i: F.when(x.isin(wanted), i)))
    holding = lambda p: F.sequence(F.greatest(F.floor((p - WINDOW + STEP) / STEP), F.lit(0)), F.floor(p / STEP))
    return F.transform(F.array_distinct(F.flatten(F.transform(places, holding))), lambda k: (k * STEP).cast("int"))


def window_rows(text: str, longest: int, starts: Callable[[Column], Column]) -> Column:
    """A row for each window of a text: its first word, its shingles and the ``longest`` words on both sides."""
    def cut(words: Column, hashes: Column, at: Column) -> Column:
        before = F.greatest(at - longest, F.lit(0))
        around = F.slice(words, before + 1, 2 * longest + SHINGLE + WINDOW)
        return F.struct(at.alias("first_word"), F.slice(hashes, at + 1, WINDOW).alias("hashes"), around.alias("around"), before.alias("before"))

    return F.explode(let(folded_words(text), lambda w: let(shingles(w, SHINGLE), lambda h: F.transform(starts(h), lambda at: cut(w, h, at)))))


def band_keys(hashes: str) -> Column:
    """A row for each band of a window: the smallest of its shingles, hashed again for the band."""
    def smallest(band: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(band))))

    return F.explode(F.array(*[F.struct(F.lit(band).alias("band"), smallest(band).alias("key")) for band in range(BANDS)]))


def find_licenses(documents: DataFrame, texts: dict[str, list[str]], least: float = 0.8) -> DataFrame:
    """Licences stated in each document: doc_id, license, containment and first_word.

    Overlapping windows of a document retrieve the statements that agree with them in a MinHash band.
    One is confirmed if at least ``least`` of its distinct five-word shingles lie around the window; where
    several are, those with the largest share count. Case and punctuation don't matter. Null and empty texts
    state nothing. A licence stated often in a document is one row, with its first place; rows that
    repeat a doc_id count together.

    ``texts`` are statements by licence name, sent to all tasks.
    """
    spark: SparkSession = documents.sparkSession
    named = [(name, text) for name, own in texts.items() for text in own]
    known = (
        spark.createDataFrame(named, "license string, statement string").withColumn("words", folded_words("statement"))
        .select("license", "statement", F.size("words").alias("length"), F.array_distinct(shingles(F.col("words"), 5)).alias("wanted"), shingles(F.col("words"), SHINGLE).alias("hashes"))
    )
    size = known.agg(F.max("length").alias("longest"), F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("hashes")).first()
    every = lambda h: F.filter(F.sequence(F.lit(0), F.size(h)), lambda i: i < F.size(h))
    retrieve = (
        known.select("license", "wanted", "length", window_rows("statement", 0, every).alias("w"))
        .select("license", "wanted", "length", band_keys("w.hashes").alias("b")).select("license", "wanted", "length", "b.*").distinct()
    )

    longest, hashes = size.longest or 0, size.hashes
    windows = documents.select("doc_id", window_rows("text", longest, lambda h: starts_around(h, hashes)).alias("w")).select("doc_id", "w.*")
    agreeing = windows.withColumn("b", band_keys("hashes")).select("doc_id", "first_word", "around", "before", "b.*")
    found = agreeing.join(F.broadcast(retrieve), ["band", "key"])
    low = F.greatest(F.col("first_word") - F.col("length"), F.lit(0)) - F.col("before")
    around = F.slice("around", low + 1, F.col("length") * 2 + SHINGLE + WINDOW)
    share = F.size(F.array_intersect("wanted", let(around, lambda w: shingles(w, 5)))) / F.size("wanted")
    confirmed = found.withColumn("containment", share).where(F.col("containment") >= least)
    best = confirmed.groupBy("doc_id", "first_word").agg(
        F.max("containment").alias("containment"), F.collect_set(F.struct("license", "containment")).alias("all")
    )
    top = best.withColumn("license", F.explode(F.filter("all", lambda x: x["containment"] == F.col("containment"))["license"]))
    return top.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
