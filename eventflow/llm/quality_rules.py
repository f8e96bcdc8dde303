"""Filtering documents by a table of thresholds on simple text ratios."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as by "
    "der die und das von zu den mit ist des ein dem nicht "
    "le la les et des en un une est que qui dans "
    "el los las del que y se por con una para "
    "il di che non per sono della "
    "os da do em um uma não mais "
    "het een van niet zijn voor op"
).split()


class Rule(NamedTuple):
    """A document fails where the measure lies outside low to high; None is no bound."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", None, 0.05),
    Rule("stop_word_ratio", 0.05, None),
    Rule("dup_line_ratio", None, 0.5),
    Rule("loud_word_ratio", None, 0.3),
)


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words inside windows of ``size`` words that occur at least twice in the array.

    Windows are sorted by hash, so equal ones are neighbours; the places of those found twice are
    then sorted and each counts the words up to the next.
    """
    def windows(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]).alias("h"), i.alias("i")),
        )

    def twice(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])

    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size)))), F.lit(0), lambda a, b: a + b
    )
    return let(F.sort_array(let(F.sort_array(let(words, windows)), twice)), covered).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts and ratios of a text."""
    def of(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
            F.size(F.filter(w, lambda x: (F.length(x) > 1) & (F.upper(x) == x) & (F.lower(x) != x))).alias("n_loud_words"),
        )

    return let(F.array_remove(F.split(text, BLANKS), ""), of)


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every text and apply a table of thresholds, all in one projection of built-in functions.

    Adds to the documents' columns a struct ``quality``: the measures, ``failed`` (the measures that
    break their rule) and ``kept``. Null texts have no words; ratios of a text without words or lines are 0.
    Stop words are known in languages of Latin script only: a text that is mostly in another has no ratio of them and breaks no rule on it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, BLANKS, "")) > 0)

    def judged(m: Column) -> Column:
        per = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
        ratios = {
            "repeat_word_ratio": per(m["w"]["n_repeat_words"], m["w"]["n_words"]),
            "mean_word_length": per(m["w"]["word_chars"], m["w"]["n_words"]),
            "symbol_ratio": per(m["n_symbols"], m["w"]["word_chars"]),
            "stop_word_ratio": F.when(~m["other_script"], per(m["w"]["n_stop_words"], m["w"]["n_words"])),
            "loud_word_ratio": per(m["w"]["n_loud_words"], m["w"]["n_words"]),
            "dup_line_ratio": per(m["n_dup_lines"], m["n_lines"]),
        }
        known = {"n_words": m["w"]["n_words"], **ratios}
        broken = [
            F.when((known[r.measure] < r.low if r.low is not None else F.lit(False)) | (known[r.measure] > r.high if r.high is not None else F.lit(False)), F.lit(r.measure))
            for r in rules
        ]
        failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        counts = [m["w"][n].alias(n) for n in ("n_words", "word_chars", "n_repeat_words")] + [m[n].alias(n) for n in ("n_symbols", "n_dup_lines")]
        return F.struct(*counts, *[v.alias(k) for k, v in ratios.items()], failed.alias("failed"), (F.size(failed) == 0).alias("kept"))

    counted = F.struct(
        measures(text).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (2 * F.octet_length(text) > 3 * F.length(text)).alias("other_script"),  # most characters take two bytes or more
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("d"))).alias("l"),
    )
    flat = let(counted, lambda c: F.struct(c["w"].alias("w"), c["n_symbols"].alias("n_symbols"), c["other_script"].alias("other_script"), c["l"]["n"].alias("n_lines"), c["l"]["d"].alias("n_dup_lines")))
    return documents.withColumn("quality", let(flat, judged))
