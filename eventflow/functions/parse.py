"""Field-level parsing rules shared by the log readers.

Each ``*_field`` helper returns a Column that is the typed value, or null when
the text breaks the rule, so a reader can name the first failing field as the
line's quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 (space, tab, control characters) count as padding.
PAD = r"[\x00-\x20]"
PAD_CHARS = "".join(chr(c) for c in range(0x21))
# An integer: optional minus sign and digits, nothing else.
INTEGER = r"^-?[0-9]+\z"
# A decimal float with optional exponent, or NaN / Infinity, padding allowed.
FLOAT = (
    r"^" + PAD + r"*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)" + PAD + r"*\z"
)
# Wall-clock time of the logs, read as UTC.
CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def fields(value: Column, sep_regex: str, sep_char: str | None = None) -> Column:
    """Split a line and drop trailing empty fields (a line of separators gives []).

    With a single-character separator, ``sep_char`` strips trailing separators with a plain trim.
    Otherwise the line is split first and empty fields are cut off the array, which takes time in
    proportion to the line whatever runs of separators it holds.
    """
    if sep_char is not None:
        stripped = F.rtrim(value, F.lit(sep_char))
        return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, sep_regex))
    parts = F.split(value, sep_regex)

    def without_empty_end(a: Column) -> Column:
        last = F.array_max(F.transform(a, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
        return F.slice(a, 1, last)

    trimmed = F.get(F.transform(F.array(parts), without_empty_end), F.lit(0))
    return F.when(F.element_at(parts, -1) != "", parts).otherwise(trimmed)


def field(arr: Column, i: int) -> Column:
    """The i-th field (0-based) or null when the array is shorter."""
    return F.get(arr, i)


def int_field(text: Column, type_name: str = "bigint") -> Column:
    """Integer of the given type, or null when not digits or out of range."""
    return F.when(text.rlike(INTEGER), text.try_cast(type_name))


def float_field(text: Column, empty_default: float | None = None, type_name: str = "float") -> Column:
    """Float read from text with padding, exponent and NaN allowed.

    With ``empty_default`` an empty field gives that value; otherwise it is
    invalid like any other text that is not a number.
    """
    # Casting text to a number ignores the padding characters itself.
    parsed = F.when(text.rlike(FLOAT), text.try_cast(type_name))
    if empty_default is None:
        return parsed
    return F.when(text == "", F.lit(empty_default).cast(type_name)).otherwise(parsed)


def clock_field(text: Column) -> Column:
    """UTC timestamp from ``yyyy-MM-dd HH:mm:ss``, or null when malformed or impossible."""
    return F.when(text.rlike(CLOCK), F.try_to_timestamp(text, F.lit(CLOCK_FORMAT)))


def trim_pad(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(text, F.lit(PAD_CHARS))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """Reason of the first failing check, or null when all pass."""
    expr = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr
