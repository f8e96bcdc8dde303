"""Plain-Python statements of the landing log rules, used to check the Spark readers line by line."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np

INT = re.compile(r"-?[0-9]+")
FLOAT = re.compile(r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*")
CLOCK = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
CAR_TIME = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})([+-])([0-9]{2}):?([0-9]{2})")


def split_fields(value: str, sep: str) -> list[str]:
    parts = re.split(sep, value)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def as_int(text, lo=-(2**63), hi=2**63 - 1):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if lo <= v <= hi else None


def as_float(text, empty=None, single=True):
    if text == "" and empty is not None:
        return empty
    if text is None or not FLOAT.fullmatch(text):
        return None
    v = float(text.strip("".join(chr(c) for c in range(33))))
    return float(np.float32(v)) if single else v


def as_clock(text):
    if text is None or not CLOCK.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def ride_line(value):
    f = split_fields(value, ",")
    if len(f) != 11 or f[1] not in ("START", "END"):
        return None
    own, other = as_clock(f[2]), as_clock(f[3])
    vals = [as_int(f[0]), own, other, *[as_float(x, 0.0) for x in f[4:8]], as_int(f[8], -(2**15), 2**15 - 1),
            as_int(f[9]), as_int(f[10])]
    if any(v is None for v in vals):
        return None
    start = f[1] == "START"
    return (vals[0], start, own if start else other, other if start else own, *vals[3:])


def fare_line(value):
    f = split_fields(value, ",")
    if len(f) != 8:
        return None
    vals = [as_int(f[0]), as_int(f[1]), as_int(f[2]), as_clock(f[3]), f[4], as_float(f[5], 0.0),
            as_float(f[6], 0.0), as_float(f[7])]
    return None if any(v is None for v in vals) else tuple(vals)


def car_line(value):
    f = split_fields(value, r"[,;]\s*")
    if len(f) != 23:
        return None
    m = CAR_TIME.fullmatch(f[22])
    if not m:
        return None
    try:
        local = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
        hours, minutes = int(m.group(3)), int(m.group(4))
        if hours > 18 or minutes > 59:
            return None
        offset = dt.timedelta(hours=hours, minutes=minutes) * (1 if m.group(2) == "+" else -1)
        ts = local - offset
    except ValueError:
        return None
    nums = [as_float(f[i], 0.0) for i in (20, 21, 7, 9, 12, 19)]
    if any(v is None for v in nums):
        return None
    return (f[1], f[0], ts, *nums)


def sensor_line(value):
    """(kind, row): kind is 'dropped', 'rejected' or 'ok'."""
    pad = "".join(chr(c) for c in range(33))
    f = split_fields(value, ",")
    if value.strip(pad) == "" or len(f) != 3:
        return "dropped", None
    g = [x.strip(pad) for x in f]
    vals = [as_int(g[0], -(2**31), 2**31 - 1), as_float(g[1], None, single=False), as_clock(g[2])]
    return ("rejected", None) if any(v is None for v in vals) else ("ok", tuple(vals))


def tick_line(value):
    f = split_fields(value, "[^A-Za-z0-9_]+")
    if len(f) < 2 or f[0] == "" or not re.fullmatch("[0-9]+", f[1]):
        return None
    millis = int(f[1])
    if millis > 2**63 - 1 or millis > 9_223_372_036_854_775:
        return None
    return (f[0], dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis))
