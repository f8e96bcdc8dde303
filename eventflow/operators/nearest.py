"""The nearest of many waiting taxis for each pickup of a group, in numpy.

Joining pickups with every taxi around makes as many rows as there are pairs, which a busy
place has too many of to sort. Here the pairs of a few pickups at a time are looked at and forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventflow.functions.geo import CITY
from eventflow.session import ship_by_value

ship_by_value(__name__)

PAIRS = 1 << 20
# Multiplies a cell's column, so that cells above each other have numbers in a row.
COLUMN = 1 << 20


def cells(lon: np.ndarray, lat: np.ndarray, side: float) -> np.ndarray:
    """Numbers of the squares that points lie in, from the city's south-west; points far outside share the outermost."""
    x, y = (np.clip(np.floor((v - low) / side), -2, COLUMN // 2).astype(np.int64) + 3 for v, low in ((lon, CITY.lon_west), (lat, CITY.lat_south)))
    return x * COLUMN + y


def pieces(sizes: np.ndarray) -> Iterator[slice]:
    """Neighbouring items with about PAIRS in all, at least one item each."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS, side="right")))
        yield slice(first, last)
        first = last


def nearest_waiting(pickups: pa.Table, taxis: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each pickup the taxi free at that moment at the least distance, then the lowest id, and the distance (infinite: none).

    Pickups look in their own cell and those around it, small ones first. A taxi found within a cell's side is the nearest;
    the other pickups look again in larger cells.
    """
    at, lon, lat, factor = (pickups[c].to_numpy() for c in ("at", "start_lon", "start_lat", "factor"))
    taxi, since, until, taxi_lon, taxi_lat = (taxis[c].to_numpy() for c in ("free_taxi", "since", "until", "lon", "lat"))
    best, who = np.full(len(at), np.inf), np.zeros(len(at), np.int64)
    left = np.flatnonzero(np.isfinite(lon) & np.isfinite(lat)) if len(taxi) else np.zeros(0, np.int64)
    side = 1.0
    while side > 1e-5:  # until most taxis share their cell with few others
        shared = np.unique(cells(taxi_lon, taxi_lat, side), return_counts=True)[1]
        if (shared**2).sum() <= 4 * len(taxi):
            break
        side /= 2
    while len(left):
        cell = cells(taxi_lon, taxi_lat, side)
        order = np.argsort(cell, kind="stable")
        columns = cells(lon[left], lat[left], side)[:, None] + np.array([-COLUMN, 0, COLUMN])
        low, high = np.searchsorted(cell[order], columns - 1), np.searchsorted(cell[order], columns + 1, side="right")
        for part in pieces((high - low).sum(axis=1)):
            sizes = (high - low)[part].ravel()
            other = order[np.arange(sizes.sum()) + np.repeat(low[part].ravel() - (np.cumsum(sizes) - sizes), sizes)]
            own = np.repeat(np.repeat(left[part], 3), sizes)
            free = (since[other] <= at[own]) & (at[own] <= until[other])
            other, own = other[free], own[free]
            if not len(own):
                continue
            north, east = (taxi_lat[other] - lat[own]).astype(float), (taxi_lon[other] - lon[own]).astype(float) * factor[own]
            apart = CITY.km_per_degree * np.sqrt(north * north + east * east)
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            least = np.minimum.reduceat(apart, first)
            tied = apart == np.repeat(least, np.diff(np.r_[first, len(own)]))
            best[own[first]] = least
            who[own[first]] = np.minimum.reduceat(np.where(tied, taxi[other], np.iinfo(np.int64).max), first)
        if side >= 1:  # larger than the city
            break
        # Beyond the cells around, a taxi is at least this far away; single-precision places take off a little.
        left = left[~(best[left] < CITY.km_per_degree * side * 0.999 * np.abs(factor[left]))]
        side = min(1.0, side * 4)
    return who, best


def add_nearest(pickups: pa.Table, taxis: pa.Table) -> pa.Table:
    """The pickups of a group with nearest_taxi_id and distance, both null where no taxi is free."""
    who, best = nearest_waiting(pickups, taxis)
    none = np.isinf(best)
    found = {"nearest_taxi_id": pa.array(who, mask=none), "distance": pa.array(best, mask=none)}
    return pa.table({c: pickups[c] for c in ("ride_id", "taxi_id", "start_time", "start_lon", "start_lat")} | found)
