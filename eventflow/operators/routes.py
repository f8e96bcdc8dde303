"""Straight-line paths of rides across the grid.

The walk is a small per-step state machine, so it runs in ``mapInPandas``:
each Arrow batch of rides advances all of its rides together, one numpy step
at a time, and emits (ride_id, step, cell) rows. Spark partitions the rides;
nothing is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions import geo
from eventflow.session import ship_by_value

ship_by_value(__name__)

ROUTE_SCHEMA = "ride_id bigint, step int, cell int"


def walk_cells(sx, sy, ex, ey, cells_per_row: int = 250, corrected: bool = False):
    """Walk many paths at once; returns (row index, step, cell) arrays.

    Inputs are integer grid coordinates with sx <= ex. Each step moves east,
    vertically, or diagonally when the line passes within 0.05 of a corner.
    On northward lines a diagonal is followed by a second move in the same
    step, as the feed's original walk does; ``corrected`` drops that move.
    Every move increases x or moves y toward the destination, so each walk
    ends and visits each cell at most once.
    """
    sx = np.asarray(sx, dtype=np.int64)
    sy = np.asarray(sy, dtype=np.int64)
    ex = np.asarray(ex, dtype=np.int64)
    ey = np.asarray(ey, dtype=np.int64)
    n = len(sx)
    slope = (ey - sy).astype(np.float64) / ((ex - sx).astype(np.float64) + 1e-8)
    cx, cy = sx.copy(), sy.copy()
    rows = [np.arange(n)]
    steps = [np.ones(n, dtype=np.int32)]
    cells = [cx + cells_per_row * cy]
    step = 1
    active = np.flatnonzero((cx < ex) | (cy != ey))
    # Guard against a walk that fails to end: far more steps than any path needs.
    limit = 4 * (int(np.max(np.abs(ex - sx) + np.abs(ey - sy))) + 2) if n else 0
    while active.size:
        step += 1
        if step > limit:
            raise RuntimeError("grid walk did not reach its end")
        s = slope[active]
        x, y = cx[active], cy[active]
        x0, y0 = sx[active], sy[active]
        south = s > 0
        base = (x - x0 + 0.5) * s + y0
        t = np.where(south, base - 0.5, base + 0.5)
        diag = np.abs(t - y) < 0.05
        # Southward lines: one move.
        dx = np.where(south, (diag | (t < y)).astype(np.int64), 0)
        dy = np.where(south, (diag | ~(t < y)).astype(np.int64), 0)
        # Northward or flat lines: an optional diagonal, then one more move.
        north = ~south
        y_after = y - (north & diag)
        x_after = x + (north & diag)
        if corrected:
            second = north & ~diag
        else:
            second = north
        east2 = second & (t > y_after)
        up2 = second & ~(t > y_after)
        new_x = np.where(south, x + dx, x_after + east2)
        new_y = np.where(south, y + dy, y_after - up2)
        cx[active], cy[active] = new_x, new_y
        rows.append(active)
        steps.append(np.full(active.size, step, dtype=np.int32))
        cells.append(new_x + cells_per_row * new_y)
        still = (new_x < ex[active]) | (new_y != ey[active])
        active = active[still]
    return np.concatenate(rows), np.concatenate(steps), np.concatenate(cells)


def _walk_batches(batches: Iterator[pd.DataFrame], cells_per_row: int, corrected: bool) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if pdf.empty:
            continue
        idx, step, cell = walk_cells(pdf["sx"], pdf["sy"], pdf["ex"], pdf["ey"], cells_per_row, corrected)
        yield pd.DataFrame(
            {
                "ride_id": pdf["ride_id"].to_numpy()[idx],
                "step": step.astype(np.int32),
                "cell": cell.astype(np.int32),
            }
        )


def route_cells(rides: DataFrame, grid: geo.Grid = geo.CITY, corrected: bool = False) -> DataFrame:
    """Cells along each ride's straight path, walked from the western endpoint (pickup if level).

    ``rides`` holds one row per ride with the four coordinates; apply the box
    filter first, since a defaulted (0, 0) point gives a path of thousands of cells.
    """
    px, py = geo.cell_x("start_lon", grid), geo.cell_y("start_lat", grid)
    qx, qy = geo.cell_x("end_lon", grid), geo.cell_y("end_lat", grid)
    pickup_first = px <= qx
    ends = rides.select(
        "ride_id",
        F.when(pickup_first, px).otherwise(qx).cast("long").alias("sx"),
        F.when(pickup_first, py).otherwise(qy).cast("long").alias("sy"),
        F.when(pickup_first, qx).otherwise(px).cast("long").alias("ex"),
        F.when(pickup_first, qy).otherwise(py).cast("long").alias("ey"),
    )
    per_row = grid.cells_per_row
    return ends.mapInPandas(lambda it: _walk_batches(it, per_row, corrected), ROUTE_SCHEMA)
