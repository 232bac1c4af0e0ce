"""Nearest centre of a point by a grid: each cell lists the centres that can be nearest to a point in it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells along each side at least, and slack in degrees for rounding at the edges of cells and between near ties.
LEAST_CELLS, SLACK = 32, 1e-9


def _possible(points: np.ndarray, low: np.ndarray, high: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Which points are not farther than some rival everywhere in a box, which may be unbounded.

    The difference of the two squared distances is linear in the place, so its maximum lies in a corner.
    """
    kept = np.ones(len(points), bool)
    for rival in rivals:
        away = points - rival
        corner = np.where(away > 0, high, low)
        with np.errstate(invalid="ignore"):
            gain = np.where(away == 0, 0.0, away * (2 * corner - points - rival)).sum(axis=1)
        kept &= ~(gain < -SLACK)
    return kept


class NearestGrid:
    """A grid over named centres ``(name, x, y)``. Its outermost cells reach to infinity.

    Built on the driver, in time about proportional to the number of centres; of centres at one place, the
    smallest name counts. Where very many centres share one cell, looking up its points takes longer.
    """

    def __init__(self, centres: list[tuple[str, float, float]]) -> None:
        places: dict[tuple[float, float], str] = {}
        for name, x, y in sorted(centres, reverse=True):
            places[x, y] = name
        self.points, self.names = np.array(list(places), float).reshape(-1, 2), list(places.values())
        self.side = max(LEAST_CELLS, int(2 * len(places) ** 0.5))
        self.low = self.points.min(axis=0)
        span = self.points.max(axis=0) - self.low
        self.step = np.where(span > 0, span, 1.0) / self.side
        self.edges = [np.concatenate([[-np.inf], low + step * np.arange(self.side + 1), [np.inf]])
                      for low, step in zip(self.low, self.step, strict=True)]

    def cells(self) -> pa.Table:
        """``cell`` and ``centres``, the structs of the centres that can be nearest there."""
        ids, lists = [], []
        boxes = [(0, self.side + 2, 0, self.side + 2, np.arange(len(self.points)))]
        while boxes:
            x0, x1, y0, y1, mine = boxes.pop()
            low = np.array([self.edges[0][x0], self.edges[1][y0]]) - SLACK
            high = np.array([self.edges[0][x1], self.edges[1][y1]]) + SLACK
            middle = (np.maximum(low, self.low) + np.minimum(high, self.low + self.step * self.side)) / 2
            order = np.argsort(np.square(self.points[mine] - middle).sum(axis=1))
            mine = mine[_possible(self.points[mine], low, high, self.points[mine[order[:8]]])]
            if len(mine) == 1 or (x1 - x0 == 1 and y1 - y0 == 1):
                cells = (np.arange(x0, x1)[:, None] * (self.side + 2) + np.arange(y0, y1)).ravel()
                ids.append(cells)
                centres = [{"name": self.names[i], "x": self.points[i, 0], "y": self.points[i, 1]} for i in mine]
                lists += [centres] * len(cells)
            elif x1 - x0 >= y1 - y0:
                at = (x0 + x1) // 2
                boxes += [(x0, at, y0, y1, mine), (at, x1, y0, y1, mine)]
            else:
                at = (y0 + y1) // 2
                boxes += [(x0, x1, y0, at, mine), (x0, x1, at, y1, mine)]
        centre = pa.struct([("name", pa.string()), ("x", pa.float64()), ("y", pa.float64())])
        return pa.table({"cell": pa.array(np.concatenate(ids), pa.int64()), "centres": pa.array(lists, pa.list_(centre))})

    def cell_of(self, x: str, y: str) -> str:
        """SQL for the cell of a point."""
        def along(column: str, axis: int) -> str:
            place = f"floor(({column} - {float(self.low[axis])!r}D) / {float(self.step[axis])!r}D) + 1"
            return f"least(greatest({place}, 0L), {self.side + 1}L)"

        return f"if({x} is null or {y} is null, null, {along(x, 0)} * {self.side + 2} + {along(y, 1)})"


def with_nearest(points: DataFrame, centres: list[tuple[str, float, float]], x: str, y: str, result: str) -> DataFrame:
    """Add the name of the nearest centre by squared distance; ties go to the smaller name.

    A point without a coordinate gets null, as do all points if there are no centres.
    """
    if not centres:
        return points.withColumn(result, F.lit(None).cast("string"))
    grid = NearestGrid(centres)
    cells = points.sparkSession.createDataFrame(grid.cells())
    nearest = (f"array_min(transform(centres, c -> named_struct("
               f"'d', ({x} - c.x) * ({x} - c.x) + ({y} - c.y) * ({y} - c.y), 'name', c.name))).name")
    found = F.expr(f"if(size(centres) = 1, centres[0].name, {nearest})")
    return points.withColumn("cell", F.expr(grid.cell_of(x, y))).join(cells, "cell", "left").withColumn(
        result, found).drop("cell", "centres")
