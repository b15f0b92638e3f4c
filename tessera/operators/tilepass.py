"""One vectorised pass over kept tiles.

Every tile row holds its own pixels, so each tile is decoded once with numpy and
a function of its elevations gives either cells or a short summary. Spark spreads
the tiles; a tile's arrays take a few megabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.functions.elevation import TERRARIUM_OFFSET, TILE_SIZE

Arrays = dict[str, np.ndarray]
CELL_FIELDS = "px int, py int, gx long, gy long"


def elevations(data: bytes, n_channels: int) -> np.ndarray:
    """Unclamped metres of a tile's pixels, indexed [py, px]."""
    bgr = np.frombuffer(data, np.uint8).reshape(TILE_SIZE, TILE_SIZE, n_channels).astype(np.float64)
    return bgr[..., 2] * 256 + bgr[..., 1] + bgr[..., 0] / 256 - TERRARIUM_OFFSET


def clamped(elevation: np.ndarray) -> np.ndarray:
    """Heights: the sea is 0."""
    return np.where(elevation < 0, 0.0, elevation)


def per_row(table: DataFrame, carry: Sequence[str], fields: str, make: Callable[..., Arrays], given: Sequence[str]) -> DataFrame:
    """Rows of `make(*given)` for every row of `table`, each with the row's `carry` columns.

    `fields` names and types the arrays that `make` returns; `given` names the
    columns whose values it takes.
    """
    kinds = dict(table.dtypes)
    names = [f.split()[0] for f in fields.split(", ")]
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in carry), fields])
    places = {c: k for k, c in enumerate(dict.fromkeys([*carry, *given]))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(at)[k] for c, at in places.items()}
                found = make(*(row[c].as_py() for c in given))
                arrays = [pa.array(found[n]) for n in names]
                yield pa.RecordBatch.from_arrays([*(pa.repeat(row[c], len(arrays[0])) for c in carry), *arrays], [*carry, *names])

    return table.select(*places).mapInArrow(run, schema)


def per_tile(tiles: DataFrame, carry: Sequence[str], fields: str,
             make: Callable[..., Arrays], given: Sequence[str] = ()) -> DataFrame:
    """Rows of `make(elevations, x, y, *given)` for every tile, each with the tile's `carry` columns."""
    def decoded(data, n_channels, x, y, *more):
        return make(elevations(data, n_channels), x, y, *more)

    return per_row(tiles, carry, fields, decoded, ["data", "n_channels", "x", "y", *given])


def cells(x: int, y: int, columns: slice | list[int] = slice(None), rows: slice | list[int] = slice(None)) -> Arrays:
    """px, py and world gx, gy of the picked columns and rows of a tile, row by row."""
    py, px = np.meshgrid(np.arange(TILE_SIZE, dtype=np.int32)[rows], np.arange(TILE_SIZE, dtype=np.int32)[columns], indexing="ij")
    px, py = px.ravel(), py.ravel()
    return {"px": px, "py": py, "gx": px + np.int64(x) * TILE_SIZE, "gy": py + np.int64(y) * TILE_SIZE}


def class_counts(tiles: DataFrame, bounds: Sequence[float], values: Callable[[np.ndarray], np.ndarray],
                 carry: Sequence[str] = ("z",)) -> DataFrame:
    """carry, class_id and n of the `values` of every tile: at most one row per class and tile."""
    def count(elevation: np.ndarray, x: int, y: int) -> Arrays:
        n = np.bincount(np.searchsorted(bounds, values(elevation).ravel(), "right"), minlength=len(bounds) + 1)
        used = np.flatnonzero(n)
        return {"class_id": np.ma.masked_equal(used.astype(np.int32), len(bounds)), "n": n[used].astype(np.int64)}

    return per_tile(tiles, carry, "class_id int, n long", count)
