"""Douglas-Peucker polygon simplification, for display only: shared borders may no longer align."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from blackspot.functions.geometry import COORDINATES_TYPE

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In degrees; small enough to be invisible at the scale of a county map.
DISPLAY_TOLERANCE = 0.01

# A ring with less area than this, in square degrees, has collapsed to a line.
_MIN_RING_AREA = 1e-13


def simplify_coordinates(
    coordinates: Column, tolerance: float = DISPLAY_TOLERANCE
) -> Column:
    """Drop vertices that lie within ``tolerance`` of the edge that replaces them. Every ring keeps a non-zero area."""

    @arrow_udf(COORDINATES_TYPE)
    def simplify(shapes: pa.Array) -> pa.Array:
        polygons = shapes.flatten()
        rings = polygons.flatten()
        positions = rings.flatten()
        flat_coords = positions.flatten().to_numpy()
        x_indices = _offsets(positions)[:-1]
        ring_offsets = _offsets(rings)
        keep_mask = _vertex_keep_mask(
            flat_coords[x_indices] + 1j * flat_coords[x_indices + 1],
            ring_offsets,
            tolerance,
        )
        simplified_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[ring_offsets]
        simplified = pa.ListArray.from_arrays(
            simplified_offsets, positions.filter(keep_mask)
        )
        return pa.ListArray.from_arrays(
            _offsets(shapes), pa.ListArray.from_arrays(_offsets(polygons), simplified)
        )

    return simplify(coordinates)


def _offsets(list_array: pa.Array) -> np.ndarray:
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def _vertex_keep_mask(
    points: np.ndarray, ring_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points (given as complex numbers) to keep.

    Vectorised over all rings in a batch; each iteration splits each edge at most once.
    """
    starts = ring_offsets[:-1]
    ring_idx = np.repeat(np.arange(len(starts)), np.diff(ring_offsets))
    points = points - points[starts][ring_idx]
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[starts] = keep_mask[ring_offsets[1:] - 1] = True
    while not keep_mask.all():
        keep_indices = np.flatnonzero(keep_mask)
        edge_idx = np.cumsum(keep_mask) - 1
        tail = points[keep_indices][edge_idx]
        head = points[np.roll(keep_indices, -1)][edge_idx]
        projection = ((points - tail) * np.conj(head - tail)).real / np.maximum(
            np.abs(head - tail) ** 2, 1e-300
        )
        error = np.abs(points - tail - np.clip(projection, 0, 1) * (head - tail))

        area = (
            np.abs(np.add.reduceat(keep_mask * (np.conj(tail) * head).imag, starts)) / 2
        )
        restores_area = (area < _MIN_RING_AREA)[ring_idx] & (
            error == np.maximum.reduceat(error, starts)[ring_idx]
        )
        exceeds_tolerance = (error > tolerance) & (
            error == np.maximum.reduceat(error, keep_indices)[edge_idx]
        )
        split_candidates = np.flatnonzero(
            (exceeds_tolerance | restores_area) & (error > 0)
        )
        if not len(split_candidates):
            break
        keep_mask[
            split_candidates[
                np.unique(edge_idx[split_candidates], return_index=True)[1]
            ]
        ] = True
    return keep_mask
