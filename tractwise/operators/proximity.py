"""Exact spatial joins by radius that handle skewed point density.

Points are indexed in a 3D Cartesian grid whose cell width is the search diameter, so all neighbours
of a point lie in the eight surrounding cells. Unlike a latitude/longitude grid, this needs no
special handling at the antimeridian or the poles.

Dense cells are not joined point by point. A cell's bounding box often shows that all its points are
in range, or that the cell can be pruned; otherwise, the cell is subdivided.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.geo import EARTH_RADIUS_KM, to_cartesian_km, distance_km
from tractwise.functions.numbers import sum_columns
from tractwise.operators.joins import checkpoint_lookup
from tractwise.operators.ordering import top_k
from tractwise.operators.reshaping import repartition_for_fanout
from tractwise.sources.scratch import materialize

# A grid cell with more points than this is considered dense.
DENSE_CELL_THRESHOLD = 512

_AXES = ("_x", "_y", "_z")
_SPLITS_PER_AXIS = 4
# Prevents floating-point error from misclassifying a pair exactly on the radius boundary.
_TOLERANCE_KM = 1e-6
# Fraction of the radius used in the first pass of a nearest-neighbour search.
_INITIAL_RADIUS_FRACTION = 0.25


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    keys: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Join each left row to the right rows that match on ``keys`` and lie within ``radius_km``.

    Both inputs need valid ``lat`` and ``lon``. The right columns named in ``agg_funcs`` are added
    with the prefix ``other_``. If a cell has more than ``crowd`` right rows, all in range of the
    left row and of each other, they are aggregated into one row using ``agg_funcs``.
    """
    agg_exprs = {
        f"other_{name}": func(f"other_{name}") for name, func in agg_funcs.items()
    }
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    is_in_range = F.greatest("_farthest", "_diagonal") <= chord_km - _TOLERANCE_KM

    search = _GridSearch(left, right, radius_km, keys, crowd)
    matches = []
    while search.has_crowds():
        cell_matches = search.meet_crowds(agg_exprs)
        matches.append(cell_matches.filter(is_in_range))
        search.look_inside(cell_matches.filter(~is_in_range))
    matches.append(search.pairs())
    return reduce(
        DataFrame.union, [df.select(*left.columns, *agg_exprs) for df in matches]
    )


def sum_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Sum ``other_<column>`` for each distinct left row matched by ``join_within_radius``."""
    pairs = join_within_radius(
        left, right, radius_km, dict.fromkeys(columns, F.sum), keys, crowd
    )
    return pairs.groupBy(*left.columns).agg(
        *sum_columns(*[f"other_{name}" for name in columns])
    )


def find_nearest_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    k: int,
    tie_break: str,
    keys: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the ``k`` nearest right rows in range of each left point, with their ``distance_km``.

    Points in ``left`` must be unique per key. The right columns get the prefix ``other_``, and
    ``list_position`` ranks them by ascending distance, then ``tie_break``. A first pass with a
    smaller radius resolves most points, so only the rest need the full-radius search.
    """
    point_keys = [*keys, "lat", "lon"]
    # A dense cell has at least k rows, so its farthest corner bounds the k-th nearest distance.
    max_distance = (
        F.min("_farthest").over(Window.partitionBy(*point_keys)) + _TOLERANCE_KM
    )

    def find_nearest(points: DataFrame, radius: float) -> DataFrame:
        search = _GridSearch(points, right, radius, keys, max(crowd, k))
        while search.has_crowds():
            cell_matches = search.meet_crowds({}).withColumn("_horizon", max_distance)
            search.look_inside(
                cell_matches.filter(F.col("_nearest") <= F.col("_horizon"))
            )
        return top_k(
            search.pairs(), point_keys, ["distance_km", f"other_{tie_break}"], k
        )

    first_pass = materialize(find_nearest(left, radius_km * _INITIAL_RADIUS_FRACTION))
    resolved = first_pass.filter(F.col("list_position") == k).select(*point_keys)
    second_pass = find_nearest(left.join(resolved, point_keys, "left_anti"), radius_km)
    return first_pass.join(resolved, point_keys, "left_semi").unionByName(second_pass)


class _GridSearch:
    """Adaptive grid search that matches left rows (probes) to right rows (targets) by cell."""

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        radius_km: float,
        keys: Sequence[str],
        crowd: int,
    ):
        self.radius_km = radius_km
        self.reach = radius_km + _TOLERANCE_KM
        self.width = 2 * self.reach
        self.crowd = crowd
        self.cube = [*keys, "_cube"]
        self.candidates: list[DataFrame] = []

        coordinates = dict(zip(_AXES, to_cartesian_km()))
        min_cell = _grid_indices(
            [F.col(axis) - self.reach for axis in _AXES], self.width
        )
        cell_ids = [
            F.xxhash64(*cell)
            for cell in itertools.product(*[(i, i + 1) for i in min_cell])
        ]
        probes = repartition_for_fanout(left).withColumns(coordinates)
        self.probes = probes.withColumn("_cube", F.explode(F.array(*cell_ids)))

        targets = right.withColumns(coordinates)
        targets = targets.toDF(
            *[c if c in keys else f"other_{c}" for c in targets.columns]
        )
        self.targets = targets.withColumn("_cube", self._target_cube())

    def has_crowds(self) -> bool:
        """Return whether any dense cell remains that can still be subdivided."""
        return self.width > _TOLERANCE_KM and not self._crowded_cubes().isEmpty()

    def meet_crowds(self, aggregates: Mapping[str, Column]) -> DataFrame:
        """Save candidate pairs from sparse cells, and join probes to dense cells possibly in range.

        Each returned row has the ``aggregates`` of the cell's targets, the ``_diagonal`` of their
        bounding box, and the probe's distances to its ``_nearest`` and ``_farthest`` point.
        """
        dense_cells = checkpoint_lookup(self._crowded_cubes())
        sparse_targets = self.targets.join(dense_cells, self.cube, "left_anti")
        self.candidates.append(self._probe(sparse_targets))

        self.width /= _SPLITS_PER_AXIS
        self.targets = materialize(
            self.targets.join(dense_cells, self.cube, "left_semi")
        )
        cell_stats = self.targets.groupBy(*self.cube).agg(
            F.collect_set(self._target_cube()).alias("_parts"),
            *[F.min(f"other_{axis}").alias(f"{axis}_low") for axis in _AXES],
            *[F.max(f"other_{axis}").alias(f"{axis}_high") for axis in _AXES],
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        joined = self.probes.join(checkpoint_lookup(cell_stats), self.cube).withColumns(
            _box_distances()
        )
        return joined.filter(F.col("_nearest") <= self.reach)

    def look_inside(self, unresolved: DataFrame) -> None:
        """Continue the search in the subcells of the unresolved matches from ``meet_crowds``."""
        subcell_probes = unresolved.withColumn("_cube", F.explode("_parts"))
        self.probes = materialize(subcell_probes.select(*self.probes.columns))
        probed_cells = checkpoint_lookup(self.probes.select(*self.cube).distinct())
        targets = self.targets.withColumn("_cube", self._target_cube())
        self.targets = targets.join(probed_cells, self.cube, "left_semi")

    def pairs(self) -> DataFrame:
        """Return the in-range probe-target pairs from all grid levels, with ``distance_km``."""
        final_candidates = self._probe(self.targets)
        deltas = [F.col(axis) - F.col(f"other_{axis}") for axis in _AXES]
        return (
            reduce(DataFrame.unionByName, self.candidates, final_candidates)
            .filter(_euclidean_norm(deltas) <= self.reach)
            .withColumn(
                "distance_km", distance_km("lat", "lon", "other_lat", "other_lon")
            )
            .filter(F.col("distance_km") <= self.radius_km)
        )

    def _probe(self, targets: DataFrame) -> DataFrame:
        # Force a sort-merge join. Spark estimates the size of the probes from their source file,
        # ignoring the explode, and would otherwise broadcast them.
        return self.probes.join(targets.hint("merge"), self.cube)

    def _crowded_cubes(self) -> DataFrame:
        return (
            self.targets.groupBy(*self.cube).count().filter(F.col("count") > self.crowd)
        )

    def _target_cube(self) -> Column:
        return F.xxhash64(
            *_grid_indices([F.col(f"other_{axis}") for axis in _AXES], self.width)
        )


def _grid_indices(coordinates: Sequence[Column], width: float) -> list[Column]:
    return [F.floor(coordinate / width) for coordinate in coordinates]


def _box_distances() -> dict[str, Column]:
    offsets = [
        (F.col(f"{axis}_low") - F.col(axis), F.col(axis) - F.col(f"{axis}_high"))
        for axis in _AXES
    ]
    return {
        "_nearest": _euclidean_norm(
            [F.greatest(low, high, F.lit(0.0)) for low, high in offsets]
        ),
        "_farthest": _euclidean_norm([F.least(low, high) for low, high in offsets]),
        "_diagonal": _euclidean_norm(
            [F.col(f"{axis}_high") - F.col(f"{axis}_low") for axis in _AXES]
        ),
    }


def _euclidean_norm(vector: Sequence[Column]) -> Column:
    return F.sqrt(sum(component * component for component in vector))
