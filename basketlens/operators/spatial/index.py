"""A spatial index that partitions points into cells and joins probe points to the relevant ones.

A cell is described only by its pivot, radius and size. A search routes each probe to a list of
cells and then processes them in tiles. Skewed cells are sharded on both sides of the join, so every
tile fits in a task even if a third of all points are identical.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, explode, get, lit

from basketlens.functions.matrices import to_matrix
from basketlens.functions.vectors import array_literal
from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.spatial.cells import VoronoiCells, choose_pivots, locate
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

# Average rows per cell. A tile holds up to twice as many indexed points, with the same limit for probes.
CELL_ROWS = 24_000

# Maximum number of cells. Beyond this, cells grow and are sharded instead.
_MAX_CELLS = 16_384
_SAMPLE_PER_CELL = 32
_MIN_PROBES_PER_TILE = 2_000

# (probes, distance lower bounds, distance upper bounds, per-cell aggregate) -> (probes, mask of cells to search)
PlanFn = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray | None],
    tuple[pa.RecordBatch, np.ndarray],
]
# (probes, indexed points) -> results
CompareFn = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class PointIndex:
    """Points labelled with their ``cell``. A table that fits one tile has a single cell and no ``cells`` geometry."""

    rows: DataFrame
    cells: VoronoiCells | None
    sizes: np.ndarray

    @classmethod
    def build(cls, points: DataFrame) -> "PointIndex":
        """Build a checkpointed index whose cells adapt to the density of the points."""
        points, size = checkpoint_with_aggregates(points, "count(*)")
        if size <= 2 * CELL_ROWS:
            return cls._in_one_cell(points, size)
        cell_count = min(math.ceil(size / CELL_ROWS), _MAX_CELLS)
        sample = points.select("vector").sample(
            min(1.0, cell_count * _SAMPLE_PER_CELL / size), seed=0
        )
        return cls._around(
            points, choose_pivots(to_matrix(sample.toArrow()["vector"]), cell_count)
        )

    @classmethod
    def _in_one_cell(cls, points: DataFrame, size: int) -> "PointIndex":
        return cls(points.withColumn("cell", lit(0)), None, np.array([size]))

    @classmethod
    def _around(cls, points: DataFrame, pivots: np.ndarray) -> "PointIndex":
        @arrow_udf("cell INT, offset DOUBLE")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                locate(to_matrix(vectors), pivots), ["cell", "offset"]
            )

        rows = checkpoint(
            points.withColumn("home", assign_cell("vector")).select(
                *points.columns, "home.*"
            )
        )
        sizes, radii = _aggregate_by_cell(
            rows, len(pivots), (count("*"), 0), (F.max("offset"), -np.inf)
        )
        return cls(rows.drop("offset"), VoronoiCells(pivots, radii), sizes)

    @property
    def size(self) -> int:
        """The number of points that were indexed."""
        return int(self.sizes.sum())

    def alongside(self, points: DataFrame) -> "PointIndex":
        """Build a checkpointed index of other points using the same pivots."""
        if self.cells is None:
            return self._in_one_cell(*checkpoint_with_aggregates(points, "count(*)"))
        return self._around(points, self.cells.pivots)

    def narrowed(self, rows: DataFrame) -> "PointIndex":
        """Return an index with the same cells over a subset of ``self.rows``, which may have extra columns."""
        return replace(self, rows=rows)

    def thinned(self, rows: DataFrame) -> "PointIndex":
        """Like ``narrowed``, but checkpoint the subset and recompute cell sizes so smaller cells get fewer shards."""
        rows = checkpoint(rows)
        return replace(
            self,
            rows=rows,
            sizes=_aggregate_by_cell(rows, len(self.sizes), (count("*"), 0))[0],
        )

    def id_order(self) -> np.ndarray:
        """Return each cell's rank by minimum customer id. Empty cells tie for last."""
        min_ids = sorted(
            self.rows.groupBy("cell").agg(F.min("customer_id")).collect(),
            key=lambda row: row[1],
        )
        ranks = np.full(len(self.sizes), len(self.sizes))
        ranks[[cell for cell, _ in min_ids]] = range(len(min_ids))
        return ranks

    def route(
        self,
        probes: DataFrame,
        plan_fn: PlanFn,
        figure: tuple[Column, int] | None = None,
    ) -> DataFrame:
        """Add a ``cells`` column listing the cells to search for each probe.

        ``figure`` is an (aggregate, default for empty cells) pair, evaluated per cell and passed to ``plan_fn``.
        """
        cells = self.cells
        if cells is None:
            return probes.withColumn("cells", F.array(lit(0)))
        cell_stats = (
            None
            if figure is None
            else _aggregate_by_cell(self.rows, len(self.sizes), figure)[0]
        )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for rows, lower_bounds, upper_bounds in cells.bounds(
                    to_matrix(batch["vector"])
                ):
                    probe_batch, cell_mask = plan_fn(
                        batch[rows], lower_bounds, upper_bounds, cell_stats
                    )
                    offsets = np.append(0, np.cumsum(cell_mask.sum(axis=1))).astype(
                        np.int32
                    )
                    cell_lists = pa.ListArray.from_arrays(
                        offsets, np.nonzero(cell_mask)[1].astype(np.int32)
                    )
                    yield probe_batch.append_column("cells", cell_lists)

        return checkpoint(
            probes.mapInArrow(
                route_batches, probes.withColumn("cells", lit([0])).schema.toNullable()
            )
        )

    def visit(
        self,
        routed_probes: DataFrame,
        compare_fn: CompareFn,
        schema: str,
        probe_count: int | None = None,
    ) -> DataFrame:
        """Run ``compare_fn`` per tile, comparing each probe with every point in its ``cells`` exactly once.

        Tiles are sized by the number of probes per cell. With a single cell, passing ``probe_count`` avoids a count.
        """
        spark = routed_probes.sparkSession
        exploded_probes = routed_probes.withColumn("cell", explode("cells")).drop(
            "cells"
        )
        if self.cells is None and probe_count is not None:
            probes_per_cell = np.array([probe_count])
        else:
            [probes_per_cell] = _aggregate_by_cell(
                exploded_probes, len(self.sizes), (count("*"), 0)
            )
        probes_per_core = max(
            math.ceil(probes_per_cell.sum() / spark.sparkContext.defaultParallelism),
            _MIN_PROBES_PER_TILE,
        )
        probe_shards = -(-probes_per_cell // min(probes_per_core, 2 * CELL_ROWS))
        point_shards = -(-self.sizes // (2 * CELL_ROWS))
        tile_counts = probe_shards * point_shards
        if not tile_counts.any():
            return create_local_dataframe(spark, [], schema)

        # The tiles of a cell form a grid with one row per probe shard and one column per point shard.
        grids = np.column_stack(
            [np.cumsum(tile_counts) - tile_counts, probe_shards, point_shards]
        )
        probes = _assign_tiles(
            exploded_probes,
            grids,
            "pmod(hash(customer_id), height)",
            "explode(sequence(0, width - 1))",
        )
        points = _assign_tiles(
            self.rows,
            grids,
            "explode(sequence(0, height - 1))",
            "pmod(hash(customer_id), width)",
        )

        def compare_tile(probes: pa.Table, points: pa.Table) -> pa.Table:
            return (
                compare_fn(probes, points)
                if len(probes) and len(points)
                else pa.table({})
            )

        return (
            probes.groupBy("tile")
            .cogroup(points.groupBy("tile"))
            .applyInArrow(compare_tile, schema)
        )


def get_id_type(points: DataFrame) -> str:
    """Return the SQL type of ``customer_id``, for use in output schemas."""
    return points.schema["customer_id"].dataType.simpleString()


def _assign_tiles(
    side: DataFrame, grids: np.ndarray, row_expr: str, column_expr: str
) -> DataFrame:
    """Repartition rows by their position in their cell's tile grid, given as (first tile, height, width)."""
    grid = get(array_literal(grids.tolist(), "array<int>"), "cell")
    # Re-alias every column to avoid ambiguous references when both sides derive from the same DataFrame.
    aliased_columns = [
        f"`{name}` AS `{name}`" for name in side.columns if name != "cell"
    ]
    return (
        side.withColumns({"first_tile": grid[0], "height": grid[1], "width": grid[2]})
        .filter("height * width > 0")
        .selectExpr("*", f"{row_expr} AS tile_row", f"{column_expr} AS tile_column")
        .selectExpr(
            *aliased_columns, "first_tile + tile_row * width + tile_column AS tile"
        )
        .repartitionById(int(grids[:, 1] @ grids[:, 2]), "tile")
    )


def _aggregate_by_cell(
    rows: DataFrame, cell_count: int, *aggregations: tuple[Column, float]
) -> list[np.ndarray]:
    cell_stats = (
        rows.groupBy("cell")
        .agg(*[aggregate for aggregate, _ in aggregations])
        .toArrow()
    )
    arrays = [np.full(cell_count, default) for _, default in aggregations]
    for array, column in zip(arrays, cell_stats.columns[1:]):
        array[cell_stats["cell"].to_numpy()] = column.to_numpy()
    return arrays
