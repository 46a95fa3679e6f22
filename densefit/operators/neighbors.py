"""Exact nearest-neighbor join between two vector tables that are each too large for a single task.

Candidates are partitioned into Voronoi *cells* around pivots, and tasks write each cell to shared storage as *pages* of
bounded size. Only the pivots, roughly the square root of the candidate count, are collected to the driver and shipped
with tasks. They are fitted on a random sample, which affects cell balance but not the results.

Query points are shuffled once, range-partitioned by cell, with skewed cells split across several tasks. A task first
searches each point's home cell. It then reads every other page at most once, for all points whose current neighbors
that page could match or improve on. Pages with no such points are skipped.

Noise and outliers are *remote*, meaning far from every pivot. Remote candidates are stored in separate pages, which
keeps the other pages' radii small, and those pages are read first. Remote query points need pages from most cells, so
they are grouped in the first tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

from densefit.errors import InvalidInputError
from densefit.frames import collect_bounded, max_model_rows
from densefit.functions.cells import NearestCandidates, build_center_search
from densefit.functions.columns import with_pushdown_barrier
from densefit.functions.hashing import row_hashes, scramble
from densefit.functions.matrices import (
    buffer_batches,
    positions_by_label,
    split_ids,
    to_matrix,
    to_vectors,
    restore_nulls,
)
from densefit.functions.nearest import (
    SCORE_ERROR,
    nearest_center,
    paired_distances,
    sums_by_label,
    within_radius_masks,
)
from densefit.functions.vectors import checked_vector, with_id
from densefit.operators.blocks import Blocks, Matrices, cached_blocks
from densefit.operators.partitioning import repartition_if_small
from densefit.sources.files import locate, qualify_path, write_file_atomically
from densefit.sources.workspace import new_scratch_path

MIN_PAGE_ROWS = 1024

# Number of query coordinates (64 MiB) per search batch.
VALUES_PER_SEARCH = 1 << 23

# Number of vector coordinates (8 MiB) per cell lookup batch.
VALUES_PER_LOOKUP = 1 << 20

# Sample size for fitting pivots: approximate rows per full page, and the overall minimum.
SAMPLE_ROWS_PER_PAGE = 128
MIN_SAMPLE_ROWS = 1 << 14

# A vector is remote if its distance to its pivot exceeds this multiple of the typical distance.
REMOTE_FACTOR = 2

TASKS_PER_CORE = 4

ALL_PAGES = slice(None)
CLOSE_PAGES = slice(0, None, 2)
REMOTE_PAGES = slice(1, None, 2)


def nearest_neighbors(
    points: DataFrame,
    candidates: DataFrame,
    dim: int,
    count: int = 1,
    id_col: str = "id",
    strict: bool = True,
) -> DataFrame:
    """Add ``neighbor_ids`` and ``neighbor_distances`` for each point's ``count`` nearest candidates, nearest first.

    Both tables need a ``features`` column. Ties are broken by the lowest integer ``id_col``. An invalid candidate fails
    the job. An invalid point also fails it, unless ``strict`` is false, in which case it gets nulls. Row order is not
    guaranteed. Streaming points are searched in their existing partitions, without a shuffle.
    """
    index = CellIndex(candidates, dim, id_col, count)
    features = checked_vector("features", dim, strict)
    if not 1 <= count <= index.count:
        raise InvalidInputError(f"cannot find {count} among {index.count} candidates")

    @arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        cells, distances = index.homes(to_matrix(vectors.drop_null(), dim))
        cells[distances > index.remote_distance] -= len(index.pivots)
        return restore_nulls(vectors, pa.array(cells))

    @arrow_udf("ids array<long>, distances array<double>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_page = index.page_reader()
        for vectors in map(
            pa.concat_arrays, buffer_batches(batches, VALUES_PER_SEARCH // dim)
        ):
            neighbors = index.nearest(
                to_matrix(vectors.drop_null(), dim), count, read_page
            )
            yield restore_nulls(
                vectors,
                pa.StructArray.from_arrays(
                    map(to_vectors, neighbors), ["ids", "distances"]
                ),
            )

    if not points.isStreaming:
        num_tasks = _choose_search_task_count(points, dim)
        assigned_df = points.withColumns(
            {"_cell": assign_cell(features), "_share": spark_partition_id()}
        )
        points = assigned_df.repartitionByRange(
            num_tasks, "_cell", "_share"
        ).sortWithinPartitions("_cell")
    neighbors_df = points.withColumn("_found", with_pushdown_barrier(search(features)))
    result_cols = {
        f"neighbor_{name}": col("_found")[name] for name in ("ids", "distances")
    }
    return neighbors_df.withColumns(result_cols).drop("_cell", "_share", "_found")


class CellIndex:
    """Index of ``count`` vectors, partitioned by the nearest of ``pivots`` and stored as pages on shared storage.

    Set ``max_copies`` to the largest neighbor count any search will request. Each page then keeps at most that many
    duplicates of a vector, choosing those with the lowest ids.
    """

    def __init__(
        self,
        vectors: DataFrame,
        dim: int,
        id_col: Column | str,
        max_copies: int | None = None,
    ):
        spark = vectors.sparkSession
        self._dim = dim
        self._folder = qualify_path(spark, new_scratch_path(spark, "cell-pages"))
        features_df = repartition_if_small(
            vectors.select(with_id("features", id_col).alias("features"))
        )
        with cached_blocks(features_df, dim + 2) as blocks:
            page_rows = min(
                max(MIN_PAGE_ROWS, 2 * math.isqrt(blocks.count)), max_model_rows(dim)
            )
            self.count = blocks.count
            self._pages_held = max_model_rows(dim) // page_rows
            self.pivots, sizes, typical_distance = _fit_pivots_on_sample(
                blocks, page_rows
            )
            self.remote_distance, self._nearest_pivots = (
                REMOTE_FACTOR * typical_distance,
                build_center_search(self.pivots),
            )
            self._first_pages = np.cumulative_sum(
                2 * np.ceil(sizes / page_rows).astype(int), include_initial=True
            )
            self._radii = self._write_pages(blocks, max_copies)

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and its distance to that cell's pivot."""
        chunks = np.array_split(vectors, vectors.size // VALUES_PER_LOOKUP + 1)
        cells, distances = zip(
            *(self._nearest_pivots(chunk, count=1) for chunk in chunks)
        )
        return np.concatenate(cells)[:, 0], np.concatenate(distances)[:, 0]

    def page_reader(self) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
        """Return a function that loads a page's vectors and ids by page number, using a bounded LRU cache."""
        filesystem, path = locate(self._folder)

        @lru_cache(self._pages_held)
        def read_page(page: int) -> tuple[np.ndarray, np.ndarray]:
            with filesystem.open_input_file(f"{path}/{page}") as file:
                return split_ids(
                    np.frombuffer(file.read(), "<f8").reshape(-1, self._dim + 2)
                )

        return read_page

    def nearest(
        self, points: np.ndarray, count: int, read_page: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each point's ``count`` nearest vectors."""
        best = NearestCandidates(points, count)

        def search_cell(
            cell: int, pages: slice, rows: np.ndarray, pivot_dist: np.ndarray
        ) -> None:
            for page in (
                range(*self._first_pages[cell : cell + 2])[pages] if len(rows) else ()
            ):
                active_rows = rows[
                    ~(pivot_dist > self._radii[page] + best.distances[rows, -1])
                ]
                if self._radii[page] >= 0 and len(active_rows):
                    vectors, ids = read_page(page)
                    point_mask, vector_mask = within_radius_masks(
                        points[active_rows], best.distances[active_rows, -1], vectors
                    )
                    if point_mask.any():
                        best.offer(
                            active_rows[point_mask],
                            vectors[vector_mask],
                            ids[vector_mask],
                        )

        home_cells, home_dist = self.homes(points)
        for home_cell, rows in positions_by_label(home_cells):
            search_cell(home_cell, ALL_PAGES, rows, np.zeros(len(rows)))
        for pages in (REMOTE_PAGES, CLOSE_PAGES):
            radii = np.maximum.reduceat(self._radii[pages], self._first_pages[:-1] // 2)
            for cell, rows, pivot_dist in self._other_cells(
                points, home_cells, home_dist, radii, best
            ):
                search_cell(cell, pages, rows, pivot_dist)
        return best.numbers, best.distances

    def _other_cells(
        self,
        points: np.ndarray,
        home_cells: np.ndarray,
        home_dist: np.ndarray,
        radii: np.ndarray,
        best: NearestCandidates,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the remaining cells to search, nearest first.

        Each item holds the cell, the indices of the points whose search radius crosses its boundary, and lower bounds
        on their distances to its pivot.
        """
        is_near = np.zeros(len(radii), bool)
        min_gaps = np.full(len(radii), np.inf)
        unique_cells, inverse = np.unique(home_cells, return_inverse=True)
        origin = np.sort(self.pivots, axis=0)[len(radii) // 2]
        with np.errstate(over="ignore", invalid="ignore"):
            for home_cell, rows in positions_by_label(home_cells):
                gaps = paired_distances(self.pivots, self.pivots[home_cell])
                search_radius = (home_dist[rows] + best.distances[rows, -1]).max()
                is_near |= ~(
                    gaps * (1 - SCORE_ERROR)
                    > search_radius + np.minimum(search_radius, radii)
                )
                np.minimum(min_gaps, gaps, out=min_gaps)
            offsets = points - origin
            pivots = self.pivots - origin
            sq_norms = np.einsum("ij,ij->i", offsets, offsets)
        for cell in sorted(
            np.flatnonzero(is_near & (radii >= 0)).tolist(), key=min_gaps.__getitem__
        ):
            with np.errstate(over="ignore", invalid="ignore"):
                gap, kth_dist = (
                    paired_distances(self.pivots[unique_cells], self.pivots[cell])[
                        inverse
                    ],
                    best.distances[:, -1],
                )
                sq_norm_sums = sq_norms + pivots[cell] @ pivots[cell]
                sq_dist = sq_norm_sums - 2 * (offsets @ pivots[cell])
                error = SCORE_ERROR * (sq_norm_sums + (gap + home_dist + kth_dist) ** 2)
                rows = np.flatnonzero(
                    ~(sq_dist - home_dist**2 > 2 * gap * kth_dist + error)
                    & (home_cells != cell)
                )
                pivot_dist = np.sqrt((sq_dist - error)[rows].clip(0))
            yield cell, rows, pivot_dist

    def _write_pages(self, blocks: Blocks, max_copies: int | None) -> np.ndarray:
        """Hash-partition each cell by id and write its pages. Remote vectors go to the odd-numbered pages.

        Returns each page's radius around its pivot, or -1 for an empty page.
        """
        first_pages = self._first_pages
        folder = self._folder
        width = blocks.dim

        def assign_pages(matrices: Matrices) -> Iterator[pa.RecordBatch]:
            for rows in map(
                np.vstack,
                buffer_batches(
                    (rows for rows, _ in matrices), VALUES_PER_LOOKUP // width
                ),
            ):
                vectors, ids = split_ids(rows)
                cells, distances = self.homes(vectors)
                pages = (
                    first_pages[cells]
                    + scramble(ids.view(np.uint64)).view(np.int64)
                    % np.diff(first_pages)[cells]
                )
                pages += (distances > self.remote_distance) - pages % 2
                chunks = [
                    (page, distances[idx].max(), rows[idx].tobytes())
                    for page, idx in positions_by_label(pages)
                ]
                yield pa.record_batch(list(zip(*chunks)), ["page", "radius", "rows"])

        def write_page(chunks: pa.Table) -> pa.Table:
            rows = np.frombuffer(b"".join(chunks["rows"].to_pylist())).reshape(
                -1, width
            )
            sorted_rows = rows[np.argsort(split_ids(rows)[1])]
            output_rows = (
                sorted_rows[
                    _count_preceding_duplicates(sorted_rows[:, :-2]) < max_copies
                ]
                if max_copies
                else sorted_rows
            )
            write_file_atomically(
                *locate(folder),
                str(chunks["page"][0]),
                output_rows.astype("<f8").tobytes(),
            )
            return pa.table(
                {
                    "page": chunks["page"][:1],
                    "radius": [chunks["radius"].to_numpy().max()],
                }
            )

        filesystem, path = locate(folder)
        filesystem.create_dir(path)
        page_groups = blocks.map(
            assign_pages, "page long, radius double, rows binary"
        ).groupBy("page")
        page_stats = collect_bounded(
            page_groups.applyInArrow(write_page, "page long, radius double"), 1, "pages"
        )
        radii = np.full(first_pages[-1], -1.0)
        radii[page_stats["page"].to_numpy()] = page_stats["radius"].to_numpy()
        return radii


def _choose_search_task_count(points: DataFrame, dim: int) -> int:
    """Choose the number of search tasks, capped at the shuffle partition count.

    Each task reads pages independently, so small inputs use only a few tasks per core.
    """
    spark = points.sparkSession
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        max_tasks
        if max_tasks <= base_tasks
        else min(
            max_tasks,
            max(base_tasks, math.ceil(points.count() * dim / VALUES_PER_SEARCH)),
        )
    )


def _count_preceding_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the earlier duplicates of each vector. Hash collisions can only cause an undercount."""
    order = np.argsort(row_hashes(vectors), kind="stable")
    positions = np.arange(len(vectors))
    sorted_vectors = vectors[order]
    duplicate_counts = np.empty_like(positions)
    is_group_start = np.append(
        True, (sorted_vectors[1:] != sorted_vectors[:-1]).any(axis=1)
    )
    duplicate_counts[order] = positions - np.maximum.accumulate(
        positions * is_group_start
    )
    return duplicate_counts


def _fit_pivots_on_sample(
    blocks: Blocks, rows_per_cell: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run :func:`_fit_balanced_pivots` on a random sample and scale the cell sizes to the full dataset."""
    downsample_factor = min(
        rows_per_cell // SAMPLE_ROWS_PER_PAGE, blocks.count // MIN_SAMPLE_ROWS
    )
    if downsample_factor <= 1:
        return _fit_balanced_pivots(blocks, rows_per_cell)

    def sample_rows(matrices: Matrices) -> Matrices:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        sampled = (
            rows[rng.integers(downsample_factor, size=len(rows)) == 0]
            for rows, _ in matrices
        )
        return (
            (np.vstack(chunks), 0) for chunks in buffer_batches(sampled, rows_per_cell)
        )

    with blocks.derived(
        sample_rows, blocks.dim, about=blocks.count // downsample_factor
    ) as sample:
        pivots, sizes, typical_distance = _fit_balanced_pivots(
            sample, rows_per_cell // downsample_factor
        )
    return pivots, sizes * downsample_factor, typical_distance


def _fit_balanced_pivots(
    blocks: Blocks, rows_per_cell: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return pivots roughly ordered by spatial locality, their cell sizes, and the typical distance to a pivot.

    Each pass moves the pivots to their cell means and splits oversized cells along their highest-variance dimension
    (Linde, Buzo and Gray, 1980). A cell that stays oversized, such as one full of duplicates, gets more pages.
    """
    dim = blocks.dim - 2
    pivots = np.zeros((1, dim))
    passes_left = 2 * (blocks.count // rows_per_cell).bit_length() + 1
    while True:
        moments = _cell_moments(blocks, pivots)
        pivots = pivots[moments[:, -1] > 0]
        moments = moments[moments[:, -1] > 0]
        sizes = moments[:, -1]
        with np.errstate(over="ignore", invalid="ignore"):
            means, mean_squares = np.split(moments[:, :-1] / sizes[:, None], 2, axis=1)
            stddevs = np.nan_to_num(np.sqrt(mean_squares - means**2), posinf=0.0)
        should_split = (sizes > rows_per_cell) & stddevs.any(axis=1)
        should_split &= np.cumsum(should_split) <= max_model_rows(dim) - len(pivots)
        if not passes_left or not should_split.any():
            return (
                pivots,
                sizes,
                math.sqrt(np.median(mean_squares.sum(axis=1))) if len(sizes) else 0.0,
            )
        steps = (
            stddevs
            / 2
            * (np.arange(dim) == stddevs.argmax(axis=1)[:, None])
            * should_split[:, None]
        )
        child_pivots = np.nan_to_num(
            np.stack([pivots + means - steps, pivots + means + steps], axis=1)
        )
        pivots = child_pivots[np.column_stack([sizes > 0, should_split])]
        passes_left = passes_left - 1


def _cell_moments(blocks: Blocks, pivots: np.ndarray) -> np.ndarray:
    """Return each cell's sum of offsets from its pivot, sum of squared offsets, and row count."""
    num_cells, dim = pivots.shape

    def add_moments(rows: np.ndarray, _: int, totals: np.ndarray) -> None:
        labels = nearest_center(rows[:, :dim], pivots)[0]
        with np.errstate(over="ignore", invalid="ignore"):
            offsets = rows[:, :dim] - pivots[labels]
            totals += sums_by_label(np.hstack([offsets, offsets**2]), labels, num_cells)

    return blocks.for_work(num_cells).accumulate(add_moments, (num_cells, 2 * dim + 1))
