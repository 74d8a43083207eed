"""Exact near-duplicate clustering of embeddings, using tiled similarity search with PCA pruning.

Unit vectors are rotated onto their principal axes so the leading dimensions hold most of the norm.
Dot products between two tiles are accumulated a few dimensions at a time. The remaining dimensions
contribute at most the product of their norms (Cauchy-Schwarz), so a vector is pruned once no pair
can reach the threshold. Tiles are ranges of the first dimension; pairs too far apart are skipped.

Tiles are sized for the CPU cache. They are shuffled in much larger blocks, sized for task memory,
because a vector is shuffled once for every block it is compared with.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    Stage,
    join_results,
    scratch_stages,
    staged,
    configure_session,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_row_number

Batches = Iterable[pa.RecordBatch]

# Caps the size of the rotation matrix held by each task. Further dimensions are compared unrotated.
MAX_ROTATED_DIMENSIONS = 2048
LEADING_DIMENSIONS = 16

# Maximum number of values per block. Blocks of high-dimensional vectors get fewer rows.
MAX_BLOCK_VALUES = 1 << 22

# Pruning bounds are computed in float32; this margin prevents false negatives due to rounding.
TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    tile_rows: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Adds ``n_links`` (number of other directly linked rows), ``component_id`` (minimum ``vec_id`` in
    the connected component) and ``kept`` (whether that is the row's own id). Every link is found
    and verified in double precision. ``tile_rows`` and ``block_rows`` only affect performance; a
    task holds two blocks at a time, regardless of how many rows share a label.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different dimensions never link. Duplicate rows link with
    each other. ``component_id`` is null only if every id in the component is null. Other columns
    pass through, except that those named like a result column are overwritten.
    """
    if not 0 < threshold <= 1 or min(tile_rows, block_rows) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and tiles and blocks need a row or more."
        )
    configure_session(vectors.sparkSession)
    with scratch_stages(vectors.sparkSession) as stage:
        distinct = stage(
            vectors.filter(_is_valid_vector())
            .groupBy("label", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
            .withColumns(
                {"key": _digest(), "group": struct("label", F.size("embedding"))}
            )
        )
        search = _SimilaritySearch(
            _compute_principal_axes(distinct), threshold, tile_rows
        )
        projected = distinct.withColumn(
            "leading", _project_onto_axis(search.axes[:, 0])
        )
        nodes = with_row_number(projected, ["group", "leading", "key"], "node")
        matches = stage(_compare_blocks(nodes, search, block_rows, stage))
        groups = staged(_build_duplicate_groups(nodes, matches))

    def build_columns(group: Column) -> dict[str, Column]:
        component_id = coalesce(group["component_id"], "vec_id")
        return {
            "n_links": coalesce(group["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }

    return join_results(
        vectors, when(_is_valid_vector(), _digest()), groups, build_columns
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _digest() -> Column:
    return array(*(xxhash64(lit(salt), "label", "embedding") for salt in range(2)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _get_leading_dimensions(embeddings: pa.ListArray, num_dims: int) -> np.ndarray:
    """Normalize each embedding, then truncate or zero-pad it to ``num_dims`` dimensions."""
    lengths = embeddings.value_lengths().to_numpy()
    result = np.zeros((len(embeddings), num_dims))
    for size in np.unique(lengths):
        mask = lengths == size
        result[mask, :size] = _normalize_vectors(_to_matrix(embeddings.filter(mask)))[
            :, :num_dims
        ]
    return result


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the unit vectors' second-moment eigenvectors as columns, by descending eigenvalue."""
    max_dims = vectors.agg(F.max(F.size("embedding"))).first()[0]
    num_dims = min(max_dims or 1, MAX_ROTATED_DIMENSIONS)

    def sum_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((num_dims, num_dims))
        for batch in batches:
            leading = _get_leading_dimensions(batch["embedding"], num_dims)
            moments += leading.T @ leading
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": cells, "moment": moments.flat[cells]})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    lower_triangle = np.zeros((num_dims, num_dims))
    lower_triangle.flat[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
    return np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].astype(np.float32)


def _project_onto_axis(axis: np.ndarray) -> Column:
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(_get_leading_dimensions(embeddings, len(axis)) @ axis)

    return arrow_udf(project, "double")("embedding")


@dataclass(frozen=True)
class _SimilaritySearch:
    axes: np.ndarray
    threshold: float
    tile_rows: int

    @property
    def reach(self) -> float:
        """Maximum distance between two linked unit vectors along any axis."""
        return math.sqrt(2 - 2 * self.threshold) + TOLERANCE

    def compare(self, blocks: pa.Table) -> pa.Table:
        """Return each linked node in a block pair with its link count and local component root.

        Edges are aggregated within the task, so even a dense cluster emits only one row per node.
        """
        blocks = blocks.sort_by("node")
        nodes, copies = (blocks[name].to_numpy() for name in ("node", "copies"))
        split = int(np.searchsorted(nodes, blocks["other"][0].as_py()))
        degree = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for src, dst in self._links(
            _to_matrix(blocks["embedding"].combine_chunks()), split
        ):
            np.add.at(degree, src, copies[dst])
            np.add.at(degree, dst, copies[src])
            roots = _merge_components(roots, src, dst)
        return pa.table({"node": nodes, "joins": nodes[roots], "links": degree}).filter(
            degree > 0
        )

    def _links(
        self, vectors: np.ndarray, split: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield edges per tile pair from rows before ``split`` to the rest, or among all if 0."""
        unit = _normalize_vectors(vectors).astype(np.float32)
        dims = len(self.axes)
        rotated = np.hstack(
            [unit[:, :dims] @ self.axes[: unit.shape[1]], unit[:, dims:]]
        )
        tiles = self._tiles(0, split or len(vectors)), self._tiles(split, len(vectors))
        for left, right in product(*tiles):
            if (
                left[0] > right[0]
                or rotated[right[0], 0] - rotated[left[-1], 0] > self.reach
            ):
                continue
            rows, columns = _filter_candidates(
                rotated, left, right, self.threshold - TOLERANCE
            )
            a = _rescale_vectors(vectors[rows])
            b = _rescale_vectors(vectors[columns])
            cosines = (
                a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
            )
            src, dst = np.nonzero(
                (cosines >= self.threshold) & (rows[:, None] < columns)
            )
            yield rows[src], columns[dst]

    def _tiles(self, start: int, stop: int) -> list[np.ndarray]:
        return np.array_split(
            np.arange(start, stop), math.ceil((stop - start) / self.tile_rows)
        )


def _filter_candidates(
    rotated: np.ndarray, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``rows`` and ``columns`` with any dot product upper bound >= ``threshold``."""
    dot_products = np.float32(0)
    start, stop = 0, LEADING_DIMENSIONS
    while start < rotated.shape[1] and len(rows):
        dot_products += rotated[rows, start:stop] @ rotated[columns, start:stop].T
        residuals = rotated[rows, stop:], rotated[columns, stop:]
        mask = (
            dot_products + np.outer(*(np.linalg.norm(x, axis=1) for x in residuals))
            >= threshold
        )
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        dot_products = dot_products[np.ix_(row_mask, column_mask)]
        start, stop = stop, 2 * stop
    return rows, columns


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the ``src``-``dst`` edges; each root is its component's lowest node."""
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compare_blocks(
    nodes: DataFrame, search: _SimilaritySearch, block_rows: int, stage: Stage
) -> DataFrame:
    """Split each group into blocks of consecutive nodes and compare the candidate block pairs."""

    def compare(blocks: pa.Table) -> pa.Table:
        return search.compare(blocks)

    num_dims = greatest(F.size("embedding"), lit(len(search.axes)))
    rows_per_block = least(ceil(MAX_BLOCK_VALUES / num_dims), lit(block_rows))
    sliced = nodes.withColumn("slice", floor(col("node") / rows_per_block))
    bounds = sliced.groupBy("group", "slice").agg(
        F.min("node").alias("block"),
        F.min("leading").alias("low"),
        F.max("leading").alias("high"),
    )
    return (
        sliced.join(
            stage(_get_candidate_block_pairs(stage(bounds), search.reach)),
            ["group", "slice"],
        )
        .select("block", "other", "node", "copies", "embedding")
        .groupBy("block", "other")
        .applyInArrow(compare, "node long, joins long, links long")
    )


def _get_candidate_block_pairs(bounds: DataFrame, max_distance: float) -> DataFrame:
    """Pair each block with itself and each later block starting within ``max_distance`` of its end.

    A block is identified by its first node. Each pair is emitted once per ``slice`` it requires.
    """
    band = floor(col("low") / max_distance)
    bands = sequence(band, floor(col("high") / max_distance) + 1)
    left = bounds.select(
        "group", "slice", "block", "high", explode(bands).alias("band")
    )
    right = bounds.selectExpr("group", "slice AS other_slice", "block AS other", "low")
    pair_slice = explode(array_distinct(array("slice", "other_slice"))).alias("slice")
    return (
        left.join(right.withColumn("band", band), ["group", "band"])
        .filter(
            (col("block") <= col("other")) & (col("low") <= col("high") + max_distance)
        )
        .select("group", "block", "other", pair_slice)
    )


def _build_duplicate_groups(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``key``, ``n_links`` and ``component_id`` for each distinct vector that has a link."""
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(matches.select("node", "joins")), "node", "left")
        .select(
            "key",
            "vec_id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    component_ids = linked.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return lookup_join(linked, component_ids, "root").select(
        "key", "n_links", "component_id"
    )
