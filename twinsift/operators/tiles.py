"""Score vectors that share a bucket, in tiles of bounded size.

A *posting* is a vector assigned to a ``bucket`` and a join ``side``. Its ``reach`` is an upper bound on the
squared norm it can share with another vector in that bucket. Oversized buckets are split into a grid of
tiles distributed across the cluster. No rows are dropped, and pairs are filtered within each task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest
from pyspark.sql.types import StructField, StructType

from twinsift.kernels.batches import Batches
from twinsift.kernels.keep import best
from twinsift.kernels.ranking import prefilter_top_k
from twinsift.kernels.scoring import BOTH, LEFT, RIGHT, CosineFunction, score_against
from twinsift.operators.frames import CompactedRows, map_sorted
from twinsift.operators.skew import lookup
from twinsift.scratch import materialize_with_metrics
from twinsift.session import TILE_ROWS

SCORE = "score double"
# Memory overhead per posting, excluding its vector.
POSTING_BYTES = 128


def side_count_aggregates(lead_condition: str = "true") -> list[Column]:
    """Return aggregates that count the postings on each side. See ``assign_tiles`` for ``lead_condition``."""
    is_left = f"side = {LEFT} OR side = {BOTH} AND {lead_condition}"
    return [
        expr(f"count_if({is_left}) AS left_rows"),
        expr(f"count_if(side != {LEFT}) AS right_rows"),
    ]


@dataclass(frozen=True)
class OversizedBuckets:
    """Buckets that exceed one tile: their materialized ``rows``, their ``count``, and the largest grid dimension.

    Their tiles have ``tile_rows`` rows on the right side and contain at most ``postings`` rows in total.
    """

    rows: DataFrame | None = None
    count: int = 0
    largest_grid: int = 1
    tile_rows: int = 1
    postings: int = 0

    @classmethod
    def among(
        cls, buckets: DataFrame, left_scale: int = 1, right_scale: int = 1
    ) -> OversizedBuckets:
        """Select oversized buckets by their per-side row counts, and add ``grid_height`` and ``grid_width``.

        The scale factors enlarge the tiles for tasks that score only a small fraction of a tile's pairs.
        """
        height, width = (
            scale * TILE_ROWS.of(buckets.sparkSession)
            for scale in (left_scale, right_scale)
        )
        grid_dims = {
            "grid_height": ceil(col("left_rows") / height),
            "grid_width": ceil(col("right_rows") / width),
        }
        max_grid_dim = greatest("grid_height", "grid_width")
        oversized_df, metrics = materialize_with_metrics(
            buckets.withColumns(grid_dims).filter(max_grid_dim > 1),
            count=F.count("*"),
            largest=F.max(max_grid_dim),
            postings=expr("sum(left_rows * grid_width + right_rows * grid_height)"),
        )
        return cls(
            oversized_df,
            metrics["count"],
            metrics["largest"] or 1,
            width,
            metrics["postings"] or 0,
        )


def assign_tiles(
    postings: DataFrame, oversized: OversizedBuckets, lead_condition: str = "true"
) -> DataFrame:
    """Assign each posting a ``tile``, replicating those in oversized buckets across a grid row or column.

    Two postings with side ``BOTH`` can match only if at least one satisfies ``lead_condition``. Postings that
    do fill the first slices of a bucket, and the rest are compared only against those slices. Also adds the
    tile's ``grid_row`` and the bucket's ``grid_height``.
    """
    if not oversized.count:
        return postings.selectExpr(
            "*", "bucket AS tile", "0L AS grid_row", "1L AS grid_height"
        )
    grids = oversized.rows.selectExpr(
        "bucket",
        "grid_height",
        "grid_width",
        "left_rows AS _lead",
        "right_rows AS _all",
    )
    position_expr = f"if({lead_condition}, pmod(xxhash64(id), _lead), _lead + pmod(xxhash64(id), _all - _lead))"
    own_slice_expr = f"""if(side = {BOTH}, coalesce({position_expr} DIV {oversized.tile_rows}, 0),
                 pmod(xxhash64(id), if(side = {RIGHT}, grid_width, grid_height)))"""
    opposite_slice_expr = f"explode(sequence(0, if(side = {LEFT} OR side = {BOTH} AND {lead_condition}, grid_width, grid_height) - 1))"
    # A self-join is symmetric and needs only half of the grid, so off-diagonal postings take a single side.
    side_expr = f"CASE WHEN side != {BOTH} OR _own = _opposite THEN side WHEN _own < _opposite THEN {LEFT} ELSE {RIGHT} END"
    row_expr = f"if(side = {RIGHT}, _opposite, _own)"
    column_expr = f"if(side = {RIGHT}, _own, _opposite)"
    return (
        lookup(postings, grids, "bucket", "left", table_rows=oversized.count)
        .fillna(1, ["grid_height", "grid_width"])
        .filter("grid_height > 0 AND grid_width > 0")
        .selectExpr(
            "*", f"{own_slice_expr} AS _own", f"{opposite_slice_expr} AS _opposite"
        )
        .withColumn("side", expr(side_expr))
        .selectExpr(
            "*",
            f"xxhash64(bucket, {row_expr}, {column_expr}) AS tile",
            f"{row_expr} AS grid_row",
        )
        .select(*postings.columns, "tile", "grid_row", "grid_height")
    )


def measure_and_assign_tiles(postings: DataFrame) -> DataFrame:
    """Count the postings in each bucket and assign tiles."""
    return assign_tiles(
        postings,
        OversizedBuckets.among(
            postings.groupBy("bucket").agg(*side_count_aggregates())
        ),
    )


def pair_schema(df: DataFrame, carry: Sequence[str], values: str = SCORE) -> StructType:
    fields = [
        StructField(f"{side}_{name}", df.schema[name].dataType)
        for side in ("left", "right")
        for name in carry
    ]
    return StructType([*fields, *StructType.fromDDL(values)])


def matches_in_tiles(
    tiles: DataFrame,
    vector_columns: Sequence[str],
    score_fn: Callable[..., Batches],
    estimated_bytes: float,
    length: int | None = None,
    carry: Sequence[str] = (),
    values: str = SCORE,
    right_first: bool = False,
    frequent: Broadcast | None = None,
    folded: CompactedRows | None = None,
) -> DataFrame:
    """Return the pairs emitted by ``score_fn``: ``id`` and the ``carry`` columns of both sides, then ``values``.

    ``estimated_bytes`` is the in-memory size of the tiles. If ``length`` is set, each task prunes pairs it knows
    are outside the top ``length`` for their left id. Term vectors are compressed using their ``frequent`` terms.
    See ``map_sorted`` for tiles that are also supplied in compacted form (``folded``).
    """
    carry = ["id", *carry]

    def score_batches(batches):
        pairs = score_fn(batches, carry=carry)
        return prefilter_top_k(pairs, length) if length else pairs

    postings = tiles.selectExpr("tile", "side", "reach", *carry, *vector_columns)
    sort_keys = [
        ("tile", "ascending"),
        ("side", "descending" if right_first else "ascending"),
        ("reach", "descending"),
    ]
    return map_sorted(
        postings,
        sort_keys,
        score_batches,
        pair_schema(tiles, carry, values),
        estimated_bytes,
        frequent,
        frequent is not None,
        folded,
    )


def score_against_smallest_ids(
    queries: DataFrame,
    indexed_vectors: DataFrame,
    vector_columns: Sequence[str],
    cosines: CosineFunction,
    k: int,
) -> DataFrame:
    """Score each query against the ``k`` smallest indexed ids, which win all ties and ensure a full result list."""
    columns = ["id", *vector_columns]
    fallback_vectors = indexed_vectors.select(*columns).orderBy("id").limit(k).toArrow()
    score_fn = partial(
        score_against, few=fallback_vectors, cosines=cosines, keep=best(k)
    )
    return queries.select(*columns).mapInArrow(score_fn, pair_schema(queries, ["id"]))
