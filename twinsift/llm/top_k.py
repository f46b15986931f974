"""Exact maximum inner product search using columnar branch-and-bound (de Vries et al., 2002).

Query blocks are cross-joined with candidate blocks to form tiles of bounded size. Each tile accumulates
scores a few dimensions at a time, prunes pairs that cannot reach the top k, and emits only its local
top k per query.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, size

from twinsift.llm.corpus import is_finite_vector
from twinsift.llm.kernels.top_k import search_tile
from twinsift.scratch import materialize_with_metrics
from twinsift.session import ConfigurableLimit, get_shuffle_partitions

# Number of vector components on each side of a tile.
TILE_VALUES = ConfigurableLimit("spark.twinsift.tileValues", 2_000_000)


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, scale: int = 256
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantized to floor(scale * x), so scores are integers and independent of summation order. Ties go to
    the smaller id, and a query never matches its own id. Values are clamped to the 64-bit range.

    Rows with a null id are dropped, as are vectors that are null, empty, or contain null or non-finite
    components. Only vectors of the same dimension are compared. Duplicate ids are resolved by keeping
    the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    (queries, query_blocks), (candidates, candidate_blocks) = _quantize_vectors(
        queries, scale
    ), _quantize_vectors(candidates, scale)
    candidate_blocks = max(
        candidate_blocks, spark.sparkContext.defaultParallelism // query_blocks
    )

    def assign_tiles(
        df: DataFrame,
        is_query: bool,
        hash_axis: tuple[str, int],
        replica_axis: tuple[str, int],
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{is_query} AS is_query",
            "size(vector) AS width",
            f"int(pmod(xxhash64(vec_id), {hash_axis[1]})) AS {hash_axis[0]}",
            f"explode(sequence(0, {replica_axis[1] - 1})) AS {replica_axis[0]}",
        )

    query_axis = ("query_block", query_blocks)
    candidate_axis = ("row_block", candidate_blocks)
    tile_keys = ("width", "query_block", "row_block")
    local_top_k = (
        assign_tiles(queries, True, query_axis, candidate_axis)
        .unionByName(assign_tiles(candidates, False, candidate_axis, query_axis))
        .repartition(get_shuffle_partitions(spark), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _quantize_vectors(df: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Quantize and materialize the valid vectors, returning them with the number of blocks required."""
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite_vector("embedding"))
    quantized_vector = expr(
        f"transform(max(embedding), x -> floor({scale} * double(x))) AS vector"
    )
    deduped_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        quantized_vector
    )
    vectors, metrics = materialize_with_metrics(
        deduped_df, values=F.sum(size("vector"))
    )
    return vectors, ceil((metrics["values"] or 1) / TILE_VALUES.of(df.sparkSession))
