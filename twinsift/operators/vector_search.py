"""Nearest neighbour search over dense vectors, using double-precision cosine similarity.

The approximate search assigns each vector to one cell and probes the few cells nearest to each query.
Cell centroids are sums of centroids from a short list of codebooks, each trained on the residuals of the
previous ones (residual quantization: Chen et al., 2010). This lets the number of cells grow with the table
while the codebooks, the only broadcast data, stay at a few hundred rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, size, xxhash64
from pyspark.sql.types import StructType

from twinsift.entities import validate_num_results
from twinsift.kernels.batches import (
    rebatch_by_size,
    concat_batches,
    matrix_to_list_array,
    to_normalized_matrix,
)
from twinsift.kernels.cells import (
    compute_centroid_sums,
    find_nearest_cells,
    score_regions,
)
from twinsift.kernels.cosines import dense_cosines
from twinsift.kernels.keep import MatchReducer, best, make_bidirectional, keep_all_pairs
from twinsift.kernels.scoring import BOTH, LEFT, RIGHT, score_tiles
from twinsift.operators.copies import DuplicateGroups, group_exact_duplicates
from twinsift.operators.frames import normalize_pair_order, union_all
from twinsift.operators.nearest import candidates
from twinsift.operators.tiles import (
    POSTING_BYTES,
    OversizedBuckets,
    assign_tiles,
    matches_in_tiles,
    score_against_smallest_ids,
    side_count_aggregates,
)
from twinsift.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from twinsift.session import TILE_ROWS
from twinsift.sources.tables import DELETED_COLUMN, UpsertTable, Table

# Target number of distinct vectors per cell.
CELL_ROWS = 256
MAX_CENTERS = 256
# Number of cells each query probes, per codebook.
DEFAULT_PROBES = 8
LLOYD_STEPS = 3
MIN_COSINE_SCORE = -1.0
# Tile size multipliers for region tiles: (query side, indexed side).
REGION_SCALES = (48, 8)
# Region tiles are few and large, so a task may receive this multiple of the average load.
REGION_SKEW_FACTOR = 4


def filter_valid_vectors(
    rows: DataFrame, key: str, column: str, width: int, *extra_columns: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows whose vector is nonzero and has exactly ``width`` values, all finite."""
    # NaN sorts above infinity, and array_contains returns null if the value is absent and the array has a null.
    max_abs = f"greatest(array_max({column}), -array_min({column}))"
    has_no_null = f"NOT array_contains({column}, float('nan'))"
    valid_df = rows.filter(
        f"size({column}) = {width} AND {has_no_null} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    )
    return valid_df.selectExpr(f"{key} AS id", f"{column} AS vector", *extra_columns)


@dataclass(frozen=True)
class Cells:
    """A residual quantizer that partitions the unit sphere into cells, with the number of probes per codebook."""

    codebooks: Sequence[np.ndarray]
    probes: int = DEFAULT_PROBES

    @classmethod
    def learn(cls, copies: DuplicateGroups, probes: int = DEFAULT_PROBES) -> Cells:
        """Train codebooks with k-means over all distinct vectors, scaling the number of cells to their count."""
        target_cells = max(copies.count / CELL_ROWS, 1)
        num_levels = max(math.ceil(math.log(target_cells, MAX_CENTERS)), 1)
        vectors = copies.groups.select("id", "vector")
        codebooks = []
        for level in range(num_levels if copies.count else 0):
            seeds = vectors.orderBy(xxhash64(lit(level), "id"), "id").limit(
                math.ceil(target_cells ** (1 / num_levels))
            )
            codebooks.append(
                find_nearest_cells(
                    to_normalized_matrix(concat_batches(seeds.toArrow().to_batches())),
                    codebooks,
                    1,
                )[1]
            )
            for _ in range(LLOYD_STEPS):
                codebooks[-1] = _update_centroids(vectors, codebooks)
        return cls(codebooks, probes)

    @classmethod
    def load(cls, table: Table, probes: int = DEFAULT_PROBES) -> Cells:
        return cls(
            [np.array(row.centers) for row in table.read().orderBy("level").collect()],
            probes,
        )

    def save(self, table: Table) -> None:
        arrow_table = pa.table(
            {
                "level": range(len(self.codebooks)),
                "centers": [codebook.tolist() for codebook in self.codebooks],
            }
        )
        table.overwrite(
            table.spark.createDataFrame(
                arrow_table, "level int, centers array<array<double>>"
            )
        )

    @property
    def version(self) -> int:
        return zlib.crc32(
            b"".join(codebook.tobytes() for codebook in self.codebooks), self.probes
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the ``cells`` to probe for each ``vector``, starting with its assigned cell."""
        codebooks = rows.sparkSession.sparkContext.broadcast(self.codebooks)
        probes = self.probes * len(self.codebooks)

        def add_cells(batches):
            for batch in rebatch_by_size(batches, 512):
                cells, _ = find_nearest_cells(
                    to_normalized_matrix(batch), codebooks.value, probes
                )
                yield batch.append_column("cells", matrix_to_list_array(cells))

        return rows.mapInArrow(
            add_cells,
            StructType([*rows.schema, *StructType.fromDDL("cells array<bigint>")]),
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index of records with ``id`` and ``vector``. ``placed`` has one row per distinct vector, with its ``cells``."""

    copies: DuplicateGroups
    placed: DataFrame

    @classmethod
    def build(cls, records: DataFrame, probes: int = DEFAULT_PROBES) -> VectorIndex:
        copies = group_exact_duplicates(records, ["vector"])
        return cls(
            copies,
            materialize(
                Cells.learn(copies, probes).place(copies.groups.select("id", "vector"))
            ),
        )

    @classmethod
    def of_placed(cls, records: DataFrame) -> VectorIndex:
        """Build an index from records that already have ``cells`` assigned."""
        copies = group_exact_duplicates(
            records, ["vector"], [F.min("cells").alias("cells")]
        )
        return cls(copies, copies.groups.select("id", "vector", "cells"))

    def nearest(
        self,
        num_results: int,
        display_columns: Sequence[str] = (),
        queries: DataFrame | None = None,
    ) -> DataFrame:
        """Return duplicate candidates for all records, or for those represented by ``queries``, a subset of ``placed``.

        An outlier's cells may be nearly empty, so each query is also scored against fallback vectors to fill its results.
        """
        validate_num_results(num_results)
        query_vectors = self.placed if queries is None else queries
        matches = search_cells(
            query_vectors, self.placed, keep=best(num_results), length=num_results
        )
        fallback_pairs = score_against_smallest_ids(
            query_vectors, self.placed, ["vector"], dense_cosines, num_results
        )
        return candidates(
            matches.union(fallback_pairs),
            self.copies,
            num_results,
            display_columns,
            lists=DEFAULT_PROBES,
        )

    def pairs(self, threshold: float, keep: MatchReducer = keep_all_pairs) -> DataFrame:
        """Return group pairs that meet the threshold, smaller id left, including self-pairs. A pair may appear twice."""
        return normalize_pair_order(
            search_cells(self.placed, self.placed, threshold, keep)
        )

    def record_pairs(self, threshold: float) -> DataFrame:
        """Return record pairs that meet the threshold and their ``score``, with ``left_id`` less than ``right_id``."""
        unique_pairs = (
            self.pairs(threshold)
            .groupBy("left_id", "right_id")
            .agg(F.max("score").alias("score"))
        )
        return self.copies.record_pairs(unique_pairs)


@dataclass(frozen=True)
class StoredVectors:
    """A persistent vector index: its ``codebooks``, and ``rows`` with each record's ``id``, ``vector`` and ``cells``."""

    codebooks: Table
    rows: UpsertTable

    def refresh(
        self, vectors: DataFrame, probes: int = DEFAULT_PROBES, retrain: bool = False
    ) -> DataFrame:
        """Sync the index with ``vectors`` and return its rows. Only changed rows are assigned cells and written.

        The codebooks are trained once. Set ``retrain`` when the table has outgrown them.
        """
        quantizer = (
            Cells.load(self.codebooks, probes)
            if self.codebooks.exists() and not retrain
            else Cells([])
        )
        if not quantizer.codebooks:
            quantizer = Cells.learn(group_exact_duplicates(vectors, ["vector"]), probes)
            quantizer.save(self.codebooks)
        source_df = vectors.selectExpr(
            "id", "vector", f"{quantizer.version}L AS version"
        )
        if not self.rows.exists():
            self.rows.create(quantizer.place(source_df))
            return self.rows.read()
        target_df = self.rows.read().selectExpr(
            "id", "struct(vector, version) AS stored"
        )
        changes = source_df.join(target_df, "id", "full").filter(
            "NOT struct(vector, version) <=> stored"
        )
        changes, change_count = materialize_with_count(
            changes.select(*source_df.columns)
        )
        if change_count:
            upserts = quantizer.place(changes.filter("vector IS NOT NULL"))
            deletes = changes.filter("vector IS NULL")
            self.rows.merge(
                upserts.unionByName(deletes, allowMissingColumns=True).withColumn(
                    DELETED_COLUMN, isnull("vector")
                )
            )
        return self.rows.read()


def search_cells(
    queries: DataFrame,
    stored: DataFrame,
    threshold: float = MIN_COSINE_SCORE,
    keep: MatchReducer = keep_all_pairs,
    length: int | None = None,
) -> DataFrame:
    """Score queries (left) against the stored vectors (right) in the cells they probe. Both must have ``cells``.

    Cells with adjacent ids share their first centroid and form a *region*. A query is shuffled once per region,
    regardless of how many cells it probes there. Pass ``length`` if only that many top pairs per query are needed.
    """
    max_cell_id = stored.selectExpr("max(cells[0])").first()[0] or 0
    region_expr = f"cell DIV {min(math.isqrt(max_cell_id) + 1, MAX_CENTERS)}"
    bucket_expr = f"explode(array_distinct(transform(cells, cell -> {region_expr})))"
    vectors_by_side = {
        LEFT: queries,
        RIGHT: stored.withColumn("cells", F.slice("cells", 1, 1)),
    }
    postings = union_all(
        _postings(vectors, side, bucket_expr, "cells")
        for side, vectors in vectors_by_side.items()
    )
    postings = postings.withColumn(
        "cells", expr(f"filter(cells, cell -> {region_expr} = bucket)")
    )
    tiles, estimated_bytes = _assign_tiles_with_size(postings, *REGION_SCALES)
    score_fn = partial(score_regions, threshold=threshold, keep=keep)
    return matches_in_tiles(
        tiles,
        ["vector", "cells"],
        score_fn,
        REGION_SKEW_FACTOR * estimated_bytes,
        length,
        right_first=True,
    )


def exact_nearest(
    copies: DuplicateGroups, num_results: int, queries: DataFrame | None = None
) -> DataFrame:
    """Find duplicate candidates by exact search, for all records or only for members of the groups in ``queries``.

    Each query is scored against every distinct vector, tile by tile, and each task emits only its top matches.
    Without ``queries`` the cost is quadratic, but the work is split across enough tasks to keep each one small.
    """
    validate_num_results(num_results)
    if queries is None:
        self_pairs = copies.groups.selectExpr(
            "id AS left_id", "id AS right_id", "1D AS score"
        )
        matches = _score_all(
            _postings(copies.groups, BOTH),
            make_bidirectional(best(num_results)),
            num_results,
        ).union(self_pairs)
        num_lists = copies.count / TILE_ROWS.of(matches.sparkSession)
    else:
        postings = _postings(queries, LEFT).union(_postings(copies.groups, RIGHT))
        matches = _score_all(postings, best(num_results), num_results)
        num_lists = queries.count() / TILE_ROWS.of(matches.sparkSession)
    return candidates(matches, copies, num_results, lists=num_lists)


def _update_centroids(
    vectors: DataFrame, codebooks: Sequence[np.ndarray]
) -> np.ndarray:
    """Run one k-means iteration for the last codebook. Only a codebook-sized result is collected to the driver."""
    centroids = codebooks[-1]
    partial_sums = vectors.select("vector").mapInArrow(
        partial(compute_centroid_sums, codebooks=codebooks),
        "place bigint, value bigint",
    )
    totals = partial_sums.groupBy("place").sum("value").toArrow()
    sums = np.zeros((len(centroids), centroids.shape[1] + 1))
    sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.where(
        sums[:, -1:] > 0, sums[:, :-1] / np.maximum(sums[:, -1:], 1), centroids
    )


def _postings(
    vectors: DataFrame, side: int, bucket: str = "0L", *extra_columns: str
) -> DataFrame:
    return vectors.selectExpr(
        "id",
        "vector",
        f"{side} AS side",
        "1D AS reach",
        f"{bucket} AS bucket",
        *extra_columns,
    )


def _assign_tiles_with_size(postings: DataFrame, *scales: int) -> tuple[DataFrame, int]:
    """Return the postings with tiles assigned, and their estimated in-memory size in bytes."""
    bucket_counts = postings.groupBy("bucket").agg(*side_count_aggregates())
    buckets, metrics = materialize_with_metrics(
        bucket_counts, postings=expr("sum(left_rows + right_rows)")
    )
    oversized = OversizedBuckets.among(buckets, *scales)
    width = postings.select(size("vector")).first()[0] if metrics["postings"] else 0
    return assign_tiles(postings, oversized), max(
        metrics["postings"] or 0, oversized.postings
    ) * (POSTING_BYTES + 4 * width)


def _score_all(postings: DataFrame, keep: MatchReducer, length: int) -> DataFrame:
    tiles, estimated_bytes = _assign_tiles_with_size(postings)
    score_fn = partial(
        score_tiles, cosines=dense_cosines, threshold=MIN_COSINE_SCORE, keep=keep
    )
    return matches_in_tiles(tiles, ["vector"], score_fn, estimated_bytes, length)
