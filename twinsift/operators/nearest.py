"""Top-k nearest neighbour search with no minimum similarity score.

The search is exact at or above a given score. Below it, exact results would require an all-pairs
comparison, so incomplete neighbour lists are filled from LSH buckets (Bawa et al., "LSH forest",
2005). Each band of a record's signature is a sequence of weighted MinHash values over all its terms.
The bucket key is the shortest band prefix that yields a small bucket, so records that agree on a whole
band collide regardless of table size. Buckets are scored exhaustively, and hot buckets are tiled.
Scores are never approximated, and the candidates are deterministic for a given set of records.

Without an exact search, LSH must also find the near duplicates, and each bucket split can separate
them. Records in deeper buckets therefore get additional bands, until the probability of missing a
near duplicate is as low as it would be in a small table.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    lit,
    octet_length,
    product,
    struct,
)
from pyspark.sql.types import StructType

from twinsift.entities import validate_num_results
from twinsift.functions.picks import in_sample
from twinsift.kernels.bands import build_band_postings, score_buckets, with_band_paths
from twinsift.kernels.cosines import sparse_cosines
from twinsift.kernels.keep import MatchReducer, best, make_bidirectional
from twinsift.kernels.scoring import BOTH, LEFT, RIGHT, score_tiles
from twinsift.operators.copies import DuplicateGroups
from twinsift.operators.frames import CompactedRows, union_all
from twinsift.operators.matches import (
    PAIR_BYTES,
    top_k_groups,
    rank_results,
    join_ranked_results,
)
from twinsift.operators.prefix_join import prefix_join
from twinsift.operators.skew import lookup
from twinsift.operators.term_vectors import TermOrder, TermVectors
from twinsift.operators.tiles import (
    OversizedBuckets,
    assign_tiles,
    matches_in_tiles,
    score_against_smallest_ids,
    side_count_aggregates,
)
from twinsift.operators.token_index import group_by_terms
from twinsift.parallel import run_concurrently
from twinsift.scratch import materialize, materialize_with_metrics
from twinsift.session import BROADCAST_ROWS, TILE_ROWS

BANDS, BAND_LENGTH = 4, 8
# Buckets with more records than this are split on the band's next MinHash value, if any remain.
BUCKET_ROWS = 1024
# Buckets up to about this multiple of BUCKET_ROWS are shuffled whole and split within the task.
BUCKETS_PER_TILE = 32
# Pairs that share NEAR_AGREEMENT of their MinHash values are missed with probability at most MISS_CHANCE.
# At cosine 0.95, agreement is about 0.9 if words were added or replaced, and lower if term counts differ.
NEAR_AGREEMENT, MISS_CHANCE = 0.8, 0.01
TERM_COLUMNS = ("terms", "weights")


def nearest_records(
    records: DataFrame,
    num_results: int,
    exact_from: float | None,
    display_columns: Sequence[str] = (),
) -> DataFrame:
    """Find duplicate candidates among records with ``id`` and ``terms``; see ``candidates`` for the output.

    Neighbours scoring at least ``exact_from`` are exact. Pass None for long texts, where an exact
    search is close to quadratic. Identical texts are still always found, and the bound on the
    probability of missing a near duplicate does not grow with table size.
    """
    validate_num_results(num_results)
    groups = group_by_terms(records)
    vectors = TermOrder.learn(groups).vectors(groups)
    self_pairs = vectors.rows.selectExpr(
        "id AS left_id", "id AS right_id", "double(has_terms) AS score"
    )
    return candidates(
        _find_neighbour_candidates(vectors, None, num_results, exact_from).union(
            self_pairs
        ),
        groups,
        num_results,
        display_columns,
    )


def nearest_to_queries(
    records: DataFrame,
    queries: DataFrame,
    num_results: int,
    exact_from: float | None,
    display_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each query's top matches as ``query_id``, ``place``, ``id``, the ``display_columns`` and ``score``.

    Both inputs need ``id`` and ``terms``. Only query-to-record pairs are compared.
    """
    validate_num_results(num_results)
    record_groups = group_by_terms(records)
    query_groups = group_by_terms(queries)
    term_order = TermOrder.learn(record_groups)
    neighbours = _find_neighbour_candidates(
        term_order.vectors(record_groups),
        term_order.vectors(query_groups),
        num_results,
        exact_from,
    )
    ranked = rank_results(
        neighbours,
        record_groups.members().select("group_id", "id", *display_columns),
        num_results,
    )
    query_members = query_groups.members().selectExpr("group_id", "id AS query_id")
    results = lookup(
        query_members, ranked, "group_id", rows_per_key=query_groups.largest
    )
    return results.select("query_id", "place", "id", *display_columns, "score")


def candidates(
    neighbours: DataFrame,
    copies: DuplicateGroups,
    num_results: int,
    display_columns: Sequence[str] = (),
    lists: float = BANDS + 2,
) -> DataFrame:
    """Expand group-level neighbours, including self-pairs, into directed record-level candidate pairs.

    The top ``num_results`` matches per record are selected, breaking ties by smallest id, before
    self-matches are removed. A record displaced from its own list by exact duplicates therefore keeps
    a full list. Each display column appears as ``original_<name>`` and ``potential_duplicate_<name>``.
    ``lists`` is the approximate number of result lists per group in ``neighbours``.
    """
    output_columns = ["id", *display_columns]
    avg_row_bytes = avg(octet_length(struct(*output_columns).cast("string")))
    members, metrics = materialize_with_metrics(
        copies.members().select("group_id", *output_columns), width=avg_row_bytes
    )
    pair_count = copies.count * num_results
    estimated_bytes = pair_count * (PAIR_BYTES + (metrics["width"] or 0))
    originals = members.withColumnsRenamed(
        {name: f"original_{name}" for name in output_columns}
    )
    return (
        join_ranked_results(
            originals,
            copies.largest,
            neighbours,
            members,
            num_results,
            pair_count * lists,
            estimated_bytes,
            display_columns,
        )
        .filter("id != original_id")
        .withColumnsRenamed(
            {"score": "search_score"}
            | {name: f"potential_duplicate_{name}" for name in output_columns}
        )
        .select(
            *[
                f"{side}_{name}"
                for side in ("original", "potential_duplicate")
                for name in output_columns
            ],
            "search_score",
        )
    )


def _find_neighbour_candidates(
    vectors: TermVectors,
    queries: TermVectors | None,
    count: int,
    exact_from: float | None,
) -> DataFrame:
    """Return directed candidate pairs for each query's top matches. Without queries, self-join the vectors."""
    sides = {LEFT: queries, RIGHT: vectors} if queries else {BOTH: vectors}
    rows = union_all(
        source.rows.filter("has_terms").selectExpr(
            "id", f"{side} AS side", *TERM_COLUMNS
        )
        for side, source in sides.items()
    )
    sources = list(sides.values())
    incomplete = (queries or vectors).rows.select("id", *TERM_COLUMNS)
    if exact_from is None:
        candidate_dfs = list(
            _iter_lsh_rounds(
                rows,
                best(count) if queries else make_bidirectional(best(count)),
                count,
                sources,
            )
        )
    else:
        sample_fraction = min(
            max(
                BUCKETS_PER_TILE * BUCKET_ROWS / max(vectors.count, 1),
                1 / BUCKETS_PER_TILE,
            ),
            1,
        )
        sample = _compute_minhash_signatures(
            rows.filter(in_sample(", ".join(TERM_COLUMNS), sample_fraction)), ["side"]
        )
        exact_neighbours, buckets = run_concurrently(
            rows.sparkSession,
            lambda: _find_exact_neighbours(vectors, queries, count, exact_from),
            lambda: _Buckets.count(sample, sample_fraction),
        )
        complete = exact_neighbours.filter(
            col("place") == (count if queries else count - 1)
        ).selectExpr("left_id AS id", "place")
        flagged = incomplete.join(complete, "id", "left")
        incomplete = flagged.filter("place IS NULL").drop("place")
        # All indexed vectors remain searchable, but only vectors with incomplete neighbour lists act as queries.
        if queries:
            rows = rows.filter(f"side = {RIGHT}").unionByName(
                incomplete.withColumn("side", lit(LEFT))
            )
        else:
            rows = flagged.selectExpr(
                "id", f"if(place IS NULL, {BOTH}, {RIGHT}) AS side", *TERM_COLUMNS
            )
        candidate_dfs = [
            exact_neighbours.drop("place"),
            _search_lsh_bands(rows, buckets, count, sources),
        ]
    return union_all(
        [
            *candidate_dfs,
            score_against_smallest_ids(
                incomplete, vectors.rows, TERM_COLUMNS, sparse_cosines, count
            ),
        ]
    )


def _find_exact_neighbours(
    vectors: TermVectors, queries: TermVectors | None, count: int, threshold: float
) -> DataFrame:
    join = prefix_join(vectors, threshold, queries, large_tiles=True)
    return materialize(
        top_k_groups(
            join.best_pairs(count, mutual=queries is None), count, join.postings * count
        )
    )


def _iter_lsh_rounds(
    rows: DataFrame, keep: MatchReducer, count: int, sources: list[TermVectors]
) -> Iterator[DataFrame]:
    """Yield the top pairs of each LSH round until every vector's miss probability is at most ``MISS_CHANCE``.

    Near duplicates share a bucket if their first ``depth`` MinHash values agree. Collisions are
    symmetric, so a vector that reaches the target can be dropped without affecting the others.
    """
    active_rows = rows
    miss_probs = rows.selectExpr("id", "side", "1d AS missed")
    score = partial(score_tiles, cosines=sparse_cosines, threshold=0, keep=keep)
    for seed in itertools.count():
        signatures = materialize(
            _compute_minhash_signatures(active_rows, ["id", "side"], seed)
        )
        buckets = _Buckets.count(signatures)
        # Recompute the signatures to avoid a shuffle join between the vectors and the materialized ones.
        postings = buckets.place(
            _compute_minhash_signatures(active_rows, rows.columns, seed)
        ).filter("id IS NOT NULL")
        neighbours = buckets.matches(postings, TERM_COLUMNS, score, sources, count)
        yield materialize(top_k_groups(neighbours, count).drop("place"))
        miss_probs = miss_probs.union(
            buckets.place(signatures).selectExpr(
                "id", "side", f"1 - pow({NEAR_AGREEMENT}, depth)"
            )
        )
        miss_probs, remaining = materialize_with_metrics(
            miss_probs.groupBy("id", "side")
            .agg(product("missed").alias("missed"))
            .filter(f"missed > {MISS_CHANCE}"),
            asking=count_if(col("side") != RIGHT),
            stored=count_if(col("side") != LEFT),
        )
        if not (remaining["asking"] and remaining["stored"]):
            return
        active_rows = rows.join(miss_probs, ["id", "side"], "left_semi")


def _search_lsh_bands(
    rows: DataFrame, buckets: _Buckets, count: int, sources: list[TermVectors]
) -> DataFrame:
    """Return the top pairs of one LSH round. Vectors on both sides are shuffled once, except in tiled buckets."""
    side_expr = (
        f"explode(if(is_hot AND side = {BOTH}, array({LEFT}, {RIGHT}), array(side)))"
    )
    postings = (
        buckets.place(_compute_minhash_signatures(rows, rows.columns))
        .filter("id IS NOT NULL")
        .withColumn("side", expr(side_expr))
    )
    score = partial(
        score_buckets,
        band_length=BAND_LENGTH,
        bucket_rows=BUCKET_ROWS,
        keep=best(count),
    )
    return buckets.matches(
        postings,
        [*TERM_COLUMNS, "band", "depth"],
        score,
        sources,
        folded=buckets.folded(rows),
    )


def _compute_minhash_signatures(
    rows: DataFrame, columns: list[str], seed: int = 0
) -> DataFrame:
    add_signatures = partial(
        with_band_paths,
        columns=columns,
        bands=BANDS,
        band_length=BAND_LENGTH,
        seed=seed,
    )
    return rows.mapInArrow(
        add_signatures,
        StructType(
            [*rows.select(columns).schema, *StructType.fromDDL("paths array<bigint>")]
        ),
    )


def _explode_path_buckets(signatures: DataFrame) -> DataFrame:
    """Explode each vector's paths to one row per ``bucket``, keeping the shared root for the first band only."""
    exploded = signatures.selectExpr("*", "posexplode(paths) AS (step, bucket)")
    exploded = exploded.selectExpr(
        "*", f"step DIV {BAND_LENGTH + 1} AS band", f"step % {BAND_LENGTH + 1} AS depth"
    )
    return exploded.filter("depth > 0 OR band = 0")


@dataclass(frozen=True)
class _Buckets:
    """The ``large`` LSH buckets, each either split before the shuffle (``is_divided``) or tiled (``crowded``)."""

    large: DataFrame
    large_count: int
    crowded: OversizedBuckets

    @classmethod
    def count(cls, signatures: DataFrame, sample_fraction: float = 1) -> _Buckets:
        """Compute bucket sizes from signatures covering ``sample_fraction`` of the vectors.

        A bucket that is oversized in the sample is also oversized in the full data. For any other bucket, tasks
        receive all indexed rows and finish splitting locally, so sampling does not change which pairs are compared.
        """
        counts = (
            _explode_path_buckets(signatures)
            .groupBy("bucket", "depth")
            .agg(*side_count_aggregates())
        )
        counts = counts.withColumn(
            "is_divided", expr(f"right_rows > {BUCKET_ROWS} AND depth < {BAND_LENGTH}")
        )
        if sample_fraction < 1:
            for name, splittable_estimate in (
                ("left_rows", "left_rows"),
                ("right_rows", "1"),
            ):
                estimate = f"greatest(if(depth < {BAND_LENGTH}, {splittable_estimate}, ceil({name} / {sample_fraction}D)), 1)"
                counts = counts.withColumn(name, expr(estimate))
        is_hot = expr(
            f"NOT is_divided AND greatest(left_rows, right_rows) > {TILE_ROWS.of(signatures.sparkSession)}"
        )
        large, metrics = materialize_with_metrics(
            counts.filter(col("is_divided") | is_hot),
            count=F.count("*"),
            hot=count_if(is_hot),
        )
        oversized = (
            OversizedBuckets.among(large.filter(is_hot))
            if metrics["hot"]
            else OversizedBuckets()
        )
        return cls(large, metrics["count"], oversized)

    def place(self, signatures: DataFrame) -> DataFrame:
        """Return one posting per vector and ``band``, with its first unsplit ``bucket``, ``depth`` and ``is_hot``."""
        postings = _explode_path_buckets(signatures).selectExpr(
            "* EXCEPT (paths)", "if(depth > 0, get(paths, step - 1), NULL) AS parent"
        )
        for join_key in ("parent", "bucket"):
            large = self.large.selectExpr(
                f"bucket AS {join_key}", f"is_divided AS {join_key}_is_divided"
            )
            postings = lookup(
                postings, large, join_key, "left", table_rows=self.large_count
            )
        postings = postings.filter(
            "(parent IS NULL OR parent_is_divided) AND bucket_is_divided IS NOT TRUE"
        )
        posting_exprs = (
            "band",
            "bucket",
            "depth",
            "bucket_is_divided IS NOT NULL AS is_hot",
            "1D AS reach",
        )
        return postings.selectExpr(*signatures.drop("paths").columns, *posting_exprs)

    def folded(self, rows: DataFrame) -> CompactedRows | None:
        """Return compacted tiles for the first LSH round, if tasks can assign buckets locally without a tile grid."""
        spark = rows.sparkSession
        if self.crowded.count or self.large_count > BROADCAST_ROWS.of(spark):
            return None
        split_bucket_ids = (
            self.large.filter("is_divided")
            .select("bucket")
            .toArrow()["bucket"]
            .to_numpy()
        )
        broadcast_ids = spark.sparkContext.broadcast(split_bucket_ids)
        band_shape = (BANDS, BAND_LENGTH)
        return CompactedRows(
            rows,
            lambda batches: build_band_postings(
                batches, broadcast_ids.value, *band_shape
            ),
        )

    def matches(
        self,
        postings: DataFrame,
        columns: Sequence[str],
        score: Callable,
        sources: list[TermVectors],
        length: int = 0,
        folded: CompactedRows | None = None,
    ) -> DataFrame:
        """Assign the postings of ``sources`` to tiles and score them with ``matches_in_tiles``."""
        estimated_bytes = sum(
            (BANDS * source.count + self.crowded.postings) * source.posting_bytes
            for source in sources
        )
        tiles = assign_tiles(postings, self.crowded)
        return matches_in_tiles(
            tiles,
            columns,
            score,
            estimated_bytes,
            length,
            frequent=sources[0].frequent,
            folded=folded,
        )
