"""Exact cosine similarity join of term vectors, using prefix filtering with adaptive bucket splitting.

If two unit vectors score at least ``t``, their shared terms account for at least ``t * t`` of each
vector's squared norm. With terms ordered from rare to common, the first shared term must therefore
fall within a short prefix, and a vector is posted only to the buckets of those prefix terms
(Bayardo et al., "Scaling up all pairs similarity search", 2007, with the L2-norm bound of Anastasiu
and Karypis, "L2AP", 2014).

In a large table even a record's rarest term, such as a date or an amount, occurs in many records. The
same bound applies to the second shared term, the third, and so on, so an oversized bucket is split
on the next term whenever that lowers the estimated cost. Buckets that remain oversized are tiled.
Each pair is emitted exactly once, by the bucket of its leading shared terms, so results can be
aggregated in the scoring stage without another shuffle.

Tasks continue splitting within their tiles. With large tiles most splits happen there, so a vector is
shuffled little more than once per prefix term.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr, xxhash64

from twinsift.entities import validate_threshold
from twinsift.kernels.keep import MatchReducer, best, make_bidirectional, keep_all_pairs
from twinsift.kernels.narrowing import (
    MAX_SPLIT_COST_RATIO,
    build_prefix_postings,
    score_postings,
)
from twinsift.kernels.scoring import BOTH, LEFT, MASS_TOLERANCE, RIGHT
from twinsift.operators.frames import CompactedRows, union_all
from twinsift.operators.skew import lookup
from twinsift.operators.term_vectors import TermVectors
from twinsift.operators.tiles import (
    SCORE,
    OversizedBuckets,
    assign_tiles,
    matches_in_tiles,
    side_count_aggregates,
)
from twinsift.scratch import materialize_with_metrics
from twinsift.session import BROADCAST_ROWS, TILE_ROWS

# If all short vectors fit in this many tile sides, no bucket can overload a task.
UNMEASURED_TILES = 8
# Maximum split depth. Buckets that are still oversized are tiled.
MAX_SPLITS = 5
# Shuffling a posting costs about as much as scoring it against this fraction of a tile.
SHUFFLE_COST_IN_TILES = 0.4
# A large tile holds as many terms as a regular tile of vectors with LARGE_TILE_TERMS terms each,
# capped at MAX_TILE_SCALE times the regular row count.
LARGE_TILE_TERMS, MAX_TILE_SCALE = 512, 32
# Maximum number of buckets checked for unmatchable postings. Every later level rebroadcasts them.
MAX_CHECKED_BUCKETS = 50_000
POSTING_COLUMNS = ("terms", "weights", "path", "next_term")


@dataclass(frozen=True)
class PrefixJoin:
    """A reusable join plan whose buckets have been sized and tiled. ``postings`` is the estimated posting count.

    Top-k searches use ``folded`` instead of ``tiles``; it packs a vector's postings outside oversized buckets into one row.
    """

    threshold: float
    tiles: DataFrame
    postings: float
    posting_bytes: float
    frequent: Broadcast
    largest_grid: int = 1
    folded: CompactedRows | None = None

    def pairs(
        self,
        keep: MatchReducer = keep_all_pairs,
        carry: Sequence[str] = (),
        value_schema: str = SCORE,
    ) -> DataFrame:
        score = partial(score_postings, threshold=self.threshold, keep=keep)
        estimated_bytes = self.postings * self.posting_bytes
        return matches_in_tiles(
            self.tiles,
            POSTING_COLUMNS,
            score,
            estimated_bytes,
            carry=carry,
            values=value_schema,
            frequent=self.frequent,
        )

    def best_pairs(self, count: int, mutual: bool) -> DataFrame:
        """Return directed pairs containing the top ``count`` matches per left vector, and per right vector if ``mutual``.

        Pairs may be duplicated. For the top matches, a pair's maximum score is its exact score.
        """
        keep = make_bidirectional(best(count)) if mutual else best(count)
        score = partial(
            score_postings,
            threshold=self.threshold,
            keep=keep,
            length=count,
            mutual=mutual,
        )
        tiles = _trim_leading_terms(self.tiles)
        estimated_bytes = self.postings * self.posting_bytes
        return matches_in_tiles(
            tiles,
            POSTING_COLUMNS,
            score,
            estimated_bytes,
            count,
            frequent=self.frequent,
            folded=self.folded,
        )


def prefix_join(
    vectors: TermVectors,
    threshold: float,
    queries: TermVectors | None = None,
    scope: Sequence[str] = (),
    large_tiles: bool = False,
) -> PrefixJoin:
    """Plan a join for pairs that have equal ``scope`` columns and score at least ``threshold``.

    Without ``queries``, this is a self-join yielding unordered pairs of distinct vectors. Otherwise the
    left side comes from ``queries`` and the right from ``vectors``. ``large_tiles`` greatly reduces the
    shuffle at low thresholds, but spreads large groups of near duplicates over fewer tasks.
    """
    validate_threshold(threshold)
    needed = threshold**2 - MASS_TOLERANCE
    sides = {BOTH: vectors} if queries is None else {LEFT: queries, RIGHT: vectors}
    postings = {
        side: _build_initial_postings(source.rows, side, scope)
        for side, source in sides.items()
    }
    spark = vectors.rows.sparkSession
    widest_source = max(sides.values(), key=lambda source: source.mean_terms)
    scale = (
        min(max(int(LARGE_TILE_TERMS / widest_source.mean_terms), 1), MAX_TILE_SCALE)
        if large_tiles
        else 1
    )
    is_small_input = max(source.count for source in sides.values()) <= max(
        UNMEASURED_TILES, scale
    ) * TILE_ROWS.of(spark)
    # Splitting up front pays off for short vectors, except in small scopes. Long texts would yield hundreds of postings.
    are_short = all(source.are_short for source in sides.values())
    split_first = are_short and (
        is_small_input or not _has_small_scopes(vectors, scope)
    )
    if split_first:
        postings = {side: _split(df, needed) for side, df in postings.items()}

    if queries is not None and queries.term_count <= BROADCAST_ROWS.of(spark):
        query_buckets = broadcast(postings[LEFT].select("bucket"))
        postings[RIGHT] = postings[RIGHT].join(query_buckets, "bucket", "left_semi")

    posting_count = sum(
        source.count + split_first * (1 - needed) * source.term_count
        for source in sides.values()
    )
    initial_postings = union_all(postings.values())
    initial_oversized = (
        OversizedBuckets()
        if split_first and is_small_input
        else _find_oversized_buckets(
            _estimate_bucket_costs(initial_postings, needed, scale), scale
        )
    )
    levels = list(
        _split_buckets_by_cost(initial_postings, initial_oversized, needed, scale)
    )
    tiles = [
        assign_tiles(df, oversized, _leading_posting_condition(needed))
        for df, oversized, _ in levels
    ]
    posting_count += sum(
        oversized.postings + child_count for _, oversized, child_count in levels
    )
    largest_grid = max(oversized.largest_grid for _, oversized, _ in levels)
    join = PrefixJoin(
        threshold,
        union_all(tiles),
        posting_count,
        widest_source.posting_bytes,
        vectors.frequent,
        largest_grid,
    )
    if (
        large_tiles
        and split_first
        and queries is None
        and not scope
        and initial_oversized.count <= MAX_CHECKED_BUCKETS
    ):
        return replace(
            join,
            folded=_compact_tiles(
                vectors, initial_postings, initial_oversized, tiles, needed
            ),
        )
    return join


def _compact_tiles(
    vectors: TermVectors,
    initial_postings: DataFrame,
    oversized: OversizedBuckets,
    tiles: Sequence[DataFrame],
    needed: float,
) -> CompactedRows:
    """Compact the trimmed ``tiles`` of all levels. Spark expands only postings derived from ``oversized`` buckets."""
    skipped_terms, oversized_tiles = [], None
    if oversized.count:
        filter_to_oversized = partial(
            lookup,
            table=oversized.rows,
            on="bucket",
            how="left_semi",
            table_rows=oversized.count,
        )
        bucket_terms = (
            filter_to_oversized(initial_postings)
            .selectExpr("get(terms, get(path, 0)) AS term")
            .dropna()
            .distinct()
        )
        skipped_terms = bucket_terms.toArrow()["term"].to_pylist()
        oversized_tiles = _trim_leading_terms(
            union_all([filter_to_oversized(tiles[0]), *tiles[1:]])
        )
    rows = vectors.rows.filter("has_terms").selectExpr(
        "id", f"{BOTH} AS side", "terms", "weights", "mass_from"
    )
    return CompactedRows(
        rows,
        partial(build_prefix_postings, needed=needed, skipped=skipped_terms),
        oversized_tiles,
    )


def _has_small_scopes(vectors: TermVectors, scope: Sequence[str]) -> bool:
    """Return whether the average scope fits in one tile. Oversized scopes are still detected and split."""
    if not scope:
        return False
    scope_count = vectors.rows.select(approx_count_distinct(xxhash64(*scope))).first()[
        0
    ]
    return vectors.count <= scope_count * TILE_ROWS.of(vectors.rows.sparkSession)


def _trim_leading_terms(postings: DataFrame) -> DataFrame:
    """Drop the terms preceding each path. They are the rarest and contribute most to shuffle size.

    A pair that shares a dropped term may also be emitted here, with an underestimated score. That
    term's bucket emits the exact score, so this suits searches that take the maximum score per pair.
    """
    offset = "coalesce(get(path, 0), 0)"
    updates = {
        name: f"slice({name}, {offset} + 1, size({name}))"
        for name in ("terms", "weights")
    }
    positions = ", ".join(
        f"coalesce(get(path, {depth}), 0) - {offset}" for depth in range(MAX_SPLITS + 1)
    )
    updates |= {
        "path": f"slice(array({positions}), 1, size(path))",
        "next_term": f"next_term - {offset}",
    }
    return postings.selectExpr(
        f"* EXCEPT ({', '.join(updates)})",
        *[f"{updates[name]} AS {name}" for name in updates],
    )


def _leading_posting_condition(needed: float) -> str:
    """Return a SQL predicate for ``reach`` meeting the threshold, which must hold for at least one side of a match."""
    return f"reach * reach >= {needed}D"


def _build_initial_postings(
    vectors: DataFrame, side: int, scope: Sequence[str]
) -> DataFrame:
    """Build one posting per vector, bucketed by scope.

    ``path`` holds the positions of the terms in the bucket key, ``held`` their squared norm, and
    ``next_term`` the first position after them.
    """
    return vectors.filter("has_terms").selectExpr(
        "*",
        f"{side} AS side",
        "0L AS parent",
        f"xxhash64({', '.join(['0', *scope])}) AS bucket",
        "cast(array() AS array<int>) AS path",
        "0 AS next_term",
        "0D AS held",
        "1D AS reach",
    )


def _split(postings: DataFrame, needed: float) -> DataFrame:
    """Emit a child posting for each possible next shared term. The position past the end means there is none."""
    reach = "held + coalesce(get(mass_from, _place), 0)"
    updates = {
        "parent": "bucket",
        "bucket": "xxhash64(bucket, get(terms, _place))",
        "path": "if(_place < size(terms), concat(path, array(_place)), path)",
        "next_term": "least(_place + 1, size(terms))",
        "held": f"{reach} - coalesce(get(mass_from, _place + 1), 0)",
        "reach": reach,
    }
    return (
        postings.selectExpr("*", "explode(sequence(next_term, size(terms))) AS _place")
        .filter(f"{reach} >= {needed}D")
        .selectExpr(
            *[f"{updates.get(name, name)} AS {name}" for name in postings.columns]
        )
    )


def _estimate_bucket_costs(postings: DataFrame, needed: float, scale: int) -> DataFrame:
    """Return each bucket's row counts and estimated shuffle and scoring ``cost``, in term comparisons.

    Only pairs with a leading posting are scored, and larger tiles let tasks prune more of them by
    splitting locally. In a tile grid, a posting is shuffled once per tile it belongs to.
    """
    tile_rows = scale * TILE_ROWS.of(postings.sparkSession)
    bucket_stats = postings.groupBy("parent", "bucket").agg(
        *side_count_aggregates(_leading_posting_condition(needed)),
        expr("count(*) AS postings"),
        expr("avg(size(terms)) AS mean_terms"),
        expr(
            f"avg(int(side = {BOTH} OR {_leading_posting_condition(needed)})) / sqrt({scale}) AS scored_share"
        ),
        expr("max(reach) AS best_reach"),
    )
    pair_count = "double(left_rows) * right_rows"
    shuffled_rows = f"greatest(postings, {pair_count} / {tile_rows})"
    cost = f"mean_terms * ({shuffled_rows} * {SHUFFLE_COST_IN_TILES * tile_rows}D + scored_share * {pair_count}) AS cost"
    return bucket_stats.selectExpr(
        "parent", "bucket", "left_rows", "right_rows", "postings", "best_reach", cost
    )


def _split_buckets_by_cost(
    postings: DataFrame, oversized: OversizedBuckets, needed: float, scale: int
) -> Iterator[tuple[DataFrame, OversizedBuckets, int]]:
    """Split ``oversized`` buckets level by level, wherever splitting lowers the estimated cost.

    For each level, yield its unsplit postings, its oversized buckets and the number of child postings created.
    """
    find_oversized = partial(_find_oversized_buckets, scale=scale)
    for _ in range(MAX_SPLITS):
        if not oversized.count:
            break
        children = _split(
            lookup(
                postings,
                oversized.rows,
                "bucket",
                "left_semi",
                table_rows=oversized.count,
            ),
            needed,
        )
        child_costs, child_metrics = materialize_with_metrics(
            _estimate_bucket_costs(children, needed, scale), postings=F.sum("postings")
        )
        buckets_to_split, split_metrics = materialize_with_metrics(
            child_costs.groupBy(col("parent").alias("bucket"))
            .agg(F.sum("cost").alias("split_cost"), F.sum("postings").alias("children"))
            .join(oversized.rows, "bucket")
            .filter(f"split_cost < {MAX_SPLIT_COST_RATIO} * cost")
            .select("bucket", "children"),
            count=F.count("*"),
            children=F.sum("children"),
        )
        if not split_metrics["count"]:
            break
        buckets_to_split = buckets_to_split.select("bucket")
        unsplit = lookup(
            postings,
            buckets_to_split,
            "bucket",
            "left_anti",
            table_rows=split_metrics["count"],
        )
        yield unsplit, find_oversized(
            oversized.rows.join(buckets_to_split, "bucket", "left_anti")
        ), split_metrics["children"]
        postings, child_costs = (
            lookup(
                df,
                buckets_to_split.toDF("parent"),
                "parent",
                "left_semi",
                table_rows=split_metrics["count"],
            )
            for df in (children, child_costs)
        )
        postings = _prune_unmatchable_postings(
            postings, child_costs, child_metrics["postings"], needed
        )
        oversized = find_oversized(child_costs)
    yield postings, oversized, 0


def _find_oversized_buckets(buckets: DataFrame, scale: int) -> OversizedBuckets:
    """Find oversized buckets, excluding any that fit in the two sides of a large tile and so gain nothing from tiling."""
    if scale > 1:
        buckets = buckets.filter(
            f"postings > {2 * scale * TILE_ROWS.of(buckets.sparkSession)}"
        )
    return OversizedBuckets.among(buckets, scale, scale)


def _prune_unmatchable_postings(
    postings: DataFrame, buckets: DataFrame, posting_count: int, needed: float
) -> DataFrame:
    """Reduce the shuffle by dropping postings that cannot match even the best candidate in their bucket.

    Scoring would skip them anyway, so only buckets holding more than a minimum fraction of all
    postings are checked, which bounds the broadcast size.
    """
    large_buckets = buckets.filter(
        f"postings > {posting_count // MAX_CHECKED_BUCKETS + 1} AND best_reach < 1"
    )
    with_best_reach = postings.join(
        broadcast(large_buckets.select("bucket", "best_reach")), "bucket", "left"
    )
    return with_best_reach.filter(
        f"reach * coalesce(best_reach, 1) >= {needed}D"
    ).select(*postings.columns)
