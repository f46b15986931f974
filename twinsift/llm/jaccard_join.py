"""Exact Jaccard similarity join on word shingles, using partition-based filtering (Deng et al., 2015).

Shingles are hash-partitioned into segments. If two sets differ in a segment, they differ by at least one
shingle, and by at least two if neither segment is a single deletion away from the other. Each set therefore
needs only enough probes, at either of these two levels, to rule out any set that matches none of them.
Choosing the cheapest probes skips empty segments and boilerplate.

1. Deduplicate identical sets.
2. Prune sets whose unique segments already rule out a match. This removes most of a corpus.
3. Compare each remaining set with the most frequent leader of its posting lists. Matching sets form a
   *linked part*, whose members are not compared pairwise, so cost stays linear for large near-duplicate groups.
4. Index segments and their deletion neighbours by part, allocate probes, and compare each set with
   the parts that its probes match.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first, lit, row_number, struct

from twinsift.llm.corpus import adaptive_join, row_key, make_text_udf
from twinsift.llm.kernels.shingles import Shingling, count_shared_keys
from twinsift.operators.components import connected_components
from twinsift.operators.frames import (
    symmetrize_pairs,
    create_empty_df,
    ensure_min_parallelism,
)
from twinsift.operators.skew import lookup, salted_join
from twinsift.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)
from twinsift.session import ConfigurableLimit

# Shingles per side of a comparison tile. Each document adds ``DOCUMENT_OVERHEAD``, which bounds the row count.
TILE_SHINGLES = ConfigurableLimit("spark.twinsift.tileShingles", 100_000)
DOCUMENT_OVERHEAD = 250
KEYS_PER_BUCKET = 400_000
LINKS_SCHEMA = "left_id long, right_id long"

Comparison = Callable[[pa.Table], pa.Table]


def jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    Text is split on ASCII whitespace and A-Z are lowercased. The shingle set holds the distinct sequences
    of ``width`` words, or a single shingle of all words if there are fewer. Two documents are linked if
    the Jaccard similarity of their sets is at least ``threshold``, compared as exact fractions.

    Null, empty or blank text has no shingles and is never linked. Rows with a null id are dropped.
    For duplicate ids, the row with the most shingles is used. Other columns are ignored.
    """
    shingling = _make_shingling(width, threshold)
    return materialize_with_cleanup(
        documents.sparkSession, lambda: _find_components(documents, shingling)
    )


def jaccard_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets and the document-to-set mapping. See ``jaccard_components``.

    A set is identified by its minimum document id. Pairs have ``left_id`` < ``right_id`` and a
    ``similarity``; the mapping has ``doc_id``, ``n_shingles`` and ``set_id``. The pair count is quadratic
    in the size of a near-duplicate group, so prefer components where they are sufficient.
    """
    summaries, sets, segment_join = _prepare_segment_join(
        documents, _make_shingling(width, threshold)
    )
    group_ids = sets.filter("copies > 1").selectExpr("summary", "row_key.id AS name")
    return segment_join.every_link(), _assign_group_ids(summaries, group_ids, "set_id")


def remove_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows with the minimum id in their component and rows with a null id, preserving all columns."""
    duplicate_ids = (
        jaccard_components(documents, width, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    return adaptive_join(
        rows, duplicate_ids, "doc_id", "left_anti", rows_per_key=1
    ).select("row.*")


def _make_shingling(width: int, threshold: float) -> Shingling:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold must lie in (0, 1]")
    return Shingling(width, Fraction(threshold).limit_denominator(100_000))


def _prepare_segment_join(
    documents: DataFrame, shingling: Shingling
) -> tuple[DataFrame, DataFrame, _SegmentJoin]:
    """Run steps 1 and 2, returning per-document set summaries, the distinct sets and the join over the candidates."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text", row_key()
    )
    summary_schema = "struct<n_shingles long, high long, low long, segments long, slack long, guest_slack long>"
    summary_udf = make_text_udf(texts.sparkSession, shingling.describe, summary_schema)
    row_summaries = texts.select(
        "doc_id", struct(summary_udf("text").alias("summary"), "row_key").alias("row")
    )
    summaries = materialize(
        row_summaries.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )
    sets, metrics = materialize_with_metrics(
        summaries.filter("summary.n_shingles > 0")
        .groupBy("summary")
        .agg(F.min("row_key").alias("row_key"), F.count("*").alias("copies")),
        size=F.count("*"),
        segments=F.sum("summary.segments"),
    )
    distinct_texts = lookup(
        texts,
        sets.select("row_key"),
        "row_key",
        rows_per_key=1,
        table_rows=2 * metrics["size"],
    )
    candidates = _filter_candidate_sets(
        distinct_texts, sets, metrics["segments"] or 0, shingling
    )
    candidates = (
        adaptive_join(texts, candidates, "row_key", rows_per_key=1)
        .drop("row_key")
        .dropDuplicates(["doc_id"])
    )
    return summaries, sets, _SegmentJoin(*materialize_with_count(candidates), shingling)


def _find_components(documents: DataFrame, shingling: Shingling) -> DataFrame:
    summaries, sets, segment_join = _prepare_segment_join(documents, shingling)
    group_ids = (
        sets.selectExpr("summary", "row_key.id AS id", "copies")
        .join(connected_components(segment_join.connecting_links()), "id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("summary", "coalesce(component, id) AS name")
    )
    return _assign_group_ids(summaries, group_ids, "component_id")


def _assign_group_ids(
    documents: DataFrame, group_ids: DataFrame, output_col: str
) -> DataFrame:
    joined = adaptive_join(documents, group_ids, "summary", "left")
    return joined.selectExpr(
        "doc_id", "summary.n_shingles", f"coalesce(name, doc_id) AS {output_col}"
    )


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, segment_count: int, shingling: Shingling
) -> DataFrame:
    """Return the sets that cannot allocate all their probes to unique segments and so may have a match."""
    bucketed_keys = texts.select("doc_id", "text").mapInArrow(
        partial(shingling.screening_keys, buckets=segment_count // KEYS_PER_BUCKET + 1),
        "bucket int, keys array<int>, owners array<long>",
    )
    counts = bucketed_keys.groupBy("bucket").applyInArrow(
        count_shared_keys, "doc_id long, guest boolean, shared long"
    )
    shared_counts = counts.groupBy("doc_id").agg(
        expr("sum(if(guest, 0, shared)) AS at_home"),
        expr("sum(if(guest, shared, 0)) AS as_guest"),
    )
    return (
        sets.selectExpr("row_key.id AS doc_id", "row_key", "summary.*")
        .join(shared_counts, "doc_id")
        .filter("at_home > slack OR as_guest > guest_slack")
        .selectExpr(
            "row_key",
            f"n_shingles + {DOCUMENT_OVERHEAD} AS load",
            "(at_home + as_guest) / segments AS shared",
        )
    )


class _SegmentJoin:
    """Runs steps 3 and 4 on materialized candidate sets with ``doc_id``, ``text``, ``load`` and ``shared`` columns."""

    def __init__(self, candidates: DataFrame, count: int, shingling: Shingling):
        self.suspects = candidates
        self.count = count
        self.shingling = shingling

    def connecting_links(self) -> DataFrame:
        if not self.count:
            return create_empty_df(self.suspects.sparkSession, LINKS_SCHEMA)
        postings = self._postings()
        parts, leader_links = self._parts(postings.select("doc_id", "key"))
        return leader_links.unionByName(
            self._probe(postings, parts, self.shingling.spanning_links, LINKS_SCHEMA)
        )

    def every_link(self) -> DataFrame:
        """Return all similar pairs. Parts only batch the sets here, so members of a part are also compared."""
        postings = self._postings()
        parts, _ = self._parts(postings.select("doc_id", "key"))
        unlinked = parts.withColumn("part", col("part").withField("linked", lit(False)))
        return self._probe(
            postings,
            unlinked,
            self.shingling.every_link,
            f"{LINKS_SCHEMA}, similarity double",
        ).distinct()

    def _postings(self) -> DataFrame:
        schema = (
            "doc_id long, guest boolean, spare long, key long, shingles array<long>"
        )
        return materialize(
            ensure_min_parallelism(self.suspects.select("doc_id", "text")).mapInArrow(
                self.shingling.postings, schema
            )
        )

    def _probe(
        self, postings: DataFrame, parts: DataFrame, compare: Comparison, schema: str
    ) -> DataFrame:
        postings = self._with(postings, parts, "doc_id")
        posting_stats = materialize(
            postings.groupBy("key", "part")
            .agg(F.count("*").alias("holders"), first("shingles").alias("shingles"))
            .groupBy("key")
            .agg(
                F.count("*").alias("parts"),
                F.sum("holders").alias("holders"),
                first("shingles").alias("shingles"),
            )
        )
        neighbours = materialize(_find_deletion_neighbours(posting_stats))
        probes, probe_count = materialize_with_count(
            _allocate_probes(
                postings.drop("shingles"), posting_stats, neighbours, self.count
            )
        )
        if not probe_count:
            return create_empty_df(postings.sparkSession, schema)
        # A set with only zero-cost probes has no match outside its linked part, so it need not be indexed either.
        indexed_sets = materialize(probes.select("doc_id", "part").distinct())
        index_entries = (
            self._with(postings, indexed_sets.select("doc_id"), "doc_id")
            .selectExpr("key", "part AS host")
            .distinct()
        )
        return self._verify(
            indexed_sets,
            _plan_comparisons(probes, neighbours, index_entries),
            compare,
            schema,
        )

    def _parts(self, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each set's ``part`` and the links to part leaders.

        The leader of a posting list is the set with the highest ratio of shared segments.
        """
        scored = self._with(
            postings, self.suspects.select("doc_id", "shared"), "doc_id"
        )
        list_leaders = scored.groupBy("key").agg(
            expr("min(struct(-shared AS rank, doc_id)) AS head"), expr("count(*) n")
        )
        candidate_leaders = adaptive_join(
            postings,
            list_leaders.filter("n > 1").drop("n"),
            "key",
            rows_per_key=self.count,
        )
        leader_counts = candidate_leaders.groupBy("doc_id", "head").count()
        top_leaders = leader_counts.groupBy("doc_id").agg(
            expr("min(struct(-count, head)).head.doc_id AS leader")
        )
        assignments = materialize(
            self.suspects.join(top_leaders, "doc_id", "left").selectExpr(
                "doc_id", "coalesce(leader, doc_id) AS part"
            )
        )
        leaders = assignments.selectExpr("part AS doc_id", "part").distinct()
        links = materialize(
            self._verify(
                leaders,
                assignments.filter("doc_id != part"),
                self.shingling.spanning_links,
            )
        )
        members = materialize(
            assignments.join(
                links.selectExpr("right_id AS doc_id", "true AS linked"),
                "doc_id",
                "left",
            ).selectExpr(
                "doc_id",
                "struct(part AS leader, coalesce(linked, doc_id = part) AS linked) AS name",
            )
        )
        members_with_size = self._with(members, members.groupBy("name").count(), "name")
        parts = members_with_size.selectExpr(
            "doc_id", "struct(count AS size, name.leader, name.linked) AS part"
        )
        return materialize(parts), links

    def _verify(
        self,
        indexed_sets: DataFrame,
        probe_sets: DataFrame,
        compare: Comparison,
        schema: str = LINKS_SCHEMA,
    ) -> DataFrame:
        """Compare the probe sets of each ``part`` with its indexed sets, in tiles of bounded size."""
        members = indexed_sets.withColumn("host", lit(True)).unionByName(
            probe_sets.withColumn("host", lit(False))
        )
        members, member_count = materialize_with_count(
            self._with(members, self.suspects.select("doc_id", "load"), "doc_id")
        )
        limit = TILE_SHINGLES.of(members.sparkSession)
        slice_counts = [
            expr(
                f"least(count_if({side}), ceil(sum(if({side}, load, 0)) / {limit})) AS {name}"
            )
            for side, name in (("host", "host_slices"), ("NOT host", "visitor_slices"))
        ]
        tile_grids = (
            members.groupBy("part")
            .agg(*slice_counts)
            .filter("host_slices > 0 AND visitor_slices > 0")
        )
        members_with_grid = self._with(members.drop("load"), tile_grids, "part")
        tile_expr = (
            "if(host, own, other) * visitor_slices + if(host, other, own) AS tile"
        )
        return (
            lookup(
                members_with_grid,
                self.suspects.select("doc_id", "text"),
                "doc_id",
                rows_per_key=member_count,
            )
            .selectExpr(
                "*",
                "pmod(xxhash64(doc_id), if(host, host_slices, visitor_slices)) AS own",
            )
            .selectExpr(
                "*",
                "explode(sequence(0, if(host, visitor_slices, host_slices) - 1)) AS other",
            )
            .selectExpr("doc_id", "host", "text", "part", tile_expr)
            .groupBy("part", "tile")
            .applyInArrow(lambda rows: compare(rows), schema)
        )

    def _with(self, df: DataFrame, table: DataFrame, on: str) -> DataFrame:
        """Join to a lookup table with at most five values per candidate set."""
        return lookup(df, table, on, table_rows=5 * self.count)


def _find_deletion_neighbours(posting_stats: DataFrame) -> DataFrame:
    """Return pairs of indexed segments that differ by one shingle deletion, in both directions."""
    deletions = posting_stats.selectExpr(
        "key AS left_key", "parts AS left_parts", "explode(shingles) AS shingle"
    )
    deletions = deletions.selectExpr(
        "left_key", "left_parts", "left_key ^ shingle AS key"
    )
    pairs = salted_join(
        deletions,
        posting_stats.select("key", "parts"),
        "key",
        "inner",
        posting_stats.select("key", "holders"),
    )
    return symmetrize_pairs(
        pairs.selectExpr(
            "left_key", "left_parts", "key AS right_key", "parts AS right_parts"
        )
    )


def _allocate_probes(
    postings: DataFrame, posting_stats: DataFrame, neighbours: DataFrame, set_count: int
) -> DataFrame:
    """Drop each set's ``spare`` most expensive probes and return the remaining ones with nonzero cost.

    A probe's cost is the number of parts it matches. Level 2 never ranks as cheaper than level 1 of the
    same segment, because both are needed to prove a second difference.
    """
    neighbour_costs = neighbours.groupBy(col("left_key").alias("key")).agg(
        F.sum("right_parts").alias("beside")
    )
    costs = (
        posting_stats.drop("shingles")
        .join(neighbour_costs, "key", "left")
        .fillna({"beside": 0})
        .filter("holders > 1 OR beside > 0")
    )
    levels_expr = """inline(array(struct(1 AS level, same AS cost, same AS rank),
                             struct(2 AS level, beside AS cost, greatest(same, beside) AS rank)))"""
    cost_window = Window.partitionBy("doc_id", "guest").orderBy(
        desc("rank"), desc("level"), "key"
    )
    return (
        adaptive_join(postings, costs, "key", rows_per_key=set_count)
        .selectExpr("*", "if(part.linked OR holders = parts, parts - 1, parts) AS same")
        .filter("same > 0 OR beside > 0")
        .selectExpr("doc_id", "guest", "spare", "part", "key", levels_expr)
        .withColumn("place", row_number().over(cost_window))
        .filter("place > spare AND cost > 0")
        .selectExpr("doc_id", "part", "struct(key, level) AS probe")
    )


def _plan_comparisons(
    probes: DataFrame, neighbours: DataFrame, index_entries: DataFrame
) -> DataFrame:
    """Return the parts that each set must be compared with.

    Matching is symmetric, so only sets from the smaller part are shuffled to the larger one.
    """
    distinct_probes = materialize(probes.select("probe").distinct()).selectExpr(
        "probe", "probe.key AS left_key"
    )
    neighbour_keys = adaptive_join(
        neighbours, distinct_probes.filter("probe.level = 2"), "left_key"
    ).selectExpr("probe", "right_key AS key")
    target_keys = (
        distinct_probes.filter("probe.level = 1")
        .selectExpr("probe", "left_key AS key")
        .unionByName(neighbour_keys)
    )
    matched_parts = (
        adaptive_join(target_keys, index_entries, "key")
        .select("probe", "host")
        .distinct()
    )
    return (
        adaptive_join(probes, matched_parts, "probe")
        .filter("host > part OR (host = part AND NOT part.linked)")
        .selectExpr("doc_id", "host AS part")
        .distinct()
    )
