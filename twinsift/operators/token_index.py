"""Entry point for token similarity search: index records once, then query for matches.

The score of two records is the cosine similarity of their token counts, rounded to nine decimals.
A record without tokens always scores 0. Records with identical token counts form one *group*,
identified by its minimum id. Pairs refer to groups unless a function documents otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from twinsift.entities import Entity
from twinsift.functions.text import concat_columns, quote_identifier, terms
from twinsift.kernels.keep import MatchReducer, keep_all_pairs
from twinsift.operators.copies import DuplicateGroups, group_exact_duplicates
from twinsift.operators.prefix_join import PrefixJoin, prefix_join
from twinsift.operators.term_vectors import TermOrder, TermVectors


def tokenize_records(
    records: DataFrame, entity: Entity, *columns: Column | str
) -> DataFrame:
    """Tokenize an entity's content columns and return ``id``, ``terms`` and any extra ``columns``."""
    text = concat_columns(records, entity.content_columns(records.columns))
    return records.select(
        col(quote_identifier(entity.key)).alias("id"),
        terms(text).alias("terms"),
        *columns,
    )


def group_by_terms(
    records: DataFrame, apart: Sequence[str] = (), aggregates: Sequence[Column] = ()
) -> DuplicateGroups:
    """Group records with identical terms and identical values in the ``apart`` columns.

    Adds a ``has_terms`` flag to records and groups so downstream joins can omit the term arrays.
    An optional ``weights`` column, with one value per element of ``terms``, replaces raw term counts.
    """
    group_columns = [
        *apart,
        "has_terms",
        *(name for name in ("terms", "weights") if name in records.columns),
    ]
    flagged_df = records.withColumn("has_terms", expr("size(terms) > 0"))
    return group_exact_duplicates(
        flagged_df, group_columns, aggregates, {"occurrences": expr("sum(size(terms))")}
    )


class TokenIndex:
    """Index for exact similarity search over records with ``id`` and ``terms`` columns.

    Args:
        scope: Non-null blocking key columns. Two records can match only if these are equal.
        apart: Extra grouping columns that split duplicates into separate groups, which still match.
        aggregates: Extra per-group aggregates, which searches can include in pairs via ``carry``.
    """

    def __init__(
        self,
        records: DataFrame,
        scope: Sequence[str] = (),
        apart: Sequence[str] = (),
        aggregates: Sequence[Column] = (),
    ):
        self.scope = list(scope)
        self.copies = group_by_terms(records, [*scope, *apart], aggregates)
        self.order = TermOrder.learn(self.copies)
        self.vectors = self.order.vectors(self.copies)
        self._joins: dict[tuple[float, bool], PrefixJoin] = {}

    def join(self, threshold: float, large_tiles: bool = False) -> PrefixJoin:
        """Return the groups' self-join, cached so its statistics are computed once per threshold and tile size."""
        cache_key = threshold, large_tiles
        if cache_key not in self._joins:
            self._joins[cache_key] = prefix_join(
                self.vectors, threshold, scope=self.scope, large_tiles=large_tiles
            )
        return self._joins[cache_key]

    def pairs(
        self,
        threshold: float,
        keep: MatchReducer = keep_all_pairs,
        carry: Sequence[str] = (),
        large_tiles: bool = False,
    ) -> DataFrame:
        """Return each pair of distinct groups that meets the threshold exactly once, in either order."""
        return self.join(threshold, large_tiles).pairs(keep, carry)

    def join_with(
        self, groups_df: DataFrame, threshold: float, large_tiles: bool = False
    ) -> PrefixJoin:
        """Self-join the groups whose ``id`` is in ``groups_df``, making its other columns available to ``carry``."""
        return prefix_join(
            self.vectors.having(groups_df),
            threshold,
            scope=self.scope,
            large_tiles=large_tiles,
        )

    def pairs_from(
        self,
        condition: str,
        threshold: float,
        keep: MatchReducer = keep_all_pairs,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return matches for the groups (left) that satisfy ``condition``, including self-matches."""
        query_vectors = TermVectors.store(
            self.vectors.rows.filter(condition), self.vectors.frequent
        )
        return prefix_join(self.vectors, threshold, query_vectors, self.scope).pairs(
            keep, carry
        )

    def pairs_with(
        self,
        queries: DuplicateGroups,
        threshold: float,
        keep: MatchReducer = keep_all_pairs,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return matches between query groups (left) and this index (right). Neither side is self-joined."""
        return prefix_join(
            self.vectors, threshold, self.order.vectors(queries), self.scope
        ).pairs(keep, carry)

    def own_pairs(
        self, carry: Sequence[str] = (), min_group_size: int = 2
    ) -> DataFrame:
        """Return a self-pair for each group whose members match one another, with the same schema as ``pairs``."""
        select_exprs = [
            f"{name} AS {side}_{name}"
            for side in ("left", "right")
            for name in ("id", *carry)
        ]
        matching_groups = self.copies.groups.filter(
            f"copies >= {min_group_size} AND has_terms"
        )
        return matching_groups.selectExpr(*select_exprs, "1D AS score")

    def record_pairs(self, threshold: float) -> DataFrame:
        """Return all matching record pairs and their ``score``, with ``left_id`` less than ``right_id``."""
        return self.copies.record_pairs(
            self.pairs(threshold).unionByName(self.own_pairs())
        )
