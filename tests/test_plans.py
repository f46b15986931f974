"""Tests for physical plans and for jobs on input tables with nulls, duplicate rows and duplicate keys."""

import pytest

from tests.expected import assert_same_rows, run_sql
from twinsift.plans import clusters, clusters_sql


def test_frontier_search_hop_counts_match_reference_sql(spark, odd_tables):
    session = spark.newSession()
    session.conf.set("spark.twinsift.listedMatches", "1")
    expected = run_sql(odd_tables, clusters_sql.CLUSTER_COHESION)
    assert_same_rows(clusters.cluster_cohesion(session, odd_tables), expected)
