from collections import Counter
from hashlib import md5
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.expected import (
    assert_same_rows,
    cosine,
    exact_vector_candidates,
    recall,
    collect_row_counts,
    run_sql,
    build_token_bags,
    unit_vectors,
)
from tests.made_up import read_table, write_table
from twinsift.entities import PROVIDERS
from twinsift.models.vector_space import Projection
from twinsift.operators import vector_search
from twinsift.operators.copies import group_exact_duplicates
from twinsift.operators.vector_search import Cells, search_cells
from twinsift.plans import vectors, vectors_sql


def provider_vectors(data_dir):
    return unit_vectors(read_table(data_dir, "provider_vectors"), "provider_id")


@pytest.fixture(scope="module")
def many_vectors(tmp_path_factory):
    """Write loosely clustered pairs of near-duplicate vectors, enough to trigger cell-based search."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(40, 64))[rng.integers(40, size=3000)] + rng.normal(
        size=(3000, 64)
    )
    noisy_vectors = np.repeat(base_vectors, 2, axis=0) + rng.normal(
        scale=0.4, size=(6000, 64)
    )
    data_dir = tmp_path_factory.mktemp("vectors")
    rows = [
        {"provider_id": key, "embedding": list(vector)}
        for key, vector in enumerate(noisy_vectors)
    ]
    write_table(data_dir, "provider_vectors", rows)
    write_table(
        data_dir, "providers", [{"provider_id": key} for key in range(len(rows))]
    )
    return data_dir


def test_exact_search_over_many_tiles(cramped, odd_tables):
    expected = run_sql(odd_tables, vectors_sql.EXACT_EMBEDDING_NEIGHBOURS)
    assert_same_rows(vectors.vector_top_k_exact(cramped, odd_tables), expected)


def test_small_table_uses_exact_search(spark, odd_tables):
    statement = vectors_sql.exact_neighbours_sql("provider_vectors", "provider_id")
    assert_same_rows(
        vectors.vector_detect(spark, odd_tables), run_sql(odd_tables, statement)
    )


@pytest.mark.parametrize(
    ("cell_rows", "codebook_count"), [(vector_search.CELL_ROWS, 1), (16, 2)]
)
def test_cell_search_finds_nearest_neighbours(
    spark, target, many_vectors, monkeypatch, cell_rows, codebook_count
):
    monkeypatch.setattr(vector_search, "CELL_ROWS", cell_rows)
    embeddings = provider_vectors(many_vectors)
    exact = exact_vector_candidates(embeddings, 4)
    actual = {
        row[:2]: row[2]
        for row in vectors.vector_detect(spark, many_vectors, target).collect()
    }
    assert len(actual) == len(exact) and recall(actual, exact, 0.90) >= 0.95
    assert mean(actual.values()) >= mean(exact.values()) - 0.10
    assert all(
        abs(score - embeddings[a] @ embeddings[b]) < 1e-9
        for (a, b), score in actual.items()
    )

    store = vectors.get_vector_store(target, vectors.VECTOR_TABLE)
    cells = Cells.load(store.codebooks)
    query_df = cells.place(
        spark.createDataFrame(
            [(-1, embeddings[77].tolist())], "id bigint, vector array<float>"
        )
    )
    hits = search_cells(query_df, store.rows.read(), 0.999).collect()
    assert len(cells.codebooks) == codebook_count and hits == [(-1, 77, 1.0)]


def test_dedupe_and_comparison_have_high_recall_with_many_cells(
    spark, many_vectors, monkeypatch
):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 16)
    matrix = np.array(list(provider_vectors(many_vectors).values()))
    exact_pairs = set(
        map(
            tuple,
            np.argwhere(np.triu((matrix @ matrix.T).round(9) >= 0.95, 1)).tolist(),
        )
    )
    duplicates = (
        vectors.vector_dedupe(spark, many_vectors)
        .select("duplicate_of", "provider_id")
        .dropna()
        .collect()
    )
    assert (
        set(duplicates) <= exact_pairs
        and len(duplicates) >= 0.98 * len({right for _, right in exact_pairs}) > 100
    )
    actual_pairs = {
        row[:2] for row in vectors.score_model_comparison(spark, many_vectors).collect()
    }
    assert actual_pairs <= exact_pairs and len(actual_pairs) >= 0.95 * len(exact_pairs)


def test_index_refresh_writes_only_changed_rows(spark, target):
    def refresh_and_verify(*rows):
        indexed_df = store.refresh(
            spark.createDataFrame(list(rows), "id bigint, vector array<float>")
        )
        assert sorted(indexed_df.select("id", "vector").collect()) == list(rows)

    store = vectors.get_vector_store(target, "things")
    refresh_and_verify()
    refresh_and_verify((1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]))
    for _ in range(2):
        refresh_and_verify((1, [1.0, 0.0]), (2, [0.0, 2.0]), (4, [1.0, 1.0]))
    assert store.rows.log.batches() == [0, 1, 2]
    assert sorted(row.id for row in store.rows.log.read_batches(2, 2).collect()) == [
        2,
        3,
        4,
    ]


def test_vector_report_and_gold_table_match_brute_force(spark, target, odd_tables):
    ids = sorted(row["provider_id"] for row in read_table(odd_tables, "providers"))
    embeddings = {
        key: vector
        for key, vector in provider_vectors(odd_tables).items()
        if key in ids
    }
    exact = exact_vector_candidates(embeddings, 4)
    for row in vectors.vector_analyze(spark, odd_tables, target).collect():
        duplicates = {a for (a, _), score in exact.items() if score >= row.threshold}
        assert (row.duplicate_count, row.total_record_count) == (
            len(duplicates),
            len(ids),
        )
    assert {
        (row[0], row[2]): row[4]
        for row in target.candidates(PROVIDERS).read().collect()
    } == exact

    scores_by_id = {
        key: [score for (a, _), score in exact.items() if a == key] for key in ids
    }
    copy_counts = {
        key: sum(score < 0.95 for score in scores) if scores else 1
        for key, scores in scores_by_id.items()
    }
    actual = vectors.vector_threshold_gold(spark, odd_tables, target).collect()
    assert sorted(actual) == [
        (key, key in embeddings, len(scores_by_id[key]), copy_counts[key])
        for key in ids
    ]
    bronze = collect_row_counts(target.reading(odd_tables).records(PROVIDERS))
    assert collect_row_counts(target.table("gold", "providers").read()) == Counter(
        {row: copy_counts[row[0]] for row in bronze}
    )
    assert not target.candidates(PROVIDERS).exists()


def test_recall_audit_counts_neighbours_of_sampled_queries(spark, many_vectors):
    embeddings = provider_vectors(many_vectors)
    query_ids = set(
        sorted(embeddings, key=lambda key: md5(str(key).encode()).digest())[:1000]
    )
    exact = {
        pair: score
        for pair, score in exact_vector_candidates(embeddings, 4).items()
        if pair[0] in query_ids
    }
    actual_pairs = {
        row[:2] for row in vectors.vector_detect(spark, many_vectors).collect()
    }
    for threshold, exact_count, found_count, recall_rate in vectors.search_recall_audit(
        spark, many_vectors
    ).collect():
        expected_pairs = {pair for pair, score in exact.items() if score >= threshold}
        assert (exact_count, found_count) == (
            len(expected_pairs),
            len(expected_pairs & actual_pairs),
        )
        assert recall_rate == (found_count / exact_count if expected_pairs else None)


def test_vector_dedupe_drops_exactly_the_higher_id_duplicates(
    spark, target, odd_tables
):
    ids = {row["provider_id"] for row in read_table(odd_tables, "providers")}
    embeddings = {
        key: vector
        for key, vector in provider_vectors(odd_tables).items()
        if key in ids
    }
    scores = {
        (a, b): round(embeddings[a] @ embeddings[b], 9)
        for a, b in combinations(embeddings, 2)
    }
    dropped_ids = {b for (_, b), score in scores.items() if score >= 0.95}
    rows = vectors.vector_dedupe(spark, odd_tables, target).collect()
    assert sorted(row[:2] for row in rows) == [
        (key, key in embeddings) for key in sorted(ids)
    ]
    assert {
        row.provider_id
        for row in rows
        if row.duplicate_of is not None and row.search_score >= 0.95
    } == dropped_ids
    assert all(
        row.search_score == scores.get((row.duplicate_of, row.provider_id))
        for row in rows
    )
    gold_df = target.table("gold", "providers_by_vector").read()
    assert sorted(row.provider_id for row in gold_df.collect()) == sorted(
        ids - dropped_ids
    )


def test_score_comparison_returns_pairs_matched_by_either_method(
    spark, odd_tables, tmp_path
):
    for table in ("providers", "provider_vectors"):
        rows = read_table(odd_tables, table)
        duplicates = [
            row | {"provider_id": row["provider_id"] + 10**6}
            for row in rows
            if row["provider_id"] % 3 == 0
        ]
        write_table(tmp_path, table, rows + duplicates)
    bags = build_token_bags(read_table(tmp_path, "providers"), PROVIDERS)
    embeddings = provider_vectors(tmp_path)
    match_labels = {
        (True, True): "both",
        (True, False): "text",
        (False, True): "vector",
    }
    expected = []
    for a, b in combinations(sorted(bags), 2):
        scores = cosine(bags[a], bags[b]), (
            round(embeddings[a] @ embeddings[b], 9)
            if a in embeddings and b in embeddings
            else None
        )
        if found_by := match_labels.get(
            tuple((score or 0) >= 0.95 for score in scores)
        ):
            expected.append((a, b, *scores, found_by))
    assert sorted(vectors.score_model_comparison(spark, tmp_path).collect()) == expected


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_index_has_compact_clusters_and_is_partitioned_by_cell(
    spark, target, request, tables
):
    data_dir = request.getfixturevalue(tables)
    embeddings = provider_vectors(data_dir)
    ids, cells, distances = map(
        np.array,
        zip(*sorted(vectors.vector_index_cells(spark, data_dir, target).collect())),
    )
    points = np.array(list(embeddings.values()))
    cell_ids = np.unique(cells)
    centroid_distances = (
        (points[:, None] - [points[cells == cell].mean(0) for cell in cell_ids]) ** 2
    ).sum(2)
    assert (
        ids.tolist() == list(embeddings) and len(cell_ids) >= 28 and cell_ids.max() < 32
    )
    np.testing.assert_allclose(
        distances,
        centroid_distances[np.arange(len(ids)), np.searchsorted(cell_ids, cells)],
        atol=1e-9,
    )
    assert np.mean(distances <= centroid_distances.min(1) + 1e-9) >= 0.95
    assert distances.mean() <= 0.78 * points.var(0).sum()
    assert any(
        "/cell_id=0/" in path
        for path in target.table("silver", "provider_vectors_by_cell")
        .read()
        .inputFiles()
    )


def test_compression_minimizes_reconstruction_error(spark, target, odd_tables):
    points = np.array(list(provider_vectors(odd_tables).values()))
    centered = points - points.mean(0)
    _, reduced, residuals = map(
        np.array,
        zip(*sorted(vectors.vector_compression(spark, odd_tables, target).collect())),
    )
    np.testing.assert_allclose((reduced**2).sum(1) + residuals, (centered**2).sum(1))
    assert residuals.sum() == pytest.approx(
        (np.linalg.svd(centered)[1][16:] ** 2).sum()
    )
    projection = Projection.load(target.table("silver", "provider_vector_axes"))
    np.testing.assert_allclose(
        (points - projection.mean) @ projection.axes.T, reduced, atol=1e-12
    )


def test_query_is_shuffled_once_for_cells_in_same_region(cramped, task_inputs):
    points = np.random.default_rng(0).normal(size=(400, 8)).astype(np.float32)
    # Each vector probes the four cells that have the same first centroid as its assigned cell.
    cells = [
        [key % 16 // 4 * 4 + (key + offset) % 4 for offset in range(4)]
        for key in range(len(points))
    ]
    rows = list(zip(range(len(points)), points.tolist(), cells))
    indexed_df = cramped.createDataFrame(
        rows, "id bigint, vector array<float>, cells array<bigint>"
    )
    actual = collect_row_counts(
        search_cells(indexed_df, indexed_df).select("left_id", "right_id")
    )
    assert actual == Counter(
        (a, b) for a in range(400) for b in range(400) if cells[b][0] in cells[a]
    )
    assert task_inputs[-1].count() <= 3 * len(points)


@pytest.fixture
def small_tasks(spark):
    """Return a session with a single shuffle partition, far too few for its configured task size."""
    session = spark.newSession()
    for name, value in {
        "sql.shuffle.partitions": 1,
        "twinsift.taskBytes": 400_000,
        "twinsift.tileRows": 500,
    }.items():
        session.conf.set(f"spark.{name}", str(value))
    return session


def largest_task_share(rows):
    partition_sizes = [
        count for _, count in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_exact_search_scales_task_count_with_input_size(
    small_tasks, many_vectors, task_inputs
):
    df = small_tasks.read.parquet(f"{many_vectors}/provider_vectors.parquet").toDF(
        "id", "vector"
    )
    actual = vector_search.exact_nearest(
        group_exact_duplicates(df, ["vector"]), 4
    ).collect()
    assert {row[:2]: row[2] for row in actual} == exact_vector_candidates(
        provider_vectors(many_vectors), 4
    )
    assert max(map(largest_task_share, task_inputs)) < 0.2


@pytest.mark.parametrize(
    "job",
    [vectors.vector_detect, vectors.vector_analyze, vectors.vector_threshold_gold],
)
def test_cell_search_scales_task_count_with_input_size(
    small_tasks, many_vectors, monkeypatch, job
):
    df_class = type(small_tasks.range(0))
    task_shares = []
    original_sort = df_class.sortWithinPartitions

    def sort_spy(rows, *sort_columns):
        task_shares.append(largest_task_share(rows))
        return original_sort(rows, *sort_columns)

    monkeypatch.setattr(df_class, "sortWithinPartitions", sort_spy)
    job(small_tasks, many_vectors)
    assert max(task_shares) < 0.7
