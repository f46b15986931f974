"""Jobs that train and apply customer entity resolution models.

A review is held out of all training if its smaller customer id is divisible by ``HOLD_OUT_EVERY``.
Splitting by id keeps all reviews of a pair in the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    element_at,
    expr,
    lit,
    try_divide,
    xxhash64,
)

from twinsift.entities import CUSTOMERS
from twinsift.functions.text import cast_columns_to_string, normalize_alphanumeric
from twinsift.kernels.keep import (
    restrict_to_different,
    best,
    make_bidirectional,
    keep_all_pairs,
)
from twinsift.models.field_agreement import AgreementModel, agreement
from twinsift.models.person_matcher import (
    PersonMatcher,
    pair_features,
    build_profiles,
    with_identity_terms,
)
from twinsift.operators.clustering import cluster_by_links, with_cluster_sizes
from twinsift.operators.components import connected_components
from twinsift.operators.frames import top_n_per_key, normalize_pair_order, union_all
from twinsift.operators.skew import join_pair_records
from twinsift.operators.token_index import TokenIndex
from twinsift.parallel import run_concurrently
from twinsift.plans.records import REVIEWS_TABLE, read_valid_reviews
from twinsift.scratch import materialize
from twinsift.sources.inputs import read_input
from twinsift.sources.target import Target, resolve_target

HOLD_OUT_EVERY = 5
MATCHER_TABLE = "person_matcher"
# The matcher only scores pairs that share at least about three of the five identifying fields.
CANDIDATE_SCORE = 0.55


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build_profiles(read_input(spark, data_dir, CUSTOMERS.name)))


def _build_labelled_examples(
    spark: SparkSession, data_dir: str, profiles: DataFrame
) -> DataFrame:
    """Return valid reviews with ``features`` and ``is_held_out``, using the smaller id as ``left_id``."""
    return materialize(
        normalize_pair_order(read_valid_reviews(spark, data_dir, profiles))
        .withColumn("features", pair_features())
        .withColumn("is_held_out", col("left_id") % HOLD_OUT_EVERY == 0)
        .drop("left_profile", "right_profile")
    )


def _train_and_save_matcher(examples: DataFrame, target: Target) -> PersonMatcher:
    matcher = PersonMatcher.learn(examples.filter("NOT is_held_out"))
    matcher.save(target.table("analysis", MATCHER_TABLE))
    return matcher


def pair_match_classifier(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Train a matcher on the data stewards' labels, save it and score the held-out reviews."""
    profiles = _profiles(spark, data_dir)
    examples = _build_labelled_examples(spark, data_dir, profiles)
    matcher = _train_and_save_matcher(examples, resolve_target(spark, target))
    scored = examples.filter("is_held_out").withColumn(
        "match_probability", matcher.probability()
    )
    prediction_expr = "match_probability >= 0.5 AS predicted_match"
    return scored.selectExpr(
        "review_id", "is_match", "match_probability", prediction_expr
    )


def learned_customer_resolution(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Cluster customer records by person using a trained matcher instead of a fixed threshold.

    Even identical profiles are merged only if the matcher predicts a match, which keeps placeholders separate.
    Each profile's best candidate is scored first. This connects most of a large group of near-duplicates,
    so the remaining candidates are scored only if they could still merge two clusters.
    """
    target = resolve_target(spark, target)
    profiles = _profiles(spark, data_dir)
    matcher, index = run_concurrently(
        spark,
        lambda: _train_and_save_matcher(
            _build_labelled_examples(spark, data_dir, profiles), target
        ),
        lambda: TokenIndex(with_identity_terms(profiles), apart=["profile"]),
    )

    def predict_matches(pairs: DataFrame) -> DataFrame:
        scored = pairs.withColumn("features", pair_features()).withColumn(
            "chance", matcher.probability()
        )
        return scored.filter("chance >= 0.5").select("left_id", "right_id")

    best_pairs = index.pairs(
        CANDIDATE_SCORE, make_bidirectional(best(1)), ["profile"]
    ).unionByName(index.own_pairs(["profile"]))
    links = materialize(predict_matches(best_pairs))
    similarity_join = index.join_with(
        cluster_by_links(index.copies.groups.select("id"), links), CANDIDATE_SCORE
    )
    links = links.union(
        predict_matches(
            similarity_join.pairs(
                restrict_to_different("cluster_id", keep_all_pairs),
                ["profile", "cluster_id"],
            )
        )
    )
    members = index.copies.members(
        connected_components(links).toDF("group_id", "component")
    )
    clusters = members.selectExpr(
        "id AS customer_id", "coalesce(component, id) AS cluster_id"
    )
    return target.table("gold", "learned_customer_clusters").store(
        with_cluster_sizes(clusters)
    )


def unsupervised_match_model(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Estimate match probabilities for the pairs submitted for review from field agreement, without labels."""
    customers = read_input(spark, data_dir, CUSTOMERS.name)
    fields = CUSTOMERS.content_columns(customers.columns)
    values = array(
        *map(normalize_alphanumeric, cast_columns_to_string(customers, fields))
    )
    normalized = customers.select(expr("customer_id AS id"), values.alias("values"))
    review_pairs = (
        read_input(spark, data_dir, REVIEWS_TABLE)
        .select("left_id", "right_id")
        .filter("left_id != right_id")
    )
    pair_records = join_pair_records(
        normalize_pair_order(review_pairs).distinct(), normalized
    )
    pairs = materialize(
        pair_records.select(
            "left_id",
            "right_id",
            agreement("left_values", "right_values").alias("agreement"),
        )
    )
    model = AgreementModel.learn(pairs, fields)
    model.save(
        resolve_target(spark, target).table("analysis", "field_agreement_weights")
    )
    return pairs.withColumn("match_probability", model.probability())


def select_most_uncertain_pairs(
    pool: DataFrame, matcher: PersonMatcher, count: int
) -> DataFrame:
    """Return the pairs with match probability closest to 0.5, deduplicated by feature vector."""
    tie_breakers = [xxhash64("left_id", "right_id"), "left_id", "right_id"]
    deduplicated = top_n_per_key(pool, ["features"], tie_breakers).withColumn(
        "match_probability", matcher.probability()
    )
    return deduplicated.orderBy(
        expr("round(abs(match_probability - 0.5), 6)"), *tie_breakers
    ).limit(count)


def active_review_selection(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    steps: int = 4,
    questions: int = 40,
) -> DataFrame:
    """Run active learning: select the most uncertain pairs, retrain on their labels, and repeat.

    Recorded reviews simulate the data stewards, and a label is read only after its pair is selected.
    The first batch is a random sample. Returns one row per selected pair: its ``step``, the ids, its
    ``match_probability`` at selection time, the label, and the ``held_out_f1`` after that step.
    """
    profiles = _profiles(spark, data_dir)
    examples = _build_labelled_examples(spark, data_dir, profiles)
    pair_keys = ["left_id", "right_id"]
    labels = materialize(
        top_n_per_key(
            examples.filter("NOT is_held_out"), pair_keys, [desc("review_id")]
        )
    )
    pool = labels.select(*pair_keys, "features")

    batches, matchers = [], []
    for step in range(1, steps + 1):
        if matchers:
            selected = select_most_uncertain_pairs(
                pool.join(union_all(batches), pair_keys, "left_anti"),
                matchers[-1],
                questions,
            )
        else:
            selected = (
                pool.orderBy(xxhash64(*pair_keys), *pair_keys)
                .limit(questions)
                .withColumn("match_probability", lit(0.5))
            )
        labelled = labels.select(*pair_keys, "is_match").join(
            broadcast(selected), pair_keys
        )
        batches.append(materialize(labelled.withColumn("step", lit(step))))
        matchers.append(PersonMatcher.learn(union_all(batches)))
    matchers[-1].save(
        resolve_target(spark, target).table("analysis", f"active_{MATCHER_TABLE}")
    )

    f1_scores = examples.filter("is_held_out").select(*map(_f1_score, matchers)).first()
    held_out_f1 = (
        element_at(lit(list(f1_scores)), col("step"))
        .cast("double")
        .alias("held_out_f1")
    )
    return union_all(batches).select(
        "step", *pair_keys, "match_probability", "is_match", held_out_f1
    )


def _f1_score(matcher: PersonMatcher) -> Column:
    predicted = matcher.probability() >= 0.5
    return try_divide(
        2 * count_if(predicted & col("is_match")),
        count_if(predicted) + count_if("is_match"),
    )
