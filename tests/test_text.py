from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit, size

from tests.expected import cosine, tokenize_value
from twinsift.entities import BUILT_IN, Entity
from twinsift.functions.keys import fingerprint
from twinsift.functions.parsing import parse_date, parse_int
from twinsift.functions.scores import highest_threshold_met, token_score, token_vector
from twinsift.functions.text import concat_columns, terms, tokens, trigram_terms
from twinsift.sources.schemas import column_names


def evaluate_expression(spark, values, data_type, build_expr):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(build_expr(df)).collect()]


def test_concat_columns_skips_nulls_and_keeps_empty_strings(spark):
    df = spark.createDataFrame(
        [
            (" A ", date(2020, 1, 2), True, 7),
            (None, None, False, None),
            ("", None, None, 1),
            (None, None, None, None),
        ],
        "`odd. name` string, day date, flag boolean, number int",
    )
    texts = df.select(concat_columns(df, df.columns), concat_columns(df, [])).collect()
    assert texts == [(" A ,2020-01-02,true,7", ""), ("false", ""), (",1", ""), ("", "")]


def test_concat_columns_uses_shortest_float_representation(spark):
    texts = [
        "50.0",
        "0.0",
        "-7.99",
        "0.001",
        "9999999.0",
        "1.0E7",
        "1.25E7",
        "5.0E-4",
        "1.0E16",
        "-1.2345679E8",
    ]
    texts += ["3.4028235E38", "1.0E-10", "NaN", "Infinity", "-Infinity"]
    assert (
        evaluate_expression(
            spark, map(float, texts), "float", lambda df: concat_columns(df, ["value"])
        )
        == texts
    )


def test_tokens_are_runs_of_letters_and_ascii_digits(spark):
    actual = evaluate_expression(
        spark,
        ["O'Neil_2nd\tИВАН ٣ Zoë", "?!", None],
        "string",
        lambda _: tokens("value"),
    )
    assert actual == [["o", "neil", "2nd", "иван", "zoe"], [], None]


def test_trigrams_use_code_points_and_are_deduplicated(spark):
    sizes = evaluate_expression(
        spark,
        ["ab", "aaaa", "abcd", "𝒜𝒜b𝒜"],
        "string",
        lambda _: size(trigram_terms("value")),
    )
    assert sizes == [0, 1, 2, 2]


def test_token_score_is_cosine_similarity_of_token_counts(spark):
    texts = ["a b b c", "B, b; A c", "a a b b b b c c", "c d", "x", ""]
    vectors = token_vector(terms("value")), token_vector(terms(lit(texts[0])))
    scores = evaluate_expression(
        spark, texts, "string", lambda _: token_score(*vectors)
    )
    assert scores == [
        cosine(Counter(tokenize_value(text)), Counter(tokenize_value(texts[0])))
        for text in texts
    ]
    assert scores[:3] == [1.0] * 3


def test_thresholds_are_inclusive(spark):
    actual = evaluate_expression(
        spark,
        [0.84, 0.85, 0.949999999, 0.95],
        "double",
        lambda _: highest_threshold_met("value", [0.85, 0.95]),
    )
    assert actual == [None, 0.85, 0.85, 0.95]


def test_numbers_and_dates_are_parsed_strictly(spark):
    numbers = {" 12.0 ": 12, "007": 7, "2147483647": 2147483647}
    numbers |= dict.fromkeys(["2147483648", "12.00", "1.5", "-1", "12\n", ""])
    assert evaluate_expression(
        spark, numbers, "string", lambda _: parse_int("value")
    ) == list(numbers.values())
    dates = {" 2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2023-02-29", "2024-2-9", "0000-01-01", "2024-01-01 x"]
    )
    assert evaluate_expression(
        spark, dates, "string", lambda _: parse_date("value")
    ) == list(dates.values())


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = spark.createDataFrame(values * 2, "one string, other string")
    assert df.select(fingerprint(df.columns)).distinct().count() == len(values)


def test_exact_exclusion_is_case_sensitive_and_ignores_unknown_names():
    entity = Entity("people", "id", "id,Created,missing, name")
    assert entity.content_columns(["id", "created", "name"]) == ["created", "name"]


def test_substring_exclusion_drops_only_source_system_ids():
    dropped_columns = {
        name
        for entity in BUILT_IN.values()
        for name in column_names(entity.name)
        if name
        not in (*entity.exclude, *entity.content_columns(column_names(entity.name)))
    }
    assert dropped_columns == {"location_id", "contract_id", "metric_id"}


@pytest.mark.parametrize(
    "fault", [{"name": "a;b"}, {"key": ""}, {"exclusion": "fuzzy"}, {"threshold": 0}]
)
def test_entity_rejects_invalid_config(fault):
    with pytest.raises(ValueError):
        Entity(**{"name": "people", "key": "id"} | fault)
