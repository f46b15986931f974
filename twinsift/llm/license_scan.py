"""Detect each file's licence from its own notice, falling back to the licence file in the nearest enclosing folder.

Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors of unigrams and bigrams.
IDF is computed across the licences, so the terms that distinguish them have the highest weight.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise
from math import hypot, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from twinsift.llm.corpus import adaptive_join
from twinsift.llm.license_templates import TEMPLATES
from twinsift.scratch import materialize

WORD_PATTERN = r"[a-z0-9]+(?:\.[0-9]+)?"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"
)
# Blank lines end a block, such as a header comment. Lines with only comment markers end a paragraph within it.
BLOCK_END_PATTERN = r"\n\s*\n"
PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
UNKNOWN_LICENSE = "NOASSERTION"
# English function words occur in nearly every text, so they make poor prefilter keywords.
STOP_WORDS = "a and any are as at be by for from in is it not of or that the this to was with".split()


class TemplateVectors:
    """TF-IDF vectors of ``(licence, text)`` templates. Their size depends only on the templates."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.licenses = [name for name, _ in templates]
        tokenized = [
            re.findall(WORD_PATTERN, text.lower().replace("licence", "license"))
            for _, text in templates
        ]
        term_counts = [
            Counter([*words, *map(" ".join, pairwise(words))]) for words in tokenized
        ]
        licenses_by_term = defaultdict(set)
        for name, terms in zip(self.licenses, term_counts):
            for term in terms:
                licenses_by_term[term].add(name)
        n_licenses = len(set(self.licenses))
        self.rarity = {
            term: 1 + log((1 + n_licenses) / (1 + len(names)))
            for term, names in licenses_by_term.items()
        }
        self.unknown_rarity = 1 + log((1 + n_licenses) / 2)
        self.vectors = [
            {term: (1 + log(n)) * self.rarity[term] for term, n in terms.items()}
            for terms in term_counts
        ]

    def cue_words(self, threshold: float) -> list[str]:
        """Return prefilter keywords, at least one of which a passage must contain to reach the threshold.

        Longer words are selected first because they tend to be rarer.
        """
        keywords: set[str] = set()
        for vector in self.vectors:
            words = (term for term in vector if " " not in term)
            for word in sorted(
                words, key=lambda word: (word in STOP_WORDS, -len(word), word)
            ):
                residual_weights = [
                    weight
                    for term, weight in vector.items()
                    if keywords.isdisjoint(term.split())
                ]
                if hypot(*residual_weights) < threshold * hypot(*vector.values()):
                    break
                keywords.add(word)
        return sorted(keywords)

    def postings(self, spark: SparkSession) -> DataFrame:
        """Build an inverted index of each term's IDF (``rarity``) and L2-normalized weight per containing template."""
        postings = defaultdict(list)
        for template_id, (name, vector) in enumerate(zip(self.licenses, self.vectors)):
            norm = hypot(*vector.values())
            for term, weight in vector.items():
                postings[term].append(((template_id, name, norm), weight / norm))
        template_type = "struct<number int, license string, norm double>"
        schema = f"term string, rarity double, uses array<struct<template {template_type}, share double>>"
        return spark.createDataFrame(
            [(term, self.rarity[term], postings[term]) for term in postings], schema
        )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.65,
) -> DataFrame:
    """Return ``license``, ``score`` and ``license_path`` for each row of ``doc_id``, ``repo``, ``path`` and ``text``.

    Every line, paragraph and block of the text is a passage, as is the full text of a licence file. A
    passage matches its closest template if their cosine similarity reaches ``threshold``. A file's matches
    are ranked by similarity times template norm, with ties going to the licence name that sorts last. A
    file with no match takes its licence from the licence file in the nearest enclosing folder and is marked
    ``inherited``. An unrecognized licence file yields NOASSERTION and overrides those in parent folders.
    With neither a match nor a licence file, the licence columns are null.

    A null or empty text matches nothing, a null path inherits nothing, and a null ``repo`` is treated as its
    own repository. Each input row produces one output row, including duplicates. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    vectors = TemplateVectors(templates)
    scanned = materialize(_extract_candidate_passages(files, vectors, threshold))
    passages = scanned.select("file", explode("passages").alias("passage")).withColumn(
        "digest", md5("passage")
    )
    matches = _match_passages(passages.drop("file").distinct(), vectors, threshold)
    best_matches = (
        adaptive_join(passages.drop("passage"), matches, "digest")
        .groupBy("file")
        .agg(F.max("match").alias("own"))
    )
    path_parts = expr("filter(split(path, '/'), step -> step NOT IN ('', '.'))")
    folder = struct(
        "repo",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("steps"),
    )
    enriched = materialize(
        scanned.drop("passages")
        .join(best_matches, "file", "left")
        .withColumn("folder", folder)
    )
    return adaptive_join(
        enriched, _resolve_folder_licenses(enriched), "folder", "left"
    ).selectExpr(
        *("doc_id", "repo", "path"),
        "coalesce(own, grant.own).license AS license",
        "coalesce(own, grant.own).score AS score",
        "if(own IS NULL, grant.path, path) AS license_path",
        "coalesce(own IS NULL AND grant.path != path, false) AS inherited",
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), lit("licence"), lit("license")), lit(WORD_PATTERN), 0
    )


def _terms(text: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words, transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
        )

    return transform(array(_extract_words(text)), append_bigrams)[0]


def _extract_candidate_passages(
    files: DataFrame, vectors: TemplateVectors, threshold: float
) -> DataFrame:
    """Assign file ids, flag licence files, and extract the passages that could match a template.

    A candidate must contain a keyword, and an upper bound on the fraction of its squared norm that comes from
    template terms must reach the squared threshold.
    """
    keywords, vocab = (
        split(lit(",".join(terms)), ",")
        for terms in (vectors.cue_words(threshold), vectors.rarity)
    )

    def can_reach_threshold(terms: Column) -> Column:
        n_known = size(array_intersect(terms, vocab))
        n_unknown = size(array_except(terms, vocab))
        upper_bound = (
            n_known
            * (1 + F.log((size(terms) - n_unknown) / greatest(n_known, lit(1)))) ** 2
        )
        return upper_bound >= threshold**2 * (upper_bound + n_unknown)

    def is_candidate(passage: Column) -> Column:
        return arrays_overlap(_extract_words(passage), keywords) & exists(
            array(_terms(passage)), can_reach_threshold
        )

    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    full_text = array(when(is_license_file, col("text")))
    passages = array_distinct(
        concat(
            full_text,
            *[
                split("text", sep)
                for sep in ("\n", PARAGRAPH_END_PATTERN, BLOCK_END_PATTERN)
            ],
        )
    )
    return files.select(
        monotonically_increasing_id().alias("file"),
        *("doc_id", "repo", "path"),
        is_license_file.alias("governs"),
        when(
            arrays_overlap(_extract_words(col("text")), keywords),
            F.filter(passages, is_candidate),
        ).alias("passages"),
    )


def _match_passages(
    passages: DataFrame, vectors: TemplateVectors, threshold: float
) -> DataFrame:
    """Return each distinct passage's best ``match``, if any. ``wording`` is cosine similarity times template norm."""
    terms = (
        passages.repartition("digest")
        .select("digest", explode(_terms(col("passage"))).alias("term"))
        .groupBy("digest", "term")
        .count()
        .join(broadcast(vectors.postings(passages.sparkSession)), "term", "left")
        .withColumn(
            "weight",
            (1 + F.log("count")) * coalesce("rarity", lit(vectors.unknown_rarity)),
        )
        .withColumn(
            "norm", sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("digest")))
        )
    )
    return (
        terms.selectExpr("digest", "weight / norm AS weight", "inline(uses)")
        .groupBy("digest", "template")
        .agg(expr("round(sum(weight * share), 9) AS score"))
        .filter(col("score") >= threshold)
        .selectExpr(
            "digest",
            "score",
            "struct(score * template.norm AS wording, template.license, score) AS match",
        )
        .groupBy("digest")
        .agg(expr("max(struct(score, match)).match AS match"))
    )


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """For each ``folder``, return the match and path (``grant``) of the nearest licence file in it or an ancestor."""
    unknown_match = (
        f"struct(0d AS wording, '{UNKNOWN_LICENSE}' AS license, double(NULL) AS score)"
    )
    licenses = (
        files.filter("governs")
        .groupBy(col("folder").alias("ancestor"))
        .agg(expr(f"max(struct(coalesce(own, {unknown_match}) AS own, path)) AS grant"))
    )
    ancestors = (
        files.filter("path IS NOT NULL")
        .select("folder")
        .distinct()
        .selectExpr("folder", "explode(sequence(0, size(folder.steps))) AS depth")
        .selectExpr(
            "*",
            "struct(folder.repo, slice(folder.steps, 1, depth) AS steps) AS ancestor",
        )
    )
    return (
        adaptive_join(ancestors, licenses, "ancestor")
        .groupBy("folder")
        .agg(max_by("grant", "depth").alias("grant"))
    )
