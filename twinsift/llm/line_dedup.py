"""Remove lines that repeat an earlier line of the corpus, exactly or within a few edited characters.

Two lines are within k edits only if deleting at most k characters from each makes them equal (Bocek
et al., "Fast similarity search in large dictionaries", 2007). So the deletion variants are hashed
and joined. Two filters, which lose nothing, keep variants from being made where no other line
could have them. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    sort_array,
    struct,
)

from twinsift.llm.corpus import adaptive_join, row_key, estimate_table_size
from twinsift.operators.frames import union_all
from twinsift.operators.skew import lookup
from twinsift.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Lengths are rounded down to a multiple of this, so that lines of similar length are cut alike.
LENGTH_BUCKET_WIDTH = 8
# A single edit is traced to a stretch of at most so many characters, by cutting into blocks again and again.
MAX_SPAN_LENGTH = 64
BLOCKS_PER_SPAN = 16


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_length: int = 16
) -> DataFrame:
    """The documents with their ``repeated_lines`` taken out of ``text`` and numbered in ``removed_lines``.

    Every row stays, with all its columns; an existing ``removed_lines`` is replaced. A null text
    stays null, and a text that loses every line becomes empty.
    """

    def per_document() -> DataFrame:
        repeats = repeated_lines(documents, max_edits, min_length)
        return repeats.groupBy("row_key").agg(
            sort_array(collect_set("line_number")).alias("removed")
        )

    removals = materialize_with_cleanup(documents.sparkSession, per_document)
    rows = documents.select(struct("*").alias("row"), row_key())
    (weight,) = removals.select(estimate_table_size(removals)).first()
    marked = lookup(
        rows, removals, "row_key", "left", rows_per_key=1, table_rows=weight
    )
    shortened = """transform(array(split(row.text, '\\n')), lines ->
        array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\\n'))[0]"""
    changed = (
        col("row")
        .withField("text", expr(f"if(removed IS NULL, row.text, {shortened})"))
        .withField("removed_lines", expr("coalesce(removed, array())"))
    )
    return marked.select(changed.alias("row")).select("row.*")


def repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_length: int = 16
) -> DataFrame:
    """The ``row_key`` and ``line_number``, from 0, of every line that is close to an earlier one; some twice.

    Lines end at line feeds and are ordered by ``doc_id``, then by position. They are close if equal,
    or if both have ``min_length`` characters and a Levenshtein distance of at most ``max_edits``. The
    earlier line need not be kept itself. Blank lines are never repeats. Null ids come last, different
    texts under one id are ordered by their hash, and equal ones are a single document.

    With one edit the work is linear in the length of a line. With more, a line that shares a long
    part with another has about length ** max_edits variants, which suits short lines only.
    """
    if not 0 <= max_edits <= LENGTH_BUCKET_WIDTH:
        raise ValueError(f"max_edits must lie between 0 and {LENGTH_BUCKET_WIDTH}")
    texts = documents.select(row_key(), "text")
    lines = texts.selectExpr(
        "row_key", "posexplode(split(text, '\\n')) AS (line_number, line)"
    )
    marks = materialize(
        lines.filter(col("line").rlike(r"(?U)\S")).selectExpr(
            "struct(row_key, line_number) AS place",
            "struct(xxhash64(line) AS high, hash(line) AS low) AS digest",
            f"if(length(line) >= {min_length} AND {max_edits} > 0, {_segment_keys_sql(max_edits)}, array()) AS parts",
        )
    )
    repeats = [_find_exact_duplicates(marks)]
    if max_edits:
        stretches = _find_candidate_lines(texts, marks)
        repeats.append(
            _find_near_duplicates(
                _narrow_spans(stretches) if max_edits == 1 else stretches, max_edits
            )
        )
    return union_all(repeats).select("place.*")


def _find_exact_duplicates(marks: DataFrame) -> DataFrame:
    firsts = marks.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("holders")
    )
    return (
        _joined(marks.drop("parts"), firsts.filter("holders > 1"), "digest")
        .filter("place > first")
        .select("place")
    )


def _length_buckets_sql(text: str, max_edits: int) -> str:
    """The one or two rounded lengths, of which a text shares one with every text within ``max_edits``."""
    lengths = (f"length({text})", f"greatest(length({text}) - {max_edits}, 0)")
    return f"array_distinct(array({', '.join(f'int({length} div {LENGTH_BUCKET_WIDTH} * {LENGTH_BUCKET_WIDTH})' for length in lengths)}))"


def _segment_keys_sql(max_edits: int) -> str:
    """Hashes of ``max_edits + 1`` parts of a line. One part escapes the edits, though an inner one may be shifted."""
    width = f"int(base div {max_edits + 1})"
    parts = [f"0, left(line, {width})", f"{max_edits}, right(line, {width})"]
    for inner in range(1, max_edits):
        shifts = range(-max_edits, max_edits + 1)
        parts += [
            f"{inner}, substring(line, {inner} * {width} + 1 + {shift}, {width})"
            for shift in shifts
        ]
    keys = ", ".join(f"xxhash64(base, {part})" for part in parts)
    return f"flatten(transform({_length_buckets_sql('line', max_edits)}, base -> array({keys})))"


def _find_candidate_lines(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """The first occurrence of each line that shares a part with a different line."""
    parts = marks.selectExpr(
        "place", "digest", "digest.high AS owner", "explode(parts) AS part"
    )
    firsts = (
        _filter_shared_keys(parts, "part")
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    wanted = firsts.groupBy("row_key").agg(collect_list("line_number").alias("wanted"))
    picked = """transform(array(split(text, '\\n')), lines ->
        transform(wanted, i -> struct(i AS line_number, lines[i] AS stretch)))[0]"""
    lines = adaptive_join(texts, wanted, "row_key", rows_per_key=1).selectExpr(
        "row_key", f"inline({picked})"
    )
    place = "struct(row_key, line_number) AS place"
    return materialize(
        lines.selectExpr(
            place, "xxhash64(stretch) AS owner", "0L AS context", "stretch"
        )
    )


def _narrow_spans(stretches: DataFrame) -> DataFrame:
    """Replace long stretches by those of their blocks around which another line reads the same.

    Lines one edit apart agree on everything before and after some block. That text goes into the hash
    ``context``. A stretch of just the limit goes both ways, as its partner may be shorter or longer.
    """
    short, longest = [], MAX_SPAN_LENGTH
    while True:
        short.append(stretches.filter(f"length(stretch) <= {MAX_SPAN_LENGTH}"))
        if longest < MAX_SPAN_LENGTH:
            return union_all(short)
        blocks = (
            stretches.filter(f"length(stretch) >= {MAX_SPAN_LENGTH}")
            .selectExpr("*", "length(stretch) AS size")
            .selectExpr("*", f"explode({_length_buckets_sql('stretch', 1)}) AS base")
            .selectExpr("*", f"explode(sequence(0L, {BLOCKS_PER_SPAN - 1})) AS block")
            .selectExpr("*", f"int(base * block div {BLOCKS_PER_SPAN}) AS head")
            .selectExpr(
                "*", f"int(base - base * (block + 1) div {BLOCKS_PER_SPAN}) AS tail"
            )
            .selectExpr(
                "place",
                "owner",
                "xxhash64(context, base, block, left(stretch, head), substring(stretch, size - tail + 1)) AS context",
                "substring(stretch, head + 1, size - head - tail) AS stretch",
            )
        )
        stretches, found = materialize_with_metrics(
            _filter_shared_keys(blocks, "context"), longest=F.max(F.length("stretch"))
        )
        longest = found["longest"] or 0


def _find_near_duplicates(stretches: DataFrame, max_edits: int) -> DataFrame:
    """Join equal variants. Lines with the same variant and gaps are interchangeable, so only their earliest is met."""
    variants = materialize(
        _filter_shared_keys(_generate_deletion_variants(stretches, max_edits), "key")
    )
    alike = variants.groupBy("key", col("gaps").alias("first_gaps"))
    return (
        lookup(variants, alike.agg(expr("min(struct(place, stretch)) AS first")), "key")
        .filter(
            f"first.place < place AND size(array_union(gaps, first_gaps)) <= {max_edits}"
        )
        .filter(f"levenshtein(stretch, first.stretch, {max_edits}) >= 0")
        .select("place")
    )


def _generate_deletion_variants(stretches: DataFrame, max_edits: int) -> DataFrame:
    """A ``key`` for each way to delete up to ``max_edits`` characters, and the ``gaps`` that this leaves.

    A gap is its position in the variant times ``max_edits``, plus the number of gaps already there.
    A gap that two lines share is a substitution, so their distance is at most the size of the union.
    """
    variants = stretches.selectExpr(
        "*", "stretch AS variant", "cast(array() AS array<int>) AS gaps"
    )
    for depth in range(max_edits):
        last = f"gaps[{depth - 1}]" if depth else "-1"
        first_open = f"int({last} div {max_edits})" if depth else "0"
        choices = f"if(size(gaps) = {depth}, sequence({first_open}, length(variant)), array(length(variant)))"
        variants = variants.selectExpr("*", f"explode({choices}) AS at").selectExpr(
            *stretches.columns,
            "concat(left(variant, at), substring(variant, at + 2)) AS variant",
            f"if(at < length(variant), array_append(gaps, greatest(at * {max_edits}, {last} + 1)), gaps) AS gaps",
        )
    return variants.selectExpr(
        "place", "owner", "stretch", "gaps", "xxhash64(context, variant) AS key"
    )


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key has more than one ``owner``."""
    keys = rows.groupBy(key).agg(
        expr("min(owner) < max(owner) AS shared"), count("*").alias("holders")
    )
    return _joined(rows, keys.filter("shared").drop("shared"), key)


def _joined(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows to a summary of them, whose count of ``holders`` tells whether a key needs salting."""
    groups, found = materialize_with_metrics(
        groups, weight=estimate_table_size(groups), hottest=F.max("holders")
    )
    return lookup(
        rows,
        groups.drop("holders"),
        key,
        rows_per_key=found["hottest"],
        table_rows=found["weight"],
    )
