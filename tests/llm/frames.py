"""Small test inputs for the corpus operators. All texts, turns and licence files in these tests are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "score",
    "matches",
    "weight",
    "statistics",
    "summary",
    "removed",
    "class",
    "vector",
    "id",
)


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def with_conflicting_columns(rows):
    return rows.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "dotted.name"], lit("mine"))
    )


def documents(spark, rows):
    """Create a DataFrame from (``doc_id``, ``text``) pairs and append columns with conflicting names."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def assert_conflicting_columns_preserved(rows):
    assert all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, "dotted.name")
    )


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def runs_python(plan):
    return bool(re.search("Python|Pandas|Arrow", plan))


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "in"])
        return "".join(
            rng.choices(
                ["ba", "ren", "tol", "mi", "ska", "dor", "ve", "lun"],
                k=rng.randint(2, 4),
            )
        )

    sentences = [
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(max(num_words // 10, 1))
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )
