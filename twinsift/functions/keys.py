"""Compact hash keys for long or nullable values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions.text import quote_identifier


def compute_fingerprint(expressions: Sequence[str]) -> Column:
    """Hash SQL expression values into a non-null 128-bit key, treating null as distinct from any other value."""
    hash_args = ", ".join(f"{expr}, isnull({expr})" for expr in expressions)
    return F.expr(
        f"named_struct('high', xxhash64(0, {hash_args}), 'low', xxhash64(1, {hash_args}))"
    )


def fingerprint(columns: Sequence[str]) -> Column:
    return compute_fingerprint([quote_identifier(name) for name in columns])
