"""Round-robin selection and sampling. Sampling hashes the row key, so it is deterministic across task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, get, lit


def pick_round_robin(choices: Sequence, index_expr: str) -> Column:
    """Return the choice at the zero-based index given by the SQL expression ``index_expr``, wrapping around."""
    return get(
        array(*map(lit, choices)), expr(f"int(pmod({index_expr}, {len(choices)}))")
    )


def in_sample(key: str, fraction: float) -> str:
    """Return a SQL predicate that samples about ``fraction`` of the keys, regardless of row order or partitioning."""
    return f"abs(xxhash64({key}, 'sample') / pow(2, 63)) <= {fraction}D"
