"""Column expressions for converting records to text and tokenizing it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    xxhash64,
)

# Tokens are runs of Unicode letters and the digits 0-9. No Unicode normalization is applied.
TOKEN_PATTERN = r"[\p{L}0-9]+"
TOKEN_SEPARATOR_PATTERN = r"[^\p{L}0-9]+"


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def format_float(name: str) -> Column:
    """Format a 32-bit float column as the shortest string that round-trips.

    A plain cast does this for ordinary magnitudes, but older Java versions emit extra digits in
    scientific notation, which would make a record's text depend on the cluster.
    """
    value = quote_identifier(name)
    candidates = [
        f"format_string('%.{decimals}e', double({value}))" for decimals in range(1, 9)
    ]
    shortest = " ".join(
        f"WHEN float({candidate}) = {value} THEN {candidate}"
        for candidate in candidates
    )
    return expr(f"""
        CASE WHEN abs({value}) BETWEEN 1e7 AND 1e39 OR abs({value}) BETWEEN 1e-46 AND 1e-3
             THEN regexp_replace(CASE {shortest} END, 'e[+]?(-?)0?', 'E$1')
             ELSE string({value}) END""")


def cast_columns_to_string(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cast columns to strings. Dates become yyyy-mm-dd, booleans become true or false, and nulls stay null."""
    dtypes = dict(df.dtypes)
    return [
        (
            format_float(name)
            if dtypes[name] == "float"
            else expr(f"string({quote_identifier(name)})")
        )
        for name in columns
    ]


def concat_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate columns with commas, skipping nulls but keeping empty strings."""
    return concat_ws(",", *cast_columns_to_string(df, columns))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def terms(text: Column | str) -> Column:
    """Return a canonical bag of words: the sorted 64-bit token hashes, including duplicates."""
    return sort_array(transform(tokens(text), lambda token: xxhash64(token)))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase text and keep only letters and digits. Return null if none remain."""
    return nullif(regexp_replace(lower(text), TOKEN_SEPARATOR_PATTERN, ""), lit(""))


def digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list and trim spaces from each item, preserving empty items."""
    return transform(split(text, ","), lambda item: trim(item))


def trigram_terms(text: Column | str) -> Column:
    """Return the sorted hashes of the text's distinct trigrams (substrings of three code points)."""
    trigrams = regexp_extract_all(text, lit("(?s)(?=(...))."), 1)
    return sort_array(
        array_distinct(transform(trigrams, lambda trigram: xxhash64(trigram)))
    )
