"""Strict parsing of input strings. Malformed values become null instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, trim

# Source systems export integers through floating-point tools, hence the optional ".0".
WHOLE_NUMBER_PATTERN = r"\A([0-9]+)(\.0)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_not_blank(text: Column | str) -> Column:
    """Return whether ``text`` is non-null and contains a non-space character."""
    return coalesce(trim(text) != "", lit(False))


def parse_int(text: Column | str) -> Column:
    return regexp_extract(trim(text), WHOLE_NUMBER_PATTERN, 1).try_cast("int")


def parse_date(text: Column | str) -> Column:
    return regexp_extract(trim(text), ISO_DATE_PATTERN, 0).try_cast("date")
