"""DuckDB reference queries for the licence loads."""

from twinsift.plans.licenses import DATE_COLUMNS, LICENSE_COLUMNS, NUMBER_COLUMNS

_PARSE_INT_SQL = r"if(regexp_full_match(trim({0}, ' '), '[0-9]+(\.0)?'), try_cast(trim({0}, ' ') AS INTEGER), NULL)"
_PARSE_DATE_SQL = r"""if(regexp_full_match(trim({0}, ' '), '\d\d\d\d-\d\d-\d\d') AND trim({0}, ' ') >= '0001',
               try_cast(trim({0}, ' ') AS DATE), NULL)"""
_CAST_EXPRESSIONS = {name: _PARSE_INT_SQL.format(name) for name in NUMBER_COLUMNS} | {
    name: _PARSE_DATE_SQL.format(name) for name in DATE_COLUMNS
}


def _any_invalid_sql(columns: tuple[str, ...]) -> str:
    return " OR ".join(
        f"(coalesce(trim({name}, ' '), '') <> '' AND {_CAST_EXPRESSIONS[name]} IS NULL)"
        for name in columns
    )


VALIDATED_INTAKE = f"""
    SELECT * REPLACE ({", ".join(f"{value} AS {name}" for name, value in _CAST_EXPRESSIONS.items())})
    FROM (SELECT *, {_any_invalid_sql(NUMBER_COLUMNS)} AS bad_number, {_any_invalid_sql(DATE_COLUMNS)} AS bad_date
          FROM license_intake)"""

ACCEPTED_LICENSES = f"""
    SELECT {", ".join(LICENSE_COLUMNS)} FROM ({VALIDATED_INTAKE}) WHERE NOT (bad_number OR bad_date)"""

DISTINCT_LICENSES = f"""
    SELECT {", ".join(LICENSE_COLUMNS)}, min(batch_name) AS first_batch, max(batch_name) AS last_batch,
           count(DISTINCT batch_name) AS batch_count
    FROM ({VALIDATED_INTAKE}) WHERE NOT (bad_number OR bad_date) GROUP BY ALL"""
