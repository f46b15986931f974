"""Load licences delivered as text: parse valid rows and quarantine the rest with a rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, when

from twinsift.entities import LICENSES
from twinsift.functions.keys import fingerprint
from twinsift.functions.parsing import is_not_blank, parse_date, parse_int
from twinsift.operators.frames import anti_join_by_key, union_all
from twinsift.operators.numbering import with_surrogate_keys
from twinsift.parallel import run_concurrently
from twinsift.scratch import materialize
from twinsift.sources.inputs import read_validated_input
from twinsift.sources.schemas import column_names
from twinsift.sources.tables import BatchTable
from twinsift.sources.target import Target, resolve_target

INTAKE_TABLE = "license_intake"
LICENSE_COLUMNS = column_names(LICENSES.name)[1:]
NUMBER_COLUMNS = ("license_number", "certification_number")
DATE_COLUMNS = ("effective_date", "expiration_date", "verification_date")
COLUMN_PARSERS = dict.fromkeys(NUMBER_COLUMNS, parse_int) | dict.fromkeys(
    DATE_COLUMNS, parse_date
)
BAD_NUMBER, BAD_DATE = "bad number", "bad date"


def _reject_reason() -> Column:
    """Return a row's validation errors, such as 'bad date in effective_date', or an empty string if valid."""
    errors = [
        when(
            is_not_blank(name) & isnull(parse(name)),
            f"{BAD_DATE if name in DATE_COLUMNS else BAD_NUMBER} in {name}",
        )
        for name, parse in COLUMN_PARSERS.items()
    ]
    return concat_ws("; ", *errors)


def split_valid_and_rejected(intake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with parsed types, and the rejected rows unchanged with their ``reject_reason``."""
    validated = intake.withColumn("reject_reason", _reject_reason())
    valid = validated.filter("reject_reason = ''").drop("reject_reason")
    parsed = valid.withColumns(
        {name: parse(name) for name, parse in COLUMN_PARSERS.items()}
    )
    return parsed, validated.filter("reject_reason != ''")


def streamed_licenses(target: Target) -> BatchTable:
    """Return the staging table of keyed rows from the intake stream, tagged with their ``batch_name``."""
    return target.batch_table("bronze", "streamed_licenses")


def assign_license_keys(target: Target, licenses: DataFrame) -> DataFrame:
    """Assign surrogate keys above all existing ones, including those a stopped stream has not yet moved to bronze."""
    tables = (target.table("bronze", LICENSES.name), streamed_licenses(target))
    existing_keys = union_all(
        table.read().select(LICENSES.key) for table in tables if table.exists()
    )
    return with_surrogate_keys(licenses, LICENSES.key, existing_keys)


def append_licenses(
    target: Target, intake: DataFrame, skip_loaded: bool = False
) -> None:
    """Append all valid rows, including duplicates, to the bronze licence table with new surrogate keys.

    With ``skip_loaded``, only the occurrences of a row that are not yet loaded are appended.
    """
    valid, rejected = split_valid_and_rejected(intake)
    valid = valid.select(*LICENSE_COLUMNS)
    bronze = target.table("bronze", LICENSES.name)
    quarantine = target.table("bronze", "license_quarantine")
    quarantine.create(rejected.schema)
    if skip_loaded:
        valid = valid.exceptAll(bronze.read().drop(LICENSES.key))
        rejected = rejected.exceptAll(quarantine.read())
    run_concurrently(
        target.spark,
        lambda: bronze.append(assign_license_keys(target, valid)),
        lambda: quarantine.append(rejected),
    )


def merge_licenses(target: Target, intake: DataFrame) -> DataFrame:
    """Upsert complete batches into the table of distinct licences and return that table.

    Each (licence, batch) pair is stored once, and the rows for the incoming licences are recomputed
    from those pairs. This makes every step idempotent and the result independent of batch order.
    """
    valid, rejected = split_valid_and_rejected(intake)
    occurrences = target.batch_table("silver", "license_sightings")
    licenses = target.keyed_table("silver", "distinct_licenses", ["license_key"])
    incoming = materialize(
        valid.distinct().withColumn("license_key", fingerprint(LICENSE_COLUMNS))
    )
    run_concurrently(
        target.spark,
        lambda: _append_new_rows(occurrences, incoming, ["license_key", "batch_name"]),
        lambda: _append_new_rows(
            target.batch_table("silver", "license_quarantine"),
            rejected.withColumn("row_key", fingerprint(intake.columns)),
            ["row_key"],
        ),
    )
    licenses.merge(
        occurrences.read()
        .join(incoming.select("license_key"), "license_key", "left_semi")
        .groupBy("license_key", *LICENSE_COLUMNS)
        .agg(
            F.min("batch_name").alias("first_batch"),
            F.max("batch_name").alias("last_batch"),
            count("*").alias("batch_count"),
        )
    )
    return licenses.read().drop("license_key")


def _append_new_rows(table: BatchTable, df: DataFrame, key_columns: list[str]) -> None:
    table.append(
        anti_join_by_key(df, table.read(), key_columns) if table.exists() else df
    )


def license_merge_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Load the licence intake idempotently, deduplicating repeated rows and resent batches."""
    return merge_licenses(
        resolve_target(spark, target),
        read_validated_input(spark, data_dir, INTAKE_TABLE),
    )
