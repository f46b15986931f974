"""Derive default child rows from the customer table: backfilled contacts and initial preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinsift.entities import CONTACTS, CUSTOMERS, PREFERENCES
from twinsift.functions.picks import pick_round_robin
from twinsift.operators.numbering import with_surrogate_keys, with_row_number
from twinsift.plans.setup import create_tables
from twinsift.scratch import materialize
from twinsift.sources.inputs import read_input
from twinsift.sources.target import Target, resolve_target

# Preference type -> (stride, values), in round-robin order. Row p gets values[(stride * p - 1) % len(values)].
DEFAULT_PREFERENCES = {
    "Email_Marketing": (1, ("Daily", "Weekly", "Monthly")),
    "SMS_Alerts": (1, ("Security",)),
    "Push_Notifications": (5, ("All", "Recommendations", "Reminders")),
    "Language": (7, ("EN", "ES", "FR", "DE")),
    "Contact_Time": (1, ("Evening",)),
}


def default_contacts(customers: DataFrame) -> DataFrame:
    """Build one contact per customer from their email, falling back to their phone, then to a placeholder email."""
    return customers.selectExpr(
        "customer_id",
        "if(email IS NULL AND phone IS NOT NULL, 'Phone', 'Email') AS contact_type",
        "coalesce(lower(email), phone, concat('user', customer_id, '@example.com')) AS contact_value",
    )


def default_preferences(customers: DataFrame) -> DataFrame:
    """Assign one preference per customer, round-robin by ``row_position`` in key order."""
    values = [
        pick_round_robin(choices, f"{stride} * row_position - 1")
        for stride, choices in DEFAULT_PREFERENCES.values()
    ]
    return with_row_number(
        customers.select("customer_id"), ["customer_id"], "row_position"
    ).select(
        "*",
        pick_round_robin(list(DEFAULT_PREFERENCES), "row_position - 1").alias(
            "preference_type"
        ),
        pick_round_robin(values, "row_position - 1").alias("preference_value"),
        lit(True).alias("opted_in"),
    )


def backfill_customer_contacts(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Append a default contact for every customer without one, and return the appended rows."""
    contacts = resolve_target(spark, target).table("bronze", CONTACTS.name)
    if not contacts.exists():
        contacts.overwrite(read_input(spark, data_dir, CONTACTS.name))
    ids_with_contact = contacts.read().select("customer_id").distinct()
    customers_without_contact = read_input(spark, data_dir, CUSTOMERS.name).join(
        ids_with_contact, "customer_id", "left_anti"
    )
    new_contacts = materialize(
        with_surrogate_keys(
            default_contacts(customers_without_contact), CONTACTS.key, contacts.read()
        )
    )
    contacts.append(new_contacts)
    return new_contacts


def assign_default_preferences(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Append one default preference for every customer, and return the assignments."""
    target = resolve_target(spark, target)
    create_tables(target, [PREFERENCES])
    preferences = target.table("bronze", PREFERENCES.name)
    assignments = default_preferences(read_input(spark, data_dir, CUSTOMERS.name))
    preferences.append(
        with_surrogate_keys(
            assignments.drop("row_position"), PREFERENCES.key, preferences.read()
        )
    )
    return assignments
