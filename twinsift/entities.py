"""Entity definitions for record matching, including the two built-in domains and their thresholds."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from twinsift.sources.schemas import column_names

# Similarity thresholds at which every report counts duplicates.
REPORT_THRESHOLDS = (
    0.75,
    0.80,
    0.85,
    0.90,
    0.91,
    0.92,
    0.93,
    0.94,
    0.95,
    0.96,
    0.97,
    0.98,
    0.99,
)
# Number of search results (top k) per record. One of them is normally the record itself.
DEFAULT_NUM_RESULTS = 4


def validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A threshold lies above 0 and at most at 1, not at {threshold}"
        )


def validate_num_results(num_results: int) -> None:
    if num_results < 1:
        raise ValueError(f"The number of results must be positive, not {num_results}")


@dataclass(frozen=True)
class Entity:
    """A table whose records are searched for duplicates.

    Attributes:
        name: The table's name in every layer.
        key: The primary key column.
        exclude: Columns excluded from the concatenated text, as a sequence or a comma-separated string.
        exclusion: ``exact`` excludes the named columns. ``contained`` also excludes any column whose
            name is a substring of an excluded name, such as ``location_id`` in ``address_location_id``.
        threshold: The minimum similarity score for two records to count as duplicates.
        parent: The parent table that ``owner`` references.
        owner: The foreign key column of a child table.
        match_column: The join key between gold rows and their candidates. Defaults to the primary key.
        source: An existing table or view to read instead of the bronze table.
    """

    name: str
    key: str
    exclude: Sequence[str] | str = ()
    exclusion: Literal["exact", "contained"] = "exact"
    threshold: float | None = None
    parent: str | None = None
    owner: str | None = None
    match_column: str | None = None
    source: str | None = None

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z]\w*", self.name or "", re.ASCII):
            raise ValueError(
                f"An entity name takes letters, digits and underscores, not {self.name!r}"
            )
        if not self.key:
            raise ValueError(f"{self.name} needs a primary key")
        if self.exclusion not in ("exact", "contained"):
            raise ValueError(
                f"Exclusion is 'exact' or 'contained', not {self.exclusion!r}"
            )
        if self.threshold is not None:
            validate_threshold(self.threshold)
        excluded_columns = (
            self.exclude.split(",") if isinstance(self.exclude, str) else self.exclude
        )
        object.__setattr__(self, "exclude", tuple(excluded_columns))

    def content_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the ``columns`` that are not excluded. Exclusions are case-sensitive; unknown names are ignored."""
        if self.exclusion == "contained":
            return [
                column
                for column in columns
                if not any(column in name for name in self.exclude)
            ]
        return [column for column in columns if column not in self.exclude]

    def ignoring(self, *columns: str) -> Entity:
        """Return a copy of this entity with additional columns excluded."""
        return replace(self, exclude=(*self.exclude, *columns))


def _make_customer_child(name: str, threshold: float) -> Entity:
    key = column_names(name)[0]
    return Entity(
        name,
        key,
        exclude=(key, "customer_id"),
        threshold=threshold,
        parent="customer_profiles",
        owner="customer_id",
        match_column="customer_id",
    )


def _make_provider_child(name: str, threshold: float) -> Entity:
    key = column_names(name)[0]
    return Entity(
        name,
        key,
        exclude=(key, "provider_id"),
        exclusion="contained",
        threshold=threshold,
        parent="providers",
        owner="provider_id",
    )


CUSTOMERS = Entity(
    "customer_profiles",
    "customer_id",
    ("customer_id", "created_date", "last_updated_date"),
    threshold=0.95,
)
ADDRESSES = _make_customer_child("customer_addresses", 0.92)
CONTACTS = _make_customer_child("customer_contacts", 0.91)
PREFERENCES = _make_customer_child("customer_preferences", 0.90)
TRANSACTIONS = _make_customer_child("customer_transactions", 0.93)

PROVIDERS = Entity(
    "providers", "provider_id", ("provider_id",), "contained", threshold=0.95
)
SPECIALITIES = _make_provider_child("provider_specialities", 0.90)
LICENSES = _make_provider_child("provider_licenses", 0.85)
AFFILIATIONS = _make_provider_child("provider_affiliations", 0.92)
LOCATIONS = _make_provider_child("provider_locations", 0.88)
PROVIDER_CONTACTS = _make_provider_child("provider_contacts", 0.91)
NETWORKS = _make_provider_child("provider_networks", 0.93)
EMPLOYMENT = _make_provider_child("provider_employment", 0.87)
EDUCATION = _make_provider_child("provider_education", 0.89)
METRICS = _make_provider_child("provider_metrics", 0.94)
IDENTIFIERS = _make_provider_child("provider_identifiers", 0.96)
DIGITAL_PRESENCE = _make_provider_child("provider_digital_presence", 0.97)

CUSTOMER_DOMAIN = (CUSTOMERS, ADDRESSES, CONTACTS, PREFERENCES, TRANSACTIONS)
# Contacts are loaded and have a threshold, but are excluded from duplicate detection by default.
SEARCHED_CUSTOMER_ENTITIES = (CUSTOMERS, ADDRESSES, PREFERENCES, TRANSACTIONS)

PROVIDER_DOMAIN = (
    PROVIDERS,
    SPECIALITIES,
    LICENSES,
    AFFILIATIONS,
    LOCATIONS,
    PROVIDER_CONTACTS,
    NETWORKS,
    EMPLOYMENT,
    EDUCATION,
    METRICS,
    IDENTIFIERS,
    DIGITAL_PRESENCE,
)
# Provider tables that are present in every input dataset.
CORE_PROVIDER_ENTITIES = (PROVIDERS, LOCATIONS, IDENTIFIERS)
CORE_ENTITIES = CUSTOMER_DOMAIN + CORE_PROVIDER_ENTITIES

BUILT_IN = {entity.name: entity for entity in CUSTOMER_DOMAIN + PROVIDER_DOMAIN}
