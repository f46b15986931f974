from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.expected import (
    components,
    matching_pairs,
    collect_row_counts,
    build_token_bags,
    tokenize_value,
)
from tests.made_up import read_table
from twinsift.entities import CUSTOMERS
from twinsift.plans.history import customer_version_history
from twinsift.plans.households import customer_households
from twinsift.sources.schemas import column_names

CUSTOMER_FIELDS = column_names(CUSTOMERS.name)[1:]


def test_version_history_matches_change_feed_replay(spark, target, odd_tables):
    initial_rows = [
        row | {"change_id": None, "change_type": None}
        for row in read_table(odd_tables, CUSTOMERS.name)
    ]
    changes = {
        change["change_id"]: change
        for change in read_table(odd_tables, "customer_changes")
    }
    versions, current_states = defaultdict(list), {}
    for change in [*initial_rows, *map(changes.get, sorted(changes))]:
        key = change["customer_id"]
        state = (
            None
            if change["change_type"] == "delete"
            else [change[name] for name in CUSTOMER_FIELDS]
        )
        if state != current_states.get(key):
            if current_states.get(key):
                versions[key][-1][-2:] = change["change_id"], (
                    "update" if state else "delete"
                )
            if state:
                versions[key].append(
                    [
                        key,
                        len(versions[key]) + 1,
                        *state,
                        change["change_id"],
                        None,
                        None,
                    ]
                )
            current_states[key] = state
    expected = Counter(
        tuple(version)
        for customer_versions in versions.values()
        for version in customer_versions
    )
    assert (
        collect_row_counts(customer_version_history(spark, odd_tables, target))
        == expected
    )
    assert (
        collect_row_counts(target.table("silver", "customer_history").read())
        == expected
    )


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_households_match_brute_force(spark, target, request, tables):
    input_dir = request.getfixturevalue(tables)
    bags = build_token_bags(read_table(input_dir, CUSTOMERS.name), CUSTOMERS)
    match_edges = list(matching_pairs(bags, CUSTOMERS.threshold))
    ids_by_address = defaultdict(list)
    for row in read_table(input_dir, "customer_addresses"):
        line_1, line_2, postal_code = (
            "".join(tokenize_value(row[name]))
            for name in ("address_line_1", "address_line_2", "postal_code")
        )
        if row["is_primary"] and row["customer_id"] in bags and line_1 and postal_code:
            ids_by_address[line_1 + line_2, postal_code].append(row["customer_id"])
    person_ids = components(bags, match_edges)
    household_ids = components(
        bags,
        match_edges
        + [pair for keys in ids_by_address.values() for pair in pairwise(keys)],
    )
    person_counts = Counter(household_ids[key] for key in set(person_ids.values()))
    record_counts = Counter(household_ids.values())
    expected = Counter(
        (
            key,
            person_ids[key],
            household_ids[key],
            person_counts[household_ids[key]],
            record_counts[household_ids[key]],
        )
        for key in bags
    )
    assert collect_row_counts(customer_households(spark, input_dir, target)) == expected
    assert (
        collect_row_counts(target.table("gold", "customer_households").read())
        == expected
    )
