"""Small input tables for tests. All names, numbers, addresses and deliberately invalid values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from twinsift.functions.text import terms
from twinsift.scratch import materialize
from twinsift.sources.schemas import SCHEMAS, column_names, column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
EXTRA_SCHEMAS = {
    "embeddings": [("vec_id", "bigint"), ("embedding", "array<float>")],
    "documents": [
        ("doc_id", "bigint"),
        ("text", "string"),
        ("lang", "string"),
        ("n_chars", "bigint"),
    ],
}
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "  ",
    "?!",
    "\tZo\xeb\n",
    "Zoë",
    "ИВАН",
    "タナカ",
    "a\xa0b",
    "𝒜lpha, beta,,BETA ",
]
HOT_OWNER_ID = 1


def write_table(data_dir, table_name, rows, part=None):
    """Write rows to ``<table_name>.parquet``, or to a part file in that directory if ``part`` is given."""
    columns = (
        column_types(table_name) if table_name in SCHEMAS else EXTRA_SCHEMAS[table_name]
    )
    path = Path(
        data_dir,
        f"{table_name}.parquet",
        *([] if part is None else [f"part-{part}.parquet"]),
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_table(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def create_terms_df(spark, bags):
    """Create a DataFrame with ``id`` and ``terms`` columns from token counts keyed by ID."""
    texts = pa.table(
        {"id": list(bags), "text": [" ".join(bag.elements()) for bag in bags.values()]}
    )
    return materialize(
        spark.createDataFrame(texts).select("id", terms("text").alias("terms"))
    )


def word(rng):
    return "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))


def _generate_value(rng, column, data_type):
    if data_type == "date":
        return rng.choice(
            [None, date(1900, 1, 1), date(2020, 1, 1) + timedelta(rng.randrange(400))]
        )
    if data_type == "boolean":
        return rng.choice([True, True, False, None])
    if data_type == "int":
        return rng.choice([None, 0, rng.randrange(10**6)])
    if data_type == "float":
        return rng.choice(
            [
                None,
                0.0,
                -0.0,
                9.99,
                9.99,
                -0.125,
                50.0,
                float("nan"),
                rng.randrange(10**5) / 100,
            ]
        )
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TEXTS)
    if column.endswith(("type", "status", "gender", "method", "country")):
        return rng.choice(["Open", "open", "On hold"])
    if column == "phone" or (column == "contact_value" and rng.random() < 0.5):
        return rng.choice(
            ["000-000-0000", "555-01", f"+1 (555) 010-{rng.randrange(150):04}"]
        )
    if column in ("email", "contact_value"):
        return (
            rng.choice([f"{word(rng)}.{word(rng)}", f" Box{rng.randrange(60)}"])
            + "@mail.example"
        )
    if column in ("npi_number", "identifier_value", "postal_code"):
        return rng.choice(["00-00", f"{rng.randrange(25):04}"])
    return " ".join(word(rng) for _ in range(rng.randint(1, 4)))


def _perturb_row(rng, row):
    """Return a copy of the row with a typo, case change, null or extra word in one string column."""
    column = rng.choice(
        [name for name, value in row.items() if isinstance(value, str)] or [None]
    )
    if column is None:
        return dict(row)
    text = row[column]
    return row | {
        column: rng.choice(
            [text[1:], "x" + text, text.upper(), None, f"{text} {word(rng)}"]
        )
    }


def generate_entity_rows(rng, table_name, owner_ids=None):
    key_field, *columns = column_types(table_name)
    owner_col = columns.pop(0)[0] if owner_ids else None
    text_col = next(column for column, data_type in columns if data_type == "string")
    rows = []
    for _ in range(40):
        cluster = [
            {
                column: _generate_value(rng, column, data_type)
                for column, data_type in columns
            }
        ]
        if owner_col:
            cluster[0][owner_col] = rng.choice(
                [HOT_OWNER_ID, HOT_OWNER_ID, None, 987654, *rng.sample(owner_ids, 6)]
            )
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            duplicate = rng.choice(
                [
                    dict(cluster[-1]),
                    _perturb_row(rng, cluster[-1]),
                    _perturb_row(rng, cluster[0]),
                ]
            )
            cluster.append(
                duplicate
                | (
                    {owner_col: rng.choice(owner_ids)}
                    if owner_col and rng.random() < 0.3
                    else {}
                )
            )
        rows += cluster
    hot_key_row = {owner_col: HOT_OWNER_ID} if owner_col else {}
    words = [word(rng) for _ in range(400)]
    chain_rows = [
        hot_key_row | {text_col: " ".join(words[start : start + 24])}
        for start in range(12)
    ]
    proportional_rows = [
        hot_key_row | {text_col: "tick tock " * repeats}
        for repeats in (1, 2, 2, 3, 1, 4)
    ]
    duplicates = [
        rows[0]
        | (
            {owner_col: rng.choice([HOT_OWNER_ID, *owner_ids[:30]])}
            if owner_col
            else {}
        )
        for _ in range(60)
    ]
    rows += [
        *chain_rows,
        *proportional_rows,
        *duplicates,
        *[hot_key_row] * 5,
        {text_col: "?!"},
        {text_col: " ".join(words)},
    ]
    ids = [
        HOT_OWNER_ID,
        -5,
        0,
        2**40,
        *rng.sample(range(2, 3 * len(rows)), len(rows) - 4),
    ]
    rng.shuffle(ids)
    return [
        dict.fromkeys(column_names(table_name)) | row | {key_field[0]: record_id}
        for record_id, row in zip(ids, rows)
    ]


def _generate_changes(rng, customers):
    ids = [row["customer_id"] for row in customers[::3]] + list(range(5000, 5025))
    changes = []
    for change_id in rng.sample(range(1000), 140):
        change_type, customer_id = rng.choice(
            ["insert", "update", "delete", "DELETE"]
        ), rng.choice(ids)
        existing_rows = [row for row in customers if row["customer_id"] == customer_id]
        record = rng.choice(
            [
                *existing_rows,
                rng.choice(customers),
                _perturb_row(rng, rng.choice(customers)),
            ]
        )
        changed_at = datetime(2026, 1, 1, 23, 30, tzinfo=timezone.utc) + timedelta(
            hours=rng.randrange(72)
        )
        cdc_metadata = {
            "change_id": change_id,
            "customer_id": customer_id,
            "change_type": change_type,
            "changed_at": changed_at,
        }
        changes.append(({} if change_type == "delete" else record) | cdc_metadata)
    return changes + rng.sample(changes, 20)


def _generate_reviews(rng, customers):
    ids = [row["customer_id"] for row in customers] + [987654]
    reviews = []
    for review_id in range(260):
        index = rng.randrange(len(ids))
        pair = [ids[index], ids[index - rng.choice([0, 1, 1, 1, 2, 3, 50])]]
        rng.shuffle(pair)
        is_match = rng.choice([True, True, False, False, None])
        reviews.append(
            {
                "review_id": review_id,
                "left_id": pair[0],
                "right_id": pair[1],
                "is_match": is_match,
            }
        )
    return reviews


def _generate_licenses(rng):
    numbers = [None, "", " 12 ", "12", "12.0", "0012", "2147483647"] * 6
    numbers += [
        "2147483648",
        "12.5",
        "12.00",
        "-1",
        "+1",
        "1e3",
        "n/a",
        "12\n",
        "\t12",
        "١٢",
        "9" * 30,
    ]
    dates = [None, " ", "2024-02-29", " 2024-02-29", "0001-01-01", "9999-12-31"] * 9
    dates += [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "29/02/2024",
        "2024-02-29T00",
        "2024-02-29\n",
        "2024-13-01",
    ]
    rows = [
        {
            "provider_id": rng.choice([None, 1]),
            "license_type": rng.choice([None, "", " General "]),
            **{
                name: rng.choice(numbers)
                for name in ("license_number", "certification_number")
            },
            **{
                name: rng.choice(dates)
                for name in ("effective_date", "expiration_date", "verification_date")
            },
        }
        for _ in range(90)
    ]
    return [
        rng.choice(rows) | {"batch_name": rng.choice(["a", "B", "é", "z"])}
        for _ in range(260)
    ]


def _generate_vectors(rng, key_col, ids):
    vectors = []
    while len(vectors) < len(ids) - 20:
        centroid = [rng.gauss(0, 1) for _ in range(64)]
        vectors += [
            [value + rng.gauss(0, 0.15) for value in centroid]
            for _ in range(rng.choice([1, 1, 3]))
        ]
    first = vectors[0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        first[:63],
        *[[value, *first[1:]] for value in (None, float("nan"), float("inf"))],
    ]
    signed_zero_vectors = [[zero, *first[1:]] for zero in (0.0, -0.0)]
    vectors = [
        *invalid_vectors,
        *signed_zero_vectors,
        *[first] * 6,
        [2 * value for value in first],
        [-value for value in first],
        *vectors,
    ]
    return [
        {key_col: record_id, "embedding": vector}
        for record_id, vector in zip(ids, vectors)
    ]


def odd_tables():
    rng = random.Random(7)
    customers = generate_entity_rows(rng, "customer_profiles")
    providers = generate_entity_rows(rng, "providers")
    customer_ids = [row["customer_id"] for row in customers]
    provider_ids = [row["provider_id"] for row in providers]
    owner_ids_by_table = {
        f"customer_{name}": customer_ids
        for name in ("addresses", "contacts", "preferences", "transactions")
    }
    owner_ids_by_table |= {
        f"provider_{name}": provider_ids for name in ("locations", "identifiers")
    }
    return {
        "customer_profiles": customers,
        "providers": providers,
        **{
            name: generate_entity_rows(rng, name, owner_ids)
            for name, owner_ids in owner_ids_by_table.items()
        },
        "customer_changes": _generate_changes(rng, customers),
        "match_reviews": _generate_reviews(rng, customers),
        "license_intake": _generate_licenses(rng),
        "provider_vectors": _generate_vectors(
            rng, "provider_id", [*provider_ids[:9], -987654, *provider_ids[9:]]
        ),
        "embeddings": _generate_vectors(rng, "vec_id", provider_ids),
        "documents": [
            {"doc_id": row["customer_id"], "text": row["first_name"]}
            for row in customers
        ],
    }
