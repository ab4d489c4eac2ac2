"""Small shop datasets for tests. All names, IDs and corrupted values are synthetic."""

import csv
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from basketlens.sources.layouts import LAYOUTS
from basketlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = (
    "",
    " padded ",
    "NA",
    "null",
    "one, two",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in a break\n",
    "#hash",
    "\ttab",
    "Żółć 商店 🛒",
)


def make_transaction(
    transaction_id,
    customer_id,
    product_id,
    timestamp,
    quantity,
    value,
    price=1.0,
    loaded=None,
) -> tuple:
    """Build a ``shop_transactions`` row. The load date defaults to the transaction date."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    loaded = loaded or (timestamp.date() if timestamp else date(2024, 1, 1))
    return (
        transaction_id,
        customer_id,
        product_id,
        timestamp,
        quantity,
        value,
        price,
        loaded,
    )


# C1 buys before and after midnight, C2 and C3 have identical purchases, C4 buys once, and C5 has the outlier, which
# is also the latest sale. C6 buys only an unknown product, C7 has no transactions, and C9 has no customer record.
SMALL_SHOP = {
    "shop_customers": [
        (f"C{number}", f"Name {number}", region, datetime(2023, number, 1))
        for number, region in enumerate(
            ["Asia", "Europe", "Europe", "Asia", "Americas", "Asia", "Africa"], 1
        )
    ],
    "shop_products": [
        ("P1", "Novel", "Books", 10.0),
        ("P2", "Lamp", "Home Decor", 20.0),
        ("P3", "Speaker", "Electronics", 50.0),
        ("P4", "Kite", "Toys", 15.0),
    ],
    "shop_transactions": [
        make_transaction("T01", "C1", "P1", "2024-01-01 23:00", 1, 10.0),
        make_transaction("T02", "C1", "P2", "2024-01-02 01:00", 2, 40.0),
        make_transaction("T03", "C2", "P1", "2024-01-10 12:00", 2, 20.0),
        make_transaction("T04", "C2", "P3", "2024-03-10 12:00", 1, 50.0),
        make_transaction("T05", "C3", "P1", "2024-01-10 12:00", 2, 20.0),
        make_transaction("T06", "C3", "P3", "2024-03-10 12:00", 1, 50.0),
        make_transaction("T07", "C4", "P2", "2024-03-30 18:00", 3, 60.0),
        make_transaction("T08", "C5", "P3", "2024-01-15 09:00", 1, 50.0),
        make_transaction("T09", "C5", "P3", "2024-03-31 06:00", 20, 1000.0),
        make_transaction("T10", "C6", "P9", "2024-03-01 00:00", 1, 30.0),
        make_transaction("T11", "C9", "P1", "2024-01-20 08:00", 3, 30.0),
        make_transaction("T12", "C9", "P2", "2024-03-20 08:00", 1, 20.0),
    ],
}


def generate_dirty_shop() -> dict[str, list[tuple]]:
    """Generate a shop dataset with data quality issues.

    Includes nulls, duplicate and unknown IDs, refunds, customers with identical purchases,
    and a skewed product key that accounts for about a third of the transactions.
    """
    rng = random.Random(7)

    def maybe_corrupt(value, *replacements):
        return value if rng.random() < 0.92 else rng.choice([None, *replacements])

    customer_ids = [f"C{number:02d}" for number in range(60)] + [
        "",
        " C01",
        "c01",
        "NA",
        "Ａ",
        "🛒",
    ]
    product_ids = [f"P{number:02d}" for number in range(30)] + [""]
    categories = [
        "Garden",
        "garden",
        "Garden ",
        "a.b",
        "recency",
        "it's `odd`",
        "",
        "Café, Bar",
    ]
    regions = ["North", "North", "South", "south", "East, Upper", "", "NA"]
    signup_dates = [datetime(year, 5, 1) for year in range(2020, 2024)]
    customers = [
        (
            maybe_corrupt(customer_id),
            maybe_corrupt(rng.choice(EDGE_CASE_TEXTS)),
            maybe_corrupt(rng.choice(regions)),
            maybe_corrupt(signup_dates[n % 4]),
        )
        for n, customer_id in enumerate(customer_ids + rng.choices(customer_ids, k=12))
    ]
    products = [
        (
            maybe_corrupt(product_id),
            maybe_corrupt(rng.choice(EDGE_CASE_TEXTS)),
            maybe_corrupt(rng.choice(categories)),
            maybe_corrupt(9.5, math.nan),
        )
        for product_id in product_ids + rng.choices(product_ids, k=8) + ["P00"]
    ]
    products.append(("P98", "Never sold", "Showroom", 1.0))

    transactions = []
    for number in range(700):
        timestamp = datetime(2023, 6, 1) + timedelta(
            seconds=rng.uniform(0, 400 * 86_400)
        )
        quantity = rng.choice([1, 1, 1, 2, 2, 3, 4, -1, 0, 1, 2, 3, 40])
        price = rng.randrange(100, 6_000) / 100
        transactions.append(
            make_transaction(
                maybe_corrupt(f"T{number // 2}"),
                maybe_corrupt(
                    customer_ids[-int(len(customer_ids) * rng.random() ** 2)],
                    "stranger",
                ),
                maybe_corrupt(
                    "P00" if number % 3 == 0 else rng.choice(product_ids), "unlisted"
                ),
                maybe_corrupt(
                    timestamp, datetime(1970, 1, 1), datetime(2023, 10, 1, 0, 30)
                ),
                maybe_corrupt(quantity),
                maybe_corrupt(
                    round(quantity * price, 2), math.nan, math.inf, -math.inf
                ),
                maybe_corrupt(price, math.nan),
                timestamp.date() + timedelta(days=rng.choice([1, 1, 1, 45])),
            )
        )
    transactions += transactions[:10]
    transactions += [
        make_transaction(f"K{n}", f"clone{n}", "P00", "2024-03-03 10:00", 1, 12.99)
        for n in range(7)
    ]
    transactions += [
        make_transaction("X1", "undated", "P01", None, 1, 5.0),
        make_transaction("X2", "refunds", "P00", "2024-02-01", -1, -12.99),
        make_transaction(None, "blank", "P02", "2024-02-02", None, None),
        make_transaction("X3", None, "P03", "2024-08-01 12:00", 1, 7.0),
    ]

    dates = [
        "2026-01-05",
        " 2026-01-05 10:30 ",
        "2026-01-05T10:30:59",
        "2023-10-01 00:30:00.25",
        "NA",
        "",
        None,
    ]
    numbers = [
        "2",
        "2.0",
        "+3",
        "001",
        "4.5E+00",
        " 1 ",
        ".5",
        "900",
        "-700",
        "NaN",
        None,
    ]

    def sample_field(valid_values: list, invalid_values: list, batch: int):
        return (
            rng.choice(invalid_values)
            if batch < 3 and rng.random() < 0.1
            else rng.choice(valid_values)
        )

    invalid_dates = ["2026-02-30", "01/02/2026", "2026", " "]
    invalid_numbers = ["1d", "1,299.00", "$5", "1e999", "nan"]
    staged_customers = [
        (
            n,
            n % 9,
            maybe_corrupt(rng.choice([*customer_ids[:15], "new1", "new2"]), "NULL"),
            rng.choice(EDGE_CASE_TEXTS),
        )
        + (maybe_corrupt("West", "N/A"), sample_field(dates, invalid_dates, n % 9 - 1))
        for n in range(80)
    ]
    staged_transactions = [
        (
            n,
            n % 8,
            maybe_corrupt(f"S{n}", "NA"),
            maybe_corrupt(" C01", ""),
            maybe_corrupt("P00", "null"),
            sample_field(dates, invalid_dates, n % 8),
        )
        + tuple(sample_field(numbers, invalid_numbers, n % 8) for _ in range(3))
        for n in range(240)
    ]
    return {
        "shop_customers": customers,
        "shop_products": products,
        "shop_transactions": transactions,
        "staged_customers": staged_customers,
        "staged_transactions": staged_transactions,
    }


def create_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table from the rows using the named shop table's schema."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.table(
        {
            column: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (column, dtype) in enumerate(columns)
        }
    )


def write_shop(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the shop tables as Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_file_atomically(folder: Path, name: str, rows: Sequence[tuple]) -> None:
    """Add a part file to a table directory atomically, as streaming file sources require."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_csv_shop(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the three CSV files in the Excel dialect with a UTF-8 BOM and the columns in reverse order."""
    folder.mkdir(exist_ok=True)
    for layout in LAYOUTS:
        rows = [
            [field.header for field in layout.fields],
            *tables[f"shop_{layout.table}"],
        ]
        with open(
            folder / layout.file_name, "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file).writerows(row[: len(layout.fields)][::-1] for row in rows)
    return str(folder)


def make_point_ids(count: int) -> list[str]:
    """Generate zero-padded customer IDs that sort in row order."""
    return [f"C{number:06d}" for number in range(count)]


def create_points_df(spark: SparkSession, matrix, **columns: Sequence) -> DataFrame:
    """Create a DataFrame with one point per matrix row, in random order."""
    vectors = pa.array(list(np.asarray(matrix, dtype=float)), pa.list_(pa.float64()))
    table = pa.table(
        {
            "customer_id": pa.array(make_point_ids(len(vectors)), pa.string()),
            "vector": vectors,
            **columns,
        }
    )
    return spark.createDataFrame(
        table.take(np.random.default_rng(0).permutation(len(table)))
    )
