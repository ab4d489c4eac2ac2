"""Tests for joining transactions with customers and products when neither is small enough to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from basketlens.operators.sales.star import denormalize_sales


@pytest.fixture
def tables(spark):
    """Return transactions, customers and products with null, unmatched and duplicate join keys."""
    transactions = spark.range(3_000).selectExpr(
        "id % 2900 AS line",
        "string(nullif(id % 53, 7)) AS customer_id",
        "string(nullif(id % 47, 3)) AS product_id",
    )
    customers = spark.range(60).selectExpr(
        "string(nullif(id % 50, 9)) customer_id",
        "string(id) customer_name",
        "'North' region",
        "id signup_date",
    )
    products = spark.range(50).selectExpr(
        "string(nullif(id % 45, 1)) product_id",
        "string(id) product_name",
        "'Toys' category",
        "id / 2 price",
    )
    return transactions.checkpoint(), customers, products


def assert_matches_plain_join(transactions, customers, products) -> None:
    sales = denormalize_sales(transactions, customers, products)
    joined = transactions.join(customers, "customer_id").join(products, "product_id")
    expected = joined.withColumnRenamed("price", "product_price").select(sales.columns)
    assert Counter(sales.collect()) == Counter(expected.collect())


def test_transactions_are_shuffled_once_and_never_sorted(tables, no_broadcasts, capsys):
    assert_matches_plain_join(*tables)
    denormalize_sales(*tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == len(tables) and "Sort" not in plan


def test_join_is_salted_when_customer_and_product_keys_are_skewed(
    tables, no_broadcasts, tiny_tasks, capsys
):
    transactions, *lookups = tables
    hot_keys = {
        key: expr(f"if(line < 2500, '2', {key})")
        for key in ("customer_id", "product_id")
    }
    skewed_transactions = transactions.withColumns(hot_keys)
    assert_matches_plain_join(skewed_transactions, *lookups)
    denormalize_sales(skewed_transactions, *lookups).explain()
    assert "_salt_" in capsys.readouterr().out
