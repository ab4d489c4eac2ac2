"""Customer preference features: units purchased per category, with or without RFM.

Both variants are built from *purchase lines*: customer and category rows whose measures can be
aggregated in any order. A line is either one transaction or a pre-aggregated row from a stored table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    min_by,
    posexplode,
    row_number,
    struct,
)

from basketlens.functions.dates import elapsed_days, timestamp_ntz_literal
from basketlens.functions.vectors import array_literal
from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.small import collect_bounded
from basketlens.operators.sales.star import get_product_categories
from basketlens.runtime.workspace import checkpoint_with_aggregates

RFM_FEATURES = ("recency", "frequency", "monetary")

# Each category becomes a column, so apply the same limit as Spark does for pivot values.
MAX_CATEGORIES = 10_000

_RFM_AGGREGATIONS = (
    "max(last_purchase) AS last_purchase",
    "sum(frequency) AS frequency",
    "coalesce(sum(monetary), 0) AS monetary",
)


def category_lines(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(customer_id, category, units)`` for each categorized transaction with a customer ID."""
    purchases = transactions.select("customer_id", "product_id", "quantity").filter(
        "customer_id IS NOT NULL"
    )
    return salted_join(
        purchases, get_product_categories(products), "product_id"
    ).selectExpr("customer_id", "category", "coalesce(quantity, 0) * listings AS units")


def purchase_lines(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return category lines with RFM measures, including the guest and uncategorized transactions RFM needs.

    A product listed under several categories produces one line per category, but counts once towards RFM.
    """
    is_repeat = (
        row_number().over(Window.partitionBy("product_id").orderBy("category")) > 1
    )
    product_categories = get_product_categories(products).withColumn(
        "is_repeat", is_repeat
    )
    return salted_join(
        transactions, product_categories, "product_id", "left"
    ).selectExpr(
        "customer_id",
        "category",
        "coalesce(quantity, 0) * listings AS units",
        "transaction_date AS last_purchase",
        "if(is_repeat OR transaction_id IS NULL, 0L, 1L) AS frequency",
        "if(is_repeat, NULL, total_value) AS monetary",
    )


def aggregate_purchase_lines(lines: DataFrame) -> DataFrame:
    """Aggregate purchase lines to one row per customer and category."""
    return lines.groupBy("customer_id", "category").agg(
        F.sum("units").alias("units"), *map(expr, _RFM_AGGREGATIONS)
    )


def get_favourite_categories(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return each customer's ``favourite``: the category with the highest positive unit total, ties broken by name."""
    return (
        category_lines(transactions, products)
        .groupBy("customer_id", "category")
        .agg(F.sum("units").alias("units"))
        .filter("units > 0")
        .groupBy("customer_id")
        .agg(min_by("category", struct(-col("units"), "category")).alias("favourite"))
    )


@dataclass(frozen=True)
class PreferenceMatrix:
    """One row per customer with a categorized purchase; ``units`` aligns with the sold ``categories``, zero-filled."""

    rows: DataFrame
    categories: Sequence[str]

    def cells(self) -> DataFrame:
        """Return the full matrix in long format: ``(customer_id, category, units)``."""
        return self.rows.select(
            "customer_id", posexplode("units").alias("position", "units")
        ).select(
            "customer_id", get_name_at_index(self.categories).alias("category"), "units"
        )

    def wide(self) -> DataFrame:
        """Return the matrix in wide format, with one column per category, named like ``3_Garden``.

        The numeric prefix avoids case-insensitive name collisions, such as ``Garden`` and ``garden``.
        """
        wide_df = self.rows.selectExpr(
            "customer_id", *[f"units[{i}]" for i in range(len(self.categories))]
        )
        return wide_df.toDF(
            "customer_id", *[f"{i}_{name}" for i, name in enumerate(self.categories, 1)]
        )


def build_preference_matrix(
    transactions: DataFrame, products: DataFrame
) -> PreferenceMatrix:
    """Build the matrix of units purchased per customer and category."""
    products, categories = _index_categories(products)
    matrix, _ = _pivot_categories(category_lines(transactions, products), categories)
    return matrix


@dataclass(frozen=True)
class PreferenceFeatures:
    """Points whose unscaled ``vector`` holds RFM followed by the ``units`` for each of the ``categories``."""

    points: DataFrame
    categories: Sequence[str]

    @property
    def names(self) -> list[str]:
        """Feature names in vector order. Categories are prefixed to avoid collisions with names like ``recency``."""
        return [*RFM_FEATURES, *(f"category:{name}" for name in self.categories)]


def build_preference_features(
    transactions: DataFrame, products: DataFrame
) -> PreferenceFeatures:
    """Build features for customers with a purchase date and a categorized purchase, in one scan and aggregation."""
    products, categories = _index_categories(products)
    return _build_features(purchase_lines(transactions, products), categories)


def build_features_from_lines(lines: DataFrame) -> PreferenceFeatures:
    """Build the same features as ``build_preference_features`` from stored purchase lines."""
    return _build_features(*_index_categories(lines))


def get_name_at_index(names: Sequence[str], index_col: str = "position") -> Column:
    """Look up the name for the zero-based index of an exploded array."""
    return get(array_literal(names, "string"), index_col)


def get_distinct_labels(df: DataFrame, column: str) -> list[str]:
    """Return a column's distinct non-null values in code-point order, for use as features."""
    labels = df.select(column).dropna().distinct()
    return [
        label
        for (label,) in collect_bounded(labels, MAX_CATEGORIES, f"values of {column}")
    ]


def _index_categories(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace each ``category`` with its one-based index, and return the DataFrame and the category list."""
    categories = get_distinct_labels(df, "category")
    return (
        df.withColumn(
            "category",
            array_position(array_literal(categories, "string"), col("category")),
        ),
        categories,
    )


def _build_features(lines: DataFrame, categories: Sequence[str]) -> PreferenceFeatures:
    matrix, [as_of] = _pivot_categories(
        lines,
        categories,
        per_customer=_RFM_AGGREGATIONS,
        overall=["max(last_purchase)"],
    )
    vector_expr = f"concat(CAST(array({', '.join(RFM_FEATURES)}) AS ARRAY<DOUBLE>), CAST(units AS ARRAY<DOUBLE>))"
    points = (
        matrix.rows.filter("last_purchase IS NOT NULL")
        .withColumn(
            "recency", elapsed_days(col("last_purchase"), timestamp_ntz_literal(as_of))
        )
        .selectExpr("customer_id", *RFM_FEATURES, "units", f"{vector_expr} AS vector")
    )
    return PreferenceFeatures(points, matrix.categories)


def _pivot_categories(
    lines: DataFrame,
    categories: Sequence[str],
    per_customer: Sequence[str] = (),
    overall: Sequence[str] = (),
) -> tuple[PreferenceMatrix, list]:
    """Return the matrix with extra ``per_customer`` aggregates, and their ``overall`` aggregates including guests."""
    sum_exprs = ", ".join(
        f"sum(if(category = {i + 1}, units, NULL))" for i in range(len(categories))
    )
    array_type = f"ARRAY<{lines.schema['units'].dataType.simpleString()}>"
    units_expr = f"CAST(array({sum_exprs}) AS {array_type}) AS units"
    buyer_count_exprs = ", ".join(
        f"count(customer_id, units[{i}])" for i in range(len(categories))
    )
    pivoted, buyer_counts, *overall_values = checkpoint_with_aggregates(
        lines.groupBy("customer_id").agg(*map(expr, [units_expr, *per_customer])),
        f"CAST(array({buyer_count_exprs}) AS ARRAY<BIGINT>)",
        *overall,
    )

    sold_indices = [i for i, count in enumerate(buyer_counts) if count]
    zero_fill_exprs = ", ".join(f"coalesce(units[{i}], 0)" for i in sold_indices)
    rows = pivoted.filter(
        "customer_id IS NOT NULL AND array_max(units) IS NOT NULL"
    ).withColumn("units", expr(f"CAST(array({zero_fill_exprs}) AS {array_type})"))
    return PreferenceMatrix(rows, [categories[i] for i in sold_indices]), overall_values
