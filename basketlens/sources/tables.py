"""Readers for the shop's Parquet tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory).

NaN and infinite values are converted to null on read, so operators only handle one kind of missing value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from basketlens.functions.numeric import finite_or_null

SCHEMAS = {
    "shop_customers": "customer_id STRING, customer_name STRING, region STRING, signup_date TIMESTAMP_NTZ",
    "shop_products": "product_id STRING, product_name STRING, category STRING, price DOUBLE",
    "shop_transactions": (
        "transaction_id STRING, customer_id STRING, product_id STRING, transaction_date TIMESTAMP_NTZ, "
        "quantity BIGINT, total_value DOUBLE, price DOUBLE, load_date DATE"
    ),
    "staged_customers": (
        "record_id BIGINT, batch_id BIGINT, customer_id STRING, customer_name STRING, region STRING, "
        "signup_date STRING"
    ),
    "staged_transactions": (
        "record_id BIGINT, batch_id BIGINT, transaction_id STRING, customer_id STRING, product_id STRING, "
        "transaction_date STRING, quantity STRING, total_value STRING, price STRING"
    ),
    "export_files": "file_id BIGINT, export_id BIGINT, file_name STRING, csv_text STRING",
}


@dataclass(frozen=True)
class ShopTables:
    """The three typed tables of a shop."""

    customers: DataFrame
    products: DataFrame
    transactions: DataFrame


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read a table defined in ``SCHEMAS``. ``where`` filters the raw stored values, allowing predicate pushdown."""
    raw_df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return nullify_non_finite(raw_df if where is None else raw_df.filter(where))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return nullify_non_finite(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers, one row per account record. IDs may be null or duplicated."""
    return read_table(spark, data_dir, "shop_customers")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products, one row per catalogue entry. IDs may be null or duplicated."""
    return read_table(spark, data_dir, "shop_products")


def transactions(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Read transactions, one row per sale or refund line item, without ``load_date``."""
    return read_table(spark, data_dir, "shop_transactions", where).drop("load_date")


def read_shop_tables(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the customers, products and transactions tables."""
    return ShopTables(
        customers(spark, data_dir),
        products(spark, data_dir),
        transactions(spark, data_dir),
    )


def staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged customer records, whose fields are unparsed strings."""
    return read_table(spark, data_dir, "staged_customers")


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged transactions, whose fields are unparsed strings."""
    return read_table(spark, data_dir, "staged_transactions")


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exported CSV files, one whole file per row."""
    return read_table(spark, data_dir, "export_files")
