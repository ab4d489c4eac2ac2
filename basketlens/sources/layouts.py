"""Layouts of the three source files: column names, CSV headers and field types."""

from dataclasses import dataclass
from typing import Literal

FieldKind = Literal["text", "number", "timestamp"]


@dataclass(frozen=True)
class Field:
    """A source field with its table column name and CSV header."""

    name: str
    header: str
    kind: FieldKind = "text"


@dataclass(frozen=True)
class FileLayout:
    """The schema of one type of source file."""

    table: str
    file_name: str
    fields: tuple[Field, ...]

    def of_kind(self, *kinds: FieldKind) -> list[Field]:
        """Return the fields of the given kinds, in file order."""
        return [field for field in self.fields if field.kind in kinds]

    @property
    def checked(self) -> list[Field]:
        """The timestamp and numeric fields, which require validation."""
        return self.of_kind("timestamp", "number")

    @property
    def columns(self) -> list[str]:
        """All column names, in file order."""
        return [field.name for field in self.fields]


# File names and headers as they appear in shop exports.
CUSTOMERS = FileLayout(
    "customers",
    "Customers.csv",
    (
        Field("customer_id", "CustomerID"),
        Field("customer_name", "CustomerName"),
        Field("region", "Region"),
        Field("signup_date", "SignupDate", "timestamp"),
    ),
)
PRODUCTS = FileLayout(
    "products",
    "Products.csv",
    (
        Field("product_id", "ProductID"),
        Field("product_name", "ProductName"),
        Field("category", "Category"),
        Field("price", "Price", "number"),
    ),
)
TRANSACTIONS = FileLayout(
    "transactions",
    "Transactions.csv",
    (
        Field("transaction_id", "TransactionID"),
        Field("customer_id", "CustomerID"),
        Field("product_id", "ProductID"),
        Field("transaction_date", "TransactionDate", "timestamp"),
        Field("quantity", "Quantity", "number"),
        Field("total_value", "TotalValue", "number"),
        Field("price", "Price", "number"),
    ),
)
LAYOUTS = (CUSTOMERS, PRODUCTS, TRANSACTIONS)
