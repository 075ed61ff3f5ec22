"""Expressions for transaction labels, customers and reporting keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesprep.functions.parsing import trim_spaces
from salesprep.schema import RETURN, SALE, UNKNOWN_CUSTOMER


def credit_invoice(invoice: str | Column = "InvoiceNo", prefix: str = "C") -> Column:
    """True when the trimmed invoice number starts with the credit prefix, in either case."""
    c = trim_spaces(invoice)
    return F.upper(F.substring(c, 1, len(prefix))) == prefix.upper()


def base_label(
    invoice: str | Column = "InvoiceNo", quantity: str | Column = "Quantity", prefix: str = "C"
) -> Column:
    """RETURN for a credit invoice or a negative quantity, else SALE.

    Zero quantity is a sale; a credit invoice with a positive quantity is a
    return; a NULL invoice decides by the sign alone.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    is_return = F.coalesce(credit_invoice(invoice, prefix), F.lit(False)) | F.coalesce(
        q < 0, F.lit(False)
    )
    return F.when(is_return, F.lit(RETURN)).otherwise(F.lit(SALE))


def filled_customer(customer: str | Column = "CustomerID", value: str = UNKNOWN_CUSTOMER) -> Column:
    """Trimmed customer, with NULL or empty text replaced by the sentinel."""
    c = F.col(customer) if isinstance(customer, str) else customer
    return F.coalesce(F.nullif(trim_spaces(c), F.lit("")), F.lit(value))


def unified_customer(customer: str = "CustomerID") -> Column:
    """The customer number without the ``.0`` that one feed adds to it."""
    return F.regexp_replace(customer, r"^([0-9]+)\.0\z", "$1")


def line_amount(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity times price, exact: int times decimal(18,4) gives decimal(29,4)."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(price)
