"""Predicates and labels for accounts and documents."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, split

from duebook.sources.schemas import (
    CUSTOMER_TYPE_CODE,
    INVOICE_APPLICATION_CODE,
    VENDOR_TYPE_CODE,
)


def is_customer() -> Column:
    """Return true for customer account rows."""
    return col("account_type_code") == CUSTOMER_TYPE_CODE


def is_identified_customer() -> Column:
    """Return true for customer rows with a non-null account ID, even an empty or unknown one."""
    return is_customer() & col("account_id").isNotNull()


def is_vendor() -> Column:
    """Return true for vendor account rows."""
    return col("account_type_code") == VENDOR_TYPE_CODE


def is_invoice() -> Column:
    """Return true for documents posted by the invoicing application."""
    return col("application_code") == INVOICE_APPLICATION_CODE


def account_label(
    type_code: Column | str = "account_type_code",
    account_id: Column | str = "account_id",
) -> Column:
    """Format an account key as ``<type>:<id>``, or return null if either part is null."""
    return concat(type_code, lit(":"), account_id)


def parse_account_label(label_col: str) -> dict[str, Column]:
    """Split the ``account_label`` in ``label_col`` into account type and ID columns."""
    parts = split(label_col, ":", 2)
    return {"account_type_code": parts[0].cast("int"), "account_id": parts[1]}
