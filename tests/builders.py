"""Row and dataset builders for tests. All companies, addresses and numbers in the tests are synthetic."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.sources.schemas import (
    CUSTOMER_TYPE_CODE,
    EXTRACTS,
    INVOICE_APPLICATION_CODE,
    VENDOR_TYPE_CODE,
)

Row = dict[str, object]

_ids = count(5_000_000_000)


def account(
    account_id: str | None,
    type_code: int | None = CUSTOMER_TYPE_CODE,
    **columns: object,
) -> Row:
    """Build a row for any table keyed by account."""
    return {"account_type_code": type_code, "account_id": account_id, **columns}


def document(
    account_id: str | None,
    amount: object,
    issued_on: object = "2025-12-10",
    number: str | None = "N",
    type_code: int | None = CUSTOMER_TYPE_CODE,
    **columns: object,
) -> Row:
    """Build a transaction row, which is an invoice unless overridden by ``columns``."""
    values = {
        "transaction_date": issued_on,
        "reference_number": number,
        "current_balance": amount,
    }
    defaults = {
        "transaction_id": next(_ids),
        "application_code": INVOICE_APPLICATION_CODE,
        "line_description": "",
    }
    return account(account_id, type_code, **{**values, **defaults, **columns})


def payment(account_id: str, amount: object, paid_on: object, **columns: object) -> Row:
    """Build a customer payment row."""
    columns.setdefault("payment_id", next(_ids))
    return account(account_id, amount=amount, payment_date=paid_on, **columns)


def posting(
    account_id: str,
    debit: object,
    credit: object = None,
    type_code: int = CUSTOMER_TYPE_CODE,
) -> Row:
    """Build a general ledger row."""
    amounts = {"amount_debit": debit, "amount_credit": credit}
    return account(account_id, type_code, ledger_id=next(_ids), **amounts)


def relation(
    vendor_code: str, customer_code: str, type_code: int = VENDOR_TYPE_CODE
) -> Row:
    """Build a row linking a vendor to a customer."""
    return {
        "vendor_type_code": type_code,
        "vendor_code": vendor_code,
        "account_id": customer_code,
    }


def code(
    code_set: str, value: str, description: str | None, language: str | None = "TR"
) -> Row:
    """Build a row for the code lookup table."""
    return {
        "code_set": code_set,
        "code": value,
        "lang_code": language,
        "description": description,
    }


def change(
    change_id: int, kind: str | None, transaction_id: int | None, **columns: object
) -> Row:
    """Build a change feed row."""
    metadata = {
        "change_id": change_id,
        "change_type": kind,
        "transaction_id": transaction_id,
    }
    return {**metadata, "received_at": datetime(2026, 2, 20), **columns}


def write_books(data_dir: Path, tables: Mapping[str, Iterable[Row]]) -> str:
    """Append a Parquet file to each extract in ``data_dir``, empty if the extract is not in ``tables``."""
    assert tables.keys() <= EXTRACTS.keys()
    for name, table in EXTRACTS.items():
        schema = to_arrow_schema(table.schema)
        rows = [
            {
                column: _typed(value, schema.field(column).type)
                for column, value in row.items()
            }
            for row in tables.get(name, ())
        ]
        extract_dir = data_dir / f"{name}.parquet"
        extract_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            extract_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir: str, *names: str) -> dict[str, list[Row]]:
    """Read the named extracts in the format accepted by ``write_books``."""
    return {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        for name in names
    }


def _typed(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value
