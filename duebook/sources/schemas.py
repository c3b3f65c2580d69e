"""Schemas, primary keys and foreign keys of the ERP extracts."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from duebook.functions.money import AMOUNT

TEXT = StringType()
INT = IntegerType()
ID = LongType()
DATE = DateType()

# Accounts need a composite key because a customer and a vendor can share an ID.
ACCOUNT_KEY = ("account_type_code", "account_id")

# Fixed ERP codes: the account types, the source application for invoices
# and the default report language.
CUSTOMER_TYPE_CODE = 3
VENDOR_TYPE_CODE = 1
INVOICE_APPLICATION_CODE = "Invoi"
DEFAULT_LANGUAGE = "TR"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``columns`` match a primary key of ``parent``, unless any is null.

    A foreign key to a lookup table specifies its ``code_set``, whose codes are compared as strings.
    """

    columns: tuple[str, ...]
    parent: str
    code_set: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. Files do not enforce them, so quality jobs check them."""

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def text_limits(self) -> dict[str, int]:
        return {
            name: TEXT_MAX_LENGTHS[name]
            for name in self.columns
            if name in TEXT_MAX_LENGTHS
        }

    def types_of(self, *names: str) -> dict[str, DataType]:
        """Return the types of the named columns, for reuse in another table definition."""
        return {name: self.columns[name] for name in names}


def _code_foreign_key(column: str, code_set: str) -> ForeignKey:
    return ForeignKey((column,), "code_definitions", code_set)


ACCOUNT_COLUMNS = {"account_type_code": INT, "account_id": TEXT}
KNOWN_ACCOUNT = ForeignKey(ACCOUNT_KEY, "account_master")
KNOWN_HEADER = ForeignKey(("application_id",), "invoice_headers")
ADDRESS_FK = ForeignKey(("address_link_id",), "account_addresses")
SOURCE_FK = _code_foreign_key("application_code", "source")
DEBIT_REASON_FK = _code_foreign_key("debit_reason_code", "debit_reason")

DOCUMENTS = Table(
    "account_transactions",
    {
        "transaction_id": ID,
        **ACCOUNT_COLUMNS,
        "company_code": TEXT,
        "office_code": TEXT,
        "transaction_date": DATE,
        "reference_number": TEXT,
        "ref_number": TEXT,
        "payment_due_date": DATE,
        "application_id": ID,
        "application_code": TEXT,
        "debit_reason_code": TEXT,
        "line_description": TEXT,
        "amount_debit": AMOUNT,
        "amount_credit": AMOUNT,
        "current_balance": AMOUNT,
    },
    key=("transaction_id",),
    foreign_keys=(KNOWN_ACCOUNT, KNOWN_HEADER, SOURCE_FK, DEBIT_REASON_FK),
)
DOCUMENT_DATES = ("transaction_date", "payment_due_date")
DOCUMENT_AMOUNTS = ("amount_debit", "amount_credit", "current_balance")

LEDGER = Table(
    "general_ledger",
    {
        "ledger_id": ID,
        **ACCOUNT_COLUMNS,
        "amount_debit": AMOUNT,
        "amount_credit": AMOUNT,
    },
    key=("ledger_id",),
    foreign_keys=(KNOWN_ACCOUNT,),
)

PAYMENTS = Table(
    "payments",
    {"payment_id": ID, **ACCOUNT_COLUMNS, "payment_date": DATE, "amount": AMOUNT},
    key=("payment_id",),
    foreign_keys=(KNOWN_ACCOUNT,),
)

HEADERS = Table(
    "invoice_headers",
    {
        "invoice_header_id": ID,
        "process_code": TEXT,
        "invoice_date": DATE,
        "process_description": TEXT,
    },
    key=("invoice_header_id",),
    foreign_keys=(_code_foreign_key("process_code", "process"),),
)

# CDC change types. Inserts have no document ID, and updates carry the full new row.
INSERT, UPDATE, DELETE = "I", "U", "D"
CHANGE_FEED = Table(
    "transaction_feed",
    {
        "change_id": ID,
        "changed_at": TimestampType(),
        "received_at": TimestampType(),
        "change_type": TEXT,
        **DOCUMENTS.columns,
        **dict.fromkeys(DOCUMENT_DATES + DOCUMENT_AMOUNTS, TEXT),
    },
    key=("change_id",),
)

ACCOUNT_MASTER = Table(
    "account_master",
    {
        **ACCOUNT_COLUMNS,
        "payment_term": INT,
        "sales_channel_code": TEXT,
        "customer_type_code": INT,
    },
    key=ACCOUNT_KEY,
    foreign_keys=(_code_foreign_key("customer_type_code", "customer_type"),),
)

RELATIONS = Table(
    "account_relations",
    {"vendor_type_code": INT, "vendor_code": TEXT, "account_id": TEXT},
    key=("vendor_type_code", "vendor_code", "account_id"),
)

ACCOUNT_NAMES = Table(
    "account_descriptions",
    {**ACCOUNT_COLUMNS, "lang_code": TEXT, "account_name": TEXT},
    key=(*ACCOUNT_KEY, "lang_code"),
    foreign_keys=(KNOWN_ACCOUNT,),
)

ATTRIBUTES = ("attribute01", "attribute02", "attribute03", "attribute04", "attribute05")
PAYMENT_METRICS = {"average_day_debit": INT, "average_due_date_debit": DATE}
PROFILES = Table(
    "account_profiles",
    {
        **ACCOUNT_COLUMNS,
        "address_link_id": ID,
        **dict.fromkeys(ATTRIBUTES, TEXT),
        **PAYMENT_METRICS,
    },
    key=ACCOUNT_KEY,
    foreign_keys=(KNOWN_ACCOUNT, ADDRESS_FK),
)

# Address columns and their maximum lengths in characters.
ADDRESS_MAX_LENGTHS = {
    "address_type_code": 10,
    "address_type_description": 100,
    "address": 255,
    "zip_code": 10,
    "district_code": 50,
    "district_description": 100,
    "city_code": 50,
    "city_description": 100,
    "state_code": 50,
    "state_description": 100,
    "country_code": 50,
    "country_description": 100,
    "tax_office_code": 50,
    "tax_office_description": 100,
    "tax_number": 50,
}
ADDRESS_FIELDS = tuple(ADDRESS_MAX_LENGTHS)
ADDRESSES = Table(
    "account_addresses",
    {"address_link_id": ID, **dict.fromkeys(ADDRESS_FIELDS, TEXT)},
    key=("address_link_id",),
)

ASSIGNMENTS = Table(
    "salesperson_assignments",
    {**ACCOUNT_COLUMNS, "representative_id": TEXT, "start_date": DATE},
    key=(*ACCOUNT_KEY, "representative_id"),
    foreign_keys=(KNOWN_ACCOUNT, _code_foreign_key("representative_id", "salesperson")),
)

CODES = Table(
    "code_definitions",
    {"code_set": TEXT, "code": TEXT, "lang_code": TEXT, "description": TEXT},
    key=("code_set", "code"),
)

# Maximum length in characters of each text column, across all tables.
TEXT_MAX_LENGTHS = {
    "account_id": 50,
    "company_code": 10,
    "office_code": 10,
    "reference_number": 50,
    "ref_number": 50,
    "application_code": 50,
    "debit_reason_code": 50,
    "line_description": 255,
    "process_code": 50,
    "process_description": 255,
    "sales_channel_code": 50,
    "vendor_code": 50,
    "lang_code": 10,
    "account_name": 255,
    **dict.fromkeys(ATTRIBUTES, 100),
    **ADDRESS_MAX_LENGTHS,
    "representative_id": 50,
    "code": 50,
    "description": 255,
}

EXTRACTS = {
    table.name: table
    for table in (
        DOCUMENTS,
        LEDGER,
        PAYMENTS,
        HEADERS,
        CHANGE_FEED,
        ACCOUNT_MASTER,
        RELATIONS,
        ACCOUNT_NAMES,
        PROFILES,
        ADDRESSES,
        ASSIGNMENTS,
        CODES,
    )
}
