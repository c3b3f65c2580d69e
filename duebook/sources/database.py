"""The 17 tables of the receivables database and their mapping to and from the extracts.

The extracts combine the five lookup tables into ``code_definitions`` and the three one-to-one
account tables into ``account_profiles``. The other nine tables pass through unchanged.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from duebook.operators.joins import stack
from duebook.sources import schemas
from duebook.sources.books import Books
from duebook.sources.schemas import (
    ACCOUNT_KEY,
    INT,
    KNOWN_ACCOUNT,
    PROFILES,
    TEXT,
    ForeignKey,
    Table,
)


def _define_lookup_table(
    name: str, code_col: str, description_col: str, code_type: DataType = TEXT
) -> Table:
    return Table(
        name,
        {code_col: code_type, "lang_code": TEXT, description_col: TEXT},
        key=(code_col,),
    )


# Lookup table for each code set. The first column is the code and the last is its description.
LOOKUP_TABLES = {
    "process": _define_lookup_table(
        "process_definitions", "process_code", "process_description"
    ),
    "debit_reason": _define_lookup_table(
        "debit_reason_definitions", "debit_reason_code", "debit_reason_description"
    ),
    "customer_type": _define_lookup_table(
        "customer_type_definitions",
        "customer_type_code",
        "customer_type_description",
        INT,
    ),
    "source": _define_lookup_table(
        "source_definitions", "application_code", "application_description"
    ),
    "salesperson": Table(
        "sales_personnel",
        {"representative_id": TEXT, "full_name": TEXT},
        ("representative_id",),
    ),
}


def _define_profile_table(
    name: str, columns: tuple[str, ...], *foreign_keys: ForeignKey
) -> Table:
    column_types = PROFILES.types_of(*ACCOUNT_KEY, *columns)
    return Table(name, column_types, ACCOUNT_KEY, (KNOWN_ACCOUNT, *foreign_keys))


PROFILE_TABLES = (
    _define_profile_table("account_defaults", ("address_link_id",), schemas.ADDRESS_FK),
    _define_profile_table("account_attributes", schemas.ATTRIBUTES),
    _define_profile_table("average_payment_days", tuple(schemas.PAYMENT_METRICS)),
)


def _with_lookup_foreign_keys(extract: Table) -> Table:
    foreign_keys = tuple(
        ForeignKey(fk.columns, LOOKUP_TABLES[fk.code_set].name) if fk.code_set else fk
        for fk in extract.foreign_keys
    )
    return replace(extract, foreign_keys=foreign_keys)


_PASSTHROUGH_TABLES = [
    _with_lookup_foreign_keys(extract)
    for extract in schemas.EXTRACTS.values()
    if extract not in (schemas.CODES, PROFILES, schemas.CHANGE_FEED)
]
DATABASE_TABLES = {
    table.name: table
    for table in (*LOOKUP_TABLES.values(), *PROFILE_TABLES, *_PASSTHROUGH_TABLES)
}


def _get_lookup_column_mapping(lookup_table: Table) -> dict[str, str]:
    code_col, *_, description_col = lookup_table.columns
    return {"code": code_col, "description": description_col}


def get_source_rows(books: Books, table: Table) -> DataFrame:
    """Return the extract rows for a database table, without validation or casting."""
    for code_set, lookup_table in LOOKUP_TABLES.items():
        if table is lookup_table:
            codes_df = books.codes.filter(col("code_set") == code_set)
            return codes_df.withColumnsRenamed(
                _get_lookup_column_mapping(table)
            ).select(*table.columns)
    extract = PROFILES if table in PROFILE_TABLES else schemas.EXTRACTS[table.name]
    return books.read(extract).select(*table.columns)


def open_database_books(open_table: Callable[[Table], DataFrame]) -> Books:
    """Build ``Books`` from the 17 database tables, loading each with ``open_table``.

    Column matching ignores case and underscores, so ``AccountID`` matches ``account_id``.
    """

    def read_table(table: Table) -> DataFrame:
        df = open_table(table)
        source_cols = {_normalize_column_name(name): df[name] for name in df.columns}
        cast_cols = {
            name: source_cols[_normalize_column_name(name)].cast(dtype)
            for name, dtype in table.columns.items()
        }
        return df.select(*(column.alias(name) for name, column in cast_cols.items()))

    def read_code_set(code_set: str, lookup_table: Table) -> DataFrame:
        renames = {
            db_col: extract_col
            for extract_col, db_col in _get_lookup_column_mapping(lookup_table).items()
        }
        return (
            read_table(lookup_table)
            .withColumnsRenamed(renames)
            .withColumns({"code_set": lit(code_set), "code": col("code").cast(TEXT)})
        )

    def read_extract(extract: Table) -> DataFrame:
        if extract is schemas.CODES:
            df = stack(*(read_code_set(*item) for item in LOOKUP_TABLES.items()))
        elif extract is PROFILES:
            profile_dfs = map(read_table, PROFILE_TABLES)
            df = reduce(
                lambda left, right: left.join(right, list(ACCOUNT_KEY), "full"),
                profile_dfs,
            )
        else:
            df = read_table(DATABASE_TABLES[extract.name])
        return df.select(*extract.columns)

    return Books(read_extract)


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()
