"""Storage-independent access to a set of accounts receivable tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from duebook.sources import schemas
from duebook.sources.schemas import Table
from duebook.sources.workspace import escape_glob


def _extract_property(table: Table) -> property:
    return property(lambda books: books.read(table), doc=f"The rows of {table.name}.")


class Books:
    """The ERP extracts, exposed as DataFrames with their declared schemas.

    Each table is loaded lazily and only once, so a job requires only the tables it reads, and
    repeated reads see the same files.
    """

    documents = _extract_property(schemas.DOCUMENTS)
    ledger = _extract_property(schemas.LEDGER)
    payments = _extract_property(schemas.PAYMENTS)
    headers = _extract_property(schemas.HEADERS)
    feed = _extract_property(schemas.CHANGE_FEED)
    master = _extract_property(schemas.ACCOUNT_MASTER)
    relations = _extract_property(schemas.RELATIONS)
    names = _extract_property(schemas.ACCOUNT_NAMES)
    profiles = _extract_property(schemas.PROFILES)
    addresses = _extract_property(schemas.ADDRESSES)
    assignments = _extract_property(schemas.ASSIGNMENTS)
    codes = _extract_property(schemas.CODES)

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Books:
        """Load each table from a file or directory ``<table>.<file_format>`` in ``folder``."""
        return cls(
            lambda table: spark.read.load(
                f"{escape_glob(folder)}/{table.name}.{file_format}",
                file_format,
                table.schema,
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Books:
        """Load each table from the Spark catalog table or view ``<namespace>.<table>``."""
        return cls(
            lambda table: spark.table(f"{namespace}.{table.name}").to(table.schema)
        )

    def read(self, table: Table) -> DataFrame:
        """Return the DataFrame for ``table``, loading it on first access."""
        if table.name not in self._opened:
            self._opened[table.name] = self._open_table(table)
        return self._opened[table.name]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Books:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Books(
            lambda table: (
                overrides[table.name] if table.name in overrides else self.read(table)
            )
        )


Source = str | Books


def open_books(spark: SparkSession, source: Source) -> Books:
    """Return ``source`` if it is ``Books``, otherwise load it as a folder of Parquet extracts."""
    return (
        source if isinstance(source, Books) else Books.from_folder(spark, str(source))
    )
