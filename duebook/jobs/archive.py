"""Period close: archive settled entries and carry the rest forward."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import BooleanType

from duebook.functions.dates import DateLike, as_date, day
from duebook.functions.money import AMOUNT
from duebook.operators.joins import stack
from duebook.operators.settlement import (
    DOCUMENT,
    PAYMENT,
    Settlement,
    build_settlement_entries,
)
from duebook.session import get_shuffle_partitions, run_concurrently, with_setting
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY, DOCUMENTS, ID, PAYMENTS, TEXT, Table
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import materialize, make_unique_path

# Each entry's remaining balance after closing. Written first; all other tables derive from it.
REMAINDERS = Table(
    "entry_remainders",
    {
        "entry_kind": TEXT,
        "entry_id": ID,
        "carried_amount": AMOUNT,
        "is_settled": BooleanType(),
    },
    ("entry_kind", "entry_id"),
)

_OPEN_FILES_PER_TASK = "spark.sql.maxConcurrentOutputFileWriters"


class EntryKind(NamedTuple):
    """An entry type (document or payment) with its source table and date and amount columns."""

    name: str
    table: Table
    date: str
    amount: str

    @property
    def archived(self) -> Table:
        """The table definition for settled rows."""
        return Table(f"archived_{self.name}s", self.table.columns, self.table.key)

    @property
    def live(self) -> Table:
        """The table definition for unsettled rows."""
        columns = {**self.table.columns, "carried_amount": AMOUNT}
        return Table(f"live_{self.name}s", columns, self.table.key)

    def with_remainders(
        self, books: Books, remainders: DataFrame, how: str
    ) -> DataFrame:
        """Join the source table to the ``REMAINDERS`` rows for this entry type."""
        (key,) = self.table.key
        filtered = remainders.filter(col("entry_kind") == self.name).drop("entry_kind")
        return books.read(self.table).join(
            filtered.withColumnRenamed("entry_id", key), key, how
        )

    def as_entries(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Project ``df`` to the common entry schema, plus ``extra_columns``."""
        return df.select(
            lit(self.name).alias("entry_kind"),
            col(*self.table.key).alias("entry_id"),
            *ACCOUNT_KEY,
            col(self.date).alias("entry_date"),
            col(self.amount).alias("entry_amount"),
            *extra_columns,
        )


ENTRY_KINDS = (
    EntryKind(DOCUMENT, DOCUMENTS, "transaction_date", "current_balance"),
    EntryKind(PAYMENT, PAYMENTS, "payment_date", "amount"),
)


def archive_settled_history(
    spark: SparkSession,
    source: Source,
    *,
    closing_date: DateLike = "20251231",
    target: str | None = None,
) -> DataFrame:
    """Archive debts and credits fully settled by ``closing_date`` and return the live entries.

    Credits settle the oldest debts first (FIFO). Live rows keep their columns and gain a
    ``carried_amount`` with the remaining balance. A later close into the same ``target`` allocates
    only these balances and new source rows, and appends to the archive.
    """
    books, target = open_books(spark, source), target or make_unique_path(
        spark, "closing"
    )
    remainders = StoredTable(spark, target, REMAINDERS)
    if (closing_tag := f"{as_date(closing_date):%Y%m%d}") not in remainders.tags():
        remainders.upsert(
            _remainders_as_of(closing_date, books, remainders.read()), closing_tag
        )

    def write_entries(kind: EntryKind) -> DataFrame:
        archived, live = (
            StoredTable(spark, target, table) for table in (kind.archived, kind.live)
        )
        for tag in remainders.tags()[len(live.tags()) :]:
            # One join feeds both tables, so double the partitions to limit the sort size per task.
            batch = remainders.written(tag).hint(
                "rebalance", 2 * get_shuffle_partitions(spark), "entry_id"
            )
            joined = kind.with_remainders(books, batch, "inner")
            with live.staged_apart(joined, "is_settled") as (settled, unsettled):
                archived.append(settled, tag)
                live.replace(unsettled, tag)
        return kind.as_entries(live.read(), "carried_amount")

    # Tasks skip the sort before writing as long as they have fewer open files than this limit.
    with with_setting(spark, _OPEN_FILES_PER_TASK, "3"):
        return stack(
            *run_concurrently(
                spark, *(partial(write_entries, kind) for kind in ENTRY_KINDS)
            )
        )


def _remainders_as_of(
    closing_date: DateLike, books: Books, previous: DataFrame
) -> DataFrame:
    """Compute ``REMAINDERS`` rows for all entries not marked as settled in ``previous``."""
    unsettled = [
        kind.with_remainders(books, previous, "left")
        .filter(~col("is_settled").eqNullSafe(True))
        .withColumn(kind.amount, coalesce("carried_amount", kind.amount))
        for kind in ENTRY_KINDS
    ]
    entries = build_settlement_entries(*unsettled).filter(
        col("entry_date") <= day(closing_date)
    )
    allocated = (
        Settlement(materialize(entries))
        .remainders()
        .select(*REMAINDERS.key, "remainder")
    )
    amount = col("entry_amount")
    remainder = col("remainder")
    carried_amount = coalesce(when(amount < 0, -remainder), remainder, amount)
    return (
        stack(*map(EntryKind.as_entries, ENTRY_KINDS, unsettled))
        .join(allocated, list(REMAINDERS.key), "left")
        .withColumns(
            {"carried_amount": carried_amount, "is_settled": remainder.eqNullSafe(0)}
        )
    )
