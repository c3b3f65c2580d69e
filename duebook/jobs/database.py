"""Load the receivables database, enforcing primary and foreign key constraints."""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, some, struct, to_json, when

from duebook.functions.dates import DEFAULT_BALANCE_DATE, DateLike
from duebook.functions.money import or_zero
from duebook.operators.integrity import flag_orphans, all_not_null
from duebook.operators.joins import all_of, any_of, skew_join, stack
from duebook.operators.sieve import flag_bloom_matches, build_bloom_filter
from duebook.plans.report import aging_report
from duebook.session import fits_one_task, run_concurrently
from duebook.sources.books import Books, Source, open_books
from duebook.sources.database import (
    DATABASE_TABLES,
    open_database_books,
    get_source_rows,
)
from duebook.sources.schemas import ID, TEXT, ForeignKey, Table
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import materialize, make_unique_path, scratch_scope

# One record per distinct rejected or duplicated row, with the original source values as JSON.
# A null broken_rule means the row was loaded and only its duplicates were dropped.
QUARANTINE = Table(
    "quarantine",
    {"table_name": TEXT, "broken_rule": TEXT, "copies": ID, "offered_row": TEXT},
)
ROW_COUNTS = ("source_rows", "repeated_rows", "rejected_rows", "loaded_rows")


class ReceivablesDatabase:
    """The 17 stored tables in ``folder``, plus a ``quarantine`` table for rejected rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.quarantine = StoredTable(spark, folder, QUARANTINE)

    def table(self, name: str) -> StoredTable:
        """Return the stored table with the given name."""
        return StoredTable(self._spark, self._folder, DATABASE_TABLES[name])

    def books(self) -> Books:
        """Return the loaded tables as a source for any report."""
        return open_database_books(lambda table: self.table(table.name).read())

    def load(self, books: Books) -> None:
        """Overwrite all tables in dependency order, parents before children."""
        sorter = TopologicalSorter(
            {
                name: [key.parent for key in table.foreign_keys]
                for name, table in DATABASE_TABLES.items()
            }
        )
        sorter.prepare()
        quarantined = []
        with scratch_scope():
            while ready := sorter.get_ready():
                loads = [
                    partial(self._load_table, books, DATABASE_TABLES[name])
                    for name in ready
                ]
                quarantined += run_concurrently(self._spark, *loads)
                sorter.done(*ready)
            self.quarantine.replace(stack(*quarantined))

    def row_counts(self, books: Books) -> DataFrame:
        """Return the source, duplicate, rejected and loaded row counts for each table."""

        def to_count_rows(df: DataFrame, name: str, metric: str) -> DataFrame:
            return df.select(lit(name).alias("table_name"), lit(1).alias(metric))

        sources = [
            to_count_rows(get_source_rows(books, table), name, "source_rows")
            for name, table in DATABASE_TABLES.items()
        ]
        loaded = [
            to_count_rows(self.table(name).read(), name, "loaded_rows")
            for name in DATABASE_TABLES
        ]
        quarantined = self.quarantine.read().select(
            "table_name",
            (col("copies") - 1).alias("repeated_rows"),
            col("broken_rule").isNotNull().cast("int").alias("rejected_rows"),
        )
        table_names = self._spark.tvf.explode(lit(list(DATABASE_TABLES))).toDF(
            "table_name"
        )
        return (
            stack(table_names, stack(*sources), quarantined, stack(*loaded))
            .groupBy("table_name")
            .agg(*(or_zero(F.sum(metric)).alias(metric) for metric in ROW_COUNTS))
        )

    def _load_table(self, books: Books, table: Table) -> DataFrame:
        """Overwrite one table with valid, deduplicated rows and return its quarantine records."""
        candidates = get_source_rows(books, table)
        valid_dfs = []
        if not fits_one_task(candidates):
            candidates, valid_df = self._split_off_doubtful(candidates, table)
            valid_dfs.append(valid_df)
        flagged = materialize(self._suspects(candidates, table))
        valid_dfs.append(
            skew_join(candidates, flagged.select(*table.key), table.key, "left_anti")
        )
        self.table(table.name).replace(
            stack(*valid_dfs, flagged.filter(col("broken_rule").isNull()))
        )
        return flagged.select(
            lit(table.name).alias("table_name"),
            "broken_rule",
            "copies",
            to_json(struct(*table.columns)).alias("offered_row"),
        )

    def _split_off_doubtful(
        self, df: DataFrame, table: Table
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible duplicates or constraint violations, and known valid rows.

        Only primary keys and distinct foreign keys are shuffled. Rows are checked against Bloom
        filters of the violating keys during the scan. Rows with the same key stay together.
        """
        violations = [
            df.groupBy(*table.key).count().filter(col("count") > 1).drop("count")
        ]
        for foreign_key in table.foreign_keys:
            keys = self._parent_keys(foreign_key)
            referenced_keys = (
                df.filter(all_not_null(keys.columns)).select(keys.columns).distinct()
            )
            violations.append(referenced_keys.join(keys, keys.columns, "left_anti"))
        steps = (
            partial(materialize, build_bloom_filter(bad_keys))
            for bad_keys in violations
        )
        bloom_filters = run_concurrently(self._spark, *steps)
        flags = [f"_fault_{index}" for index in range(len(violations))]
        for bad_keys, bloom_filter, flag in zip(violations, bloom_filters, flags):
            df = flag_bloom_matches(df, bloom_filter, bad_keys.columns, flag)
        is_candidate = any_of([_is_malformed(table), *map(col, flags)])
        candidates, valid_df = (
            df.filter(cond).drop(*flags) for cond in (is_candidate, ~is_candidate)
        )
        return materialize(candidates), valid_df

    def _parent_keys(self, foreign_key: ForeignKey) -> DataFrame:
        """Return the loaded parent table's keys, renamed to the columns of ``foreign_key``."""
        parent = DATABASE_TABLES[foreign_key.parent]
        return (
            self.table(parent.name)
            .read()
            .select(*parent.key)
            .toDF(*foreign_key.columns)
        )

    def _suspects(self, df: DataFrame, table: Table) -> DataFrame:
        """Return distinct duplicated or invalid rows, with their ``copies`` and ``broken_rule``.

        The checks shuffle only key columns. Conflicting rows with the same key are all rejected,
        since there is no way to tell which one is correct.
        """
        rules = {"missing or malformed key": _is_malformed(table)}
        parents = {}
        for foreign_key in table.foreign_keys:
            flag = f"not_in_{foreign_key.parent}"
            parents[flag] = self._parent_keys(foreign_key)
            rules[f"{foreign_key.columns[-1]} not in {foreign_key.parent}"] = col(flag)
        flagged = flag_orphans(df, parents, table.key)
        first_error = coalesce(
            *(when(some(failed), rule) for rule, failed in rules.items())
        )
        violations = (
            flagged.groupBy(*table.key)
            .agg(count("*").alias("key_holders"), first_error.alias("broken_rule"))
            .filter((col("key_holders") > 1) | col("broken_rule").isNotNull())
        )
        conflict = when(
            col("copies") < col("key_holders"), "key held by different rows"
        )
        return (
            skew_join(df, violations, table.key)
            .groupBy(*table.columns, "key_holders", "broken_rule")
            .agg(count("*").alias("copies"))
            .withColumn("broken_rule", coalesce("broken_rule", conflict))
        )


def _is_malformed(table: Table) -> Column:
    """Return true if any key column is null or cannot be cast losslessly to its declared type."""
    is_valid_key = all_of(
        col(name).try_cast(table.columns[name]).cast(TEXT) == col(name).cast(TEXT)
        for name in table.key
    )
    return ~coalesce(is_valid_key, lit(False))


def load_receivables_database(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Load the 17 tables from the extracts and return each table's row counts by outcome.

    Identical rows are deduplicated. Rows with no loaded parent are quarantined, so rejections
    cascade to child tables.
    """
    books = open_books(spark, source)
    database = ReceivablesDatabase(spark, target or make_unique_path(spark, "database"))
    database.load(books)
    return database.row_counts(books)


def aging_report_from_database(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
) -> DataFrame:
    """Load the database and run the aging report on the rows that satisfy all key constraints."""
    database = ReceivablesDatabase(spark, target or make_unique_path(spark, "database"))
    database.load(open_books(spark, source))
    return aging_report(spark, database.books(), balance_date=balance_date)
