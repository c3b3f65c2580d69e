"""Checks of the primary and foreign keys that ``duebook.sources.schemas`` declares."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from duebook.operators.integrity import all_not_null, parent_keys
from duebook.operators.joins import stack
from duebook.operators.sieve import apply_bloom_filter
from duebook.sources.books import Source, open_books
from duebook.sources.schemas import EXTRACTS, ForeignKey, Table

KEY_PARTS = ("key_1", "key_2", "key_3")


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the primary keys that are duplicated or contain a null, across all extracts.

    ``version_count`` distinguishes exact duplicates (1) from conflicting rows. Only the typed key
    columns are shuffled to find violations. A Bloom filter then selects their rows during the
    scan, so few other rows are shuffled and compared in full.
    """
    books = open_books(spark, source)
    return stack(
        *(_find_key_violations(books.read(table), table) for table in EXTRACTS.values())
    )


def _find_key_violations(df: DataFrame, table: Table) -> DataFrame:
    is_violation = (col("row_count") > 1) | ~all_not_null(table.key)
    invalid_keys = (
        df.groupBy(*table.key).agg(count("*").alias("row_count")).filter(is_violation)
    )
    versions = (
        apply_bloom_filter(df, invalid_keys.drop("row_count"))
        .groupBy(*table.columns)
        .count()
    )
    key_columns = [col(name) for name in table.key] + [lit(None)] * len(KEY_PARTS)
    return (
        versions.groupBy(*table.key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter(is_violation)
        .select(
            lit(table.name).alias("table_name"),
            *(
                column.cast("string").alias(name)
                for name, column in zip(KEY_PARTS, key_columns)
            ),
            "row_count",
            "version_count",
        )
    )


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the foreign key values that have no parent row, with the row count of each.

    Values are aggregated before the lookup, and all child tables of a parent share one join.
    """
    books = open_books(spark, source)
    references: dict[ForeignKey, list[DataFrame]] = defaultdict(list)
    for table in EXTRACTS.values():
        for foreign_key in table.foreign_keys:
            child_rows = books.read(table).filter(all_not_null(foreign_key.columns))
            references[foreign_key].append(
                child_rows.select(
                    lit(table.name).alias("child_table"),
                    *_get_join_columns(foreign_key),
                )
            )

    def find_orphans(foreign_key: ForeignKey) -> DataFrame:
        columns = list(foreign_key.columns)
        key_counts = (
            stack(*references[foreign_key]).groupBy("child_table", *columns).count()
        )
        return key_counts.join(
            parent_keys(books, foreign_key), columns, "left_anti"
        ).select(
            "child_table",
            lit(columns[-1]).alias("child_column"),
            concat_ws(":", *columns).alias("missing_value"),
            col("count").alias("orphan_count"),
        )

    return stack(*map(find_orphans, references))


def _get_join_columns(foreign_key: ForeignKey) -> list[Column]:
    columns = [col(name) for name in foreign_key.columns]
    return (
        [column.cast("string") for column in columns]
        if foreign_key.code_set
        else columns
    )
