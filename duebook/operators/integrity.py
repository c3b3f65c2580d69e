"""Row-level foreign key checks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from duebook.operators.joins import SPLITS_PER_PARTITION, all_of, skew_join
from duebook.operators.lookups import code_set
from duebook.session import fits_one_task, get_shuffle_partitions
from duebook.sources.books import Books
from duebook.sources.schemas import EXTRACTS, ForeignKey


def all_not_null(columns: Sequence[str]) -> Column:
    """True if none of ``columns`` is null."""
    return all_of(col(name).isNotNull() for name in columns)


def parent_keys(books: Books, foreign_key: ForeignKey) -> DataFrame:
    """Return the valid values of ``foreign_key``, using the child table's column names."""
    if foreign_key.code_set:
        keys = code_set(books, foreign_key.code_set).select("code")
    else:
        parent = EXTRACTS[foreign_key.parent]
        keys = books.read(parent).select(*parent.key)
    return keys.toDF(*foreign_key.columns)


def flag_orphans(
    rows: DataFrame, parents: Mapping[str, DataFrame], row_key: Sequence[str]
) -> DataFrame:
    """Add a flag per parent that is true where a fully non-null foreign key has no match in it.

    ``parents`` maps flag names to parent keys, which use the child's column names and may contain
    duplicates. Only distinct, non-null keys are looked up. Missing keys are joined back with a salt
    derived from ``row_key``, so neither nulls nor hot keys skew the join.
    """
    if fits_one_task(rows):
        return reduce(_flag_by_plain_join, parents.items(), rows)
    num_salts = SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salted = flagged = rows.withColumn(
        "_salt", pmod(xxhash64(*row_key), lit(num_salts))
    )
    for flag, keys in parents.items():
        child_keys = (
            salted.filter(all_not_null(keys.columns))
            .select(*keys.columns, "_salt")
            .distinct()
        )
        missing_keys = child_keys.join(keys, keys.columns, "left_anti").withColumn(
            flag, lit(True)
        )
        flagged = skew_join(flagged, missing_keys, child_keys.columns, "left").fillna(
            False, flag
        )
    return flagged.drop("_salt")


def _flag_by_plain_join(rows: DataFrame, parent: tuple[str, DataFrame]) -> DataFrame:
    """Flag orphans with an unsalted join, for inputs small enough to fit in one task."""
    flag, keys = parent
    joined = rows.join(
        keys.distinct().withColumn(flag, lit(False)), keys.columns, "left"
    )
    return joined.select(
        *rows.columns, coalesce(flag, all_not_null(keys.columns)).alias(flag)
    )
