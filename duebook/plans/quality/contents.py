"""Column profiling, missing translation checks and text length checks for the extracts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    struct,
    when,
)

from duebook.functions.accounts import is_customer
from duebook.functions.money import or_zero
from duebook.functions.sketches import distinct_sketch, merge_group
from duebook.operators.joins import stack
from duebook.sources.books import Source, open_books
from duebook.sources.schemas import (
    DEFAULT_LANGUAGE,
    DOCUMENTS,
    EXTRACTS,
    HEADERS,
    LEDGER,
    PAYMENTS,
    TEXT,
    Table,
)

PROFILED_TABLES = (DOCUMENTS, LEDGER, PAYMENTS, HEADERS)


def missing_translations(
    spark: SparkSession, source: Source, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return the referenced codes and customers that have no display text in ``language``."""
    books = open_books(spark, source)

    def unpivot_codes(df: DataFrame, **code_sets: Column) -> DataFrame:
        codes = df.select(
            *(code.cast("string").alias(name) for name, code in code_sets.items())
        )
        return codes.unpivot([], list(code_sets), "code_set", "code")

    references = stack(
        unpivot_codes(
            books.documents,
            source=col("application_code"),
            debit_reason=col("debit_reason_code"),
            customer_name=when(is_customer(), col("account_id")),
        ),
        unpivot_codes(books.headers, process=col("process_code")),
        unpivot_codes(books.master, customer_type=col("customer_type_code")),
    )
    customer_names = books.names.filter(is_customer()).select(
        lit("customer_name").alias("code_set"),
        col("account_id").alias("code"),
        "lang_code",
        col("account_name").alias("description"),
    )
    in_language = col("lang_code") == language
    definitions = (
        stack(books.codes, customer_names)
        .groupBy("code_set", "code")
        .agg(
            count_if(in_language).alias("translations"),
            count_if(in_language & (col("description") != "")).alias("texts"),
        )
    )
    reason = (
        when(col("translations").isNull(), "undefined")
        .when(col("translations") == 0, "other_language")
        .when(col("texts") == 0, "no_text")
    )
    return (
        references.filter(col("code") != "")
        .groupBy("code_set", "code")
        .agg(count("*").alias("use_count"))
        .join(definitions, ["code_set", "code"], "left")
        .select("code_set", "code", reason.alias("reason"), "use_count")
        .filter(col("reason").isNotNull())
    )


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return null, empty and approximate distinct counts per column, in one scan per fact table."""
    books = open_books(spark, source)
    return stack(
        *(_profile_table(books.read(table), table) for table in PROFILED_TABLES)
    )


def overlong_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the declared length, maximum length and overlong count per populated text column."""
    books = open_books(spark, source)
    lengths = stack(
        *(_profile_lengths(books.read(table), table) for table in EXTRACTS.values())
    )
    return lengths.filter(col("greatest_length").isNotNull())


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    def build_partial_stats(name: str) -> Column:
        is_empty = col(name) == "" if table.columns[name] == TEXT else lit(False)
        return struct(
            count(name).alias("filled"),
            count_if(is_empty).alias("empty"),
            distinct_sketch(name).alias("sketch"),
        ).alias(name)

    def merge_stats(name: str) -> dict[str, Column]:
        return {
            "row_count": or_zero(F.sum("rows")),
            "null_count": or_zero(F.sum("rows") - F.sum(f"{name}.filled")),
            "empty_count": or_zero(F.sum(f"{name}.empty")),
            "distinct_estimate": hll_sketch_estimate(hll_union_agg(f"{name}.sketch")),
        }

    partials = df.groupBy(merge_group()).agg(
        count("*").alias("rows"), *map(build_partial_stats, df.columns)
    )
    return _aggregate_column_stats(
        partials, table, {name: merge_stats(name) for name in table.columns}
    )


def _profile_lengths(df: DataFrame, table: Table) -> DataFrame:
    stats_by_column = {
        name: {
            "declared_length": lit(limit),
            "greatest_length": F.max(length(name)),
            "overlong_count": count_if(length(name) > limit),
        }
        for name, limit in table.text_limits.items()
    }
    return _aggregate_column_stats(df, table, stats_by_column)


def _aggregate_column_stats(
    df: DataFrame, table: Table, stats_by_column: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute ``stats_by_column`` in a single aggregation and return one row per column."""
    records = [
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            *(expr.alias(stat_name) for stat_name, expr in stats.items()),
        )
        for name, stats in stats_by_column.items()
    ]
    return df.agg(array(*records).alias("records")).select(inline("records"))
