"""Benford's law analysis of leading digits, to detect fabricated or capped amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    log10,
    posexplode,
    regexp_extract,
)

from duebook.sources.books import Source, open_books

LEADING_DIGITS = range(1, 10)


def first_digit_deviations(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each office's first-digit frequencies with those expected under Benford's law.

    Zero and null amounts are excluded. ``mean_absolute_deviation`` and ``chi_square`` are computed
    per office and repeated on its nine rows; the former does not grow with sample size.
    """
    amount = col("current_balance")
    first_digit = regexp_extract(amount.cast("string"), "[1-9]", 0)
    counts = array(
        *(count_if(col("first_digit") == str(digit)) for digit in LEADING_DIGITS)
    )
    observed = col("observed_share")
    expected = col("expected_share")
    window = Window.partitionBy("office_code")
    chi_square = col("office_count") * F.sum(
        (observed - expected) ** 2 / expected
    ).over(window)
    return (
        open_books(spark, source)
        .documents.filter(amount != 0)
        .withColumn("first_digit", first_digit)
        .groupBy("office_code")
        .agg(counts.alias("counts"), count("*").alias("office_count"))
        .select(
            "office_code",
            posexplode("counts").alias("digit", "digit_count"),
            "office_count",
        )
        .withColumn("digit", col("digit") + 1)
        .withColumn("observed_share", col("digit_count") / col("office_count"))
        .withColumn("expected_share", log10(1 + 1 / col("digit")))
        .withColumn(
            "mean_absolute_deviation", avg(F.abs(observed - expected)).over(window)
        )
        .withColumn("chi_square", chi_square)
    )
