"""A forecast of weekly customer receipts, for cash planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from duebook.functions.accounts import is_customer
from duebook.functions.dates import DateLike, day
from duebook.functions.money import or_zero, ratio, total
from duebook.functions.numbers import clip
from duebook.operators.joins import stack
from duebook.operators.regression import learn_value
from duebook.operators.settlement import build_customer_entries, is_document
from duebook.sources.books import Books, Source, open_books
from duebook.sources.workspace import materialize

WEEKS_PER_YEAR = 52
WEEKS_PER_QUARTER = 13

# Amounts due in a given week are collected over roughly this many weeks.
PAYMENT_WINDOW_WEEKS = 4

# Weekly amounts whose relative deviations from the baseline are the model's features.
FEATURE_COLUMNS = ("lately_paid", "lately_billed", "falling_due", "year_before")

# Spacing between the historical forecast origins used for training.
ORIGIN_STEP_WEEKS = 6


def collections_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_week: DateLike = "20260105",
    weeks: int = 6
) -> DataFrame:
    """Return forecast and actual receipts per sales channel for ``weeks`` from ``first_week``.

    The baseline is the channel's mean weekly receipts over the past year. A regression pooled
    across channels adjusts it for recent receipts and billing, amounts falling due, and the same
    week of the previous year. The model is trained on the full history, and the forecast uses no
    data dated on or after ``first_week``.
    """
    features_df = materialize(
        _build_forecast_features(open_books(spark, source), day(first_week), weeks)
    )
    baseline = col("usual")

    def relative_deviation(col_name: str) -> Column:
        return or_zero(clip(ratio(col_name, baseline) - 1, -1.0, 1.0))

    correction = learn_value(
        features_df.filter((col("target") < 0) & (baseline > 0)),
        [relative_deviation(col_name) for col_name in FEATURE_COLUMNS],
        relative_deviation("actual_amount"),
        untrained=lit(0.0),
        shrinkage=0.1,
        weight=baseline,
    )
    return features_df.filter(col("origin") == 0).select(
        "sales_channel_code",
        date_add(day(first_week), 7 * col("target")).alias("week_start"),
        "actual_amount",
        (baseline * (1 + correction)).alias("forecast_amount"),
    )


def _build_forecast_features(books: Books, first_week: Column, weeks: int) -> DataFrame:
    """Build features per channel and ``target`` week from data before the ``origin`` week.

    Weeks are offsets from ``first_week``. Entries are aggregated by week before being exploded.
    """

    def to_week_offset(date: Column | str) -> Column:
        return floor(datediff(date, first_week) / 7)

    accounts = books.master.filter(is_customer()).select(
        "account_id", "sales_channel_code"
    )
    entries = build_customer_entries(books.documents, books.payments).filter(
        col("entry_date") < date_add(first_week, 7 * weeks)
    )
    amount = col("entry_amount")
    # Add a placeholder row per account so channels with no activity stay in the forecast.
    weekly_totals = materialize(
        stack(entries.join(accounts, "account_id"), accounts)
        .groupBy(
            "sales_channel_code",
            to_week_offset("entry_date").alias("week"),
            to_week_offset(greatest("payment_due_date", "entry_date")).alias(
                "due_week"
            ),
        )
        .agg(
            total(amount, is_document()).cast("double").alias("billed"),
            total(-amount, ~is_document()).alias("exactly_paid"),
        )
        .withColumn("paid", col("exactly_paid").cast("double"))
    )
    week = col("week")
    origin = col("origin")
    target = col("target")

    def trailing_mean(
        col_name: str, week_col: Column, end_week: Column, num_weeks: int
    ) -> Column:
        in_window = (week < origin) & week_col.between(
            end_week - num_weeks + 1, end_week
        )
        return or_zero(F.sum(when(in_window, col(col_name)))) / num_weeks

    return (
        weekly_totals.withColumn(
            "origin", explode(lit([0, *_select_training_origins(weekly_totals)]))
        )
        .withColumn("target", explode(sequence(origin, origin + weeks - 1)))
        .groupBy("sales_channel_code", "origin", "target")
        .agg(
            total("exactly_paid", week == target).alias("actual_amount"),
            trailing_mean("paid", week, origin - 1, WEEKS_PER_YEAR).alias("usual"),
            trailing_mean("paid", week, origin - 1, WEEKS_PER_QUARTER).alias(
                "lately_paid"
            ),
            trailing_mean("billed", week, origin - 1, WEEKS_PER_QUARTER).alias(
                "lately_billed"
            ),
            trailing_mean(
                "billed", col("due_week"), target, PAYMENT_WINDOW_WEEKS
            ).alias("falling_due"),
            trailing_mean("paid", week, target - WEEKS_PER_YEAR, 1).alias(
                "year_before"
            ),
        )
    )


def _select_training_origins(weekly_totals: DataFrame) -> list[int]:
    """Return historical forecast origins at multiples of ``ORIGIN_STEP_WEEKS``.

    An origin is included only if there was activity both in its interval and a year earlier.
    """
    origins = weekly_totals.select(
        (floor(col("week") / ORIGIN_STEP_WEEKS) * ORIGIN_STEP_WEEKS).alias("origin")
    )
    active_origins = {
        row.origin for row in origins.filter(col("origin") < 0).distinct().collect()
    }
    year_offset = -(-WEEKS_PER_YEAR // ORIGIN_STEP_WEEKS) * ORIGIN_STEP_WEEKS
    return sorted(
        origin for origin in active_origins if origin - year_offset in active_origins
    )
