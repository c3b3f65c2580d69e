"""Bad-debt provisioning based on a matrix of loss rates by aging bucket."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, map_from_arrays

from duebook.functions.aging import (
    BUCKET_LIMITS,
    OLDEST_BUCKET,
    UNDATED_BUCKET,
    aging_bucket,
)
from duebook.functions.dates import (
    DEFAULT_BALANCE_DATE,
    DateLike,
    as_date,
    month_end,
    add_months,
)
from duebook.functions.money import as_total, total
from duebook.operators.open_items import age_open_items
from duebook.operators.settlement import Settlement
from duebook.session import run_concurrently
from duebook.sources.books import Books, Source, open_books


def expected_credit_loss(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
    recovery_months: int = 12,
    month_ends: int = 12,
) -> DataFrame:
    """Compute the provision per customer and aging bucket as open amount times loss rate.

    Rates come from the latest ``month_ends`` with known outcomes (see ``estimate_loss_rates``).
    Credit notes reduce a bucket's open amount, but never make a provision negative.
    """
    books = open_books(spark, source)
    open_items, rates = run_concurrently(
        spark,
        lambda: age_open_items(books, balance_date),
        lambda: estimate_loss_rates(books, balance_date, recovery_months, month_ends),
    )
    rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[col("bucket")]
    exposure = greatest("open_amount", lit(0))
    return (
        open_items.groupBy("customer_code", "bucket")
        .agg(count("*").alias("item_count"), total("open_amount").alias("open_amount"))
        .withColumns({"loss_rate": rate, "expected_loss": as_total(exposure * rate)})
    )


def estimate_loss_rates(
    books: Books, balance_date: DateLike, recovery_months: int, month_ends: int
) -> dict[str, float]:
    """Return the share of past open amounts still unpaid after ``recovery_months``, per bucket.

    The data has no write-offs, so this share is a proxy for the loss rate. It is measured over the
    latest ``month_ends`` with outcomes known by ``balance_date``. Rates are forced to be
    non-decreasing with age, which also forward-fills buckets that have no history.
    """
    next_day = as_date(balance_date) + timedelta(days=1)
    follow_up_dates = [
        month_end(next_day.year, next_day.month - 1 - lag) for lag in range(month_ends)
    ]
    history = (
        Settlement.of(books, through=balance_date)
        .open_on(
            [add_months(date, -recovery_months) for date in follow_up_dates],
            follow_up_dates,
        )
        .groupBy(aging_bucket(col("open_on")).alias("bucket"))
        .agg(
            total("open_amount").alias("owed"), total("follow_up_amount").alias("lost")
        )
        .collect()
    )
    observed_rates = {row.bucket: float(row.lost / row.owed) for row in history}
    overall_rate = sum(row.lost for row in history) / (
        sum(row.owed for row in history) or 1
    )

    rates = {UNDATED_BUCKET: observed_rates.get(UNDATED_BUCKET, float(overall_rate))}
    running_max = 0.0
    for bucket in (*BUCKET_LIMITS, OLDEST_BUCKET):
        rates[bucket] = running_max = max(running_max, observed_rates.get(bucket, 0.0))
    return rates
