"""Open items aggregated by customer, region, office, salesperson and week.

Items are pre-aggregated per customer before any account table is joined, so the largest customers
do not skew those joins.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping,
    grouping_id,
    lit,
    row_number,
    trunc,
    when,
)

from duebook.functions.aging import bucket_totals
from duebook.functions.dates import DEFAULT_BALANCE_DATE, DateLike, day
from duebook.functions.money import as_total, total
from duebook.operators.lookups import (
    key_by_customer_code,
    get_latest_assignments,
    get_profiles_with_address,
)
from duebook.operators.open_items import age_open_items
from duebook.sources.books import Source, open_books
from duebook.sources.workspace import materialize

LOCATION_COLUMNS = ("country_code", "state_code", "city_code")
DAYS_LATE_PERCENTILES = (50, 75, 90, 99)


def aging_buckets_by_customer(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
) -> DataFrame:
    """Return each customer's open amount by aging bucket."""
    debt_due_date = when(col("open_amount") > 0, col("payment_due_date"))
    return (
        age_open_items(open_books(spark, source), balance_date)
        .groupBy("customer_code")
        .agg(
            *bucket_totals("open_amount"),
            total("open_amount").alias("open_amount"),
            count("*").alias("item_count"),
            F.min(debt_due_date).alias("oldest_due_date"),
        )
    )


def aging_by_region(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
) -> DataFrame:
    """Roll up open and overdue amounts by customer city, with state, country and grand totals."""
    books = open_books(spark, source)
    customers = (
        age_open_items(books, balance_date)
        .groupBy("customer_code")
        .agg(
            count("*").alias("item_count"),
            total("open_amount").alias("open_amount"),
            total("open_amount", col("days_late") > 0).alias("overdue_amount"),
        )
    )
    locations = key_by_customer_code(
        get_profiles_with_address(books, LOCATION_COLUMNS), *LOCATION_COLUMNS
    )
    region_totals = (
        customers.join(locations, "customer_code", "left")
        .fillna("", LOCATION_COLUMNS)
        .rollup(*LOCATION_COLUMNS)
        .agg(
            (len(LOCATION_COLUMNS) - bit_count(grouping_id())).alias("level_no"),
            F.sum("item_count").alias("item_count"),
            count("*").alias("customer_count"),
            total("open_amount").alias("open_amount"),
            total("overdue_amount").alias("overdue_amount"),
        )
    )
    return region_totals.select(
        "level_no",
        *LOCATION_COLUMNS,
        "item_count",
        "customer_count",
        "open_amount",
        "overdue_amount",
    )


def aging_by_office_and_channel(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
) -> DataFrame:
    """Aggregate aging buckets by posting office and sales channel, with subtotals for each."""
    books = open_books(spark, source)
    customer_totals = (
        age_open_items(books, balance_date, "office_code")
        .groupBy("customer_code", "bucket", "office_code")
        .agg(count("*").alias("item_count"), total("open_amount").alias("open_amount"))
        .join(
            key_by_customer_code(books.master, "sales_channel_code"),
            "customer_code",
            "left",
        )
    )
    office = "office_code"
    channel = "sales_channel_code"
    grouping_sets = [
        ["bucket", office, channel],
        ["bucket", office],
        ["bucket", channel],
        ["bucket"],
    ]
    measures = {
        "item_count": F.sum("item_count"),
        "customer_count": count_distinct("customer_code"),
        "open_amount": total("open_amount"),
    }
    return (
        customer_totals.groupingSets(grouping_sets, "bucket", office, channel)
        .agg(
            (grouping(office) == 1).alias("all_offices"),
            (grouping(channel) == 1).alias("all_channels"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("bucket", "all_offices", office, "all_channels", channel, *measures)
    )


def salesperson_collection_list(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
    top: int = 10,
) -> DataFrame:
    """Return each salesperson's ``top`` customers by overdue amount, with the portfolio total."""
    books = open_books(spark, source)
    salespeople = key_by_customer_code(
        get_latest_assignments(books), "salesperson_code"
    )
    customers = materialize(
        age_open_items(books, balance_date)
        .filter(col("days_late") > 0)
        .groupBy("customer_code")
        .agg(
            total("open_amount").alias("overdue_amount"),
            count("*").alias("overdue_count"),
        )
        .filter(col("overdue_amount") > 0)
        .join(salespeople, "customer_code", "left")
        .fillna("", "salesperson_code")
    )
    portfolios = customers.groupBy("salesperson_code").agg(
        total("overdue_amount").alias("portfolio_overdue")
    )
    # Computing only the rank in this window lets Spark keep each task's top N before the shuffle.
    rank_window = Window.partitionBy("salesperson_code").orderBy(
        desc("overdue_amount"), "customer_code"
    )
    top_customers = customers.select(
        "salesperson_code",
        row_number().over(rank_window).alias("rank_no"),
        "customer_code",
        "overdue_amount",
        "overdue_count",
    ).filter(col("rank_no") <= top)
    return top_customers.join(portfolios, "salesperson_code")


def due_date_schedule(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
) -> DataFrame:
    """Sum amounts due by company and week; overdue and undated items fall on ``balance_date``."""
    expected_date = greatest("payment_due_date", day(balance_date))
    week_window = Window.partitionBy("company_code").orderBy("week_start")
    return (
        age_open_items(open_books(spark, source), balance_date, "company_code")
        .groupBy("company_code", trunc(expected_date, "week").alias("week_start"))
        .agg(count("*").alias("item_count"), total("open_amount").alias("due_amount"))
        .withColumn(
            "cumulative_amount", as_total(F.sum("due_amount").over(week_window))
        )
    )


def approx_days_late_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
) -> DataFrame:
    """Compute the median and upper percentiles of days late for each office's unpaid items.

    Items are counted per ``days_late`` value. The date range bounds this histogram, so it is as
    small as a sketch would be and its quantiles are exact.
    """
    office_window = Window.partitionBy("office_code")
    return (
        age_open_items(open_books(spark, source), balance_date, "office_code")
        .filter((col("open_amount") > 0) & col("days_late").isNotNull())
        .groupBy("office_code", "days_late")
        .count()
        .withColumn("item_count", F.sum("count").over(office_window))
        .withColumn("rank", F.sum("count").over(office_window.orderBy("days_late")))
        .withColumn("percent_no", explode(lit(list(DAYS_LATE_PERCENTILES))))
        .filter(col("rank") * 100 >= col("percent_no") * col("item_count"))
        .groupBy("office_code", "percent_no", "item_count")
        .agg(F.min("days_late").alias("days_late"))
    )
