"""Stateful aggregations over the change feed, which may contain late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampType

from duebook.operators.joins import stack
from duebook.sources.schemas import DELETE, CHANGE_FEED, ID, TEXT, UPDATE, Table
from duebook.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

MICROS_PER_HOUR = 3_600_000_000

CHANGE_DETAILS = ("change_type", "account_id", "current_balance")
LATEST_CHANGES = Table(
    "latest_document_changes",
    {
        "transaction_id": ID,
        "change_id": ID,
        "change_count": ID,
        **CHANGE_FEED.types_of(*CHANGE_DETAILS),
    },
    key=("transaction_id",),
)

CONTROL_COUNTS = ("delivery_count", "change_count", "late_count")
HOURLY_CONTROL = Table(
    "hourly_feed_control",
    {
        "hour_start": TimestampType(),
        "change_type": TEXT,
        **dict.fromkeys(CONTROL_COUNTS, ID),
    },
    key=("hour_start", "change_type"),
)


def stream_latest_document_change(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compact the feed to the latest update or delete per document, without validating records.

    Deletes are retained as tombstones, so a late-arriving older update cannot undo them.
    """
    job = StreamJob(spark, source, target, pace)
    latest_df = (
        job.read(CHANGE_FEED)
        .filter(
            col("change_type").isin(UPDATE, DELETE) & col("transaction_id").isNotNull()
        )
        .select("transaction_id", "change_id", *CHANGE_DETAILS)
        .dropDuplicates(["change_id"])
        .groupBy("transaction_id")
        .agg(
            count("*").alias("change_count"),
            F.max(struct("change_id", *CHANGE_DETAILS)).alias("change"),
        )
        .select("transaction_id", "change_count", "change.*")
    )
    return job.maintain(LATEST_CHANGES, latest_df)


def stream_hourly_feed_control(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count deliveries, distinct changes and changes over an hour late, per UTC hour and type."""
    job = StreamJob(spark, source, target, pace)
    changed_micros = unix_micros("changed_at")
    received_micros = unix_micros("received_at")
    deliveries_df = (
        job.read(CHANGE_FEED)
        .filter(col("changed_at").isNotNull())
        .select(
            "change_id",
            "change_type",
            timestamp_micros(
                changed_micros - pmod(changed_micros, MICROS_PER_HOUR)
            ).alias("hour_start"),
            (received_micros - changed_micros > MICROS_PER_HOUR).alias("is_late"),
        )
    )
    # Streaming does not support distinct counts, so union the deliveries with a deduplicated copy.
    is_change = col("is_change")
    counts_df = (
        stack(
            deliveries_df.withColumn("is_change", lit(False)),
            deliveries_df.dropDuplicates(["change_id"]).withColumn(
                "is_change", lit(True)
            ),
        )
        .groupBy(*HOURLY_CONTROL.key)
        .agg(
            count_if(~is_change).alias("delivery_count"),
            count_if(is_change).alias("change_count"),
            count_if(is_change & col("is_late")).alias("late_count"),
        )
    )
    return job.maintain(HOURLY_CONTROL, counts_df)
