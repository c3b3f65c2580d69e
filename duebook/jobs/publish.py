"""Publish aging reports, partitioned by balance date."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from duebook.functions.aging import days_overdue
from duebook.functions.dates import DEFAULT_BALANCE_DATE, DateLike, as_date, day
from duebook.functions.money import total
from duebook.operators.joins import stack
from duebook.plans.report.details import REPORT, aging_report
from duebook.sources.books import Source
from duebook.sources.schemas import DATE, Table
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import find_paths, make_unique_path

PUBLISHED = Table("aging_reports", {"balance_date": DATE, **REPORT.columns})


class PublishedReports:
    """The published reports in ``folder``. Each date partition is overwritten atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/{PUBLISHED.name}"

    def of_date(self, balance_date: DateLike) -> StoredTable:
        """Return the partition for ``balance_date``."""
        partition = replace(PUBLISHED, name=f"{as_date(balance_date):%Y%m%d}")
        return StoredTable(self._spark, self._folder, partition)

    def dates(self) -> list[date]:
        """Return the balance dates that have a completed run."""
        partition_dates = map(
            as_date, find_paths(self._spark, self._folder, "[0-9]" * 8)
        )
        return [dt for dt in partition_dates if self.of_date(dt).exists()]

    def read(self) -> DataFrame:
        """Read the latest report for every balance date."""
        return stack(*(self.of_date(dt).read() for dt in self.dates()))


def publish_aging_reports(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    balance_dates: Sequence[DateLike] = (DEFAULT_BALANCE_DATE, "20260201"),
) -> DataFrame:
    """Write a report for each of ``balance_dates`` and return control totals for all stored dates.

    Only ``days_overdue`` depends on the balance date, so the report is computed once and each
    subsequent date is derived from the previously written partition.
    """
    published = PublishedReports(spark, target or make_unique_path(spark, "reports"))
    report = aging_report(spark, source)
    for balance_date in balance_dates:
        as_of = day(balance_date)
        partition = published.of_date(balance_date)
        partition.replace(
            report.withColumns(
                {"balance_date": as_of, "days_overdue": days_overdue(as_of)}
            )
        )
        report = partition.read()
    return (
        published.read()
        .groupBy("balance_date", "company_code")
        .agg(
            count("*").alias("item_count"),
            count_distinct("customer_code").alias("customer_count"),
            total("remaining_invoice_balance").alias("open_amount"),
            total("remaining_invoice_balance", col("days_overdue") < 0).alias(
                "overdue_amount"
            ),
        )
    )
