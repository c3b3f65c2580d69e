"""Tests for stored tables, scratch space, CSV files and other data sources."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from duebook import Books
from duebook.operators.changes import DELETED
from duebook.plans.ledger import balance_rollup
from duebook.plans.report import aging_report
from duebook.session import run_concurrently
from duebook.sources import stored
from duebook.sources.database import (
    DATABASE_TABLES,
    open_database_books,
    get_source_rows,
)
from duebook.sources.schemas import DOCUMENTS, INT, LEDGER, RELATIONS, TEXT, Table
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.compare import assert_matches_sql, collect_rows

PAIRS = Table("pairs", {"key": TEXT, "value": INT}, ("key",))

# Synthetic strings that a misconfigured CSV dialect would corrupt.
EDGE_CASE_TEXTS = [
    '""',
    '"',
    '\\"',
    "\\N",
    "#",
    "\r",
    "\n\n",
    " \n ",
    "\0",
    "a\0",
    "\ufeffa",
    ",",
]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a [strange] {folder}"), PAIRS)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), PAIRS.schema).coalesce(1)


def test_stored_table_applies_writes_in_order_and_compacts_them(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MERGES_PER_REWRITE", 2)
    assert not table.exists() and collect_rows(table.read()) == []
    table.replace(pairs(("a", 1), ("b", 1), (None, 1)))
    snapshot_df = table.read()
    table.merge(
        pairs(("a", None), (None, 2)).withColumn(DELETED, col("value").isNull())
    )
    assert collect_rows(table.read()) == [("b", 1), (None, 2)]
    table.append(pairs(("a", 3)))
    table.upsert(pairs(("c", 4), (None, 4)))
    assert table.superseded_files() == []
    table.upsert(pairs(("c", 5)))
    assert collect_rows(table.read()) == [("a", 3), ("b", 1), ("c", 5), (None, 4)]
    assert len(table.superseded_files()) == 4
    assert collect_rows(snapshot_df) == [("a", 1), ("b", 1), (None, 1)]


def test_appends_are_compacted_into_few_folders(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "FOLDERS_PER_FOLD", 3)
    for batch_id in [*range(22), 21]:
        table.append_and_fold(
            pairs((f"{batch_id:02}", batch_id)), f"batch{batch_id}", ["key"]
        )
    assert collect_rows(table.read(), "value") == [
        (batch_id,) for batch_id in range(22)
    ]
    # The 22 batches compact into four folders holding 9, 9, 3 and 1 batches.
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4


def test_append_is_atomic_and_idempotent(table, pairs):
    failing_df = pairs(("a", 1)).union(
        pairs(("b", 1)).withColumn("value", raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "batch0")
    table.append(pairs(("c", 1)), "batch0")
    table.append(pairs(("c", 1)), "batch0")
    assert collect_rows(table.read()) == [("c", 1)]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    with scratch_scope():
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    unscoped_path = write_scratch_file()
    assert unscoped_path.exists() and unscoped_path.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not any(path.exists() for path in scoped_paths)


def test_rejects_cluster_without_shared_folder():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_loads_books_from_orc_files_and_catalog(spark, awkward_books, tmp_path):
    spark.sql("CREATE DATABASE erp")
    for extract in (LEDGER, RELATIONS):
        df = Books.from_folder(spark, awkward_books).read(extract)
        df.write.saveAsTable(
            f"erp.{extract.name}", "orc", path=f"{tmp_path}/{extract.name}.orc"
        )
    for books in (
        Books.from_catalog(spark, "erp"),
        Books.from_folder(spark, str(tmp_path), "orc"),
    ):
        assert_matches_sql(
            balance_rollup(spark, books), "balance_rollup", awkward_books
        )


def test_report_runs_on_database_tables_with_pascal_case_columns(spark, awkward_books):
    extracts = Books.from_folder(spark, awkward_books)

    def open_table(table):
        df = get_source_rows(extracts, table)
        return df.toDF(*(name.title().replace("_", "") for name in df.columns))

    assert len(DATABASE_TABLES) == 17
    report_df = aging_report(spark, open_database_books(open_table))
    assert_matches_sql(report_df, "aging_report", awkward_books)


CSV_HEADER = ",".join(DOCUMENTS.columns)
CSV_RECORD = "1,3,A,C,O,2025-01-31,N,R,2025-02-28,7,Invoi,,text,10.00,0.00,10.00"
