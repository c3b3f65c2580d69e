"""Tests that the primary key, foreign key and length checks detect injected violations."""

import pytest

from duebook import Books
from duebook.operators import sieve
from duebook.operators.integrity import flag_orphans, parent_keys
from duebook.plans import quality
from duebook.session import TASK_ROWS_SETTING
from duebook.sources.database import DATABASE_TABLES
from duebook.sources.schemas import EXTRACTS, SOURCE_FK, TEXT
from tests.builders import account, code, document
from tests.compare import collect_rows


def placeholder_values(table, columns):
    return {name: "7" if table.columns[name] == TEXT else 7 for name in columns}


def test_database_declares_all_primary_and_foreign_keys():
    assert all(table.key for table in DATABASE_TABLES.values())
    assert sum(len(table.foreign_keys) for table in DATABASE_TABLES.values()) == 15


def test_reports_duplicate_and_null_keys_for_every_table(spark, make_books):
    tables = {
        name: [placeholder_values(table, table.key)] * 2 + [{}]
        for name, table in EXTRACTS.items()
    }
    books = make_books(**tables)
    actual = collect_rows(
        quality.duplicate_keys(spark, books), "table_name", "key_1", "row_count"
    )
    assert actual == [
        row for name in sorted(EXTRACTS) for row in ((name, "7", 2), (name, None, 1))
    ]


def test_version_count_distinguishes_conflicts_from_exact_duplicates(spark, make_books):
    versions = [
        {"attribute01": "x"},
        {"attribute02": "x"},
        {"attribute01": "x", "attribute02": ""},
    ]
    books = make_books(
        account_profiles=[account("A", **columns) for columns in versions * 2]
    )
    actual = collect_rows(quality.duplicate_keys(spark, books))
    assert actual == [("account_profiles", "3", "A", None, 6, 3)]


def test_reports_orphans_for_every_foreign_key(spark, make_books):
    tables = {
        name: [
            placeholder_values(table, foreign_key.columns)
            for foreign_key in table.foreign_keys
        ]
        for name, table in EXTRACTS.items()
    }
    orphans = collect_rows(quality.orphan_rows(spark, make_books(**tables)))
    assert len(orphans) == 13
    assert {row[2:] for row in orphans} == {("7", 1), ("7:7", 1)}


def test_length_check_counts_characters_not_bytes(spark, make_books):
    offices = ["ğ" * 10, "😀" * 10, "x" * 10 + " ", "x" * 12, None]
    documents = [document("A", 1, office_code=office) for office in offices]
    books = make_books(account_transactions=documents)
    assert [row[1:] for row in collect_rows(quality.overlong_texts(spark, books))] == [
        ("account_id", 50, 1, 0),
        ("application_code", 50, 5, 0),
        ("line_description", 255, 0, 0),
        ("office_code", 10, 12, 2),
        ("reference_number", 50, 1, 0),
    ]


def test_duplicate_key_check_does_not_serialize_rows_to_json(
    spark, sample_books, capsys
):
    quality.duplicate_keys(spark, sample_books).explain()
    plan = capsys.readouterr().out
    assert "json" not in plan.lower() and "hashpartitioning(transaction_id" in plan


def count_shuffled_rows(plan, column):
    """Count the rows written by an executed plan's shuffles that include the given column."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan(), column)
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan(), column)
    children = plan.children()
    count = sum(
        count_shuffled_rows(children.apply(i), column) for i in range(children.size())
    )
    if plan.nodeName() == "Exchange" and column in list(plan.schema().fieldNames()):
        count += plan.metrics().apply("shuffleRecordsWritten").value()
    return count


def test_full_rows_are_not_shuffled_for_unique_keys(spark, make_books, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    documents = [document("A", 1, transaction_id=i) for i in range(2_000)]
    books = make_books(
        account_transactions=[*documents, document("A", 2, transaction_id=7)]
    )
    result_df = quality.duplicate_keys(spark, books)
    assert result_df.collect() == [("account_transactions", "7", None, None, 2, 2)]
    assert (
        count_shuffled_rows(
            result_df._jdf.queryExecution().executedPlan(), "line_description"
        )
        == 2
    )


def test_prefilter_false_positives_are_not_reported(spark, make_books, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_CELLS", 1)
    accounts = [account(str(i)) for i in [*range(2_000), 7]]
    result_df = quality.duplicate_keys(
        spark, make_books(account_master=[*accounts, account(None)])
    )
    assert collect_rows(result_df, "key_2", "row_count") == [("7", 2), (None, 1)]


@pytest.mark.parametrize("task_rows", [100_000, 1])
def test_multilingual_code_does_not_duplicate_rows(
    spark, make_books, configure, task_rows
):
    configure(TASK_ROWS_SETTING, task_rows)
    folder = make_books(
        account_transactions=[
            document("A", 1, application_code=value) for value in ("X", "Y", None)
        ],
        code_definitions=[
            code("source", "X", "text", language) for language in ("TR", "EN")
        ],
    )
    books = Books.from_folder(spark, folder)
    parents = {"is_orphan": parent_keys(books, SOURCE_FK)}
    flagged_df = flag_orphans(books.documents, parents, ["transaction_id"])
    expected = [("X", False), ("Y", True), (None, False)]
    assert collect_rows(flagged_df, "application_code", "is_orphan") == expected
