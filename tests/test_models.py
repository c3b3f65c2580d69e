"""Tests for the models' out-of-sample accuracy and for leakage of future data."""

import math
from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from duebook import Books
from duebook.crosscheck import sql_for
from duebook.functions.aging import BUCKETS
from duebook.plans import models
from duebook.plans.models import forecast, payers
from tests.builders import account, document, payment, posting, read_tables
from tests.compare import assert_matches_sql, assert_same_table, collect_rows, run_sql


def double_payments_after(spark, folder, cutoff_date):
    books = Books.from_folder(spark, folder)
    amount = col("amount") * when(col("payment_date") > cutoff_date, 2).otherwise(1)
    return books.replacing({"payments": books.payments.withColumn("amount", amount)})


@pytest.mark.parametrize(
    ("job", "known_part", "estimate"),
    [
        (models.credit_risk_scores, "delinquent_at_year_end", "risk_score"),
        (models.predict_days_to_settle, "actual_days_to_settle", "predicted_days"),
        (models.customer_payment_segments, "customer_billing", "segment_no"),
        (models.collections_forecast, "weekly_receipts", "forecast_amount"),
    ],
)
def test_edge_case_data_yields_exact_actuals_and_finite_predictions(
    spark, awkward_books, job, known_part, estimate
):
    result = job(spark, awkward_books).toArrow()
    actuals = result.drop_columns(estimate)
    assert_same_table(
        actuals,
        run_sql(awkward_books, sql_for(known_part)).select(actuals.column_names),
    )
    assert all(map(math.isfinite, result[estimate].to_pylist()))


@pytest.mark.parametrize(
    ("job", "last_day"),
    [
        (models.credit_risk_scores, date(2025, 6, 30)),
        (models.predict_days_to_settle, date(2025, 6, 30)),
        (models.collections_forecast, date(2026, 1, 4)),
    ],
)
def test_payments_after_cutoff_change_actuals_but_not_predictions(
    spark, sample_books, job, last_day
):
    baseline = collect_rows(job(spark, sample_books))
    perturbed = collect_rows(
        job(spark, double_payments_after(spark, sample_books, last_day))
    )
    assert [row[-2] for row in perturbed] != [row[-2] for row in baseline]
    assert [row[-1] for row in perturbed] == pytest.approx(
        [row[-1] for row in baseline]
    )


def test_risk_scores_meet_auc_and_brier_score_thresholds(spark, sample_books):
    result_df = models.credit_risk_scores(spark, sample_books)
    assert_matches_sql(
        result_df.drop("risk_score"), "delinquent_at_year_end", sample_books
    )
    scores, labels = map(
        np.array, zip(*collect_rows(result_df, "risk_score", "delinquent"))
    )
    assert 0 <= scores.min() and scores.max() <= 1
    assert (scores[labels][:, None] > scores[~labels]).mean() > 0.9
    assert ((scores - labels) ** 2).mean() < 0.6 * labels.var()


def test_days_to_settle_mae_beats_median_baseline(spark, sample_books):
    result_df = models.predict_days_to_settle(spark, sample_books).dropna()
    actual, predicted = map(
        np.array, zip(*collect_rows(result_df, "actual_days", "predicted_days"))
    )
    assert (
        np.abs(actual - predicted).mean()
        < 0.6 * np.abs(actual - np.median(actual)).mean()
    )


def test_days_to_settle_is_robust_to_heavily_duplicated_invoice(
    spark, sample_books, make_books
):
    tables = read_tables(
        sample_books, "account_transactions", "payments", "account_master"
    )
    num_copies = len(tables["account_transactions"]) // 2
    tables["account_transactions"] += [
        document("slow giant", 10, "2024-08-01", payment_due_date="2024-08-08")
        for _ in range(num_copies)
    ]
    tables["payments"].append(payment("slow giant", 10 * num_copies, "2025-06-01"))
    result_df = models.predict_days_to_settle(spark, make_books(**tables)).dropna()
    actual, predicted = map(
        np.array, zip(*collect_rows(result_df, "actual_days", "predicted_days"))
    )
    assert (
        np.abs(actual - predicted).mean()
        < 0.6 * np.abs(actual - np.median(actual)).mean()
    )


@pytest.mark.parametrize(
    ("job", "module", "oldest", "bound"),
    [
        (models.predict_days_to_settle, payers, "entry_date", date(2023, 2, 1)),
        (models.collections_forecast, forecast, "origin", -100),
    ],
)
def test_training_data_includes_earliest_history(
    spark, sample_books, monkeypatch, job, module, oldest, bound
):
    monkeypatch.setattr(module, "learn_value", Mock(return_value=lit(0.0)))
    job(spark, sample_books)
    training_df = module.learn_value.call_args.args[0]
    assert training_df.agg(F.min(oldest)).first()[0] < bound


def test_forecast_error_is_comparable_to_weekly_mean_baseline(spark, sample_books):
    weeks = run_sql(sample_books, sql_for("weekly_receipts")).to_pylist()
    baseline_error = sum(
        abs(float(week["actual_amount"]) - week["usual_amount"]) for week in weeks
    )
    forecasts = collect_rows(models.collections_forecast(spark, sample_books))
    error = sum(abs(float(actual) - predicted) for *_, actual, predicted in forecasts)
    assert error < 1.1 * baseline_error


def test_segments_are_compact_clusters_numbered_by_customer_size(spark, sample_books):
    result_df = models.customer_payment_segments(spark, sample_books)
    rows = np.array(collect_rows(result_df.drop("account_id")), float)
    features, segments = np.c_[np.log(rows[:, :2]), rows[:, 2]], rows[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((features - centroids[segments]) ** 2).sum() < 0.35 * (features**2).sum()
    assert (nearest_centroid == segments).mean() > 0.95
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


def test_loss_rates_equal_historical_unpaid_fractions(spark, make_books):
    def make_overdue_invoice(account_id, amount):
        return document(account_id, amount, "2023-01-01", payment_due_date="2023-01-31")

    books = make_books(
        account_master=map(account, ["gone", "slow", "new"]),
        account_transactions=[
            make_overdue_invoice("gone", 100),
            make_overdue_invoice("slow", 300),
            document("new", 50, payment_due_date="2026-02-01"),
        ],
        payments=[
            payment("slow", 300, "2025-01-15"),
            payment("gone", 100, "2026-01-02"),
        ],
        general_ledger=[posting("gone", 100), posting("new", 50)],
    )
    assert collect_rows(models.expected_credit_loss(spark, books)) == [
        ("gone", "late_over_90", 1, 100, 0.25, 25),
        ("new", "not_due", 1, 50, 0.0, 0),
    ]


def test_provision_covers_all_open_items_and_loss_rates_increase_with_age(
    spark, sample_books
):
    provisions = models.expected_credit_loss(spark, sample_books).collect()
    amounts = run_sql(sample_books, sql_for("open_items"))[
        "remaining_invoice_balance"
    ].to_pylist()
    assert sum(row.open_amount for row in provisions) == sum(amounts)
    assert all(0 <= row.expected_loss <= max(row.open_amount, 0) for row in provisions)
    rates = {row.bucket: row.loss_rate for row in provisions}
    rates_by_age = [rates[bucket] for bucket in BUCKETS[:-1]]
    assert (
        rates_by_age == sorted(rates_by_age)
        and 0 < rates_by_age[0] < rates_by_age[-1] <= 1
    )


def test_injected_anomalies_rank_first_and_report_rarest_feature(spark, make_books):
    anomalies = {
        "size": document("A", 9_000_000, amount_debit=9_000_000),
        "office": document("A", 100, amount_debit=100, office_code="ELSEWHERE"),
        "weekday": document("A", 100, "2025-12-14", amount_debit=100),
        "amounts_agree": document("A", 100, amount_debit=10),
        "text": document("A", 100, amount_debit=100, line_description="🙂"),
        "account": document("STRANGER", 100, amount_debit=100),
    }
    normal_documents = [document("A", 100, amount_debit=100) for _ in range(200)]
    documents = [*normal_documents, *anomalies.values()]
    books = make_books(account_master=[account("A")], account_transactions=documents)
    ranking = models.posting_anomaly_scores(spark, books).orderBy("rank_no").collect()
    assert [row.rank_no for row in ranking] == list(range(1, 207))
    assert {row.rarest_trait: row.transaction_id for row in ranking[:6]} == {
        feature: row["transaction_id"] for feature, row in anomalies.items()
    }
    assert {(row.anomaly_score, row.rarest_trait) for row in ranking[6:]} == {(0, None)}


def test_each_edge_case_document_gets_one_anomaly_score(spark, awkward_books):
    ranking_df = models.posting_anomaly_scores(spark, awkward_books)
    scores = collect_rows(ranking_df, "transaction_id", "anomaly_score")
    documents = read_tables(awkward_books, "account_transactions")[
        "account_transactions"
    ]
    assert [key for key, _ in scores] == sorted(
        row["transaction_id"] for row in documents
    )
    assert all(0 <= score < math.inf for _, score in scores)
