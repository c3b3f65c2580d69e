"""Credit risk and days-to-settle models based on customer payment history.

Both models are trained on customer features at several historical cutoff dates and the outcomes
that followed, then make predictions from the features at the latest cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from duebook.functions.accounts import is_customer
from duebook.functions.aging import DELINQUENT_DAYS, days_late
from duebook.functions.dates import DateLike, day, calendar_months_between, add_months
from duebook.functions.money import or_zero
from duebook.functions.numbers import clip
from duebook.operators.joins import salted_join
from duebook.operators.regression import fit_logistic_probability, learn_value
from duebook.operators.settlement import Settlement
from duebook.sources.books import Books, Source, open_books
from duebook.sources.workspace import materialize

DEFAULT_CUTOFF = "20250630"

# Exponential decay time constant: a debt's weight in the features falls to 1/e in this many days.
MEMORY_DAYS = 180

# Durations beyond these bounds come from placeholder dates or add no further signal.
MAX_DAYS_EARLY = 90
MAX_DAYS = 365
DEFAULT_TERM_DAYS = 30

# Spacing between the historical cutoffs used for training.
MONTHS_PER_QUARTER = 3

# Debts before this date have no valid preceding quarter to compute features from.
MIN_DATE = "00020101"


def credit_risk_scores(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: DateLike = DEFAULT_CUTOFF,
    months: int = 6,
    snapshots: int = 4,
) -> DataFrame:
    """Predict each customer's probability, as of ``cutoff``, of being delinquent ``months`` later.

    ``delinquent`` is the actual outcome; only labels from earlier cutoffs are used in training. The
    model is fitted on all customers at the latest ``snapshots`` quarterly cutoffs with known labels.
    """
    books = open_books(spark, source)
    train_cutoffs = [
        add_months(cutoff, -months - MONTHS_PER_QUARTER * lag)
        for lag in range(snapshots)
    ]
    is_train = col("cutoff") < day(cutoff)
    label_date = when(
        is_train, least(F.add_months("cutoff", months), day(cutoff))
    ).otherwise(day(add_months(cutoff, months)))
    is_delinquent = (
        (col("entry_date") <= label_date)
        & (days_late(label_date) > DELINQUENT_DAYS)
        & coalesce(col("settled_date") > label_date, lit(True))
    )
    debts = Settlement.of(books, through=add_months(cutoff, months)).debts()
    features_df = _build_payment_features(
        debts,
        [*train_cutoffs, cutoff],
        (count_if(is_delinquent) > 0).alias("delinquent"),
    )
    customers = materialize(_with_payment_terms(features_df, books))

    max_days_late = col("worst_days_late")
    features = [
        log1p("debt_count"),
        log1p("recent_debts"),
        log1p("open_count"),
        col("open_share"),
        log1p(max_days_late),
        least(max_days_late, lit(DELINQUENT_DAYS)),
        max_days_late > DELINQUENT_DAYS,
        or_zero("usual_days_late"),
        col("delinquent_share"),
        log1p("days_without_debt"),
        log1p("days_without_settling"),
        col("term_days"),
    ]
    train_df = customers.filter(is_train)
    risk_score = fit_logistic_probability(
        train_df, features, col("delinquent"), shrinkage=0.01
    )
    return customers.filter(~is_train).select(
        "account_id", "delinquent", risk_score.alias("risk_score")
    )


def predict_days_to_settle(
    spark: SparkSession, source: Source, *, cutoff: DateLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the days to full settlement for each debt dated in the quarter after ``cutoff``.

    The model is trained on debts settled by ``cutoff``, with features as of the start of each
    debt's quarter. The target is square-root transformed to limit the influence of very late debts.
    Each account-quarter is weighted by the square root of its debt count, so no account dominates
    the fit. ``actual_days`` is the observed value, or null for a debt that is still open.
    """
    books = open_books(spark, source)
    debts = materialize(Settlement.of(books).debts())
    entry_date = col("entry_date")
    cutoffs = _get_quarterly_cutoffs(debts, cutoff)
    last_cutoff = coalesce(
        *(when(entry_date > day(date), day(date)) for date in cutoffs)
    )
    samples = debts.withColumn("cutoff", last_cutoff)
    samples = samples.filter(entry_date <= day(add_months(cutoff, MONTHS_PER_QUARTER)))
    join_keys = ["account_id", "cutoff"]
    quarters = samples.groupBy(*join_keys).agg(count("*").alias("debts_in_quarter"))
    quarters = materialize(
        _with_payment_terms(
            quarters.join(_build_payment_features(debts, cutoffs), join_keys, "left"),
            books,
        )
    )
    samples = materialize(
        salted_join(samples, quarters, join_keys, "debts_in_quarter", ["entry_id"])
    )

    granted_days = datediff("payment_due_date", entry_date)
    granted_days = when(
        granted_days >= 0, least(granted_days, lit(MAX_DAYS))
    ).otherwise(col("term_days"))
    durations = [
        granted_days,
        col("term_days"),
        greatest(granted_days + or_zero("usual_days_late"), lit(0)),
        coalesce("usual_days_to_settle", granted_days),
        or_zero("oldest_open_days"),
        or_zero("worst_days_late"),
    ]
    features = [
        *map(sqrt, durations),
        col("usual_days_to_settle").isNull(),
        or_zero("open_count") == 0,
        log1p(or_zero("recent_debts")),
        or_zero(log(try_divide("amount", "usual_amount"))),
    ]
    actual_days = datediff("settled_date", entry_date)
    predicted_sqrt_days = learn_value(
        samples.filter(col("settled_date") <= day(cutoff)),
        features,
        sqrt(least(actual_days, lit(MAX_DAYS))),
        untrained=sqrt(granted_days),
        shrinkage=0.01,
        weight=1 / sqrt("debts_in_quarter"),
    )
    return samples.filter(entry_date > day(cutoff)).select(
        col("entry_id").alias("transaction_id"),
        "account_id",
        actual_days.alias("actual_days"),
        F.pow(greatest(predicted_sqrt_days, lit(0)), 2).alias("predicted_days"),
    )


def _get_quarterly_cutoffs(debts: DataFrame, cutoff: DateLike) -> list[DateLike]:
    """Return ``cutoff`` and the earlier quarterly cutoffs that cover the debts, latest first."""
    past_debts = debts.filter(col("entry_date").between(day(MIN_DATE), day(cutoff)))
    month_lags = (
        past_debts.select(calendar_months_between(day(cutoff), "entry_date"))
        .distinct()
        .collect()
    )
    quarter_lags = {0} | {
        lag // MONTHS_PER_QUARTER + step for (lag,) in month_lags for step in (0, 1)
    }
    return [
        add_months(cutoff, -MONTHS_PER_QUARTER * lag) for lag in sorted(quarter_lags)
    ]


def _build_payment_features(
    debts: DataFrame, cutoffs: Sequence[DateLike], *labels: Column
) -> DataFrame:
    """Build point-in-time payment features per account at each cutoff on or after its first debt.

    To avoid leakage, features ignore later debts and settlements. Only ``labels`` may use them.
    """
    cutoff = col("cutoff")
    amount = col("amount").cast("double")
    is_known = col("entry_date") <= cutoff
    is_settled = coalesce(col("settled_date") <= cutoff, lit(False))
    is_open = is_known & ~is_settled
    end_date = least("settled_date", cutoff)
    has_term = col("payment_due_date") >= col("entry_date")
    days_overdue = clip(days_late(end_date), -MAX_DAYS_EARLY, MAX_DAYS)
    age_days = clip(datediff(end_date, "entry_date"), 0, MAX_DAYS)
    weight = when(is_known, exp(datediff("entry_date", cutoff) / MEMORY_DAYS))

    def weighted_mean_if(value: Column, condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, weight * value)), F.sum(when(condition, weight))
        )

    def max_if(value: Column | str, condition: Column) -> Column:
        return F.max(when(condition, col(value) if isinstance(value, str) else value))

    last_settled_date = coalesce(
        max_if("settled_date", is_settled), F.min("entry_date")
    )
    features = {
        "debt_count": count_if(is_known),
        "recent_debts": F.sum(weight),
        "usual_amount": weighted_mean_if(amount, is_known),
        "usual_days_late": weighted_mean_if(days_overdue, is_settled & has_term),
        "usual_days_to_settle": weighted_mean_if(age_days, is_settled),
        "delinquent_share": or_zero(
            avg(when(is_known, days_overdue > DELINQUENT_DAYS).cast("int"))
        ),
        "open_count": count_if(is_open),
        "open_share": or_zero(
            F.sum(when(is_open, amount)) / F.sum(when(is_known, amount))
        ),
        "worst_days_late": greatest(max_if(days_overdue, is_open), lit(0)),
        "oldest_open_days": max_if(age_days, is_open),
        "days_without_debt": datediff(cutoff, max_if("entry_date", is_known)),
        "days_without_settling": datediff(cutoff, last_settled_date),
    }
    return (
        debts.withColumn("cutoff", explode(array(*map(day, cutoffs))))
        .groupBy("account_id", "cutoff")
        .agg(*(feature.alias(name) for name, feature in features.items()), *labels)
        .filter(col("debt_count") > 0)
    )


def _with_payment_terms(df: DataFrame, books: Books) -> DataFrame:
    terms = books.master.filter(is_customer()).select("account_id", "payment_term")
    term_days = coalesce(clip(col("payment_term"), 0, MAX_DAYS), lit(DEFAULT_TERM_DAYS))
    return df.join(terms, "account_id", "left").withColumn("term_days", term_days)
