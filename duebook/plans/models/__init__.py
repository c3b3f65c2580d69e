"""Statistical models trained on the accounting data.

Each model is trained on past periods whose outcomes were known at its cutoff date, so the actuals
returned alongside its predictions can be used for out-of-sample evaluation.
"""

from duebook.plans.models.anomalies import posting_anomaly_scores
from duebook.plans.models.forecast import collections_forecast
from duebook.plans.models.losses import expected_credit_loss
from duebook.plans.models.payers import credit_risk_scores, predict_days_to_settle
from duebook.plans.models.segments import customer_payment_segments

__all__ = [
    "collections_forecast",
    "credit_risk_scores",
    "customer_payment_segments",
    "expected_credit_loss",
    "posting_anomaly_scores",
    "predict_days_to_settle",
]
