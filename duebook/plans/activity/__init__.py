"""Customer account activity reports: balance movements and transaction volumes."""

from duebook.plans.activity.movements import (
    customer_peak_exposure,
    customer_statement,
    days_sales_outstanding,
    monthly_rollforward,
)
from duebook.plans.activity.volumes import (
    approx_active_customers,
    approx_heavy_accounts,
    invoiced_by_salesperson_at_date,
)

__all__ = [
    "approx_active_customers",
    "approx_heavy_accounts",
    "customer_peak_exposure",
    "customer_statement",
    "days_sales_outstanding",
    "invoiced_by_salesperson_at_date",
    "monthly_rollforward",
]
