"""Aged receivables: summaries of current open items and historical month-end aging."""

from duebook.plans.aging.history import (
    aging_roll_rates,
    month_end_aging_history,
    overdue_spells,
)
from duebook.plans.aging.summaries import (
    aging_buckets_by_customer,
    aging_by_office_and_channel,
    aging_by_region,
    approx_days_late_quantiles,
    due_date_schedule,
    salesperson_collection_list,
)

__all__ = [
    "aging_buckets_by_customer",
    "aging_by_office_and_channel",
    "aging_by_region",
    "aging_roll_rates",
    "approx_days_late_quantiles",
    "due_date_schedule",
    "month_end_aging_history",
    "overdue_spells",
    "salesperson_collection_list",
]
