"""Allocation of payments and credit notes to invoices, and the resulting settlement dates."""

from duebook.plans.settlement.fifo import (
    collection_curve,
    fifo_payment_allocation,
    invoice_settlement,
    unapplied_credits,
)
from duebook.plans.settlement.interest import late_payment_interest
from duebook.plans.settlement.matching import match_payments_by_amount

__all__ = [
    "collection_curve",
    "fifo_payment_allocation",
    "invoice_settlement",
    "late_payment_interest",
    "match_payments_by_amount",
    "unapplied_credits",
]
