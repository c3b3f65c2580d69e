"""Audit tests on documents and payments."""

from duebook.plans.audit.digits import first_digit_deviations
from duebook.plans.audit.duplicates import (
    double_posted_documents,
    suspected_duplicate_payments,
)
from duebook.plans.audit.invoices import (
    invoice_amount_outliers,
    invoice_header_mismatches,
    payment_term_deviations,
)
from duebook.plans.audit.sequences import (
    backdated_postings,
    invoice_number_gaps,
    monetary_unit_sample,
)

__all__ = [
    "backdated_postings",
    "double_posted_documents",
    "first_digit_deviations",
    "invoice_amount_outliers",
    "invoice_header_mismatches",
    "invoice_number_gaps",
    "monetary_unit_sample",
    "payment_term_deviations",
    "suspected_duplicate_payments",
]
