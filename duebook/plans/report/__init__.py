"""The open-item report, its intermediate steps, variants and diagnostics."""

from duebook.plans.report.details import (
    account_enrichment,
    aging_report,
    current_salesperson,
    document_description,
)
from duebook.plans.report.diagnostics import (
    balance_key_impact,
    ledger_reconciliation,
    tied_documents,
)
from duebook.plans.report.items import (
    customer_documents,
    open_items,
    partially_closed_invoices,
    related_vendor_documents,
    running_balance,
)
from duebook.plans.report.variants import (
    aging_report_as_of,
    open_items_as_of,
    open_items_collated,
    open_items_customer_balance,
    period_close_report,
    vendor_open_items,
)

__all__ = [
    "account_enrichment",
    "aging_report",
    "aging_report_as_of",
    "balance_key_impact",
    "current_salesperson",
    "customer_documents",
    "document_description",
    "ledger_reconciliation",
    "open_items",
    "open_items_as_of",
    "open_items_collated",
    "open_items_customer_balance",
    "partially_closed_invoices",
    "period_close_report",
    "related_vendor_documents",
    "running_balance",
    "tied_documents",
    "vendor_open_items",
]
