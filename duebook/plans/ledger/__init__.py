"""General ledger balances and netting between related accounts."""

from duebook.plans.ledger.balances import (
    balance_rollup,
    ledger_books,
    receivables_concentration,
    subledger_differences,
)
from duebook.plans.ledger.netting import (
    customer_vendor_netting,
    shared_vendor_overcount,
)

__all__ = [
    "balance_rollup",
    "customer_vendor_netting",
    "ledger_books",
    "receivables_concentration",
    "shared_vendor_overcount",
    "subledger_differences",
]
