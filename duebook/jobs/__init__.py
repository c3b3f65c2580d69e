"""Jobs that load and maintain stored tables.

Each job writes to ``target`` (by default a new path in the shared directory) and returns a result
read back from storage. Jobs are idempotent: rerunning with the same ``target`` completes an
interrupted run without applying anything twice.
"""

from duebook.jobs.archive import archive_settled_history
from duebook.jobs.database import aging_report_from_database, load_receivables_database
from duebook.jobs.documents import append_new_documents, merge_transaction_changes
from duebook.jobs.feed import load_transaction_feed
from duebook.jobs.postings import post_changes_to_ledger
from duebook.jobs.publish import publish_aging_reports
from duebook.jobs.refresh import refresh_average_payment_days, refresh_open_items

__all__ = [
    "aging_report_from_database",
    "append_new_documents",
    "archive_settled_history",
    "load_receivables_database",
    "load_transaction_feed",
    "merge_transaction_changes",
    "post_changes_to_ledger",
    "publish_aging_reports",
    "refresh_average_payment_days",
    "refresh_open_items",
]
