"""Data quality checks for the primary keys, foreign keys and text that the reports depend on."""

from duebook.plans.quality.contents import (
    approx_column_profile,
    missing_translations,
    overlong_texts,
)
from duebook.plans.quality.keys import duplicate_keys, orphan_rows

__all__ = [
    "approx_column_profile",
    "duplicate_keys",
    "missing_translations",
    "orphan_rows",
    "overlong_texts",
]
