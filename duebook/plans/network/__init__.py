"""Account grouping and entity resolution based on relations, tax numbers and names."""

from duebook.plans.network.firms import (
    resolve_duplicate_accounts,
    similar_account_names,
)
from duebook.plans.network.groups import (
    distance_to_delinquent_customer,
    group_credit_exposure,
    related_account_groups,
)

__all__ = [
    "distance_to_delinquent_customer",
    "group_credit_exposure",
    "related_account_groups",
    "resolve_duplicate_accounts",
    "similar_account_names",
]
