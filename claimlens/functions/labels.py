"""Display labels for codes, as map lookups that keep unknown codes visible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored status -> label shown to users; other statuses show as themselves.
STATUS_LABELS = {
    "Pending Manager Review": "Pending Review",
    "Approved by Manager": "Approved — Awaiting Reimbursement",
    "Rejected by Manager": "Rejected",
    "Reimbursed": "Reimbursed",
}

# Current statuses and the legacy spellings that mean the same state.
PENDING = "Pending Manager Review"
APPROVED = "Approved by Manager"
REJECTED = "Rejected by Manager"
REIMBURSED = "Reimbursed"
LEGACY_STATUS_MAP = {
    "Pending": PENDING,
    "Pending Review": PENDING,
    "Approved": APPROVED,
    "Rejected": REJECTED,
}

# Allowed payment methods on the claim form.
PAYMENT_METHODS = [
    "Cash", "Personal Credit Card", "Company Credit Card", "Bank Transfer", "GCash / PayMaya", "Petty Cash",
]

ROLES = ["Employee", "Manager", "Finance Officer"]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def map_or_keep(col, mapping: dict[str, str]) -> Column:
    """Look the value up in a literal map; unknown values pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    c = _c(col)
    return F.coalesce(F.try_element_at(lookup, c), c)


def status_label(col) -> Column:
    return map_or_keep(col, STATUS_LABELS)
