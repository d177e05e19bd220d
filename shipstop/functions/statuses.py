"""Order status constants and predicates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

# Shop statuses for orders that must not ship, orders that may still ship, and paid orders.
CANCELLED_STATUSES = ("canceled", "closed")
ACTIVE_STATUSES = ("pending", "processing", "holded")
PAID_STATUS = "processing"


def has_status(
    status: Column, allowed_statuses: Sequence[str], lenient: bool = False
) -> Column:
    """Check whether ``status`` is one of ``allowed_statuses``.

    ``lenient`` ignores ASCII case and trailing spaces, as many database collations do. Only exact
    matching supports predicate pushdown.
    """
    if not lenient:
        return status.isin(*allowed_statuses)
    return status.rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, allowed_statuses))}) *\z")


def is_cancelled(status: Column | str = "status") -> Column:
    """Check for an exact match in ``CANCELLED_STATUSES``, returning null for a null status."""
    return has_status(
        col(status) if isinstance(status, str) else status, CANCELLED_STATUSES
    )
