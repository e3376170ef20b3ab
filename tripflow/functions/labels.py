"""Code-to-label lookups, written as CASE expressions (no join, no UDF)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yellow taxi payment codes.
YELLOW_PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute", 5: "Unknown", 6: "Voided"}
# Yellow taxi technology vendors.
YELLOW_VENDOR_LABELS = {1: "Creative Mobile Tech", 2: "VeriFone Inc"}
# Green taxi payment codes; only the first four carry a label.
GREEN_PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
# Green taxi trip types.
GREEN_TRIP_TYPE_LABELS = {1: "Street Hail", 2: "Dispatch"}
# Payment labels of the raw yellow report; every other code is "Unknown".
RAW_PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
RAW_PAYMENT_DEFAULT = "Unknown"

SHARED_LABEL = "Shared"
SOLO_LABEL = "Solo"
OTHER_COMPANY = "Other TNC"


def label(code: Column, mapping: Mapping[int, str], default: str | None = None) -> Column:
    """Map an integer code to its label; unknown codes and NULL give ``default``."""
    expr = None
    for key, text in mapping.items():
        expr = F.when(code == key, F.lit(text)) if expr is None else expr.when(code == key, F.lit(text))
    return expr.otherwise(F.lit(default))


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0)


def label_sql(code: str, mapping: Mapping[int, str], default: str | None = None) -> str:
    """SQL text of :func:`label` for column ``code``."""
    whens = " ".join(f"WHEN {key} THEN '{text}'" for key, text in mapping.items())
    other = "NULL" if default is None else f"'{default}'"
    return f"CASE `{code}` {whens} ELSE {other} END"
