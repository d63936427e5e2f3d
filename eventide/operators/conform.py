"""Type conformance: check a load against declared types and split valid from rejected rows.

Each check is a (reason, condition) pair; the first failing check names the row's
``reject_reason`` and valid rows have a null reason. Conditions are null-safe: a null input
fails the check rather than passing it.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.expressions import holds

UINT32_MAX = 4_294_967_295
UINT64_MAX = Decimal("18446744073709551615")

# A UUID: 32 hex digits grouped 8-4-4-4-12 with hyphens, any letter case, nothing around it.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


@dataclass(frozen=True)
class Check:
    reason: str
    valid: Column


def uint32(c: str) -> Column:
    """Within the unsigned 32-bit range."""
    return F.col(c).between(F.lit(0), F.lit(UINT32_MAX))


def uint64(c: str) -> Column:
    """Within the unsigned 64-bit range (for ``DECIMAL(20,0)`` columns)."""
    return F.col(c).between(F.lit(Decimal(0)).cast("decimal(20,0)"),
                            F.lit(UINT64_MAX).cast("decimal(20,0)"))


def uuid_text(c: str) -> Column:
    """Text in UUID form."""
    return F.col(c).rlike(UUID_PATTERN)


def not_null(c: str) -> Column:
    return F.col(c).isNotNull()


def in_domain(c: str, values: list[str]) -> Column:
    """Exactly one of ``values`` (case and white space matter)."""
    return F.col(c).isin(*values)


def conform_types(df: DataFrame, checks: list[Check], reason_col: str = "reject_reason",
                  normalise: dict[str, Column] | None = None) -> DataFrame:
    """Add ``reason_col`` (first failing check, null when valid) and normalise valid rows."""
    reason: Column = F.lit(None).cast("string")
    for check in reversed(checks):
        reason = F.when(~holds(check.valid), F.lit(check.reason)).otherwise(reason)
    out = df.withColumn(reason_col, reason)
    if normalise:
        out = out.withColumns({name: F.when(F.col(reason_col).isNull(), expr).otherwise(F.col(name))
                               for name, expr in normalise.items()})
    return out


def split_conformed(conformed: DataFrame, reason_col: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reason column, rejected rows with it)."""
    valid = conformed.where(F.col(reason_col).isNull()).drop(reason_col)
    rejected = conformed.where(F.col(reason_col).isNotNull())
    return valid, rejected
