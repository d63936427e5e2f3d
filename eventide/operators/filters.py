"""Projections and filters with document-collection semantics.

Fields of a document may be missing (null). A comparison on a missing field does not hold;
a negated condition on a missing field does (``$ne``, ``$nin``, ``$not`` match documents
that lack the field). Only negations turn a missing result into false: a filter drops it anyway,
and bare comparisons on dotted paths (``rating.sommelier``) are pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.expressions import holds

_COMPARATORS = {
    "eq": lambda c, v: c == v,
    "gt": lambda c, v: c > v,
    "gte": lambda c, v: c >= v,
    "lt": lambda c, v: c < v,
    "lte": lambda c, v: c <= v,
}


def project_include(df: DataFrame, paths: list[str]) -> DataFrame:
    """Keep the listed fields (a dotted path keeps the leaf under its last name)."""
    return df.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths])


def project_exclude(df: DataFrame, paths: list[str]) -> DataFrame:
    """Keep every field except the listed ones; a dotted path drops a nested field."""
    out = df
    for path in paths:
        top, _, rest = path.partition(".")
        out = out.drop(top) if not rest else out.withColumn(top, F.col(top).dropFields(rest))
    return out


def compare(path: str, op: str, value) -> Column:
    """``$eq $ne $gt $gte $lt $lte`` on a dotted path with document null rules."""
    c = F.col(path)
    if op == "ne":
        return ~holds(c == value)
    return _COMPARATORS[op](c, value)


def membership(path: str, values: list, negate: bool = False) -> Column:
    """``$in`` (false when missing) or ``$nin`` (true when missing)."""
    inside = holds(F.col(path).isin(*values))
    return ~inside if negate else inside


def logical(op: str, *conds: Column) -> Column:
    """``$and``, ``$or`` over conditions, ``$not`` of one; missing fields count as false."""
    if op == "and":
        out = F.lit(True)
        for c in conds:
            out = out & c
        return out
    if op == "or":
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out
    if op == "not":
        return ~holds(conds[0])
    raise ValueError(op)


def exists(path: str, present: bool = True) -> Column:
    """``$exists``: the field is present (absent and null are alike in a typed table)."""
    c = F.col(path).isNotNull()
    return c if present else ~c


def regex_match(path: str, pattern: str, ascii_case_insensitive: bool = False) -> Column:
    """``$regex`` anywhere in the text (Java regular expressions); null never matches.

    With ``ascii_case_insensitive``, ASCII letters match either case and other letters
    (accented ones included) only themselves.
    """
    flags = "(?i)" if ascii_case_insensitive else ""
    return F.col(path).rlike(flags + pattern)
