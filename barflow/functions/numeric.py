"""Numeric coercion helpers.

Bars and quote bodies carry NaN, infinities and text such as ``"n/a"``.
Everything downstream treats a missing or non-finite value as SQL NULL, so the
coercion happens once, at the boundary, with JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INF = float("inf")
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def finite_double(text: ColumnOrName) -> Column:
    """Lenient parse of text to DOUBLE: NULL unless the text is a finite number."""
    plain = _col(text).rlike(_NUMBER)  # the cast alone also takes "12.5d"
    v = _col(text).try_cast("double")
    return F.when(plain & (F.abs(v) < F.lit(_INF)), v)


def whole_number(text: ColumnOrName) -> Column:
    """Lenient parse of text to BIGINT: NULL unless the text is a whole number.

    Integer text is taken exactly; other numeric text counts when its value is
    integral and fits in a BIGINT (``"1200.0"`` gives 1200, ``"12.5"`` NULL).
    """
    t = _col(text)
    d = finite_double(t)
    via_double = F.when((F.abs(d) < F.lit(9.0e18)) & ((d % F.lit(1.0)) == 0), d.cast("long"))
    return F.coalesce(t.try_cast("long"), via_double)


def relative_differs(a: ColumnOrName, b: ColumnOrName, tol: float = 1e-9) -> Column:
    """True when exactly one side is NULL or the values differ by more than
    ``tol`` relative to the larger magnitude; false when both are NULL."""
    a, b = _col(a), _col(b)
    scale = F.greatest(F.abs(a), F.abs(b))
    both = F.abs(a - b) > F.lit(tol) * scale
    return F.when(a.isNull() & b.isNull(), F.lit(False)).when(
        a.isNull() | b.isNull(), F.lit(True)
    ).otherwise(both)
