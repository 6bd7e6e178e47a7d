"""Display formatting.

``fixed4`` renders a price the way prices stored as text are written.
Percentages use Python's float formatting inside an Arrow-batched pandas UDF
because it rounds from the exact binary value with ties to even, which the
JVM formatters do not guarantee; it only ever runs on small report rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed4(c: ColumnOrName) -> Column:
    """A number written with exactly four decimals (``'99.5000'``); NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.4f", c))


def _formatter(scale: float, suffix: str):
    """A pandas UDF rendering numbers with two decimals.

    The function is built inside this factory so that it is shipped to the
    Python workers by value and needs nothing from this package there.
    """

    def render(values: pd.Series) -> pd.Series:
        return values.map(
            lambda v: "N/A" if v is None or v != v else f"{float(v) * scale:.2f}{suffix}"
        ).astype(object)

    return pandas_udf(render, StringType())


_percent_of_fraction = _formatter(100.0, "%")
_percent_as_is = _formatter(1.0, "%")
_two_decimals = _formatter(1.0, "")


def percent_text(c: ColumnOrName, fraction: bool = True) -> Column:
    """``'6.15%'`` from 0.0615 (``fraction=True``) or from 6.15; ``'N/A'`` for NULL."""
    return _percent_of_fraction(_col(c)) if fraction else _percent_as_is(_col(c))


def two_decimals_text(c: ColumnOrName) -> Column:
    """A number with two decimals, ``'N/A'`` for NULL."""
    return _two_decimals(_col(c))
