"""Scalar text helpers built from Spark SQL functions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: Unicode spaces (non-breaking
# included) plus the ASCII file, group, record and unit separators.
WS_CLASS = r"(?U)[\s\x1c-\x1f]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")
