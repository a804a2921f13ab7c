"""Computing expensive columns once.

Spark pushes a filter below the projection that defines the columns it
tests, rewriting the filter in terms of the projection's expressions; for a
column like a parsed JSON document that means parsing it again inside the
filter.  ``materialize`` computes the given columns in one generator step
(a single-row ``inline``), which filters on those columns cannot be pushed
through, so each expression is evaluated exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    keep = [c for c in (keep if keep is not None else df.columns) if c not in columns]
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select(*keep, F.inline(packed))
