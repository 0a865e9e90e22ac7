"""Column-level helpers shared by the operators.

All of them build JVM-side expressions so they stay inside whole-stage
codegen. They encode the missing-value rules used throughout the library:

* NaN read from a source is turned into NULL, so comparisons with a missing
  value are false rather than Spark's ``NaN > x`` being true.
* A zero denominator gives NULL (``try_divide``), never an error under ANSI
  mode and never infinity.
* Rolling statistics over ``n`` rows are NULL until the frame holds ``n``
  non-missing values; Spark would otherwise evaluate partial frames.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def local_date(ts: str | Column, tz: str | Column) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``, whatever the session zone.

    ``from_utc_timestamp`` shifts the instant so its UTC wall time is the
    local wall time; whole days of its epoch microseconds give the date.
    """
    shifted = F.from_utc_timestamp(col_(ts), col_(tz))
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / F.lit(86_400_000_000)).cast("int"))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col_(num), col_(den))


def sign_int(c: str | Column) -> Column:
    """Integer sign: -1, 0 or 1 (NULL stays NULL)."""
    return F.signum(col_(c)).cast("int")


def series_window(key: str | list[str], order: str = "date") -> WindowSpec:
    """Per-series window in time order."""
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The last ``n`` rows up to and including the current one."""
    return w.rowsBetween(1 - n, 0)


def cumulative(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, 0)


def full_rolling(agg, x: str | Column, w: WindowSpec, n: int) -> Column:
    """``agg(x)`` over the last ``n`` rows, NULL unless all ``n`` are present."""
    x = col_(x)
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def forward_filled(c: str, w: WindowSpec) -> Column:
    """Last non-null value of ``c`` up to the current row (leading NULLs stay)."""
    return F.last(F.col(c), ignorenulls=True).over(cumulative(w))


def spread_groups(df, *keys: str):
    """Hash-partition rows by ``keys`` into enough partitions for CPU-bound group work.

    Grouped Python fits are small in bytes but heavy in CPU, so size-based
    partition coalescing would pack many groups into one task. An explicit
    partition count (the session's shuffle partitions, or twice the default
    parallelism if that is more) keeps the groups spread; the grouping that follows reuses this partitioning.
    """
    spark = df.sparkSession
    n = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
