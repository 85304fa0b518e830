"""Sums, differences and means of prices, exact on the decimal values that were sent.

A price is a double that stands for its shortest decimal. It is added up in two parts: ``whole``,
to ten decimals, and ``fine``, what is left beyond them. Few prices have such a rest; for all
others ``fine`` is null and costs nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Type of a price to ten decimals: its 17 digits before the point cover every accepted price.
WHOLE_DECIMAL = "decimal(27,10)"
# Type of sums of sums to ten decimals.
WIDE_DECIMAL = "decimal(37,10)"
# Type of the rest beyond ten decimals.
FINE_DECIMAL = "decimal(38,35)"


def _whole(price: Column) -> Column:
    return price.cast(WHOLE_DECIMAL)


def _fine(price: Column) -> Column:
    """What ``price`` has beyond ten decimals, or null. From 1 on, a double has at most 16 decimals."""
    small = price.cast("decimal(38,36)") - _whole(price).cast("decimal(11,10)")
    large = (price.cast("decimal(38,20)") - _whole(price)).cast(FINE_DECIMAL)
    rest = F.when(F.abs(price) < 1, small.cast(FINE_DECIMAL)).otherwise(large)
    return F.when(_whole(price).cast("double") != price, rest)


def _pair(whole: Column, fine: Column) -> Column:
    return F.struct(whole.alias("whole"), fine.alias("fine"))


def exact_price(price: Column) -> Column:
    """A price in its two parts."""
    return _pair(_whole(price).cast(WIDE_DECIMAL), _fine(price))


def exact_sum(column: str) -> Column:
    """Aggregate: the sum of a price column, in two parts."""
    return _pair(F.sum(_whole(F.col(column))), F.sum(_fine(F.col(column))))


def exact_total(column: str, over: WindowSpec | None = None) -> Column:
    """Aggregate: the sum of a column of such sums, or of those in the frame of ``over``."""
    whole, fine = F.sum(f"{column}.whole"), F.sum(f"{column}.fine")
    if over is not None:
        whole, fine = whole.over(over), fine.over(over)
    return _pair(whole.cast(WIDE_DECIMAL), fine)


def exact_difference(a: Column, b: Column) -> Column:
    """``a - b``, in two parts."""
    none = F.lit(0).cast(FINE_DECIMAL)
    rest = F.when(a["fine"].isNotNull() | b["fine"].isNotNull(), F.coalesce(a["fine"], none) - F.coalesce(b["fine"], none))
    return _pair((a["whole"] - b["whole"]).cast(WIDE_DECIMAL), rest.cast(FINE_DECIMAL))


def as_double(total: Column) -> Column:
    return total["whole"].cast("double") + F.coalesce(total["fine"].cast("double"), F.lit(0.0))


def exact_mean(total: Column, n: Column) -> Column:
    """A total divided once by a count, as a double; null when the count is 0."""
    return F.when(n > 0, as_double(total) / n)


def mean_order(total: Column, n: Column) -> Column:
    """A total divided by a count as a decimal: equal means are equal, which doubles do not promise."""
    count = n.cast("decimal(10,0)")
    near = (total["whole"].try_cast("decimal(28,10)") / count).cast("decimal(38,20)")
    large = (total["whole"] / count).cast("decimal(38,20)")
    return F.coalesce(near, large) + F.coalesce((total["fine"] / count).cast("decimal(38,20)"), F.lit(0).cast("decimal(38,20)"))


def compare_means(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    """-1, 0 or 1 as the mean ``a / n_a`` is less than, equal to or greater than ``b / n_b``.

    Products of totals and counts are compared, so nothing is rounded by a division; where they
    outgrow a decimal, the means are compared as doubles.
    """
    count = lambda n: n.cast("decimal(10,0)")
    whole = lambda total, n: (total["whole"].try_cast(WHOLE_DECIMAL) * count(n)).try_cast("decimal(36,10)")
    fine = lambda total, n: F.coalesce(total["fine"], F.lit(0).cast(FINE_DECIMAL)) * count(n)
    gap = whole(a, n_b) - whole(b, n_a)
    # Rests beyond ten decimals matter only where all else is nearly equal.
    near = F.when(F.abs(gap) < 1000, gap).cast("decimal(38,24)") + (fine(a, n_b) - fine(b, n_a))
    exact = F.coalesce(F.signum(near), F.signum(gap))
    return F.coalesce(exact, F.signum(as_double(a) / n_a - as_double(b) / n_b))
