"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"

# Money is summed in fixed point so that the order rows arrive in cannot move
# a total (and with it a quantile edge or a tie); it is returned as double.
MONEY = "decimal(28,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(status: str | Column = "order_status") -> Column:
    """True for an order whose status is exactly ``completed``."""
    return col(status) == F.lit(COMPLETED)


def money_sum(c: str | Column) -> Column:
    """Sum of non-null amounts as double; null when every amount is null."""
    return F.sum(col(c).cast(MONEY)).cast("double")


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", col(start), col(end))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero, as SQL ``ROUND`` does."""
    return F.round(col(c), digits)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even on ``10**digits * x``, as NumPy does."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null stays null."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def safe_pct(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den``, null when ``den`` is 0 or null."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def holdout_flag(key: str | Column, seed: int = 42, test_share_hex: str = "33333333") -> Column:
    """Stable hold-out assignment: true when the first eight hex digits of
    ``md5('<seed>:' || key)`` sort below ``test_share_hex`` (about 20%)."""
    return split_hash(key, seed) < F.lit(test_share_hex)


def split_hash(key: str | Column, seed: int = 42) -> Column:
    """The eight-hex-digit prefix of ``md5('<seed>:' || key)``."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string"))), 1, 8)
