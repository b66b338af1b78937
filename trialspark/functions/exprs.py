"""Column expressions shared by the operators.

Spark's ``least``/``greatest`` skip nulls and ``when(...).otherwise`` falls through on a null
condition; the trial rules need null-propagating forms, so these helpers spell them out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_true(c) -> Column:
    """A condition with null read as false."""
    return F.coalesce(col(c), F.lit(False))


def eq_int(c, value: int) -> Column:
    """``c = value`` with null read as false."""
    return is_true(col(c) == F.lit(value))


def bool_to_int(c) -> Column:
    """Three-valued boolean to 1/0/null."""
    return col(c).cast("int")


def if_else(cond, yes, no) -> Column:
    """R-style ``ifelse``: null condition gives null."""
    cond = col(cond)
    return F.when(cond, yes).when(~cond, no)


def strict_least(*cols) -> Column:
    """Row-wise minimum that is null when any input is null."""
    cs = [col(c) for c in cols]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cs])
    return F.when(~any_null, F.least(*cs))


def strict_greatest(*cols) -> Column:
    """Row-wise maximum that is null when any input is null."""
    cs = [col(c) for c in cols]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cs])
    return F.when(~any_null, F.greatest(*cs))


def correlation(a, b) -> Column:
    """Pearson correlation of two columns as an aggregate; null where one of them is constant."""
    # rounding can leave a constant column a tiny deviation, so the values themselves decide
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(varies, F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)))


def all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [col(c).isNotNull() for c in cols])


def any_present(cols) -> Column:
    return reduce(lambda a, b: a | b, [col(c).isNotNull() for c in cols])


def n_missing(cols) -> Column:
    return reduce(lambda a, b: a + b, [col(c).isNull().cast("int") for c in cols])


def safe_log10(c) -> Column:
    """log10 that is null for zero, negative or null input."""
    c = col(c)
    return F.when(c > 0, F.log10(c))


def pack_bits(*fields) -> Column:
    """Fixed-width integer fields read as one number, first field highest: ``[(value, width), ...]``.

    Any null field gives null.
    """
    out = F.lit(0).cast("long")
    for value, width in fields:
        out = out * F.lit(1 << width) + col(value).cast("long")
    return out


def format_interval(est, low, high, digits: int = 3) -> Column:
    """``estimate [low, high]`` to a fixed number of decimals."""
    fmt = f"%.{digits}f [%.{digits}f, %.{digits}f]"
    return F.format_string(fmt, col(est), col(low), col(high))


def format_share(k, n, digits: int = 1) -> Column:
    """``k/n (p%)``."""
    return F.format_string(f"%d/%d (%.{digits}f%%)", col(k), col(n), F.try_divide(col(k) * 100.0, col(n)))


# ---------------------------------------------------------------------------------------------
# Keyed draws. A draw depends only on (seed, purpose, key), never on partitioning or row order, so
# adding a step elsewhere never changes another step's draws and a rerun after executor loss gives
# the same numbers.
# ---------------------------------------------------------------------------------------------

_TWO_52 = float(2**52)


def keyed_uniform(tag: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """Uniform in (0, 1) from the first 13 hex digits of ``md5('<seed>:<tag>:<key...>')``."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_52)


def keyed_normal(tag: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """Standard normal draw by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(f"{tag}:n1", *keys, seed=seed)
    u2 = keyed_uniform(f"{tag}:n2", *keys, seed=seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def keyed_order(tag: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """A stable random sort key (the full md5 digest, ties broken by the keys themselves)."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))
