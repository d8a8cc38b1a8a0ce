"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the first 8 hex digits of an md5 digest read as an unsigned integer
# lie in [0, 2^32), so dividing by this maps them onto [0, 1).
_HASH_RANGE = 4294967296.0


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def split_fraction(key: Column | str, seed: int | Column = 42) -> Column:
    """Deterministic pseudo-uniform number in [0, 1) for a row key.

    u = first 8 hex digits of md5('<seed>:<key as decimal text>') / 2^32.
    It depends only on the seed and the key, never on partitioning or row
    order, so every copy of a key lands on the same side of a split.
    """
    key_col = F.col(quote(key)) if isinstance(key, str) else key
    seed_col = seed if isinstance(seed, Column) else F.lit(str(int(seed)))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_HASH_RANGE)


def split_is_train(key: Column | str, ratio: float | Column = 0.7, seed: int | Column = 42) -> Column:
    """True when the row belongs to the training side (u < ratio)."""
    ratio_col = ratio if isinstance(ratio, Column) else F.lit(float(ratio))
    return split_fraction(key, seed) < ratio_col


def numeric_or_null(c: Column) -> Column:
    """Cast to double, turning NaN into null so it counts as missing."""
    d = c.try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def is_missing_number(c: Column) -> Column:
    d = c.try_cast("double")
    return d.isNull() | F.isnan(d)


def as_category_text(c: Column, fill: str = "Unknown") -> Column:
    """Categorical value as text, null replaced by ``fill``.

    Booleans become 'true'/'false' and dates 'yyyy-MM-dd' (Spark's own casts);
    a real value equal to ``fill`` merges with the filled nulls, as intended.
    """
    return F.coalesce(c.cast("string"), F.lit(fill))
