"""Reproducible random draws.

``u(salt, key)`` is the first 13 hex digits of ``md5(salt + ':' + key)`` read as
an integer and divided by 2^52, a uniform number in [0, 1). A draw depends only
on its inputs, so a recomputed partition (after a lost executor, or when a plan
is evaluated twice) draws the same values, and samples stay reproducible. Use
a different salt per purpose so that draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def uniform_draw(salt: str, key: Column | str = "acct") -> Column:
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def draw_sql(salt: str, key: str = "acct") -> str:
    """The same draw in DuckDB SQL, for tests."""
    return f"(('0x' || substr(md5('{salt}:' || {key}), 1, 13))::BIGINT / 4503599627370496.0)"
