"""Deterministic pseudorandom values computed by hashing a row's columns.

Using MD5 instead of a random number generator makes them reproducible across task retries,
partitionings and SQL engines.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_SEED = 42

# Include the year in the key so that a trigram's rows are distributed across folds.
FOLD_KEY = ("w1", "w2", "w3", "year")


def _md5_sql(columns: Sequence[str], seed: int | None) -> str:
    """Build SQL for the MD5 hex digest of the seed and non-null values, joined by spaces."""
    parts = [] if seed is None else [f"'{int(seed)}'"]
    parts += [f"CAST({column} AS STRING)" for column in columns]
    return f"md5(concat_ws(' ', {', '.join(parts)}))"


def hash_bit(columns: Sequence[str], seed: int) -> Column:
    """Return the first bit of the digest: 0 or 1 with equal probability."""
    return expr(f"CAST({_md5_sql(columns, seed)} >= '8' AS INT)")


def hash_int(columns: Sequence[str], seed: int | None, digits: int) -> Column:
    """Return the leading hex digits of the digest as an integer in ``[0, 16 ** digits)``."""
    if not 1 <= digits <= 15:
        raise ValueError(f"a 64-bit integer holds 1 to 15 hex digits, not {digits}")
    return expr(
        f"CAST(conv(left({_md5_sql(columns, seed)}, {digits}), 16, 10) AS BIGINT)"
    )
