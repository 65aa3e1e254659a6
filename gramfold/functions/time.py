"""Time bucketing expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MICROS_PER_HOUR = 3_600_000_000


def decade(year_col: str = "year") -> Column:
    """Floor a year to its decade. Negative years also round down, so -1 becomes -10."""
    return expr(f"{year_col} - pmod({year_col}, 10)")


def utc_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = f"unix_micros({ts_col})"
    return expr(f"timestamp_micros({micros} - pmod({micros}, {_MICROS_PER_HOUR}))")


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({ts_col}) / 86400) AS INT))"
    )
