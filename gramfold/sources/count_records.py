"""Count records: the intermediate text format between the counting and estimation stages.

``r B TAB w1 w2 w3`` gives a trigram's count in the whole corpus. ``c A TAB f o`` means that some
trigram occurred ``c`` times in fold ``f`` and ``o`` times in the other. Duplicate A records are
expected.
"""

from pyspark.sql import DataFrame

from gramfold.functions.text import SEPARATORS
from gramfold.sources.fields import with_column_evaluated_once

# Digit limit for counts in external records. A 64-bit count has at most one more digit.
DEFAULT_MAX_DIGITS = 18
BIGINT_MAX_DIGITS = 19

_WORD_PATTERN = f"[^{SEPARATORS}]*"


def format_count_records(counts: DataFrame) -> DataFrame:
    """Format each trigram as one B record plus an A record for each fold it occurs in."""
    records = counts.selectExpr("""stack(3, r, 'B', concat_ws(' ', w1, w2, w3),
                    r0, 'A', concat('0 ', r1),
                    r1, 'A', concat('1 ', r0)) AS (frequency, tag, payload)""")
    line_sql = r"concat(frequency, ' ', tag, '\t', payload) AS line"
    return records.filter("frequency > 0").selectExpr(line_sql)


def parse_count_records(
    lines: DataFrame, max_digits: int = DEFAULT_MAX_DIGITS
) -> DataFrame:
    """Parse lines into ``tag``, ``r`` and ``reason``, plus ``fold, r_other`` (A) or words (B)."""
    count_pattern = f"[0-9]{{1,{int(max_digits)}}}"
    record_pattern = rf"^{count_pattern} (?:A\t[01] {count_pattern}|B\t{_WORD_PATTERN} {_WORD_PATTERN} {_WORD_PATTERN})\z"
    split_sql = rf"if(line RLIKE r'{record_pattern}', split(replace(line, '\t', ' '), ' '), NULL)"
    parsed = (
        with_column_evaluated_once(lines, "_pieces", split_sql)
        .selectExpr(
            "*",
            "try_cast(_pieces[0] AS BIGINT) AS r",
            "try_cast(if(_pieces[1] = 'A', _pieces[3], NULL) AS BIGINT) AS r_other",
        )
        .selectExpr(
            "*", "r IS NULL OR (_pieces[1] = 'A' AND r_other IS NULL) AS unreadable"
        )
        .selectExpr("*", "if(unreadable, NULL, _pieces[1]) AS tag")
    )
    return parsed.selectExpr(
        "line",
        "tag",
        "r",
        "CAST(if(tag = 'A', _pieces[2], NULL) AS INT) AS fold",
        "r_other",
        *(f"if(tag = 'B', get(_pieces, {i + 1}), NULL) AS w{i}" for i in (1, 2, 3)),
        "CASE WHEN tag IS NULL THEN 'malformed' WHEN r = 0 THEN 'zero_count' END AS reason",
    )
