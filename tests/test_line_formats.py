"""Tests for the n-gram, count record and model line formats. Malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from gramfold.sources.count_records import format_count_records, parse_count_records
from gramfold.sources.fields import accepted, rejected
from gramfold.sources.model_lines import model_line, parse_model_lines
from gramfold.sources.ngram_lines import drop_malformed, parse_ngrams
from gramfold.sources.tables import read_table, create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows


def lines(spark, texts):
    return create_local_dataframe(spark, "line string", [list(texts)])


def get_parse_results(parsed_df, *columns):
    """Map each line to its rejection reason, or to its parsed values if it is valid."""
    return {
        row.line: row.reason or tuple(row[c] for c in columns)
        for row in parsed_df.collect()
    }


def test_parse_ngrams(spark):
    expected = {
        "a b c\t2000\t5\t4\t3": ("a", "b", "c", 2000, 5, 4, 3),
        "a b c\t2000\t5": ("a", "b", "c", 2000, 5, None, None),
        "a b c d\t2000\t+5\tx\t3\tmore": ("a", "b", "c", 2000, 5, None, 3),
        "a  b\t-1\t005": ("a", "", "b", -1, 5, None, None),
        " a b\t2000\t5": ("", "a", "b", 2000, 5, None, None),
        "a b  d\t2000\t5": ("a", "b", "", 2000, 5, None, None),
        '" a b\t2000\t5': ('"', "a", "b", 2000, 5, None, None),
        "a b c\tyear\t9223372036854775807": (
            "a",
            "b",
            "c",
            None,
            2**63 - 1,
            None,
            None,
        ),
        "a b c\t2147483648\t5": ("a", "b", "c", None, 5, None, None),
        "a b\t2000\t5": "too_few_words",
        "a b \t2000\t5": "too_few_words",
        "a b c\t2000": "too_few_fields",
        "a b c\t2000\t\t": "too_few_fields",
        "\t\t": "too_few_fields",
        "": "too_few_fields",
        "a b c\t2000\t\t1": "bad_count",
        "a b c\t2000\tfive": "bad_count",
        "a b c\t2000\t3.0": "bad_count",
        "a b c\t2000\t3 ": "bad_count",
        "a b c\t2000\t\N{ARABIC-INDIC DIGIT THREE}": "bad_count",
        "a b c\t2000\t9223372036854775808": "bad_count",
        "a b c\t2000\t0": "non_positive_count",
        "a b c\t2000\t-3": "non_positive_count",
        "a b c\t2000\t5\n": "line_break",
    }
    columns = ("w1", "w2", "w3", "year", "occurrences", "pages", "books")
    assert get_parse_results(parse_ngrams(lines(spark, expected)), *columns) == expected


def test_strict_mode_fails_only_on_non_numeric_count(spark):
    non_fatal_lines = ["a b c\t2000\t5", "a b c\t2000\t0", "a b\t2000\tfive", ""]
    assert (
        drop_malformed(parse_ngrams(lines(spark, non_fatal_lines)), strict=True).count()
        == 1
    )
    with pytest.raises(PySparkException, match="not a number"):
        drop_malformed(
            parse_ngrams(lines(spark, ["a b c\t2000\tfive"])), strict=True
        ).count()


def test_downstream_filters_do_not_duplicate_split_expressions(spark, small_dir):
    valid_df = drop_malformed(parse_ngrams(read_table(spark, small_dir, "ngram_lines")))
    plan = valid_df.filter("w1 != w2")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2


def test_parse_count_records(spark):
    expected = {
        "3 A\t1 0": ("A", 3, 1, 0, None, None, None),
        "007 B\ta b c": ("B", 7, None, None, "a", "b", "c"),
        "1 B\t  ": ("B", 1, None, None, "", "", ""),
        "0 A\t0 1": "zero_count",
        "3 a\t1 0": "malformed",
        "3 A\t2 0": "malformed",
        "3 A\t1 0\n": "malformed",
        "3 B\ta b c d": "malformed",
        "3 B a b c": "malformed",
        f"{10**18} A\t0 0": "malformed",
    }
    columns = ("tag", "r", "fold", "r_other", "w1", "w2", "w3")
    assert (
        get_parse_results(parse_count_records(lines(spark, expected)), *columns)
        == expected
    )


def test_format_count_records_omits_empty_fold(spark):
    schema = "w1 string, w2 string, w3 string, r0 bigint, r1 bigint, r bigint"
    counts_df = spark.createDataFrame(
        [("a", "b", "c", 2, 1, 3), ("a", "b", "", 0, 1, 1)], schema
    )
    records_df = format_count_records(counts_df)
    expected = ["3 B\ta b c", "2 A\t0 1", "1 A\t1 2", "1 B\ta b ", "1 A\t1 0"]
    assert_same_rows(records_df, [(line,) for line in expected])
    assert rejected(parse_count_records(records_df)).isEmpty()


def test_parse_model_lines(spark):
    invalid_probabilities = "NaN -1.0 1.5 2.5E- .5 1. 0,5 1d 1E999".split()
    expected = {
        "a b c\t2.5E-7": ("a", "b", "c", 2.5e-7),
        "a b d 1\t9.0e-6\tlater": ("a", "b", "d", 9e-6),
        " a b\t1\t": ("", "a", "b", 1.0),
        "a b c\t0.0": ("a", "b", "c", 0.0),
        "a b \t0.5": "too_few_words",
        "a b c\t": "too_few_fields",
        **{f"a b c\t{p}": "bad_probability" for p in invalid_probabilities},
    }
    assert (
        get_parse_results(
            parse_model_lines(lines(spark, expected)), "w1", "w2", "w3", "p"
        )
        == expected
    )


def test_probabilities_round_trip_through_model_lines(spark):
    model_rows = [
        ("a", "b", "c", p) for p in (0.0, 1.0, 2.5e-7, 1 / 3, 1e-3, 4 / 105e9, 5e-324)
    ]
    model_df = spark.createDataFrame(
        model_rows, "w1 string, w2 string, w3 string, p double"
    )
    lines_df = model_df.select(model_line())
    assert collect_rows(lines_df)[:3] == [
        ("a b c\t0.0",),
        ("a b c\t1.0",),
        ("a b c\t2.5E-7",),
    ]
    assert (
        collect_rows(accepted(parse_model_lines(lines_df)).drop("p_text")) == model_rows
    )
