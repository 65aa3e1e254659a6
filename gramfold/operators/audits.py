"""Data quality reports for validating a corpus, stop list or saved counts before a build."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from gramfold.functions.aggregates import aliased_exprs, scalar_aggregate, sums
from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators.corpus import (
    HAS_STOP_WORD,
    StopWords,
    assign_folds,
    match_stopwords,
    stop_word_table,
)
from gramfold.operators.counts import FOLD_SUM_EXPRS, heldout_pairs
from gramfold.scale.joins import with_group_aggregates
from gramfold.scale.ordering import top_k
from gramfold.scale.scratch import materialize
from gramfold.schemas import CONTEXT, TRIGRAM


def _unpivot_counts(
    totals: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot ``columns`` of a single-row DataFrame into rows of column name and ``n_rows``."""
    stack_args = [f"'{column}', coalesce({column}, 0)" for column in columns]
    other_columns = (column for column in totals.columns if column not in columns)
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({label_col}, n_rows)"
    )
    return totals.selectExpr(stack_expr, *other_columns)


def corpus_total(ngrams: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return one row of occurrence totals: before stop-word filtering, removed, and remaining (N)."""
    return match_stopwords(ngrams, stop_words).selectExpr(
        "coalesce(sum(occurrences), 0) AS n_unfiltered",
        f"coalesce(sum(occurrences) FILTER (WHERE {HAS_STOP_WORD}), 0) AS n_stopped",
        f"coalesce(sum(occurrences) FILTER (WHERE NOT {HAS_STOP_WORD}), 0) AS n_total",
    )


def stage_row_counts(
    parsed: DataFrame, stop_words: StopWords, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count the records each build stage would produce from ``parsed``, as ``(stage, n_rows)``.

    The corpus is read once. Lines that the build would drop are counted under a single null key.
    """
    fold_sums = {
        name: f"{FOLD_SUM_EXPRS[name]} FILTER (WHERE kept)" for name in ("r0", "r1")
    }
    per_trigram = (
        assign_folds(match_stopwords(parsed, stop_words), seed)
        .selectExpr("*", f"reason IS NULL AND NOT {HAS_STOP_WORD} AS kept")
        .groupBy(*aliased_exprs(**{w: f"if(kept, {w}, NULL)" for w in TRIGRAM}))
        .agg(
            *aliased_exprs(
                lines="count(*)", valid="count_if(reason IS NULL)", **fold_sums
            )
        )
    )
    per_trigram = materialize(per_trigram.drop(*TRIGRAM), "counts")
    pair_count_expr = "count_if(r0 > 0) + count_if(r1 > 0)"
    totals = per_trigram.selectExpr(
        "sum(lines) AS input",
        "sum(valid) AS valid",
        "sum(lines) FILTER (WHERE r0 IS NOT NULL) AS kept",
        "count(r0) AS trigrams",
        f"{pair_count_expr} AS pairs",
        f"count(r0) + {pair_count_expr} AS count_records",
    ).withColumn(
        "classes", scalar_aggregate(heldout_pairs(per_trigram), "count(DISTINCT r)")
    )
    return _unpivot_counts(totals, totals.columns, "stage")


def corpus_quality(
    ngrams: DataFrame, first_year: int = 1500, last_year: int = 2009
) -> DataFrame:
    """Count the rows that fail each of eight checks: ``(check_name, n_rows, share)``."""
    key_checks = {
        "null_word": "w1 IS NULL OR w2 IS NULL OR w3 IS NULL",
        "empty_word": "'' IN (w1, w2, w3)",
        "null_year": "year IS NULL",
        "year_out_of_range": f"year NOT BETWEEN {int(first_year)} AND {int(last_year)}",
    }
    value_checks = {
        "bad_count": "count_if(occurrences IS NULL OR occurrences <= 0)",
        "pages_over_occurrences": "count_if(pages > occurrences)",
        "books_over_pages": "count_if(books > pages)",
    }
    per_key = ngrams.groupBy(*TRIGRAM, "year").agg(
        *aliased_exprs(n="count(*)", **value_checks)
    )
    totals = per_key.agg(
        *aliased_exprs(
            **{
                name: f"sum(n) FILTER (WHERE {predicate})"
                for name, predicate in key_checks.items()
            }
        ),
        *sums(*value_checks),
        *aliased_exprs(repeated_key="sum(n - 1)", total="sum(n)"),
    )
    report = _unpivot_counts(
        totals, [*key_checks, *value_checks, "repeated_key"], "check_name"
    )
    return report.selectExpr("check_name", "n_rows", "n_rows / total AS share")


def audit_count_records(parsed: DataFrame) -> DataFrame:
    """Return a one-row summary of whether parsed count records are complete and ``consistent``.

    The A and B records must have the same total count, with no duplicate trigrams. A trigram seen
    in both folds produces two mirrored A records. These are grouped under one key with opposite
    signs, so any nonzero balance counts records that are missing their counterpart.
    """
    records = parsed.selectExpr(
        "if(reason IS NULL, tag, NULL) AS tag",
        *TRIGRAM,
        "CASE fold WHEN 0 THEN r WHEN 1 THEN r_other END AS r0",
        "CASE fold WHEN 0 THEN r_other WHEN 1 THEN r END AS r1",
        "r",
        "1 - 2 * fold AS sign",
    )
    groups = records.groupBy("tag", *TRIGRAM, "r0", "r1").agg(
        *aliased_exprs(n="count(*)", mass="sum(r)", balance="sum(sign)")
    )
    metrics = {
        "n_a": ("n", "tag = 'A'"),
        "n_b": ("n", "tag = 'B'"),
        "n_invalid": ("n", "tag IS NULL"),
        "a_mass": ("mass", "tag = 'A'"),
        "b_mass": ("mass", "tag = 'B'"),
        "n_repeated": ("n - 1", "tag = 'B'"),
        "n_unmirrored": ("abs(balance)", "tag = 'A' AND r0 > 0 AND r1 > 0"),
    }
    totals = groups.selectExpr(
        *(
            f"coalesce(sum({value}) FILTER (WHERE {predicate}), 0) AS {name}"
            for name, (value, predicate) in metrics.items()
        )
    )
    consistent_expr = (
        "a_mass = b_mass AND n_invalid + n_repeated + n_unmirrored = 0 AS consistent"
    )
    return totals.selectExpr("*", consistent_expr)


def stop_word_impact(ngrams: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count the rows and occurrences each stop word removes, in total and as the only match."""
    matched_words_expr = (
        "array_except(array(stop_w1, stop_w2, stop_w3), array(CAST(NULL AS STRING)))"
    )
    matches = (
        match_stopwords(ngrams, stop_words)
        .filter(HAS_STOP_WORD)
        .selectExpr("occurrences", f"{matched_words_expr} AS words")
        .selectExpr(
            "occurrences", "size(words) = 1 AS alone", "explode_outer(words) AS word"
        )
    )
    impact = matches.groupBy("word").agg(
        *aliased_exprs(
            n_rows="count(*)",
            occurrences="sum(occurrences)",
            n_rows_alone="count_if(alone)",
            occurrences_alone="sum(if(alone, occurrences, 0))",
        )
    )
    stop_list = stop_word_table(ngrams.sparkSession, stop_words).distinct()
    return stop_list.join(impact, "word", "left").fillna(0)


def stop_word_candidates(
    counts: DataFrame, stop_words: StopWords, limit: int = 150
) -> DataFrame:
    """Return the ``limit`` most frequent words, with ``listed`` marking existing stop words."""
    unpivoted = counts.selectExpr(
        "r",
        "stack(3, w1, true, w2, w2 != w1, w3, w3 NOT IN (w1, w2)) AS (word, is_first)",
    )
    word_counts = unpivoted.groupBy("word").agg(
        *aliased_exprs(weight="sum(r)", n_trigrams="count_if(is_first)")
    )
    word_counts = materialize(word_counts, "words")
    stop_list = stop_word_table(counts.sparkSession, stop_words).selectExpr(
        "word", "true AS listed"
    )
    return (
        top_k(word_counts, [], [desc("weight"), "word"], limit)
        .join(stop_list.distinct(), "word", "left")
        .withColumn(
            "share", col("weight") / scalar_aggregate(word_counts, "sum(weight)")
        )
        .selectExpr(
            "word", "rank", "weight", "share", "n_trigrams", "listed <=> true AS listed"
        )
    )


def book_concentration(ngrams: DataFrame, min_per_book: int = 20) -> DataFrame:
    """Find trigrams whose count comes mostly from repeats within books, such as running titles.

    A row is concentrated if it averages at least ``min_per_book`` occurrences per book.
    ``context_share`` is the trigram's fraction of the total count for its context.
    """
    concentrated_filter = (
        f"FILTER (WHERE books > 0 AND occurrences DIV {int(min_per_book)} >= books)"
    )
    agg_exprs = aliased_exprs(
        r="sum(occurrences)",
        r_concentrated=f"sum(occurrences) {concentrated_filter}",
        peak_per_book=f"max(try_divide(occurrences, books)) {concentrated_filter}",
    )
    counts = materialize(ngrams.groupBy(*TRIGRAM).agg(*agg_exprs), "counts")
    concentrated = counts.filter("r_concentrated > r - r_concentrated")
    return with_group_aggregates(
        concentrated, counts, (CONTEXT, {"in_context": "sum(r)"})
    ).selectExpr(*counts.columns, "r / in_context AS context_share")
