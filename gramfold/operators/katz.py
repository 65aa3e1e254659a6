"""A Katz back-off model of orders one to three (Katz, 1987).

Good-Turing discounts are applied to counts up to ``max_discounted``. Each history's discounted
mass is redistributed to its unseen words, in proportion to their next-lower-order probability.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gramfold.functions.aggregates import aliased_exprs
from gramfold.functions.text import contains_separator
from gramfold.scale.joins import lookup_join, with_group_aggregates
from gramfold.scale.scratch import materialize
from gramfold.schemas import CONTEXT, TRIGRAM
from gramfold.sources.tables import create_local_dataframe

# Decoders look these up in every model, whether or not they occur in the corpus.
SPECIAL_TOKENS = ["<unk>", "<s>", "</s>"]


def is_decodable() -> Column:
    """Check that a decoder can query the trigram: no word is empty or contains whitespace."""
    return expr("'' NOT IN (w1, w2, w3)") & ~contains_separator(*TRIGRAM)


def compute_good_turing_discounts(
    class_sizes: Counter[int], max_discounted: int
) -> list[float]:
    """Compute discount factors for counts 1 to ``max_discounted`` from the counts of counts.

    A factor falls back to 1 if the counts of counts are too irregular to give a value in (0, 1].
    """
    cutoff_ratio = (
        (max_discounted + 1) * class_sizes[max_discounted + 1] / class_sizes[1]
        if class_sizes[1]
        else 1.0
    )
    factors = []
    for count in range(1, max_discounted + 1):
        factor = 1.0
        if class_sizes[count] and cutoff_ratio < 1:
            factor = (
                (count + 1) * class_sizes[count + 1] / (count * class_sizes[count])
                - cutoff_ratio
            ) / (1 - cutoff_ratio)
        factors.append(factor if 0 < factor <= 1 else 1.0)
    return factors


def _count_lower_order_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Count unigrams or bigrams at each offset within the trigrams, and keep the maximum.

    Each offset misses the occurrences at text boundaries, so the maximum is the most accurate.
    """
    keys, offsets = TRIGRAM[:order], range(4 - order)
    stack_args = ", ".join(f"{i}, {', '.join(TRIGRAM[i : i + order])}" for i in offsets)
    ngrams = counts.selectExpr(
        "r", f"stack({len(offsets)}, {stack_args}) AS (at, {', '.join(keys)})"
    )
    max_count = f"greatest({', '.join(f'sum(if(at = {i}, r, 0))' for i in offsets)})"
    return ngrams.groupBy(*keys).agg(*aliased_exprs(r=max_count))


def _apply_discounts(
    ngrams: DataFrame, history: list[str], max_discounted: int
) -> DataFrame:
    """Replace ``r`` with the discounted probability ``p`` of the last word given the history."""
    class_sizes = (
        ngrams.filter(f"r <= {max_discounted + 1}").groupBy("r").count().collect()
    )
    factors = compute_good_turing_discounts(Counter(dict(class_sizes)), max_discounted)
    cases = " ".join(
        f"WHEN {count} THEN {factor!r}D" for count, factor in enumerate(factors, 1)
    )
    weighted = ngrams.selectExpr("*", f"CASE r {cases} ELSE 1D END AS factor")
    # A history with no discounts would leave no mass for unseen words, so add 1 to its total.
    total_agg = {"total": "sum(r) + if(min(factor) < 1, 0, 1)"}
    keys = TRIGRAM[: len(history) + 1]
    return with_group_aggregates(weighted, weighted, (history, total_agg)).selectExpr(
        *keys, "factor * r / total AS p"
    )


def _compute_backoff_weights(
    higher: DataFrame, lower: DataFrame, history: list[str]
) -> DataFrame:
    """Divide each history's remaining probability mass by its unseen words' lower-order mass."""
    suffix_keys = TRIGRAM[1 : len(history) + 1]
    joined = lookup_join(higher, lower.toDF(*suffix_keys, "p_lower"), suffix_keys)
    weight_expr = "try_divide(1 - sum(p), greatest(1 - sum(p_lower), 0))"
    return joined.groupBy(*history).agg(*aliased_exprs(backoff=weight_expr))


def build_katz_model(counts: DataFrame, max_discounted: int = 5) -> DataFrame:
    """Build ``(gram_order, w1, w2, w3, p, backoff)`` from materialized trigram counts.

    ``p`` is the probability of an n-gram's last word given its preceding words. ``backoff`` is
    null if no higher-order n-gram extends it. Only trigrams that pass ``is_decodable`` are used.
    Special token counts are incremented by 1, except for ``<s>``, which is never predicted.
    """
    counts = counts.filter(is_decodable())
    special_tokens = create_local_dataframe(
        counts.sparkSession, "w string", [SPECIAL_TOKENS]
    )
    pseudocounts = special_tokens.selectExpr(
        *(f"w AS {w}" for w in TRIGRAM), "if(w = '<s>', 0L, 1L) AS r"
    )
    unigram_counts = materialize(
        _count_lower_order_ngrams(counts.select(*TRIGRAM, "r").union(pseudocounts), 1),
        "words",
    )
    bigram_counts = materialize(_count_lower_order_ngrams(counts, 2), "pairs")

    n_total = unigram_counts.selectExpr("sum(r)").first()[0]
    unigrams = unigram_counts.selectExpr("w1", f"r / {n_total} AS p")
    bigrams = materialize(
        _apply_discounts(bigram_counts, ["w1"], max_discounted), "bigrams"
    )
    trigrams = materialize(
        _apply_discounts(counts, CONTEXT, max_discounted), "trigrams"
    )
    order_models = [
        unigrams.join(
            _compute_backoff_weights(bigrams, unigrams, ["w1"]), "w1", "left"
        ),
        bigrams.join(
            _compute_backoff_weights(trigrams, bigrams, CONTEXT), CONTEXT, "left"
        ),
        trigrams,
    ]
    model, *higher_orders = (
        df.selectExpr(f"{n} AS gram_order", "*") for n, df in enumerate(order_models, 1)
    )
    for ngrams in higher_orders:
        model = model.unionByName(ngrams, allowMissingColumns=True)
    return model.selectExpr("gram_order", *TRIGRAM, "p", "backoff")
