"""Document likelihood scoring with a subword lattice and a word-count baseline.

Pieces never cross word boundaries, so a document's marginal probability is the product of its
words' marginals. The lattice therefore runs once per distinct word in the corpus.

Weights are learned from the training rows. Each training word is its own piece, weighted by its
discounted count. The discounted probability mass goes to the subword pieces, which can encode any
word. These are fitted by EM to the distinct training words, since unseen words resemble rare ones.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    exp,
    explode,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from gramfold.functions.aggregates import aliased_exprs, sums
from gramfold.llm.batches import (
    broadcast,
    chunked_udf,
    to_list_array,
    map_chunks,
    to_struct_array,
)
from gramfold.llm.lattice import Lattice, piece_weights
from gramfold.llm.tables import store, with_struct_fields
from gramfold.llm.words import TokenizedChunk
from gramfold.scale.joins import lookup_join

COMMON_WORDS = 1 << 18
SMOOTHING = 0.5
DISCOUNT = 0.75
EM_PASSES = 4

# Total pseudocount for the model's original weights, which keeps every piece's probability nonzero.
PRIOR_COUNT = 1000

_COMMON_WORD_BYTES = 64
_CANDIDATES_PER_COMMON_WORD = 32
_SCORE_TERMS = ("n_known", "base_score", "score")
_PARTIAL_SUMS_SCHEMA = "n_words bigint, n_known double, base_score double, score double, rare array<string>"


def score_documents(
    docs: DataFrame, model_path: str, training: Column, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Score every ``(doc_id, text)`` row using the SentencePiece model at ``model_path``.

    Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
    The result contains ``doc_id``, ``n_tokens`` and:

    - ``score``: log10 probability of the tokens, marginalized over all segmentations, with piece
      weights learned from the rows where ``training`` is true;
    - ``base_score``: log10 probability under smoothed token counts from the training rows. It maps
      all out-of-vocabulary words to one token, whereas ``score`` also models their spelling;
    - ``train_tokens``: the number of tokens in the training rows;
    - ``n_known``: the number of the document's tokens that occur in the training rows.

    At most ``common_words`` short words are broadcast. All others are looked up with a join.

    Null or empty text yields only the end token, and long texts and words are not truncated. Every
    row is counted and scored, including duplicates and rows with null ids. A null ``training`` is
    treated as false. Empty input returns an empty result. Other columns are not read or returned.
    """
    spark = docs.sparkSession
    model = spark.read.format("binaryFile").load(model_path).first().content
    pieces, end_weight = piece_weights(bytes(model))
    counts_df = store(_word_counts(docs, training), "counts")
    totals = counts_df.agg(
        *aliased_exprs(
            tokens="coalesce(sum(occurrences), 0)",
            trained="coalesce(sum(trained), 0)",
            distinct="count_if(trained > 0)",
            ends="coalesce(sum(trained) FILTER (WHERE word = ''), 0)",
        )
    ).first()
    normalizer = totals.trained + SMOOTHING * (totals.distinct + 1)
    log_backoff = math.log(DISCOUNT * totals.distinct + 1)

    def score_token(count: Column, subword_logp: Column) -> Column:
        interpolated = when(
            count > 0, log(count - DISCOUNT + exp(subword_logp + log_backoff))
        )
        return (
            interpolated.otherwise(subword_logp + log_backoff)
            - math.log(totals.trained + 1)
        ) / math.log(10)

    lattice_bc = broadcast(spark, _fit_piece_weights(Lattice(pieces), counts_df))
    marginal_udf = chunked_udf(
        lambda words: lattice_bc.value.log_marginals(words), "double"
    )
    lexicon_df = store(
        counts_df.withColumn("spelled", marginal_udf(_space_prefixed_word())), "lexicon"
    )
    terms_df = lexicon_df.withColumns(
        {
            "score": score_token(col("trained"), col("spelled")),
            "n_known": (col("trained") > 0).cast("double"),
            "base_score": log10((col("trained") + SMOOTHING) / normalizer),
        }
    )
    return _sum_terms(
        docs, terms_df, _collect_common_words(terms_df, totals.tokens, common_words)
    ).select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known").cast("long") + int(totals.ends > 0)).alias("n_known"),
        lit(totals.trained).cast("long").alias("train_tokens"),
        (col("base_score") + math.log10((totals.ends + SMOOTHING) / normalizer)).alias(
            "base_score"
        ),
        (col("score") + score_token(lit(totals.ends), lit(end_weight))).alias("score"),
    )


def _word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Count training and total occurrences per word. The empty string represents the end token."""
    flagged_df = docs.select("text", training.eqNullSafe(True).alias("training"))
    counts_df = map_chunks(
        flagged_df, _count_words, "word string, trained bigint, occurrences bigint"
    )
    return counts_df.groupBy("word").agg(*sums("trained", "occurrences"))


def _space_prefixed_word() -> Column:
    return concat(lit(" "), "word").alias("word")


def _fit_piece_weights(prior: Lattice, counts_df: DataFrame) -> Lattice:
    """Fit weights by EM to all distinct training words, collecting only one sum per piece."""
    words_df = counts_df.filter("trained > 0 AND word != ''").select(
        _space_prefixed_word()
    )
    fitted = prior
    for _ in range(EM_PASSES):
        expected_counts_df = map_chunks(
            words_df, fitted.expected_uses, "node bigint, uses double"
        )
        totals = expected_counts_df.groupBy("node").agg(*sums("uses")).toArrow()
        fitted = prior.reweighted(
            totals["node"].to_numpy(), totals["uses"].to_numpy(), PRIOR_COUNT
        )
    return fitted


def _count_words(texts: pa.Array, training: pa.Array) -> dict:
    words = TokenizedChunk(texts)
    is_training = training.to_numpy(zero_copy_only=False)
    vocab_size = len(words.vocabulary)
    train_counts = np.bincount(
        words.ids[np.repeat(is_training, words.counts)], minlength=vocab_size
    )
    return {
        "word": pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([""])]),
        "trained": np.append(train_counts, is_training.sum()),
        "occurrences": np.append(np.bincount(words.ids), len(texts)),
    }


def _collect_common_words(
    terms_df: DataFrame, total_tokens: int, limit: int
) -> pa.Table:
    """Collect the most frequent short words. A minimum frequency bounds the number to sort."""
    min_count = total_tokens / (_CANDIDATES_PER_COMMON_WORD * max(limit, 1))
    is_short = octet_length("word") <= _COMMON_WORD_BYTES
    ranked_df = terms_df.filter(is_short & (col("occurrences") >= min_count)).orderBy(
        desc("occurrences")
    )
    return ranked_df.limit(limit).select("word", *_SCORE_TERMS).toArrow()


def _sum_terms(
    docs: DataFrame, terms_df: DataFrame, common_terms: pa.Table
) -> DataFrame:
    """Return each document's word count and the sum of each score term over its words."""
    common_bc = broadcast(docs.sparkSession, common_terms)
    sum_udf = chunked_udf(
        lambda texts: _sum_common_terms(texts, common_bc.value), _PARTIAL_SUMS_SCHEMA
    )
    indexed_df = docs.select(
        "doc_id", "text", monotonically_increasing_id().alias("row")
    )
    partial_sums_df = store(
        with_struct_fields(indexed_df, sum_udf("text")).drop("text"), "sums"
    )
    rare_words_df = partial_sums_df.select("row", explode("rare").alias("word"))
    rare_terms_df = lookup_join(
        rare_words_df, terms_df.select("word", *_SCORE_TERMS), ["word"], "inner"
    )
    rare_sums_df = rare_terms_df.groupBy("row").agg(
        *(F.sum(term).alias(f"rare_{term}") for term in _SCORE_TERMS)
    )
    return partial_sums_df.join(rare_sums_df, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        *(f"{term} + coalesce(rare_{term}, 0) AS {term}" for term in _SCORE_TERMS),
    )


def _sum_common_terms(texts: pa.Array, common_terms: pa.Table) -> pa.Array:
    words = TokenizedChunk(texts)
    lookup_idx = (
        pc.index_in(words.vocabulary, common_terms["word"])
        .fill_null(-1)
        .to_numpy()[words.ids]
    )
    rare_idx = np.flatnonzero(lookup_idx < 0)
    row_idx = words.rows()

    def sum_term(term: str) -> np.ndarray:
        return np.bincount(
            row_idx, np.append(common_terms[term].to_numpy(), 0)[lookup_idx], len(texts)
        )

    return to_struct_array(
        n_words=words.counts,
        **{term: sum_term(term) for term in _SCORE_TERMS},
        rare=to_list_array(
            np.searchsorted(rare_idx, words.bounds),
            words.vocabulary.take(words.ids[rare_idx]),
        ),
    )
