"""Model release operations: diffing, interpolation, pruning, encoding and quantization."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, try_divide

from gramfold.functions.aggregates import scalar_aggregate
from gramfold.operators.prediction import top_next_words
from gramfold.scale.joins import lookup_all
from gramfold.scale.ordering import number_rows
from gramfold.schemas import CONTEXT, TRIGRAM
from gramfold.sources.tables import create_local_dataframe

WORD_IDS = ["id1", "id2", "id3"]

# Codes fit in one byte, and code 0 is reserved for probability 0.
_POSITIVE_CODES = 255


def diff_best_words(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two models' top word per context; ``status`` is added, removed, same or changed."""
    old_top = top_next_words(old, 1).selectExpr(*CONTEXT, "w3 AS old_word")
    new_top = top_next_words(new, 1).selectExpr(*CONTEXT, "w3 AS new_word")
    status = """CASE WHEN old_word IS NULL THEN 'added'
                     WHEN new_word IS NULL THEN 'removed'
                     WHEN old_word = new_word THEN 'same'
                     ELSE 'changed' END AS status"""
    return old_top.join(new_top, CONTEXT, "full").selectExpr("*", status)


def mix_models(old: DataFrame, new: DataFrame, new_weight: float = 0.5) -> DataFrame:
    """Normalize each model to sum to 1, then linearly interpolate them into ``p_mixed``."""
    if not 0 <= new_weight <= 1:
        raise ValueError(f"new_weight must be between 0 and 1, not {new_weight}")

    def normalize(model: DataFrame, name: str) -> DataFrame:
        return model.select(
            *TRIGRAM, try_divide("p", scalar_aggregate(model, "sum(p)")).alias(name)
        )

    joined = (
        normalize(old, "p_old")
        .join(normalize(new, "p_new"), TRIGRAM, "full")
        .fillna(0.0)
    )
    weight = float(new_weight)
    return joined.selectExpr(
        "*", f"{weight}D * p_new + {1 - weight}D * p_old AS p_mixed"
    )


def prune_model(model: DataFrame, min_count: int = 2) -> DataFrame:
    """Drop trigrams with a count below ``min_count`` or zero probability, without renormalizing."""
    return model.filter(f"r >= {int(min_count)} AND p > 0")


def build_vocabulary(model: DataFrame) -> DataFrame:
    """Build the ``(id, word)`` vocabulary, with dense ids from 1 in descending frequency order."""
    word_counts = (
        model.selectExpr("r", "stack(3, w1, w2, w3) AS word").groupBy("word").sum("r")
    )
    return number_rows(word_counts.orderBy(desc("sum(r)"), "word").select("word"), "id")


def encode_words(model: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace words with their vocabulary ids, returning ``(id1, id2, id3, p)``."""
    ids = vocabulary.selectExpr("id", "word")
    lookups = (
        (ids.toDF(word_id, word), [word]) for word_id, word in zip(WORD_IDS, TRIGRAM)
    )
    return lookup_all(model, *lookups).selectExpr(*WORD_IDS, "p")


def decode_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Look up the ids in the vocabulary and prepend the word columns."""
    ids = vocabulary.selectExpr("id", "word")
    lookups = (
        (ids.toDF(word_id, word), [word_id]) for word_id, word in zip(WORD_IDS, TRIGRAM)
    )
    return lookup_all(encoded, *lookups).selectExpr(*TRIGRAM, *encoded.columns)


def quantize(model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the model with a 0-255 ``code`` for ``p``, and the ``(code, p_decoded)`` codebook.

    Codes are evenly spaced on a log scale over the range of positive probabilities, which gives
    a uniform bound on the relative error.
    """
    low, high = (
        model.filter("p > 0")
        .selectExpr("min(p) AS a", "max(p) AS b")
        .fillna(1.0)
        .first()
    )
    log_low = math.log(low)
    step = max((math.log(high) - log_low) / (_POSITIVE_CODES - 1), 1e-9)
    values = [
        0.0,
        *(min(math.exp(log_low + i * step), high) for i in range(_POSITIVE_CODES)),
    ]
    columns = [range(len(values)), values]
    codebook = create_local_dataframe(
        model.sparkSession, "code int, p_decoded double", columns
    )
    code = f"if(p > 0, 1 + CAST(rint((ln(p) - ({log_low!r}D)) / {step!r}D) AS INT), 0) AS code"
    return model.selectExpr("*", code), codebook
