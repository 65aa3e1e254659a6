"""Document quality classifier using boosted trees, with text statistics as the only features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from gramfold.llm.batches import chunked_udf, to_list_array
from gramfold.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from gramfold.llm.text_statistics import STATISTICS, text_statistics

MIN_QUALITY = 0.7
MAX_TRAINING_ROWS = 100_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a classifier on ``docs`` ``(doc_id, text)`` and ``labels`` ``(doc_id, quality)``.

    Samples up to ``max_training_rows`` labelled documents by taking the lowest id hashes. This
    bounds both the label broadcast and the features collected to the driver.

    Null ids and labels other than 0 or 1 are ignored. Multiple labels for a document are averaged,
    and duplicate documents count once. With no labelled documents, the model always scores 0.5.
    """
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_training_rows)
    )
    features = chunked_udf(_compute_feature_arrays, "array<float>")("text")
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(id_hash.alias("draw"), features.alias("statistics"), "label")
        .distinct()
        .orderBy("draw", "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    feature_values = sample["statistics"].combine_chunks().flatten().to_numpy()
    return fit_boosted_trees(
        feature_values.reshape(-1, len(STATISTICS)), sample["label"].to_numpy(), params
    )


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the predicted probability, from 0 to 1, that a text is high quality."""
    return chunked_udf(
        lambda texts: model.probabilities(text_statistics(texts)), "double"
    )(text)


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Add a quality ``score`` for ``text``, and ``predicted`` (1 if ``score >= min_quality``).

    Null text is scored as empty, and long texts are not truncated. Rows, including duplicates, are
    scored independently, and no other column is read. Empty input returns an empty result.
    Existing ``score`` and ``predicted`` columns are overwritten. Requires no shuffle.
    """
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (col("score") >= min_quality).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Keep the rows that score at least ``min_quality``, with all their columns unchanged."""
    return docs.filter(quality_score("text", model) >= min_quality)


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.arange(len(texts) + 1) * len(STATISTICS), text_statistics(texts).ravel()
    )
