"""Jobs that compute exact and approximate word usage statistics."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.operators import similarity, sketches, usage, word_graph
from gramfold.operators.counts import count_text_trigrams, total_counts
from gramfold.queries.inputs import Inputs, resolve_output_path
from gramfold.scale.scratch import materialize
from gramfold.sources.tables import save_table


def context_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of the next-word distribution for each context."""
    return usage.context_entropy(total_counts(Inputs(spark, data_dir).kept_rows()))


def trigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trigrams by lift: observed count over the count expected for independent words."""
    counts = materialize(total_counts(Inputs(spark, data_dir).kept_rows()), "counts")
    return usage.score_collocations(counts)


def trigram_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trigram's yearly relative frequency, raw and smoothed over seven years."""
    return usage.compute_year_series(Inputs(spark, data_dir).valid_rows())


def rising_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 trigrams per decade by growth in relative frequency."""
    return usage.rising_trigrams(Inputs(spark, data_dir).kept_rows())


def compare_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trigrams significantly more frequent in either the main (a) or second (b) corpus."""
    inputs = Inputs(spark, data_dir)
    return usage.compare_corpora(inputs.kept_rows(), inputs.kept_lines())


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the word transition graph."""
    return word_graph.word_centrality(Inputs(spark, data_dir).kept_rows())


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar words for each word, based on shared preceding words."""
    return similarity.find_similar_words(Inputs(spark, data_dir).valid_rows())


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of words, contexts and trigrams by decade."""
    return sketches.estimate_cumulative_distinct(Inputs(spark, data_dir).valid_rows())


def approx_frequent_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contexts that make up at least 0.1% of the corpus, without counting every context."""
    return sketches.find_frequent_contexts(Inputs(spark, data_dir).valid_rows())


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trigram count quantiles per decade, for choosing pruning thresholds."""
    return sketches.estimate_count_quantiles(Inputs(spark, data_dir).kept_rows())


def sketch_count_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a fixed-size sketch of the corpus and query it for each held-out trigram."""
    inputs = Inputs(spark, data_dir)
    sketch = save_table(
        sketches.build_count_sketch(inputs.valid_rows()),
        resolve_output_path(spark, output),
    )
    return sketches.estimate_counts(count_text_trigrams(inputs.sentences()), sketch)


def trigram_membership_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the model's trigrams and test held-out trigrams for membership."""
    inputs = Inputs(spark, data_dir)
    bloom_filter = sketches.build_membership_filter(inputs.kept_rows())
    heldout_trigrams = count_text_trigrams(inputs.sentences()).drop("n_positions")
    return sketches.check_membership(
        heldout_trigrams, save_table(bloom_filter, resolve_output_path(spark, output))
    )
