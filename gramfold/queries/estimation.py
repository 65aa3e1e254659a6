"""Jobs for deleted estimation, its intermediate steps and its variants."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators import counts, estimation, estimation_variants
from gramfold.operators.corpus import StopWords, ngrams_from_documents
from gramfold.queries.inputs import Inputs, resolve_output_path
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import repartition_for_small_tasks
from gramfold.schemas import TRIGRAM
from gramfold.sources.tables import read_table, save_table
from gramfold.stop_lists import WESTERN


def deleted_estimation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_words: StopWords | None = None,
    seed: int = DEFAULT_SEED,
    n_total: int | None = None,
) -> DataFrame:
    """Estimate the probability of each trigram in the main corpus and write the model table."""
    inputs = Inputs(spark, data_dir)
    stop_list = inputs.table("stop_words") if stop_words is None else stop_words
    model = estimation.deleted_estimation(
        inputs.table("ngram_rows"), stop_list, seed, n_total
    )
    return save_table(model, resolve_output_path(spark, output))


def fold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each trigram's occurrences for every fold in which it appears."""
    return counts.fold_counts(Inputs(spark, data_dir).folded_rows())


def trigram_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the count table of the main corpus for use as input to estimation."""
    counts_df = counts.trigram_counts(Inputs(spark, data_dir).folded_rows())
    return save_table(counts_df, resolve_output_path(spark, output))


def heldout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each trigram's count in one fold with its count in the held-out fold."""
    return counts.heldout_pairs(
        counts.trigram_counts(Inputs(spark, data_dir).folded_rows())
    )


def count_of_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trigrams in each frequency class, per fold."""
    return counts.count_of_counts(heldout_pairs(spark, data_dir))


def heldout_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the occurrences in the held-out fold for each frequency class."""
    return counts.heldout_mass(heldout_pairs(spark, data_dir))


def class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, held-out mass and probability of each frequency class."""
    counts_df = counts.trigram_counts(Inputs(spark, data_dir).folded_rows())
    return estimation.estimate_classes(materialize(counts_df.drop(*TRIGRAM), "counts"))


def attach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count table joined with each trigram's class probability."""
    return Inputs(spark, data_dir).model()


def sort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the model for export: by context, then by descending probability."""
    return estimation.sort_model(
        Inputs(spark, data_dir).model().selectExpr(*TRIGRAM, "r", "p")
    )


def documents_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model from raw documents, for use when precomputed n-gram counts are unavailable."""
    ngrams = ngrams_from_documents(
        repartition_for_small_tasks(read_table(spark, data_dir, "documents"))
    )
    return estimation.deleted_estimation(ngrams, WESTERN).drop("has_class")


def lower_order_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unigram and bigram models for backoff."""
    return estimation_variants.estimate_lower_order_models(
        Inputs(spark, data_dir).folded_rows()
    )


def k_fold_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class probabilities by 5-fold cross-validation, training on 80% rather than 50%."""
    return estimation_variants.estimate_k_fold_classes(
        Inputs(spark, data_dir).kept_rows()
    )


def split_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each trigram's probability varies across five split seeds."""
    return estimation_variants.compute_seed_stability(
        Inputs(spark, data_dir).kept_rows()
    )


def decade_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one model per publication decade and write them partitioned by ``decade``."""
    models = estimation_variants.decade_models(Inputs(spark, data_dir).folded_rows())
    return save_table(models, resolve_output_path(spark, output), partition_by="decade")


def normalized_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model on words normalized for case, accents and invisible characters."""
    inputs = Inputs(spark, data_dir)
    model = estimation_variants.build_normalized_model(
        inputs.table("ngram_rows"), inputs.table("stop_words")
    )
    return model.drop("has_class")


def two_corpus_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model using the two corpora as folds instead of a random split."""
    inputs = Inputs(spark, data_dir)
    model = estimation_variants.build_two_corpus_model(
        inputs.kept_rows(), inputs.kept_lines()
    )
    return model.drop("has_class")


def sampled_class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate class probabilities cheaply from a deterministic sample of trigrams."""
    return estimation_variants.estimate_sampled_classes(
        Inputs(spark, data_dir).kept_rows()
    )


def estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class expected counts of deleted, held-out, Good-Turing and add-one estimation."""
    return estimation_variants.compare_estimators(Inputs(spark, data_dir).counts())


def unseen_trigram_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total and per-trigram probability of unseen trigrams."""
    return estimation_variants.estimate_unseen_probability(
        Inputs(spark, data_dir).counts()
    )
