"""Jobs that audit zero probabilities and build smoothed models."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.operators import smoothing
from gramfold.queries.inputs import Inputs, resolve_output_path
from gramfold.sources.tables import save_table


def zero_probability_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed trigrams with zero probability and the cause for each."""
    return smoothing.find_zero_probabilities(Inputs(spark, data_dir).model())


def zero_probability_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero probabilities with relative frequencies and renormalize the model."""
    return smoothing.repair_zeros(Inputs(spark, data_dir).model())


def conditional_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each next word given its two-word context."""
    return smoothing.compute_conditional_probabilities(Inputs(spark, data_dir).model())


def kneser_ney_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an interpolated Kneser-Ney model of the whole corpus, with no zero probabilities."""
    return smoothing.build_kneser_ney_model(Inputs(spark, data_dir).unfiltered_counts())


def fit_class_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a power law to the frequency classes, save its intercept and slope, and apply it."""
    counts = Inputs(spark, data_dir).counts()
    coefficients = save_table(
        smoothing.fit_power_law(counts), resolve_output_path(spark, output)
    )
    return smoothing.apply_power_law(counts, coefficients)


def monotone_class_probability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return probabilities that are non-decreasing in count, and save the fitted class table."""
    counts = Inputs(spark, data_dir).counts()
    fitted_classes = save_table(
        smoothing.fit_monotone(counts), resolve_output_path(spark, output)
    )
    return smoothing.apply_monotone(counts, fitted_classes)
