"""Jobs that predict next words and phrases for requested prefixes."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.operators import generation, prediction
from gramfold.queries.inputs import Inputs
from gramfold.scale.sizes import materialize_unless_small
from gramfold.schemas import CONTEXT, TRIGRAM


def top_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most probable next words for each context."""
    top_words = prediction.top_next_words(Inputs(spark, data_dir).model())
    return top_words.selectExpr(*CONTEXT, "rank", "w3", "r", "p")


def lookup_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model rows that match any requested one-word or two-word prefix."""
    inputs = Inputs(spark, data_dir)
    model = inputs.model().selectExpr(*TRIGRAM, "r", "p")
    return prediction.lookup_continuations(model, inputs.table("prefix_requests"))


def backoff_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three next words per request, backing off when the context is unseen."""
    inputs = Inputs(spark, data_dir)
    return prediction.suggest_with_backoff(
        inputs.model(), inputs.table("prefix_requests")
    )


def complete_typed_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three completions for each partially typed word, using the published model."""
    inputs = Inputs(spark, data_dir)
    model = materialize_unless_small(inputs.published_model(), "model")
    return prediction.complete_typed_words(model, inputs.table("prefix_requests"))


def best_phrase_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most probable continuation of up to five words for each requested prefix."""
    inputs = Inputs(spark, data_dir)
    return generation.find_best_phrases(inputs.model(), inputs.table("prefix_requests"))


def sample_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible continuation for each request, for spot-checking the counts."""
    inputs = Inputs(spark, data_dir)
    return generation.sample_phrases(
        inputs.unfiltered_counts(), inputs.table("prefix_requests")
    )
