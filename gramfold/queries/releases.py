"""Jobs that publish the model and update the stored corpus and count tables."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.operators import releases
from gramfold.plans import export, inspection
from gramfold.plans.corpus_table import CorpusTable
from gramfold.plans.count_table import CountTable, split_by_arrival_time
from gramfold.queries.inputs import Inputs, resolve_output_path
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import materialize_unless_small
from gramfold.schemas import TRIGRAM
from gramfold.sources.filesystem import join
from gramfold.sources.model_lines import read_ordered_model
from gramfold.sources.tables import save_table


def export_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model as a single sorted text file and return its numbered lines."""
    output_dir = resolve_output_path(spark, output)
    export.export_model(Inputs(spark, data_dir).model(), output_dir)
    return read_ordered_model(spark, output_dir).drop("file_name")


def export_model_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model as text shards sorted in file name order and return their numbered lines."""
    output_dir = resolve_output_path(spark, output)
    export.export_model(Inputs(spark, data_dir).model(), output_dir, single_file=False)
    return read_ordered_model(spark, output_dir)


def backoff_model_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Write a Katz back-off model of the whole corpus as an ARPA file, and return its entries."""
    counts = Inputs(spark, data_dir).unfiltered_counts()
    return export.export_backoff_model(
        counts, resolve_output_path(spark, output), single_file
    )


def pruned_encoded_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compact serving model with rare trigrams pruned and words dictionary-encoded."""
    return export.export_encoded_model(
        Inputs(spark, data_dir).model(), resolve_output_path(spark, output)
    )


def quantized_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quantize the published model's probabilities to one byte and write it with its codebook."""
    model = materialize(Inputs(spark, data_dir).published_model(), "model")
    return export.export_quantized_model(model, resolve_output_path(spark, output))


def inspect_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the model to ``output/model``, then build ``output/reports`` without recomputing it."""
    output_dir = resolve_output_path(spark, output)
    model_path = join(output_dir, "model")
    Inputs(spark, data_dir).model().select(
        *TRIGRAM, "r", "p", "has_class"
    ).write.parquet(model_path)
    input_paths = (
        join(data_dir, f"{name}.parquet")
        for name in ("prefix_requests", "variant_pairs")
    )
    return inspection.inspect_model(
        spark, model_path, *input_paths, join(output_dir, "reports")
    )


def model_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each context's top next word between the published and rebuilt models."""
    inputs = Inputs(spark, data_dir)
    return releases.diff_best_words(inputs.published_model(), inputs.model())


def mix_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an equally weighted mixture of the rebuilt and published models."""
    inputs = Inputs(spark, data_dir)
    mixture = releases.mix_models(
        materialize_unless_small(inputs.published_model(), "model"), inputs.model()
    )
    return save_table(mixture, resolve_output_path(spark, output))


def merge_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Merge the deliveries into the saved count table in batches ordered by arrival time."""
    inputs = Inputs(spark, data_dir)
    table = CountTable(
        spark, resolve_output_path(spark, output), inputs.table("stop_words")
    )
    table.create(inputs.table("ngram_rows"))
    for batch in split_by_arrival_time(inputs.table("ngram_deliveries"), n_batches):
        table.merge(batch)
    return table.read()


def apply_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest editorial correction for each key to the stored corpus."""
    inputs = Inputs(spark, data_dir)
    table = CorpusTable(spark, resolve_output_path(spark, output))
    table.create(inputs.table("ngram_rows"))
    table.apply(inputs.table("ngram_corrections"))
    return table.read()
