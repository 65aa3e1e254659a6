"""Export models for downstream serving."""

from pyspark.sql import DataFrame

from gramfold.operators import releases
from gramfold.operators.estimation import sort_model
from gramfold.operators.katz import is_decodable, build_katz_model
from gramfold.plans.ingest import quarantine_path
from gramfold.scale.joins import lookup_join
from gramfold.schemas import TRIGRAM
from gramfold.sources.arpa import format_arpa_lines
from gramfold.sources.filesystem import join, require_absent
from gramfold.sources.model_lines import is_line_serializable, model_line
from gramfold.sources.single_file import require_concat_support, write_single_file
from gramfold.sources.tables import save_table
from gramfold.sources.text import write_lines

MODEL_FILE = "model.txt"
ARPA_FILE = "model.arpa"


def write_model_lines(
    sorted_lines: DataFrame, output: str, single_file: bool, file_name: str = MODEL_FILE
) -> None:
    """Write sorted lines to ``output/file_name``, or as shards ordered by file name."""
    if single_file:
        write_single_file(sorted_lines, output, file_name)
    else:
        write_lines(sorted_lines, output)


def export_model(
    model: DataFrame,
    output: str,
    single_file: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Write a model as sorted text and return the table of quarantined trigrams.

    Trigrams with an empty last word or whitespace in a word cannot be serialized as a line.
    """
    quarantine = quarantine_path(output, quarantine)
    require_absent(model.sparkSession, output, quarantine)
    if single_file:
        require_concat_support(model.sparkSession, output)
    rows = model.selectExpr(*TRIGRAM, "p")
    is_serializable = is_line_serializable()
    quarantined = save_table(rows.filter(~is_serializable), quarantine)
    write_model_lines(
        sort_model(rows.filter(is_serializable)).select(model_line()),
        output,
        single_file,
    )
    return quarantined


def export_backoff_model(
    counts: DataFrame, output: str, single_file: bool = True
) -> DataFrame:
    """Write a Katz model as ARPA text to ``output/arpa`` and as a table to ``output/grams``.

    The text is written as ``model.arpa``, or as shards ordered by file name. Trigrams that ARPA
    cannot represent are written with their counts to ``output/left_out``.
    """
    require_absent(counts.sparkSession, output)
    if single_file:
        require_concat_support(counts.sparkSession, output)
    counts.filter(~is_decodable()).select(*TRIGRAM, "r").write.parquet(
        join(output, "left_out")
    )
    katz_model = save_table(build_katz_model(counts), join(output, "grams"))
    write_model_lines(
        format_arpa_lines(katz_model), join(output, "arpa"), single_file, ARPA_FILE
    )
    return katz_model


def export_encoded_model(
    model: DataFrame, output: str, min_count: int = 2
) -> DataFrame:
    """Write the pruned, dictionary-encoded model to ``output/model`` and ``output/vocabulary``.

    Returns the saved model with its ids decoded back to words.
    """
    require_absent(model.sparkSession, output)
    pruned = releases.prune_model(model, min_count)
    vocabulary = save_table(
        releases.build_vocabulary(pruned), join(output, "vocabulary")
    )
    encoded = save_table(
        releases.encode_words(pruned, vocabulary), join(output, "model")
    )
    return releases.decode_words(encoded, vocabulary)


def export_quantized_model(model: DataFrame, output: str) -> DataFrame:
    """Write the 8-bit quantized model to ``output/model`` and its codebook to ``output/code_book``.

    Returns each trigram's original ``p``, its ``code`` and the dequantized ``p_decoded``.
    """
    require_absent(model.sparkSession, output)
    quantized, codebook = releases.quantize(model)
    codebook = save_table(codebook, join(output, "code_book"))
    quantized.selectExpr(*TRIGRAM, "code").write.parquet(join(output, "model"))
    return lookup_join(quantized, codebook, ["code"]).selectExpr(
        *TRIGRAM, "p", "code", "p_decoded"
    )
