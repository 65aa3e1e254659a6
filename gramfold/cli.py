"""Build, check, export and maintain trigram models from the command line."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from gramfold import schemas, stop_lists
from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators.corpus import StopWords
from gramfold.plans import export, ingest, inspection, resumable, text_stages
from gramfold.plans.corpus_table import CorpusTable
from gramfold.plans.count_table import CountTable
from gramfold.queries import catalog
from gramfold.session import create_session
from gramfold.sources.filesystem import require_absent
from gramfold.sources.ngram_lines import READERS
from gramfold.sources.text import read_lines
from gramfold.streaming import corpus as corpus_streams
from gramfold.streaming import deliveries as delivery_streams
from gramfold.streaming import requests as request_streams
from gramfold.streaming.runner import read_line_stream, read_row_stream

# Each option is passed to a command as the parameter of the same name.
_OPTIONS: dict[str, dict[str, Any]] = {
    "corpus": {"help": "raw n-gram records: a file, folder or glob"},
    "count_records": {"help": "folder of count records"},
    "model_lines": {"help": "folder of model lines"},
    "model": {
        "help": "Parquet table of w1, w2, w3 and p; some reports need r and has_class too"
    },
    "prefixes": {"help": "Parquet table of w1 and w2, which may be null"},
    "pairs": {"help": "Parquet table of pair_id and a_w1 to b_w3"},
    "k": {"type": int, "help": "words per context (default: %(default)s)"},
    "max_digits": {
        "type": int,
        "help": "longest count that is accepted (default: %(default)s)",
    },
    "ngrams": {"help": "Parquet table of the base corpus; read on the first run only"},
    "deliveries": {"help": "Parquet table of delivered records"},
    "corrections": {"help": "Parquet table of corrections"},
    "inbox": {"help": "folder in which new files appear"},
    "name": {
        "choices": sorted(catalog.JOBS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of the input tables"},
    "result": {"help": "new Parquet table for the rows that the job returns"},
    "output": {"help": "where to write; must not exist"},
    "folder": {"help": "where the job keeps its tables from run to run"},
    "quarantine": {"help": "where to put what is left out (default: OUTPUT-rejected)"},
    "stop_words": {
        "help": f"{', '.join(stop_lists.BUILT_IN)}, a text file of one word per line, or *.parquet"
    },
    "seed": {
        "type": int,
        "help": "seed of the split into folds (default: %(default)s)",
    },
    "n_total": {"type": int, "help": "corpus size N (default: counted from the input)"},
    "file_format": {"choices": sorted(READERS), "help": "default: %(default)s"},
    "single_file": {
        "action": argparse.BooleanOptionalAction,
        "help": "one file, or shards",
    },
    "allow_empty_last_word": {
        "action": "store_true",
        "help": "for lines written by 'estimate'",
    },
    "compact": {
        "action": "store_true",
        "help": "also rewrite the rows with the corrections",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on unreadable input instead of going on",
    },
    "interval": {
        "help": "such as '1 minute'; without it, stop when the inbox is worked off"
    },
}


def _export_model(
    spark: SparkSession, model: str, output: str, single_file: bool = True
) -> None:
    """Export a model table as sorted text."""
    export.export_model(spark.read.parquet(model), output, single_file)


def _merge(
    spark: SparkSession,
    folder: str,
    ngrams: str,
    deliveries: str,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    result: str | None = None,
) -> None:
    """Merge a batch of deliveries into a saved count table."""
    table = CountTable(spark, folder, stop_words, seed)
    table.create(spark.read.parquet(ngrams))
    table.merge(spark.read.parquet(deliveries))
    if result:
        table.read().write.parquet(result)


def _apply_corrections(
    spark: SparkSession,
    folder: str,
    ngrams: str,
    corrections: str,
    compact: bool = False,
    result: str | None = None,
) -> None:
    """Apply a batch of corrections to a stored corpus."""
    table = CorpusTable(spark, folder)
    table.create(spark.read.parquet(ngrams))
    table.apply(spark.read.parquet(corrections))
    if compact:
        table.compact()
    if result:
        table.read().write.parquet(result)


def _stream_counts(
    spark: SparkSession,
    inbox: str,
    folder: str,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    interval: str | None = None,
) -> None:
    """Update a count table from a text file stream of raw records."""
    lines = read_line_stream(spark, inbox)
    corpus_streams.count_lines(
        lines, folder, stop_words, seed, interval
    ).awaitTermination()


def _stream_model(
    spark: SparkSession,
    inbox: str,
    folder: str,
    ngrams: str,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    interval: str | None = None,
) -> None:
    """Refresh the published model from a Parquet stream of deliveries."""
    records = read_row_stream(spark, inbox, schemas.DELIVERIES_SCHEMA)
    base = spark.read.parquet(ngrams)
    query = corpus_streams.refresh_model(
        records, folder, base, stop_words, seed, interval
    )
    query.awaitTermination()


def _stream_hourly_stats(
    spark: SparkSession, inbox: str, folder: str, interval: str | None = None
) -> None:
    """Compute hourly statistics per library from a Parquet stream of deliveries."""
    records = read_row_stream(spark, inbox, schemas.DELIVERIES_SCHEMA)
    delivery_streams.monitor_deliveries(records, folder, interval).awaitTermination()


def _stream_prefix_lookups(
    spark: SparkSession,
    inbox: str,
    folder: str,
    model: str,
    interval: str | None = None,
) -> None:
    """Serve prefix lookups from a Parquet stream of requests."""
    requests = read_row_stream(spark, inbox, schemas.REQUESTS_SCHEMA)
    model_df = spark.read.parquet(model)
    request_streams.serve_requests(
        requests, folder, model_df, interval
    ).awaitTermination()


def _stream_lookup_misses(
    spark: SparkSession,
    inbox: str,
    folder: str,
    model: str,
    interval: str | None = None,
) -> None:
    """Rank contexts by daily lookup misses from a Parquet stream of requests."""
    requests = read_row_stream(spark, inbox, schemas.REQUESTS_SCHEMA)
    model_df = spark.read.parquet(model)
    request_streams.track_misses(
        requests, folder, model_df, interval=interval
    ).awaitTermination()


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    result: str,
    output: str | None = None,
) -> None:
    """Run a built-in job on a data directory."""
    job = catalog.JOBS[name]
    if output and "output" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{name} writes nothing but its result, so it takes no --output"
        )
    job(spark, data_dir, **({"output": output} if output else {})).write.parquet(result)


_COMMANDS: dict[str, Callable[..., object]] = {
    "build": text_stages.build_sorted_model,
    "count": text_stages.count_stage,
    "estimate": text_stages.estimation_stage,
    "sort": text_stages.sort_stage,
    "build-table": resumable.build_model,
    "ingest": ingest.ingest_corpus,
    "validate": ingest.validate_corpus,
    "load-model": ingest.load_model,
    "export": _export_model,
    "top-words": inspection.top_next_words,
    "look-up": inspection.lookup_continuations,
    "compare-variants": inspection.compare_variants,
    "audit-zeros": inspection.zero_probability_audit,
    "inspect": inspection.inspect_model,
    "merge": _merge,
    "correct": _apply_corrections,
    "stream-counts": _stream_counts,
    "stream-model": _stream_model,
    "stream-hours": _stream_hourly_stats,
    "stream-answers": _stream_prefix_lookups,
    "stream-misses": _stream_lookup_misses,
    "query": _run_query,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gramfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **({"required": True} if required else {"default": parameter.default}),
                **_OPTIONS[parameter.name],
            )
    return parser


def _load_stop_words(spark: SparkSession, source: str) -> StopWords:
    if source in stop_lists.BUILT_IN:
        return stop_lists.BUILT_IN[source]
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source)
    return read_lines(spark, source).filter("line != ''").toDF("word")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = _COMMANDS[options.pop("command")]
    spark = create_session()
    if "stop_words" in options:
        options["stop_words"] = _load_stop_words(spark, options["stop_words"])
    try:
        if options.get("result"):
            require_absent(spark, options["result"])
        command(spark, **options)
    except (OSError, ValueError, text_stages.StageFailedError) as error:
        print(f"gramfold: {error}", file=sys.stderr)
        return 1
    return 0
