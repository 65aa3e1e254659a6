"""Jobs that run each operator with its production settings on a directory of tables.

The jobs return compact reports, with digests in place of long values, so that two runs are cheap
to compare. The operators themselves return the texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gramfold.llm.boosting import BoostedTrees
from gramfold.llm.byte_bpe import ByteBpe
from gramfold.llm.decontamination import find_contamination
from gramfold.llm.exact_dedup import mark_exact_duplicates, normalize_text
from gramfold.llm.likelihood import score_documents
from gramfold.llm.near_dedup import mark_near_duplicates
from gramfold.llm.piece_models import resolve_tokenizer_path
from gramfold.llm.pii import CORE_RECOGNIZERS, find_personal_data
from gramfold.llm.quality import fit_quality_model, score_quality
from gramfold.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    build_scale_out_layout,
    place,
)
from gramfold.llm.site_templates import extract_main_text
from gramfold.llm.substring_dedup import remove_repeated_passages
from gramfold.llm.tables import read_table
from gramfold.scale.sizes import repartition_small_input

BPE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
NUM_SHARDS = 16


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    deduplicated = remove_repeated_passages(
        repartition_small_input(_read_documents(spark, data_dir))
    )
    source_ids = array_sort(array_distinct("passages.source_id")).alias("source_ids")
    return deduplicated.select(
        "doc_id", "text", "n_removed_words", source_ids, "passages"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id, duplicate group size and normalised text digest."""
    digest = sha2(normalize_text(col("text")), 256).alias("text_sha256")
    marked = mark_exact_duplicates(_read_documents(spark, data_dir), ["doc_id", digest])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability. The baseline excludes the 20% ``held_out`` split."""
    held_out = _in_fold(1, folds=5)
    model_path = resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    scored = score_documents(
        repartition_small_input(_read_documents(spark, data_dir)),
        model_path,
        training=~held_out,
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(repartition_small_input(pages)).selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS BIGINT) AS n_chars",
        "n_template_subtrees",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with core-kind counts and a digest."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(
        repartition_small_input(_read_documents(spark, data_dir))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(
        repartition_small_input(_read_documents(spark, data_dir)), tokenizer_dir
    ).drop("ids")


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents with the multilingual vocabulary and decode them for a round-trip check."""
    tokenizer = ByteBpe(
        docs.sparkSession, resolve_tokenizer_path(BPE_VOCABULARY, tokenizer_dir)
    )
    return docs.select(
        "doc_id", tokenizer.round_trip("text").alias("tokens")
    ).selectExpr(
        "doc_id",
        "CAST(size(tokens.ids) AS BIGINT) AS n_tokens",
        "sha2(tokens.packed, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
        "tokens.ids",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster."""
    return mark_near_duplicates(
        repartition_small_input(_read_documents(spark, data_dir))
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The 25% ``held_out`` split is excluded from training."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Fit the classifier to ``docs`` and the labels in ``data_dir``, excluding held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return _in_fold(2, folds=4)


def hash_tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards and a slot.

    ``grown_shard`` is its shard after scaling out with a 17th shard in a third region. ``size`` is
    the text's byte length plus a separator. ``law`` records that shards are assigned by key.
    """
    doc_metadata = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    scale_out_shard = place(
        col("doc_id"), build_scale_out_layout(NUM_SHARDS)
    ).shard.alias("grown_shard")
    assigned = assign_shards(doc_metadata, build_uniform_layout(NUM_SHARDS))
    return assigned.select(
        *doc_metadata.columns, "shard", "slot", scale_out_shard, "region", "rack"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word and item counts and an item digest."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        repartition_small_input(_read_documents(spark, data_dir)), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
