"""Extract the main text of web pages, removing boilerplate subtrees that recur within a host.

The first pass hashes each page's subtrees and counts them per host in Spark. The second pass joins
each page to its own recurring hashes and removes the matching subtrees. Nothing is collected per
host, so very large hosts do not cause skew.
"""

from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)

from gramfold.functions.aggregates import aliased_exprs
from gramfold.llm.batches import chunked_udf
from gramfold.llm.main_text import extract_article, subtree_hashes
from gramfold.llm.markup import Page
from gramfold.llm.tables import store, with_struct_fields
from gramfold.scale.joins import lookup_join


class RecurrenceThreshold(NamedTuple):
    """The minimum number and fraction of a host's pages that must contain a subtree."""

    pages: int
    share: float = 0.0


# The lower threshold applies outside the article, where sites rotate widgets; the higher inside it.
RECURRING_THRESHOLD = RecurrenceThreshold(pages=3)
PERVASIVE_THRESHOLD = RecurrenceThreshold(pages=5, share=0.5)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def learn_templates(
    pages_df: DataFrame,
    recurring: RecurrenceThreshold = RECURRING_THRESHOLD,
    pervasive: RecurrenceThreshold = PERVASIVE_THRESHOLD,
) -> DataFrame:
    """Learn site templates from ``(url, html)`` rows.

    Returns one row per ``host`` and recurring ``subtree``, with a ``pervasive`` flag. Pages are
    deduplicated by article so that copies of an article are not mistaken for boilerplate.
    """
    return _build_templates(_fingerprint_pages(pages_df), recurring, pervasive)


def _fingerprint_pages(pages_df: DataFrame) -> DataFrame:
    """Compute the ``page``, ``article`` and ``subtrees`` hashes for each page with a ``host``."""
    keyed_df = pages_df.select(*_page_keys(), "html").filter("host IS NOT NULL")
    fingerprint_udf = chunked_udf(
        _compute_fingerprints, "article binary, subtrees array<bigint>"
    )
    return store(
        with_struct_fields(keyed_df, fingerprint_udf("html")).drop("html"), "outlines"
    )


def _page_keys() -> list[Column]:
    return [extract_host("url").alias("host"), xxhash64("html").alias("page")]


def _build_templates(
    fingerprints_df: DataFrame,
    recurring: RecurrenceThreshold,
    pervasive: RecurrenceThreshold,
) -> DataFrame:
    def meets_threshold(threshold: RecurrenceThreshold) -> Column:
        return col("pages") >= greatest(
            lit(threshold.pages), threshold.share * col("all_pages")
        )

    article_groups = fingerprints_df.groupBy("host", "article")
    deduplicated_df = store(
        article_groups.agg(*aliased_exprs(subtrees="min(subtrees)")).drop("article"),
        "articles",
    )
    subtree_counts_df = (
        deduplicated_df.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(*aliased_exprs(pages="count(*)"))
        .filter(col("pages") >= min(recurring.pages, pervasive.pages))
    )
    page_counts_df = store(
        deduplicated_df.groupBy("host").agg(*aliased_exprs(all_pages="count(*)")),
        "hosts",
    )
    templates = (
        lookup_join(
            store(subtree_counts_df, "subtrees"), page_counts_df, ["host"], "inner"
        )
        .filter(meets_threshold(recurring) | meets_threshold(pervasive))
        .select("host", "subtree", meets_threshold(pervasive).alias("pervasive"))
    )
    return store(templates, "templates")


def _match_page_templates(
    fingerprints_df: DataFrame, templates: DataFrame
) -> DataFrame:
    """Collect the ``recurring`` and ``pervasive`` subtree hashes for each ``host`` and ``page``."""
    subtrees_df = fingerprints_df.select(
        "host", "page", explode("subtrees").alias("subtree")
    )
    matches_by_page = lookup_join(
        subtrees_df, templates, ["host", "subtree"], "inner"
    ).groupBy("host", "page")
    agg_exprs = aliased_exprs(
        recurring="collect_set(subtree)",
        pervasive="collect_set(if(pervasive, subtree, NULL))",
    )
    return store(matches_by_page.agg(*agg_exprs), "page-templates")


def extract_main_text(
    pages_df: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Replace ``html`` with the extracted article ``text`` in each ``(url, html)`` row.

    Removes template subtrees, scripts, styles and elements marked up as a menu, header, footer,
    sidebar, notice, advert, form or comment. Character references are decoded, whitespace within a
    block is collapsed to one space, and each block becomes a line. ``n_template_subtrees`` counts
    the template subtrees removed. By default, ``templates`` are learned from the input pages.

    Null or empty HTML yields empty text. Long, deeply nested or malformed HTML is parsed in full.
    Pages without a host have no template. Every input row, including duplicates, produces one
    output row, and empty input returns an empty result. Other columns are preserved, and the new
    columns overwrite existing columns with the same names.
    """
    fingerprints_df = _fingerprint_pages(pages_df)
    if templates is None:
        templates = _build_templates(
            fingerprints_df, RECURRING_THRESHOLD, PERVASIVE_THRESHOLD
        )
    keyed_df = pages_df.select(struct("*").alias("row"), *_page_keys())
    extract_udf = chunked_udf(_extract_articles, "text string, n_template_subtrees int")
    extracted_df = lookup_join(
        keyed_df, _match_page_templates(fingerprints_df, templates), ["host", "page"]
    ).select(
        col("row").dropFields("html", "text", "n_template_subtrees").alias("row"),
        extract_udf("row.html", "recurring", "pervasive").alias("extracted"),
    )
    return extracted_df.select("row.*", "extracted.*")


def _compute_fingerprints(sources: pa.Array) -> list[tuple[bytes, list[int]]]:
    pages = (Page(source or "") for source in sources.to_pylist())
    return [
        (xxhash.xxh3_64_digest(extract_article(p)[0].encode()), subtree_hashes(p))
        for p in pages
    ]


def _extract_articles(sources: pa.Array, *templates: pa.Array) -> list[tuple[str, int]]:
    def as_set(hashes: pa.ListScalar) -> set[int]:
        return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()

    return [
        extract_article(Page(source or ""), *map(as_set, template_hashes))
        for source, *template_hashes in zip(sources.to_pylist(), *templates)
    ]
