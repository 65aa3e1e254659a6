"""N-gram preprocessing: validation, stop word filtering, normalisation and fold assignment."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lower,
    octet_length,
    struct,
    when,
)

from gramfold.functions.draws import DEFAULT_SEED, FOLD_KEY, hash_bit
from gramfold.functions.text import normalize_word, isin_sql, tokens
from gramfold.functions.time import decade
from gramfold.scale.joins import lookup_all, lookup_join
from gramfold.schemas import TRIGRAM
from gramfold.sources.tables import create_local_dataframe

# A DataFrame with a ``word`` column, or an iterable of words.
StopWords = DataFrame | Iterable[str]

# Stop lists up to this length are inlined as a hash set in the scan filter, which is several
# times faster than even a broadcast join. Longer lists use a join.
MAX_INLINE_STOP_WORDS = 2000

IS_VALID = (
    "(w1 IS NOT NULL AND w2 IS NOT NULL AND w3 IS NOT NULL"
    " AND occurrences IS NOT NULL AND occurrences > 0)"
)

# Applies to the result of ``match_stopwords``.
HAS_STOP_WORD = "(coalesce(stop_w1, stop_w2, stop_w3) IS NOT NULL)"


def valid_rows(ngrams: DataFrame) -> DataFrame:
    """Return rows with three non-null words and a positive count. Empty strings are valid."""
    return ngrams.filter(IS_VALID)


def invalid_rows(ngrams: DataFrame) -> DataFrame:
    """Return the rows rejected by ``valid_rows``, with a ``reason`` column."""
    reason = (
        "if(w1 IS NULL OR w2 IS NULL OR w3 IS NULL, 'null_word', 'bad_count') AS reason"
    )
    return ngrams.filter(f"NOT {IS_VALID}").selectExpr("*", reason)


def stop_word_table(spark: SparkSession, stop_words: StopWords) -> DataFrame:
    """Convert a stop list to a DataFrame of non-null words, without deduplicating."""
    if isinstance(stop_words, str):
        raise TypeError(
            "stop_words must be a table or a collection of words, not one string"
        )
    if not isinstance(stop_words, DataFrame):
        stop_words = create_local_dataframe(spark, "word string", [list(stop_words)])
    return stop_words.selectExpr("word").filter("word IS NOT NULL")


def _inline_stopword_predicates(words: DataFrame) -> list[str] | None:
    """Return a SQL stop word predicate per word column, or None if the list is too long."""
    word_list = [word for (word,) in words.take(MAX_INLINE_STOP_WORDS + 1)]
    if len(word_list) > MAX_INLINE_STOP_WORDS:
        return None
    return [isin_sql(column, word_list) for column in TRIGRAM]


def drop_stopwords(df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Drop rows in which any of the three words exactly matches a stop word."""
    words = stop_word_table(df.sparkSession, stop_words)
    if predicates := _inline_stopword_predicates(words):
        return df.filter(f"NOT coalesce({' OR '.join(predicates)}, false)")
    filtered = df
    for column in TRIGRAM:
        filtered = lookup_join(
            filtered, words.toDF(column), [column], "left_anti", keys_from=df
        )
    return filtered.select(df.columns)


def match_stopwords(df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``stop_w1`` to ``stop_w3`` to every row, each holding the matched stop word or null."""
    words = stop_word_table(df.sparkSession, stop_words)
    if predicates := _inline_stopword_predicates(words):
        match_exprs = (
            f"if({pred}, {w}, NULL) AS stop_{w}" for pred, w in zip(predicates, TRIGRAM)
        )
        return df.selectExpr("*", *match_exprs)
    lookup = words.distinct().selectExpr("word", "word")
    return lookup_all(df, *((lookup.toDF(w, f"stop_{w}"), [w]) for w in TRIGRAM))


def assign_folds(
    df: DataFrame, seed: int = DEFAULT_SEED, key: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Assign each row, with all its occurrences, to ``fold`` 0 or 1 by a seeded hash of ``key``.

    ``key`` must distinguish the rows of a trigram. Otherwise they all land in one fold, nothing
    is held out and every probability is 0. If the data has no years, add a row id.
    """
    return df.withColumn("fold", hash_bit(key, seed))


def with_decade(df: DataFrame) -> DataFrame:
    """Add the publication ``decade`` and drop rows with a null year."""
    return df.filter("year IS NOT NULL").withColumn("decade", decade())


def normalize_words(df: DataFrame, columns: Sequence[str] = TRIGRAM) -> DataFrame:
    """Normalise words to remove differences in case, accents and invisible characters.

    ASCII words are only lowercased. Other words are normalised in Python on the map side, so no
    shuffle is needed regardless of vocabulary size.
    """

    def normalize_column(column: str) -> Column:
        non_ascii_word = when(length(column) != octet_length(column), col(column))
        return coalesce(normalize_word(non_ascii_word), lower(column)).alias(column)

    # Wrap in a generator so that downstream filters do not each re-evaluate the normalisation.
    normalized = inline(array(struct(*map(normalize_column, columns))))
    return df.select(normalized, *df.drop(*columns).columns).select(df.columns)


def extract_trigrams(texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per three consecutive tokens of each ``text``, with the ``keep`` columns.

    ``position`` is the 1-based index of the third token.
    """
    tokenized = texts.select(*keep, tokens().alias("tokens"))
    slices = ", ".join(
        f"slice(tokens, {i}, greatest(size(tokens) - 2, 0))" for i in (1, 2, 3)
    )
    windows = tokenized.selectExpr(
        *keep, f"posexplode(arrays_zip({slices})) AS (start, words)"
    )
    word_exprs = (f"words.`{index}` AS {name}" for index, name in enumerate(TRIGRAM))
    return windows.selectExpr(*keep, "start + 3 AS position", *word_exprs)


def ngrams_from_documents(documents: DataFrame) -> DataFrame:
    """Convert ``(doc_id, text)`` to n-gram rows with one occurrence each.

    Documents have no year, so a synthetic one from 1900 to 1999 is derived from the id. Its only
    purpose is to spread the documents containing a trigram across both folds.
    """
    with_year = documents.selectExpr(
        "CAST(1900 + pmod(doc_id, 100) AS INT) AS year", "text"
    )
    return extract_trigrams(with_year, ["year"]).selectExpr(
        *TRIGRAM, "year", "1L AS occurrences"
    )
