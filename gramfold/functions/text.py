"""Word tokenization and normalization."""

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

# Token delimiters, written as the body of a regex character class.
SEPARATORS = r" \t\r\n"


def tokens(text_col: str = "text") -> Column:
    """Split text on spaces, tabs and line breaks. Null text yields an empty array."""
    return expr(f"regexp_extract_all(coalesce({text_col}, ''), r'[^{SEPARATORS}]+', 0)")


def contains_separator(*word_cols: str) -> Column:
    """Check whether any word contains a delimiter that would split it in a text file."""
    return expr(f"concat({', '.join(word_cols)}) RLIKE r'[{SEPARATORS}]'")


def isin_sql(column: str, words: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate, hex-encoding the words to avoid escaping."""
    literals = ", ".join(f"CAST(X'{word.encode().hex()}' AS STRING)" for word in words)
    return f"{column} IN ({literals})" if literals else "false"


def normalize_word(word: Column | str) -> Column:
    """Normalize to NFKD, strip combining marks and invisible format characters, and lowercase.

    Spark has no Unicode normalization, so this runs in Python, once per distinct word in each
    Arrow batch. The UDF is nested so that executors do not need this package installed.
    """

    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFKD", text)
        return "".join(
            c for c in decomposed if unicodedata.category(c) not in ("Mn", "Cf")
        ).lower()

    @arrow_udf("string")
    def normalize_batch(words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        normalized = [normalize(text) for text in encoded.dictionary.to_pylist()]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    return normalize_batch(word)
