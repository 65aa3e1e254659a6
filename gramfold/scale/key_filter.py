"""Approximate key filtering at scan time, before rows are hashed or shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gramfold.functions.aggregates import aliased_exprs

FILTER_WORDS = 1 << 19


def flag_candidate_rows(
    df: DataFrame,
    keys_df: DataFrame,
    key: str = "doc_id",
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Add a ``wanted`` flag for rows whose ``key`` is in ``keys_df``, allowing false positives.

    The keys are broadcast as a single-hash Bloom filter of at most ``filter_words`` 64-bit words,
    regardless of the key count. The false positive rate rises as the filter fills up.
    """
    hash_sql = f"xxhash64(CAST({key} AS {df.schema[key].dataType.simpleString()}))"
    word_index = expr(f"pmod(shiftright({hash_sql}, 6), {int(filter_words)})")
    mask = f"shiftleft(1L, CAST({hash_sql} & 63 AS INT))"
    bit_set = keys_df.groupBy(word_index.alias("_word")).agg(
        *aliased_exprs(_bits=f"bit_or({mask})")
    )
    joined = df.withColumn("_word", word_index).join(
        broadcast(bit_set), "_word", "left"
    )
    return joined.selectExpr(
        *df.columns, f"(coalesce(_bits, 0) & {mask}) != 0 AS wanted"
    )
