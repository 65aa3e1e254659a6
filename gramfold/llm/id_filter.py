"""Prefilter rows by key at scan time, before they are hashed or shuffled."""

from pyspark.sql import DataFrame

from gramfold.scale.key_filter import flag_candidate_rows


def prefilter_by_key(
    df: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Keep rows flagged by ``flag_candidate_rows``. An exact join must then drop false positives."""
    return flag_candidate_rows(df, keys_df, key).filter("wanted").drop("wanted")
