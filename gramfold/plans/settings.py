"""Track the settings used to build saved counts so that incompatible counts are never mixed."""

from typing import Any

from pyspark.sql import SparkSession

from gramfold.operators.corpus import StopWords, stop_word_table
from gramfold.sources.store import Version


class SettingsMismatchError(ValueError):
    """Raised when the saved tables were built with different settings from the current run."""


def counting_settings(
    spark: SparkSession, stop_words: StopWords, seed: int
) -> dict[str, Any]:
    """Return the seed and a stop-word list digest that ignores order and duplicates."""
    words = stop_word_table(spark, stop_words).distinct()
    n_words, digest = words.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(word)))"
    ).first()
    return {"seed": seed, "stop_list": f"{n_words} words, digest {digest}"}


def require_settings(snapshot: Version, settings: dict[str, Any]) -> None:
    """Raise ``SettingsMismatchError`` if any setting conflicts with the snapshot's metadata."""
    for name, value in settings.items():
        if snapshot.notes.get(name, value) != value:
            raise SettingsMismatchError(
                f"the saved tables were made with {name} = {snapshot.notes[name]}, not {value}"
            )
