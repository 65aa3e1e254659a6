"""Pure Python reference implementations for testing jobs that cannot be expressed in SQL."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from gramfold.queries.inputs_sql import INPUTS
from tests.comparison import sql_rows

Trigram = tuple[str, str, str]


def select(data_dir: str, sql: str) -> list[tuple]:
    return sql_rows(f"{INPUTS} {sql}", data_dir)


def all_counts(data_dir: str) -> dict[Trigram, int]:
    return {row[:3]: row[3] for row in select(data_dir, "FROM all_counts")}


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\r\n]+", text or "")


def fold(trigram: Trigram, year: int | None, seed: int = 42) -> int:
    key = " ".join(str(part) for part in (seed, *trigram, year) if part is not None)
    return hashlib.md5(key.encode()).digest()[0] >> 7


def model(
    rows: Iterable[tuple], stop_words: Iterable[str] = (), seed: int = 42
) -> list[tuple]:
    """Fit ``(w1, w2, w3, r, p)`` by deleted estimation from ``(w1, w2, w3, year, occurrences)``."""
    fold_counts = defaultdict(lambda: [0, 0])
    excluded_words = {None, *stop_words}
    for *trigram, year, occurrences in rows:
        if (occurrences or 0) > 0 and excluded_words.isdisjoint(trigram):
            fold_counts[tuple(trigram)][fold(trigram, year, seed)] += occurrences
    n_r, t_r = Counter(), Counter()
    for counts in fold_counts.values():
        for train_count, held_out_count in (counts, counts[::-1]):
            n_r[train_count] += 1
            t_r[train_count] += held_out_count
    totals = {trigram: sum(counts) for trigram, counts in fold_counts.items()}
    n = sum(totals.values())
    return [
        (*key, r, t_r[r] / (n * n_r[r]) if n_r[r] else 0.0) for key, r in totals.items()
    ]
