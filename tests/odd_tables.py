"""Generate a small edge-case dataset. All words, texts and malformed records are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gramfold.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

_LONG_WORD = "long" * 40
PLAIN_WORDS = ["cat", "cot", "coat", "cats", "at", "dog", "sun", "hot", "key"]
EDGE_CASE_WORDS = [
    *(
        "",
        '"',
        "\\",
        "%",
        "_",
        "null",
        "NaN",
        "the",
        "The",
        "a b",
        "tab\there",
        "line\nbreak",
    ),
    *(
        "Cat",
        "c\u00e1t",
        "ca\u0301t",
        "cat\u200f",
        "\ufeffcat",
        "c\u00a0t",
        "\u0130\u03a3",
    ),
    *("\uff43at", "\U0001d41cat", "\ufffd", "\U00010400", "ספר"),
    *(
        _LONG_WORD,
        _LONG_WORD + "s",
        _LONG_WORD[:63] + _LONG_WORD[64:],
        _LONG_WORD[:64] + "x" + _LONG_WORD[65:],
    ),
]
START = datetime(2024, 3, 1, tzinfo=UTC)


class _RowGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def word(self):
        return self.choice(PLAIN_WORDS if self.random() < 0.7 else EDGE_CASE_WORDS)

    def trigram(self):
        """Return a random trigram. About a third share one context to simulate key skew."""
        if self.random() < 1 / 3:
            return "hot", "key", self.choice(PLAIN_WORDS + EDGE_CASE_WORDS)
        return self.word(), self.word(), self.word()

    def nullable_trigram(self):
        return tuple(None if self.random() < 0.02 else word for word in self.trigram())

    def ngram(self):
        year = self.rarely(
            self.randrange(1985, 2009), None, -1, 0, 9999, 1800, 2**31 - 1
        )
        count = self.rarely(self.choice([1, 1, 1, 2, 3, 5, 12, 40]), None, 0, -3, 700)
        return (
            *self.nullable_trigram(),
            year,
            count,
            self.rarely(2, None),
            self.rarely(1, None, 9),
        )

    def instant(self):
        return START + timedelta(minutes=30 * self.randrange(150))

    def text(self):
        words = [word for _ in range(self.randrange(6)) for word in self.trigram()]
        return self.rarely(
            self.rarely(" ", "  ", "\t", "\r\n").join(words), None, " ", "cat"
        )

    def damaged(self, line):
        truncated = line[: self.randrange(len(line))]
        padded = f" {line}", f"{line}\t", f"{line}\r"
        return self.rarely(line, truncated, "", "\t\t", *padded, line.lower())

    def ngram_line(self):
        words = " ".join(self.trigram()) + self.rarely("", " extra", " ")
        year = self.rarely(
            self.randrange(2000, 2009), "", "year", "+2001", " 2001", 2**31
        )
        count = self.rarely(
            self.randint(1, 4), 0, -3, "+3", "003", "3.0", " 3", "x", 10**19, 2**33
        )
        return self.damaged(f"{words}\t{year}\t{count}\t2\t1")

    def count_line(self):
        count = self.rarely(self.randint(1, 5), 0, "007", "-1", 10**18, 10**15)
        a_record = f"{count} A\t{self.rarely(self.randrange(2), 2)} {self.randrange(4)}"
        return self.damaged(
            self.choice([a_record, f"{count} B\t{' '.join(self.trigram())}"])
        )

    def model_line(self):
        default_p = self.choice(
            ["2.5E-7", "0.0", "1.0E-3", "9.0E-6", "0.000000250", "1"]
        )
        p = self.rarely(
            default_p, "2.5E-", "2.5e-7", "2,5E-7", "-1.0", "1.5", "NaN", ".5", "0.5d"
        )
        return self.damaged(f"{' '.join(self.trigram())}{self.choice(['', ' 1'])}\t{p}")

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 10)


def make_rows(seed: int = 1) -> dict[str, list[tuple]]:
    gen = _RowGenerator(seed)

    def make_delivery(record_id):
        event_time = gen.instant()
        arrival_time = event_time + timedelta(
            seconds=gen.choice([-5, 3600, 3600.000001, 90000])
        )
        library = gen.choice(["north", "North", "unknown", None])
        return (
            record_id,
            library,
            gen.rarely(event_time, None),
            arrival_time,
            *gen.ngram(),
        )

    def make_request(request_id):
        w1, w2, w3 = gen.nullable_trigram()
        typed_prefix = w3 and w3[: gen.randrange(4)]
        return (
            request_id,
            gen.rarely(gen.instant(), None),
            w1,
            gen.rarely(w2, None),
            typed_prefix,
        )

    def make_correction(correction_id):
        kind = gen.rarely(gen.choice(["set", "set", "delete"]), "SET", "review", None)
        issued_at = gen.rarely(START + timedelta(days=gen.randrange(3)), None)
        key = gen.rarely(gen.choice(ngrams[:40]), gen.ngram())[:4]
        return correction_id, issued_at, kind, *key, *gen.ngram()[4:]

    def make_variant_pair(pair_id):
        trigram = gen.nullable_trigram()
        verdict = gen.choice(["error", "accepted", "ERROR", None])
        return pair_id, *trigram, *gen.rarely(gen.nullable_trigram(), trigram), verdict

    ngrams = gen.with_copies([gen.ngram() for _ in range(900)])
    ngrams += [
        ("sun", "sun", "sun", 2001, 2**40, 1, 1),
        ("sun", "sun", "dog", 2002, 1, 1, 1),
    ]
    ids = range(-10, 110)
    return {
        "ngram_rows": ngrams,
        "ngram_lines": [(line_id, gen.ngram_line()) for line_id in range(-5, 600)],
        "stop_words": [
            (word,) for word in ("the", "the", '"', None, "dog ", "SUN", "%")
        ],
        "count_lines": gen.with_copies([(gen.count_line(),) for _ in range(300)]),
        "model_lines": gen.with_copies([(gen.model_line(),) for _ in range(300)]),
        "ngram_deliveries": gen.with_copies([make_delivery(i) for i in ids]),
        "ngram_corrections": [make_correction(i) for i in ids],
        "prefix_requests": gen.with_copies([make_request(i) for i in ids]),
        "variant_pairs": [make_variant_pair(i) for i in ids],
        "heldout_sentences": [(i, gen.rarely(1990, None, 0), gen.text()) for i in ids],
        "documents": [(i, gen.text()) for i in ids],
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    fields = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)
