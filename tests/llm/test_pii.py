"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re

from gramfold.llm import queries
from gramfold.llm.pii import find_personal_data
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, table


def digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(match)[::-1])
    )
    return 14 <= len(digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_DETECTORS)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def collect_pii(spark, *texts):
    return (
        find_personal_data(table(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


def test_core_spans_match_reference_detectors(spark, medium_dir, tmp_path):
    fragments = [
        *"@.-+_ (é\U00010400\n",
        *"a b.c x@y.z 1.2.3.4 256 0000000000001 4111111111111111 +1 555 0100".split(),
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
    ]
    rng = random.Random(1)
    fuzz_docs = [(n, "".join(rng.choices(fragments, k=25))) for n in range(1500)]
    docs = [
        *EDGE_CASE_TEXTS,
        *fuzz_docs,
        *helpers.read_rows(medium_dir, "documents", "doc_id", "text"),
    ]
    result = queries.personal_data(
        spark, helpers.write_data_dir(tmp_path, documents=docs)
    )
    assert_same_rows(
        result.drop("spans", "scores"), [brute_force(*doc) for doc in docs]
    )
    assert not helpers.uses_python_udf(result)


def test_validates_spans_with_checksums(spark):
    rows = collect_pii(
        spark,
        "to GB82 WEST 1234 5698 7654 32 BIC or DE89370400440532013000.",
        "to GB83 WEST 1234 5698 7654 32",
        "é 4111-1111-1111-1111, not 4111-1111-1111-1112",
    )
    assert [row.redacted for row in rows] == [
        "to [iban] BIC or [iban].",
        rows[1].text,
        "é [card], not 4111-1111-1111-1112",
    ]
    assert [(s.start, s.end, s.byte_start, s.byte_end) for s in rows[2].spans] == [
        (2, 21, 3, 22)
    ]


def test_context_words_adjust_score(spark):
    distant_context = "server" + " é" * 30
    rows = collect_pii(
        spark,
        "Server 10.0.0.1",
        "10.0.0.1",
        "10.0.0.1 version",
        f"{distant_context} 10.0.0.1",
    )
    assert [round(row.spans[0].score, 2) for row in rows] == [1.0, 0.75, 0.55, 0.75]


def test_ambiguous_patterns_require_context_words(spark):
    redactions = {
        "SSN: 123-45-6789": "SSN: [ssn]",
        "call (202) 555-0100": "call [national_phone]",
    }
    unchanged = [
        "part 123-45-6789",
        "SSN: 000-45-6789",
        "(202) 555-0100",
        "recall 202-555-0100",
    ]
    rows = collect_pii(spark, *redactions, *unchanged)
    assert [row.redacted for row in rows] == [*redactions.values(), *unchanged]


def test_overlapping_spans_are_redacted_once(spark):
    nested, empty = collect_pii(spark, "é 1.2.3.4@example.com é a@example.org", None)
    assert [span.kind for span in nested.spans] == ["email", "ip", "email"]
    assert nested.redacted == "é [email] é [email]"
    assert (empty.spans, empty.redacted) == ([], "")


def test_handles_long_runs_and_many_matches(spark):
    runs = "1" * 10**6 + ".1", "a" * 10**6 + "@", "a@b" + ".c" * 10**5
    rows = collect_pii(spark, *runs, "é a@b.c" * 20_000)
    assert [len(row.spans) for row in rows] == [0, 0, 1, 20_000]
    assert rows[3].redacted == "é [email]" * 20_000


def test_handles_conflicting_columns(spark):
    docs = helpers.with_conflicting_columns(table(spark, EDGE_CASE_TEXTS))
    helpers.assert_keeps_columns(find_personal_data(docs), replaced=["spans"])
