"""PII detection and redaction with regex matching, checksum validation and context scoring.

Uses only built-in Spark functions and requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from gramfold.llm.expressions import optimizer_barrier, let, running_sums

MIN_SCORE = 0.5
CONTEXT_BYTES = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Maps each IBAN length to the country codes that use it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_card(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(match)
    terms = transform(split(reverse(digits), ""), compute_luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _is_iban(match: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _iban_pattern() -> str:
    patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(patterns)})\b"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    ``hint`` is a cheap prefilter regex that every match of ``pattern`` must contain. Texts without
    it are skipped. A match that passes the ``confirm`` validator gets the base ``score``, plus
    ``CONTEXT_BOOST`` if a ``supporting`` keyword is nearby, minus ``CONTEXT_PENALTY`` if a
    ``doubting`` keyword is nearby.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    supporting: str
    doubting: str
    confirm: Callable[[Column], Column] = isnotnull


# Quantifiers are possessive and matches are anchored to the start of a run, so long runs of letters
# or digits match in linear time without overflowing the stack. The context penalty never drops
# these recognizers below ``MIN_SCORE``.
CORE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        hint="@",
        score=0.85,
        supporting="contact email mail mailto",
        doubting="placeholder sample",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=r"\.[0-9]",
        score=0.75,
        supporting="address client host ip login server",
        doubting="build release section version",
        confirm=_is_ip,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        score=0.8,
        supporting="amex card credit debit mastercard payment visa",
        doubting="imei invoice order serial tracking",
        confirm=_is_card,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+",
        score=0.75,
        supporting="call cell fax mobile phone tel telephone",
        doubting="balance sum total",
        confirm=lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
)

# The SSN and national phone patterns are prone to false positives, so they only reach
# ``MIN_SCORE`` with a supporting keyword.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        kind="iban",
        pattern=_iban_pattern(),
        hint="[A-Z][0-9]",
        score=0.9,
        supporting="account bank iban transfer",
        doubting="placeholder sample",
        confirm=_is_iban,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]",
        score=0.3,
        supporting="security social ssn taxpayer",
        doubting="invoice order part serial",
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        kind="national_phone",
        pattern=(
            r"(?<![\w+(-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        hint="[0-9]{4}",
        score=0.3,
        supporting="call cell fax mobile phone tel telephone",
        doubting="invoice order part serial",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect PII in ``text`` and add ``spans`` and ``redacted`` columns.

    Each span has a ``kind``, a ``score``, and ``start`` and exclusive ``end`` offsets in both code
    points and bytes. Each recognizer takes its leftmost non-overlapping matches, and substrings of
    a match that fails validation are not retried. Spans are sorted by start, then by recognizer. In
    ``redacted`` they are replaced with ``[kind]``; overlapping spans merge under the first's kind.

    Null text is treated as empty and has no spans. Long texts are not truncated. Rows, including
    duplicates, are processed independently, and no other column is read. Empty input returns an
    empty result. Existing ``spans`` and ``redacted`` columns are overwritten.
    """
    text = coalesce("text", lit(""))
    candidate_spans = concat(
        *(
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    sorted_spans = sort_array(
        F.filter(candidate_spans, lambda span: span.score >= min_score)
    )
    spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
    redacted = _redact(text, col("spans"))
    return docs.withColumn("spans", optimizer_barrier(spans)).withColumn(
        "redacted", optimizer_barrier(redacted)
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the recognizer's matches as scored spans, with null for any that fail validation.

    Spark does not expose match offsets, so they are computed as cumulative sums of the lengths of
    the matches and the gaps between them.
    """

    def compute_end_offsets(
        parts: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        return running_sums(
            transform(
                parts.matches, lambda m, i: length_fn(parts.gaps[i]) + length_fn(m)
            )
        )

    def locate_matches(parts: Column) -> Column:
        return struct(
            parts.matches.alias("matches"),
            compute_end_offsets(parts, F.length).alias("ends"),
            compute_end_offsets(parts, octet_length).alias("byte_ends"),
            text.cast("binary").alias("content"),
        )

    def build_span(match_info: Column, match: Column, index: Column) -> Column:
        end = match_info.ends[index]
        byte_end = match_info.byte_ends[index]
        byte_start = byte_end - octet_length(match)
        fields = struct(
            (end - F.length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(recognizer.kind).alias("kind"),
            _score_match(
                recognizer, _extract_context(match_info.content, byte_start, byte_end)
            ).alias("score"),
            byte_start.alias("byte_start"),
            byte_end.alias("byte_end"),
        )
        return when(recognizer.confirm(match), fields)

    parts = struct(
        regexp_extract_all(text, lit(recognizer.pattern), 0).alias("matches"),
        split(text, recognizer.pattern).alias("gaps"),
    )
    spans = let(
        let(parts, locate_matches),
        lambda match_info: transform(
            match_info.matches, lambda match, i: build_span(match_info, match, i)
        ),
    )
    return when(text.rlike(recognizer.hint), spans).otherwise(array())


def _extract_context(content: Column, start: Column, end: Column) -> Column:
    """Return the text around a span. Slicing by bytes rather than characters avoids a scan."""
    before_length = least(start, lit(CONTEXT_BYTES))
    before = substring(content, start - before_length + 1, before_length)
    after = substring(content, end + 1, CONTEXT_BYTES)
    return concat(before, lit(b" "), after).cast("string")


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(
            rf"(?i)\b(?:{'|'.join(keywords.split()) or '(?!)'})\b"
        ).cast("int")

    adjustment = CONTEXT_BOOST * has_keyword(
        recognizer.supporting
    ) - CONTEXT_PENALTY * has_keyword(recognizer.doubting)
    return least(recognizer.score + adjustment, lit(1.0))


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with ``[kind]`` placeholders. Starts and ends are sorted independently, so the
    gaps between each end and the next start are exactly the text that no span covers.
    """

    def build_segment(doc: Column, span: Column, index: Column) -> Column:
        gap_length = span.byte_start - doc.ends[index]
        gap_text = substring(doc.content, doc.ends[index] + 1, gap_length).cast(
            "string"
        )
        return when(gap_length >= 0, concat(gap_text, lit("["), span.kind, lit("]")))

    def build_redacted_text(doc: Column) -> Column:
        suffix = substring(
            doc.content, element_at(doc.ends, -1) + 1, F.length(doc.content)
        )
        segments = transform(spans, lambda span, index: build_segment(doc, span, index))
        return concat_ws("", segments, suffix.cast("string"))

    ends = sort_array(array_prepend(spans.byte_end, 0))
    return let(
        struct(text.cast("binary").alias("content"), ends.alias("ends")),
        build_redacted_text,
    )
