"""Key columns and the schemas of the input tables."""

CONTEXT = ["w1", "w2"]
TRIGRAM = ["w1", "w2", "w3"]

NGRAM_ROWS_SCHEMA = "w1 string, w2 string, w3 string, year int, occurrences bigint, pages bigint, books bigint"
DELIVERIES_SCHEMA = f"record_id bigint, library string, counted_at timestamp, arrived_at timestamp, {NGRAM_ROWS_SCHEMA}"
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, w1 string, w2 string, typed string"
)

TABLE_SCHEMAS = {
    "ngram_rows": NGRAM_ROWS_SCHEMA,
    "ngram_lines": "line_id bigint, line string",
    "stop_words": "word string",
    "count_lines": "line string",
    "model_lines": "line string",
    "ngram_deliveries": DELIVERIES_SCHEMA,
    "ngram_corrections": f"correction_id bigint, issued_at timestamp, kind string, {NGRAM_ROWS_SCHEMA}",
    "prefix_requests": REQUESTS_SCHEMA,
    "variant_pairs": (
        "pair_id bigint, a_w1 string, a_w2 string, a_w3 string, "
        "b_w1 string, b_w2 string, b_w3 string, verdict string"
    ),
    "heldout_sentences": "sentence_id bigint, year int, text string",
    "documents": "doc_id bigint, text string",
}
