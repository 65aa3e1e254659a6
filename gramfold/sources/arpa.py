"""The ARPA text format for back-off models, used by speech and translation decoders."""

from pyspark.sql import DataFrame

from gramfold.sources.tables import create_local_dataframe

_ORDERS = (1, 2, 3)

# The conventional ARPA sentinel for log(0).
_LOG_ZERO = "-99D"


def format_arpa_lines(model: DataFrame) -> DataFrame:
    """Format a materialized ``(gram_order, w1, w2, w3, p, backoff)`` model as sorted ARPA lines."""
    ngram_counts = dict(model.groupBy("gram_order").count().collect())
    headers = [
        (0, "\\data\\"),
        *((0, f"ngram {n}={ngram_counts.get(n, 0)}") for n in _ORDERS),
    ]
    for order in _ORDERS:
        headers += [(order, ""), (order, f"\\{order}-grams:")]
    headers += [(len(_ORDERS) + 1, ""), (len(_ORDERS) + 1, "\\end\\")]
    sections, header_lines = zip(*headers)
    headers_df = create_local_dataframe(
        model.sparkSession,
        "section int, place int, gram string, line string",
        [sections, range(len(headers)), [""] * len(headers), header_lines],
    )

    ngram = "concat_ws(' ', w1, w2, w3)"
    log_prob, log_backoff = (
        f"if({x} <= 0, {_LOG_ZERO}, log10({x}))" for x in ("p", "backoff")
    )
    entries_df = model.selectExpr(
        "gram_order AS section",
        f"{len(headers)} AS place",
        f"{ngram} AS gram",
        rf"concat_ws('\t', CAST({log_prob} AS STRING), {ngram}, CAST({log_backoff} AS STRING)) AS line",
    )
    return (
        entries_df.union(headers_df).orderBy("section", "place", "gram").select("line")
    )
