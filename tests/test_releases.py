import itertools
from collections import Counter
from pathlib import Path

import pytest

from gramfold.operators.katz import SPECIAL_TOKENS, compute_good_turing_discounts
from gramfold.plans.export import export_quantized_model
from gramfold.queries import releases
from gramfold.queries.releases_sql import EXPORT_MODEL
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows


def test_shards_in_name_order_are_globally_sorted(spark, odd_dir, as_if_large):
    lines_df = releases.export_model_shards(spark, odd_dir)
    assert_matches_sql(lines_df.drop("file_name"), EXPORT_MODEL, odd_dir)
    file_names = [row.file_name for row in sorted(lines_df.collect())]
    assert file_names == sorted(file_names) and len(set(file_names)) > 1


def read_arpa(path):
    """Validate an ARPA file's structure and return ``{ngram: (probability, backoff weight)}``."""
    header, *sections, footer = Path(path).read_text("utf-8").split("\n\n")
    assert footer == "\\end\\\n"
    ngrams, expected_header = {}, ["\\data\\"]
    for order, section in enumerate(sections, 1):
        title, *entries = section.split("\n")
        assert title == f"\\{order}-grams:"
        expected_header.append(f"ngram {order}={len(entries)}")
        for log_p, words, *log_weight in (entry.split("\t") for entry in entries):
            ngram = tuple(words.split(" "))
            assert len(ngram) == order and ngram not in ngrams
            ngrams[ngram] = 10 ** float(log_p), 10 ** float(*log_weight or [0])
    assert header.split("\n") == expected_header
    return ngrams


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_arpa_export_yields_valid_probability_distributions(
    spark, tmp_path, request, tables
):
    data_dir = request.getfixturevalue(tables)
    model_df = releases.backoff_model_export(spark, data_dir, tmp_path / "out")
    ngrams = read_arpa(tmp_path / "out/arpa/model.arpa")
    vocabulary = [ngram for ngram in ngrams if len(ngram) == 1]

    def get_probability(ngram):
        if ngram in ngrams:
            return ngrams[ngram][0]
        return ngrams.get(ngram[:-1], (0, 1))[1] * get_probability(ngram[1:])

    trigram_counts = brute_force.all_counts(data_dir)
    exportable = {
        words
        for words in trigram_counts
        if brute_force.tokens(" ".join(words)) == [*words]
    }
    assert {ngram for ngram in ngrams if len(ngram) == 3} == exportable
    excluded = [
        (*words, count)
        for words, count in trigram_counts.items()
        if words not in exportable
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/left_out")), excluded)
    assert ngrams["<s>",][0] == 1e-99
    assert {(word,) for word in SPECIAL_TOKENS} <= set(vocabulary)
    assert all(
        ngram[:-1] in ngrams and ngram[1:] in ngrams
        for ngram in ngrams
        if len(ngram) > 1
    )
    assert model_df.count() == len(ngrams)
    for history in [
        (),
        ("not", "known"),
        *(ngram for ngram in ngrams if len(ngram) < 3),
    ]:
        probabilities = [get_probability(history + word) for word in vocabulary]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)


def test_arpa_shards_concatenate_into_valid_file(spark, odd_dir, tmp_path, as_if_large):
    model_df = releases.backoff_model_export(
        spark, odd_dir, tmp_path / "out", single_file=False
    )
    shards = sorted(tmp_path.glob("out/arpa/part-*"))
    (tmp_path / "joined").write_bytes(b"".join(shard.read_bytes() for shard in shards))
    assert len(shards) > 1 and len(read_arpa(tmp_path / "joined")) == model_df.count()


def test_good_turing_discounts():
    counts_of_counts = Counter({1: 100, 2: 30, 3: 10})
    assert compute_good_turing_discounts(counts_of_counts, 2) == pytest.approx(
        [0.3 / 0.7, 0.2 / 0.7]
    )
    assert compute_good_turing_discounts(Counter({2: 5}), 2) == [1, 1]


def check_codes(rows):
    positive_probs = [row.p for row in rows if row.p > 0] or [1]
    error_factor = (
        1.000001 * max(positive_probs) ** (1 / 250) / min(positive_probs) ** (1 / 250)
    )
    for row in rows:
        assert 0 <= row.code <= 255 and (row.code == 0) == (row.p == 0)
        assert row.p / error_factor <= row.p_decoded <= row.p * error_factor
    assert all(
        a.code <= b.code for a, b in itertools.pairwise(sorted(rows, key=lambda r: r.p))
    )
    assert len({(row.code, row.p_decoded) for row in rows}) == len(
        {row.code for row in rows}
    )


def test_quantized_model_is_within_tolerance_and_decodable_from_files(
    spark, medium_dir, tmp_path
):
    result_df = releases.quantized_model(spark, medium_dir, tmp_path / "out")
    check_codes(result_df.collect())
    model_df, codebook_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("model", "code_book")
    )
    columns = ["w1", "w2", "w3", "p_decoded"]
    assert_same_rows(
        model_df.join(codebook_df, "code").select(columns),
        result_df.select(columns).collect(),
    )
    published_rows = brute_force.select(
        medium_dir, "SELECT w1, w2, w3, p FROM published"
    )
    assert_same_rows(result_df.drop("code", "p_decoded"), published_rows)


@pytest.mark.parametrize(
    "values", [[0.0], [0.25, 0.25], [5e-324, 1e-200, 1.0], [0.5, 0.5 + 1e-16]]
)
def test_quantization_handles_extreme_ranges(spark, tmp_path, values):
    rows = [("a", "b", str(index), p) for index, p in enumerate(values)]
    model_df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, p double")
    check_codes(export_quantized_model(model_df, tmp_path / "out").collect())
