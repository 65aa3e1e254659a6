"""Tests for the file-based batch jobs, using synthetic input lines."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from gramfold import cli
from gramfold.plans import export, ingest, resumable, text_stages
from gramfold.plans.settings import SettingsMismatchError
from gramfold.sources.model_lines import read_ordered_model
from gramfold.sources.store import TableStore
from tests import brute_force
from tests.comparison import assert_same_rows

STOP_WORDS = ["the"]
_WORDS = ["a", "b", "", "the", "\U00010400", "\N{FULLWIDTH LATIN SMALL LETTER A}"]
_random = random.Random(3)
ROWS = [
    (
        *_random.choices(_WORDS, k=3),
        _random.randrange(2000, 2006),
        _random.randint(1, 3),
    )
    for _ in range(400)
]
MALFORMED_LINES = ["", "a b\t2000\t1", "a b c\t2000\tmany", "a b c\t2000\tmany"]
# The fourth word keeps an empty third word from being lost at the end of the field.
LINES = [
    f"{w1} {w2} {w3} x\t{year}\t{n}\t1\t1" for w1, w2, w3, year, n in ROWS
] + MALFORMED_LINES


def expected_file(seed=42, scale=1.0):
    def sort_key(row):
        w1, w2, w3 = (word.encode("utf-16-be") for word in row[:3])
        return w1, w2, -row[4], w3

    model = sorted(brute_force.model(ROWS, STOP_WORDS, seed), key=sort_key)
    return [(line_no, *row[:3], row[4] * scale) for line_no, row in enumerate(model, 1)]


def read_output_text(output_dir):
    return "".join(
        path.read_text("utf-8") for path in sorted(Path(output_dir).glob("[!._]*"))
    )


def read_output_rows(output_dir):
    fields = (line.split("\t") for line in read_output_text(output_dir).splitlines())
    return [
        (line_no, *words.split(" "), float(p))
        for line_no, (words, p) in enumerate(fields, 1)
    ]


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture
def text_corpus(tmp_path):
    (tmp_path / "corpus.txt").write_text(
        "".join(f"{line}\n" for line in LINES), "utf-8"
    )
    return tmp_path / "corpus.txt"


@pytest.fixture(scope="module")
def sequence_corpus(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "sequence")
    spark.sparkContext.parallelize(
        list(enumerate(LINES, 2**40)), 3
    ).saveAsSequenceFile(path)
    return path


def test_full_build_writes_single_sorted_file(spark, sequence_corpus, tmp_path):
    model_dir = text_stages.build_sorted_model(
        spark, sequence_corpus, tmp_path / "out", STOP_WORDS
    )
    assert [path.name for path in Path(model_dir).glob("[!.]*")] == ["model.txt"]
    assert_same_rows(read_output_rows(model_dir), expected_file())
    assert (tmp_path / "out/counts/_SUCCESS").exists()
    assert (tmp_path / "out/probabilities/_SUCCESS").exists()


def test_sharded_build_with_custom_seed_and_corpus_size(
    spark, text_corpus, tmp_path, as_if_large
):
    size = sum(row[3] for row in brute_force.model(ROWS, STOP_WORDS))
    model_dir = text_stages.build_sorted_model(
        spark,
        text_corpus,
        tmp_path / "out",
        STOP_WORDS,
        7,
        4 * size,
        "text",
        single_file=False,
    )
    assert len(list(Path(model_dir).glob("part-*"))) > 1
    assert_same_rows(read_output_rows(model_dir), expected_file(seed=7, scale=0.25))
    assert_same_rows(
        read_ordered_model(spark, model_dir).drop("file_name"),
        read_output_rows(model_dir),
    )


def test_full_build_stops_at_the_first_failed_stage(spark, sequence_corpus, tmp_path):
    with pytest.raises(text_stages.StageFailedError) as exc_info:
        text_stages.build_sorted_model(
            spark, sequence_corpus, tmp_path / "out", STOP_WORDS, n_total=-1
        )
    assert exc_info.value.stage == "estimation"
    assert (tmp_path / "out/counts").exists() and not (tmp_path / "out/model").exists()


def test_text_and_resumable_builds_accept_19_digit_counts(spark, text_corpus, tmp_path):
    with text_corpus.open("a") as corpus_file:
        corpus_file.write(f"x y z\t2000\t{10**18}\n")
    reference_model = brute_force.model([*ROWS, (*"xyz", 2000, 10**18)], STOP_WORDS)
    expected = [(*row[:3], row[4]) for row in reference_model]
    args = (spark, text_corpus)
    model_dir = text_stages.build_sorted_model(
        *args, tmp_path / "a", STOP_WORDS, file_format="text"
    )
    model_df = resumable.build_model(
        *args, tmp_path / "b", STOP_WORDS, file_format="text"
    )
    assert_same_rows([row[1:] for row in read_output_rows(model_dir)], expected)
    assert_same_rows(model_df.select("w1", "w2", "w3", "p"), expected)


def test_build_fails_on_rejected_intermediate_line(spark, sequence_corpus, tmp_path):
    # A corpus size this small produces probabilities above 1, which the sort stage rejects.
    with pytest.raises(
        text_stages.StageFailedError, match="sort stage failed: .* lines were rejected"
    ):
        text_stages.build_sorted_model(
            spark, sequence_corpus, tmp_path / "out", STOP_WORDS, n_total=1
        )
    assert not (tmp_path / "out/model").exists()


def test_strict_estimation_stage_fails_on_int64_overflow(spark, tmp_path):
    (tmp_path / "in.txt").write_text(
        f"{2**63} B\ta b c\n1 A\t0 {2**63}\n{2**63 - 1} B\ta b d"
    )
    with pytest.raises(ValueError, match="2 lines were rejected"):
        text_stages.estimation_stage(
            spark, tmp_path / "in.txt", tmp_path / "out", max_digits=19, strict=True
        )


@pytest.mark.parametrize(
    "job",
    [
        lambda *args: text_stages.build_sorted_model(*args, STOP_WORDS),
        lambda *args: text_stages.count_stage(*args, STOP_WORDS),
        lambda spark, _, output: export.export_model(spark.range(0), output),
        text_stages.estimation_stage,
        text_stages.sort_stage,
        ingest.ingest_corpus,
        ingest.validate_corpus,
        ingest.load_model,
    ],
)
def test_job_fails_without_modifying_existing_output(spark, text_corpus, tmp_path, job):
    mtimes_before = get_modification_times(tmp_path)
    with pytest.raises(FileExistsError):
        job(spark, text_corpus, tmp_path)
    assert get_modification_times(tmp_path) == mtimes_before


def test_stage_rejects_incomplete_upstream_output(spark, tmp_path):
    (tmp_path / "counts/_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        text_stages.estimation_stage(spark, tmp_path / "counts", tmp_path / "out")


def test_empty_corpus_produces_empty_model(spark, tmp_path):
    corpus = tmp_path / "corpus.txt"
    corpus.touch()
    model_dir = text_stages.build_sorted_model(
        spark, corpus, tmp_path / "out", [], file_format="text"
    )
    assert Path(model_dir, "model.txt").read_text() == ""


def test_estimation_stage_quarantines_malformed_lines_and_sums_without_overflow(
    spark, tmp_path
):
    max_count = 10**18 - 1
    lines = [f"1 A\t0 {max_count}"] * 20 + [
        "1 B\ta b c",
        "1 B\ta b c",
        "2 B\ta b d",
        "1 b\tx y z",
    ]
    (tmp_path / "in.txt").write_text("\n".join(lines))
    text_stages.estimation_stage(
        spark, tmp_path / "in.txt", tmp_path / "out", n_total=2 * max_count
    )
    assert sorted(read_output_text(tmp_path / "out").splitlines()) == [
        "a b c\t0.5"
    ] * 2 + ["a b d\t0.0"]
    quarantine_df = spark.read.parquet(str(tmp_path / "out-rejected"))
    assert_same_rows(quarantine_df, [("1 b\tx y z", "malformed")])


def test_sort_stage_preserves_duplicates_and_probability_formatting(spark, tmp_path):
    lines = [
        "a b f\t0.0",
        "a b d 1\t9.0e-6",
        "a b c\tNaN",
        "a b c\t0.0000150",
        "a b f\t0.0",
    ]
    (tmp_path / "in.txt").write_text("\n".join(lines))
    text_stages.sort_stage(
        spark, tmp_path / "in.txt", tmp_path / "out", tmp_path / "bad"
    )
    assert (
        read_output_text(tmp_path / "out")
        == "a b c\t0.0000150\na b d\t9.0e-6\na b f\t0.0\na b f\t0.0\n"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")), [("a b c\tNaN", "bad_probability")]
    )


def test_sort_stage_distributes_duplicates_across_tasks(spark, tmp_path, as_if_large):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(r"'a b c\t0.5'")
    duplicates_df.write.text(str(tmp_path / "in"))
    text_stages.sort_stage(spark, tmp_path / "in", tmp_path / "out", single_file=False)
    assert read_output_text(tmp_path / "out") == "a b c\t0.5\n" * 800
    assert (
        max(
            len(shard.read_text().splitlines()) for shard in tmp_path.glob("out/part-*")
        )
        <= 400
    )


def test_export_returns_rejected_rows_and_round_trips_valid_rows(spark, tmp_path):
    valid = [("", "b", "c", 1 / 3), ("a", "b", '"', 0.0)]
    invalid = [("a", "b", "", 0.5), ("a b", "c", "d", 0.5), ("a", "b\n", "c", 0.5)]
    model_df = spark.createDataFrame(
        valid + invalid, "w1 string, w2 string, w3 string, p double"
    )
    assert_same_rows(export.export_model(model_df, tmp_path / "text"), invalid)
    loaded_df = ingest.load_model(spark, tmp_path / "text", tmp_path / "table")
    assert_same_rows(loaded_df, [(*row, 1) for row in valid])


def test_ingestion_loads_or_quarantines_every_line(spark, sequence_corpus, tmp_path):
    valid_df = ingest.ingest_corpus(spark, sequence_corpus, tmp_path / "out")
    assert_same_rows(valid_df, [(i, *row, 1, 1) for i, row in enumerate(ROWS, 2**40)])
    quarantine_df = spark.read.parquet(str(tmp_path / "out/status=rejected"))
    reasons = ["too_few_fields", "too_few_words", "bad_count", "bad_count"]
    assert_same_rows(
        quarantine_df.select("line", "reason"), zip(MALFORMED_LINES, reasons)
    )


def test_strict_ingestion_fails_without_publishing_output(
    spark, sequence_corpus, tmp_path
):
    with pytest.raises(PySparkException, match="not a number"):
        ingest.ingest_corpus(spark, sequence_corpus, tmp_path / "out", strict=True)
    assert not list(tmp_path.glob("out/status=*"))


def test_build_resumes_from_checkpoint_and_is_idempotent(spark, text_corpus, tmp_path):
    args = (spark, text_corpus, tmp_path / "build")
    resumable.checkpoint_counts(*args, STOP_WORDS, file_format="text")
    text_corpus.write_text("not what\twas\tcounted")
    model_df = resumable.build_model(*args, STOP_WORDS * 2, file_format="text")
    assert_same_rows(model_df.drop("r0", "r1"), brute_force.model(ROWS, STOP_WORDS))
    mtimes_before = get_modification_times(tmp_path)
    assert (
        resumable.build_model(*args, STOP_WORDS, file_format="text").count()
        == model_df.count()
    )
    assert get_modification_times(tmp_path) == mtimes_before

    for override in ({"seed": 7}, {"stop_words": ["a"]}, {"n_total": 5}):
        with pytest.raises(SettingsMismatchError):
            resumable.build_model(*args, **{"stop_words": STOP_WORDS, **override})


def test_uncommitted_counts_are_recomputed(spark, sequence_corpus, tmp_path):
    with pytest.raises(KeyboardInterrupt), TableStore(spark, tmp_path).change() as txn:
        txn.replace("counts", spark.range(1))
        raise KeyboardInterrupt
    model_df = resumable.build_model(spark, sequence_corpus, tmp_path, STOP_WORDS)
    assert_same_rows(model_df.drop("r0", "r1"), brute_force.model(ROWS, STOP_WORDS))


def test_stages_run_individually_from_cli(spark, text_corpus, tmp_path):
    (tmp_path / "stop.txt").write_text("the\n\n")
    corpus_args = (
        f"--corpus {text_corpus} --file-format text --stop-words {tmp_path}/stop.txt"
    )
    for command in (
        f"count {corpus_args} --output {tmp_path}/1",
        f"estimate --count-records {tmp_path}/1 --output {tmp_path}/2",
        f"sort --model-lines {tmp_path}/2 --allow-empty-last-word --output {tmp_path}/3",
    ):
        assert cli.main(command.split()) == 0
    assert_same_rows(read_output_rows(tmp_path / "3"), expected_file())
