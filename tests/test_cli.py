import shutil

import pytest

from gramfold import cli
from gramfold.queries.catalog import JOBS
from gramfold.queries.releases_sql import (
    APPLY_CORRECTIONS,
    EXPORT_MODEL,
    MERGE_DELIVERIES,
)
from gramfold.sources.model_lines import read_ordered_model
from gramfold.sources.store import TableStore
from tests.comparison import assert_matches_sql, assert_same_rows


def run_cli(command):
    return cli.main(command.split())


def test_build_reports_failed_stage(spark, tmp_path, capsys):
    assert (
        run_cli(
            f"build --corpus {tmp_path}/gone --output {tmp_path}/out --stop-words hebrew"
        )
        == 1
    )
    assert "the count stage failed" in capsys.readouterr().err


def test_catalog_job_writes_output_and_result(spark, odd_dir, tmp_path):
    path_args = (
        f"--data-dir {odd_dir} --result {tmp_path}/rows --output {tmp_path}/halves"
    )
    assert run_cli(f"query --name assign_folds {path_args}") == 0
    fold_sizes = [
        spark.read.parquet(f"{tmp_path}/halves/fold={fold}").count() for fold in (0, 1)
    ]
    assert (
        min(fold_sizes) > 0
        and sum(fold_sizes) == spark.read.parquet(f"{tmp_path}/rows").count()
    )


def test_export_writes_model_table_as_text(spark, odd_dir, tmp_path):
    assert (
        run_cli(
            f"query --name deleted_estimation --data-dir {odd_dir} --result {tmp_path}/m"
        )
        == 0
    )
    assert (
        run_cli(
            f"export --model {tmp_path}/m --output {tmp_path}/text --no-single-file"
        )
        == 0
    )
    lines_df = read_ordered_model(spark, tmp_path / "text")
    assert_matches_sql(lines_df.drop("file_name"), EXPORT_MODEL, odd_dir)


def test_reports_run_on_saved_model_without_corpus(spark, odd_dir, tmp_path, capsys):
    model_dir = tmp_path / "model"
    assert (
        run_cli(
            f"query --name deleted_estimation --data-dir {odd_dir} --result {model_dir}"
        )
        == 0
    )
    original_files = {path: path.read_bytes() for path in model_dir.iterdir()}
    prefixes_path, pairs_path = (
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path)
        for name in ("prefix_requests", "variant_pairs")
    )
    for job, command in {
        "top_next_words": "top-words",
        "lookup_continuations": f"look-up --prefixes {prefixes_path}",
        "compare_variants": f"compare-variants --pairs {pairs_path}",
        "zero_probability_audit": "audit-zeros",
    }.items():
        assert run_cli(f"{command} --model {model_dir} --output {tmp_path}/{job}") == 0
        report_df = spark.read.parquet(f"{tmp_path}/{job}")
        expected_df = JOBS[job](spark, odd_dir)
        assert report_df.columns == expected_df.columns
        assert_same_rows(report_df, expected_df.collect())
    assert {path: path.read_bytes() for path in model_dir.iterdir()} == original_files

    assert (
        run_cli(
            f"audit-zeros --model {tmp_path}/top_next_words --output {tmp_path}/none"
        )
        == 1
    )
    assert "needs the columns has_class" in capsys.readouterr().err


def test_deliveries_are_merged_and_corrections_applied(spark, odd_dir, tmp_path):
    def run_and_verify(command, sql):
        out = tmp_path / command.split()[0]
        path_args = f"--ngrams {odd_dir}/ngram_rows.parquet --folder {out}/store --result {out}/rows"
        assert run_cli(f"{command} {path_args}") == 0
        assert_matches_sql(spark.read.parquet(f"{out}/rows"), sql, odd_dir)

    stop_words = f"--stop-words {odd_dir}/stop_words.parquet"
    run_and_verify(
        f"merge --deliveries {odd_dir}/ngram_deliveries.parquet {stop_words}",
        MERGE_DELIVERIES,
    )
    run_and_verify(
        f"correct --corrections {odd_dir}/ngram_corrections.parquet --compact",
        APPLY_CORRECTIONS,
    )


@pytest.mark.parametrize(
    ("command", "arriving", "table"),
    [
        ("stream-counts --stop-words none", None, "counts"),
        ("stream-model --stop-words none --ngrams {base}", "ngram_deliveries", "model"),
        ("stream-hours", "ngram_deliveries", "hours"),
        ("stream-answers --model {model}", "prefix_requests", "answers"),
        ("stream-misses --model {model}", "prefix_requests", "ranking"),
    ],
)
def test_stream_processes_backlog_and_stops(
    spark, odd_dir, tmp_path, command, arriving, table
):
    inbox = tmp_path / "inbox"
    model_dir = f"{tmp_path}/model"
    inbox.mkdir()
    if arriving:
        shutil.copy(f"{odd_dir}/{arriving}.parquet", inbox)
    else:
        (inbox / "lines.txt").write_text("a b c\t2000\t1\n")
    spark.sql("SELECT 'hot' AS w1, 'key' AS w2, 'cat' AS w3, 0.5D AS p").write.parquet(
        model_dir
    )
    command = command.format(base=f"{odd_dir}/ngram_rows.parquet", model=model_dir)
    assert run_cli(f"{command} --inbox {inbox} --folder {tmp_path}/job") == 0
    snapshot = TableStore(spark, tmp_path / "job").current()
    assert snapshot.notes["batch"] == 0 and not snapshot.read(table).isEmpty()
