import pytest

from gramfold.llm.cli import JOBS, main
from tests.comparison import assert_same_rows
from tests.llm.helpers import write_data_dir


def test_job_writes_result_and_fails_if_output_exists(spark, tmp_path, capsys):
    data_dir = write_data_dir(tmp_path, documents=[(1, "a b"), (2, "a  b"), (3, None)])
    args = ["exact_dedup", "--data-dir", data_dir, "--result", f"{tmp_path}/result"]
    assert main(args) == 0
    assert main(args) == 1
    assert "result" in capsys.readouterr().err
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(saved_df.select("doc_id", "keep_id"), [(1, 2), (2, 2), (3, 3)])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= {job.__name__ for job in JOBS}
