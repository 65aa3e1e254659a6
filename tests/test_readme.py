"""Tests that the README example runs and that the README lists every job."""

import re
from pathlib import Path

from gramfold.queries.catalog import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def test_python_example_builds_model(spark, tmp_path):
    (tmp_path / "ngrams").mkdir()
    (tmp_path / "ngrams/lines.txt").write_text("a b c\t2000\t1\nof b c\t2000\t1\n")
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(re.sub(r'"(ngrams/|model-text)"', rf'"{tmp_path}/\1"', example), {})
    assert (tmp_path / "model-text/model.txt").read_text() == "a b c\t0.0\n"


def test_every_job_is_listed():
    assert [name for name in JOBS if f"`{name}`" not in README] == []
