"""Run the example in the subpackage's README, which also checks that the operators compose."""

import re
from pathlib import Path

from gramfold import llm
from gramfold.llm.byte_bpe import ByteBpe
from gramfold.llm.piece_models import resolve_tokenizer_path
from gramfold.llm.queries import BPE_VOCABULARY
from tests.comparison import assert_same_rows
from tests.llm.helpers import write_data_dir


def test_readme_example_writes_shards_of_redacted_tokens(spark, tmp_path):
    # The email address is synthetic.
    write_data_dir(
        tmp_path, documents=[(1, "ask a@example.org"), (2, "Ask a@example.org")]
    )
    readme = Path(llm.__file__).with_name("README.md").read_text("utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    ranks_path = resolve_tokenizer_path(BPE_VOCABULARY)
    example = re.sub(r'"(documents.parquet|shards)"', rf'"{tmp_path}/\1"', example)
    exec(example.replace("ranks.tiktoken", ranks_path), {"spark": spark})
    shards = spark.read.parquet(str(tmp_path / "shards"))
    decoded = shards.select("doc_id", ByteBpe(spark, ranks_path).decode("ids"))
    assert_same_rows(decoded, [(1, b"ask [email]")])
