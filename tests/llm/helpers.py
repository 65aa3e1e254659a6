"""Helpers for building and checking small test tables. All texts here are synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gramfold.llm.tables import SCHEMAS

TEXTS_SCHEMA = "doc_id bigint, text string"

# The operators' output and intermediate column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row word wanted key node count rank digest length prefix kept score spans ids shard slot "
    "order number host passages result excerpts n_hit _fields _findings _word _slice _id a.b"
).split()


def make_random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(num_words)]


def make_random_text(seed: int, num_words: int) -> str:
    return " ".join(make_random_words(seed, num_words))


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "one"),
    (5, "Élan ÉLAN élan \U00010400 x y \x00 \x1c don't"),
    (6, make_random_text(6, 40_000)),
    (7, "x" * 20_000),
    (8, make_random_text(8, 70)),
    (8, make_random_text(8, 70)),
    (9, make_random_text(9, 70)),
    (9, make_random_text(10, 70)),
    (None, make_random_text(9, 70)),
    (None, make_random_text(11, 70)),
    (None, None),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "THE  LOWEST\nID"),
]


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def _to_arrow(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_keeps_columns(df: DataFrame, replaced: Sequence[str] = ()) -> None:
    """Assert that each conflicting column appears once and is unchanged unless in ``replaced``."""
    assert len(set(df.columns)) == len(df.columns)
    actual = df.toArrow()
    for name in CONFLICTING_COLUMNS:
        assert (actual[name].to_pylist() == ["extra"] * len(actual)) == (
            name not in replaced
        ), name


def write_data_dir(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write tables as Parquet. Omitted tables are empty, and omitted trailing columns are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
