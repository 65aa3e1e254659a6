import pytest

import corpus_pipeline
from gramfold.llm.tables import SCHEMAS, read_table, store
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, make_random_text, table


@pytest.fixture
def planted_dir(spark, tmp_path):
    """Write clean docs 0-59, synthetic low-quality docs, two duplicates and a contaminated doc."""
    clean = [(n, make_random_text(n, 80)) for n in range(60)]
    low_quality = [
        (100 + n, make_random_text(100 + n, 80).replace(" ", "### ")) for n in range(30)
    ]
    benchmark_text = make_random_text(500, 20)
    injected = [
        (200, clean[0][1].replace(" ", "\n")),
        (201, clean[1][1] + " more"),
        (202, f"{make_random_text(202, 60)} {benchmark_text}"),
    ]
    labels = [(n, int(n < 100)) for n, _ in clean + low_quality]
    documents = clean + low_quality + injected
    return helpers.write_data_dir(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, benchmark_text)]
    )


def test_each_stage_drops_only_expected_documents(spark, planted_dir):
    docs, dropped_ids = read_table(spark, planted_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = store(stage(spark, docs, planted_dir), name)
        assert filtered.schema == docs.schema and set(filtered.collect()) <= set(
            docs.collect()
        )
        dropped_ids.append(
            {row.doc_id for row in set(docs.collect()) - set(filtered.collect())}
        )
        docs = filtered
    assert dropped_ids == [set(range(100, 130)), {200}, {201}, {202}]


def test_full_pipeline_tokenizes_clean_documents(spark, planted_dir):
    rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(range(60))
    assert all(row.n_tokens == len(row.ids) > 80 for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(
    spark, planted_dir, name, stage
):
    base_docs = read_table(spark, planted_dir, "documents")
    docs = helpers.with_conflicting_columns(
        base_docs.union(table(spark, EDGE_CASE_TEXTS, SCHEMAS["documents"]))
    )
    result = store(stage(spark, docs, planted_dir), name)
    if stage is corpus_pipeline.tokenize:
        assert result.count() == docs.count()
    else:
        assert result.columns == docs.columns
        assert set() < set(result.collect()) < set(docs.collect())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, helpers.write_data_dir(tmp_path)).collect() == []
