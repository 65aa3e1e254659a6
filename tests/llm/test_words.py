import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gramfold.llm.batches import iter_chunks
from gramfold.llm.expressions import running_sums
from gramfold.llm.spans import remove_spans, merge_spans
from gramfold.llm.words import TokenizedChunk
from tests.llm.helpers import table, tokenize_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB é\n\U00010400\x00", max_size=12), min_size=2))
def test_tokens_and_offsets_match_regex_tokenizer(texts):
    chunk, texts = TokenizedChunk(pa.array(texts, pa.string())[1:]), texts[1:]
    expected = [word for text in texts for word in tokenize_words(text)]
    assert chunk.vocabulary.take(chunk.ids).to_pylist() == expected
    assert chunk.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    indices = np.arange(len(expected))
    offsets = zip(chunk.rows(), *chunk.characters(indices, indices + 1))
    assert [
        texts[row][start:end].replace("B", "b") for row, start, end in offsets
    ] == expected


def test_chunks_are_bounded_and_never_split_a_text():
    texts = pa.array(["a" * 300, None, "b" * 5000, "c" * 300, "d" * 100, "e" * 300])
    assert list(iter_chunks(texts, 1000)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6))))
def test_removing_merged_spans_drops_exactly_the_covered_characters(spans):
    text = "abcdefghijklmnopqrstuvwxyz"
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged = merge_spans(starts, starts + lengths)
    covered = {
        text[start + offset] for start, length in spans for offset in range(length)
    }
    assert remove_spans(text, *merged) == "".join(sorted(set(text) - covered))
    assert (merged[0][1:] > merged[1][:-1]).all()


def test_running_sums_accumulate_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 127, 128, 129, 1000)]
    df = table(spark, [(values,) for values in arrays], "values array<int>")
    for values, sums in df.select("values", running_sums(df["values"])).collect():
        assert sums == np.cumsum(values).tolist()
