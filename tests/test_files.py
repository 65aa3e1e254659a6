import gzip

import pytest

from gramfold.plans.text_stages import build_sorted_model
from gramfold.scale import scratch
from gramfold.session import overridden
from gramfold.sources.filesystem import FileSystem
from gramfold.sources.sequence_files import read_sequence_files
from gramfold.sources.single_file import SEQUENTIAL_COPY_SETTING, write_single_file
from gramfold.sources.store import TableStore
from gramfold.sources.tables import create_local_dataframe
from gramfold.sources.text import read_lines, read_numbered_lines, write_lines
from tests.comparison import assert_same_rows, collect_rows
from tests.plans import final_plan

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
TEXTS = [f"{i:04d} שורה" for i in range(300)]


def create_sorted_lines_df(spark, texts=TEXTS):
    return create_local_dataframe(spark, "line string", [texts[::-1]]).orderBy("line")


@pytest.mark.parametrize("codec", [None, "org.apache.hadoop.io.compress.DefaultCodec"])
def test_sequence_files_are_read_losslessly_without_python_workers(
    spark, tmp_path, codec
):
    texts = ["a long line first " * 50, "", "x\ty", "two\nlines", "ספר \U00010400"]
    records = list(enumerate(texts, start=2**40))
    spark.sparkContext.parallelize(records, 2).saveAsSequenceFile(
        str(tmp_path / "seq"), codec
    )
    actual_df = read_sequence_files(spark, tmp_path / "seq")
    assert_same_rows(actual_df, records)
    assert "Python" not in final_plan(actual_df)


def test_read_lines_supports_gzip_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\ntwo\rthree")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"four\n"))
    expected = [(line,) for line in ("one", "", "two", "three", "four")]
    assert_same_rows(read_lines(spark, tmp_path), expected)


def test_read_lines_reads_directories_recursively(spark, tmp_path):
    names = ["top.txt", "more/deeper/a.txt", "day=1/a.txt", "day=2/a.txt"]
    for name in [*names, "_temporary/unfinished.txt"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    assert_same_rows(read_lines(spark, tmp_path), [(name,) for name in names])


def test_round_trip_preserves_leading_bom_character(spark, tmp_path, as_if_large):
    texts = [BOM + text for text in TEXTS]
    write_lines(create_sorted_lines_df(spark, texts), tmp_path / "shards")
    write_single_file(
        create_sorted_lines_df(spark, texts), tmp_path / "single", "all.txt"
    )
    for subdir in ("shards", "single"):
        assert_same_rows(
            read_lines(spark, tmp_path / subdir), [(text,) for text in texts]
        )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, as_if_large):
    write_lines(create_sorted_lines_df(spark), tmp_path / "out")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        numbered_df = read_numbered_lines(spark, tmp_path / "out")
    assert numbered_df.select("file_name").distinct().count() == 4
    assert_same_rows(numbered_df.drop("file_name"), enumerate(TEXTS, 1))


def test_sorted_write_caps_file_count_to_preserve_filename_order(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("gramfold.sources.text.MAX_FILES", 2)
    write_lines(create_sorted_lines_df(spark), tmp_path / "out")
    assert len(list(tmp_path.glob("out/part-*"))) == 2


@pytest.fixture
def splicing_file_system(spark):
    """Use Hadoop's RawLocalFileSystem, which supports the same concat operation as HDFS."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    hadoop_conf.set("fs.file.impl.disable.cache", "true")
    yield
    hadoop_conf.unset("fs.file.impl")
    hadoop_conf.unset("fs.file.impl.disable.cache")


@pytest.fixture
def remote(spark, tmp_path):
    """Mount ``tmp_path`` through ViewFs to simulate an object store without concat support."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_table = f"store{abs(hash(tmp_path))}"
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./files", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/files"


def assert_file_complete(output_dir):
    assert [path.name for path in output_dir.glob("[!.]*")] == ["all.txt"]
    assert (output_dir / "all.txt").read_text("utf-8") == "".join(
        f"{text}\n" for text in TEXTS
    )


@pytest.mark.parametrize("way", ["parallel", "spliced"])
def test_part_files_are_concatenated_in_place_with_remote_scratch_dir(
    spark, tmp_path, as_if_large, remote, monkeypatch, request, way
):
    if way == "spliced":
        request.getfixturevalue("splicing_file_system")
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: f"{remote}/scratch")
    monkeypatch.delattr(FileSystem, "copy_together")
    lines_df = scratch.materialize(create_sorted_lines_df(spark), "lines").orderBy(
        "line"
    )
    write_single_file(lines_df, tmp_path / "out", "all.txt")
    assert_file_complete(tmp_path / "out")


def test_storage_without_concat_requires_copy_opt_in(
    spark, tmp_path, as_if_large, remote
):
    with pytest.raises(ValueError, match="write shards"):
        build_sorted_model(spark, tmp_path / "never read", f"{remote}/out", [])
    assert not (tmp_path / "out").exists()
    with overridden(spark, {SEQUENTIAL_COPY_SETTING: "true"}):
        write_single_file(create_sorted_lines_df(spark), f"{remote}/out", "all.txt")
    assert_file_complete(tmp_path / "out")


def test_iteration_materializer_retains_only_last_two_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    materialize_iteration = scratch.make_iteration_materializer(spark, "numbers")
    df = spark.range(1)
    for _ in range(4):
        df = materialize_iteration(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 4 and len(list(tmp_path.rglob("_SUCCESS"))) == 2


def test_failed_transaction_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.change(note="first") as txn:
        txn.replace("numbers", spark.range(2))
    with pytest.raises(RuntimeError), store.change(note="second") as txn:
        txn.replace("numbers", spark.range(5))
        txn.append("others", spark.range(5))
        raise RuntimeError("the job dies here")
    snapshot = store.current()
    assert (snapshot.number, snapshot.notes, "others" in snapshot) == (
        1,
        {"note": "first"},
        False,
    )
    assert snapshot.read("numbers").count() == 2
    assert len(store.unused_folders()) == 2


def test_concurrent_write_conflict_rejects_second_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(FileExistsError), store.change(writer="slow"):
        with store.change(writer="quick"):
            pass
    assert store.current().notes == {"writer": "quick"}


def test_appended_segments_are_compacted_incrementally(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gramfold.sources.store.MERGE_FACTOR", 2)
    store = TableStore(spark, tmp_path)
    segment_counts = []
    for i in range(1, 8):
        with store.change() as txn:
            segment_df = spark.range(i, i + 1)
            txn.append("sums", segment_df, lambda df: df.selectExpr("sum(id) AS id"))
        segment_counts.append(len(store.current().tables["sums"]["pieces"]))
    assert segment_counts == [1, 1, 2, 1, 2, 2, 3]
    assert sorted(collect_rows(store.current().read("sums"))) == [(7,), (10,), (11,)]
