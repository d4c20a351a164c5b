"""Stages of the corpus pipeline on made-up documents."""

from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

import corpus_pipeline
from creditlab.llm import packing, words


@pytest.fixture
def scanned(spark, tmp_path):
    """Documents in many small files, every other one a copy of the one before, and a way to have later scans cut otherwise."""
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(20 + i // 2)), f"s{i % 3}") for i in range(40)]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(20, "doc_id").write.parquet(path)
    yield spark.read.parquet(path), lambda: spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_near_copies_go_however_the_scan_is_cut(spark, scanned):
    docs, cut_otherwise = scanned
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    cut_otherwise()
    assert sorted(r.doc_id // 2 for r in kept.collect()) == list(range(20))


def test_the_mix_repeats_the_same_documents_however_the_scan_is_cut(spark, scanned, tmp_path):
    docs, cut_otherwise = scanned
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    want = Counter(r.doc_id for r in mixed.collect())
    cut_otherwise()
    # A new frame, as a collected one keeps its scan.
    assert Counter(r.doc_id for r in mixed.select("*").collect()) == want


def test_all_stages_on_odd_rows(spark, tmp_path):
    # invented texts; one holds an invented credential, and a column has the name of the row numbers
    prose = lambda k: " ".join(f"word{(k * 7 + j * j) % 101}" for j in range(60 + k))
    rows = [(i, prose(i), f"s{i % 2}", 0, "kept") for i in range(20)] + [(20, prose(3), None, 0, None), (21, None, "s0", 0, None), (None, "", None, 0, None),
            (22, prose(40) + " password=Tr0ub4dorX12", "s1", 0, "kept")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, `row` string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == ["doc_id", "text", "source", "n_chars", "row"], name
    left = docs.collect()
    found = {r.doc_id for r in left}
    assert found <= {*range(21), 22} and not {3, 20} <= found and len(found) > 5  # one of two copies stays
    assert all(r.text for r in left) and not any("Tr0ub4dorX12" in r.text for r in left)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in left}


def test_packing_places_pieces_by_their_lengths_and_keeps_all_ids(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 7, "one two three " * (50 * i)) for i in range(40)] + [(None, None)], "doc_id long, text string")
    given = []

    def pack(items):
        given.append(items.columns)
        return packing.pack(items)

    monkeypatch.setattr(corpus_pipeline, "pack", pack)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(given) == 1 and "ids" not in given[0]
    content = lambda rows: Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in rows)
    assert content(packed) == content(packing.pieces(docs, keep_ids=True).collect())
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.CAPACITY


def test_memory_is_given_back_after_the_last_text(monkeypatch):
    released = []
    monkeypatch.setattr(words.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    pieces = words.chunks(iter([pa.record_batch({"text": ["one", "two"]})]), "text", 3)
    assert [next(pieces)["text"].to_pylist() for _ in range(2)] == [["one"], ["two"]] and not released
    assert list(pieces) == [] and released
