"""Readers and writers over real folders (made-up files in a temporary folder)."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.errors import AnalysisException

from paperlake.operators.sinks import copy_objects
from paperlake.plans import text_corpus
from paperlake.sources.documents import read_text_folder
from paperlake.sources.objects import list_object_files, read_object_files


def put(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_text_folder_reads_one_level_whole_files(spark, workdir):
    put(workdir, "m1/a.txt", "line one\n\nline two\f".encode())
    put(workdir, "m1/b c.txt", "spaced name".encode())
    put(workdir, "m1/_hidden.txt", b"no")
    put(workdir, "m1/.tmp.txt", b"no")
    put(workdir, "m1/empty.txt", b"")
    put(workdir, "m1/deep/x.txt", b"too deep")
    put(workdir, "top.txt", b"not in a folder")
    rows = {r.filename: r.content for r in read_text_folder(spark, workdir).collect()}
    assert rows == {"m1/a.txt": "line one\n\nline two\f", "m1/b c.txt": "spaced name"}


def test_text_folder_keeps_names_as_stored(spark, workdir):
    names = ["a b.txt", "a%20b.txt", "a+b.txt", "c%2Fd.txt", "#e;f,g.txt", "k=v[1]{x}'&.txt", "é.txt"]
    for k, name in enumerate(names):
        put(workdir, f"in x%20y+z=1/{name}", f"text {k}".encode())
    expected = {f"in x%20y+z=1/{n}": f"text {k}" for k, n in enumerate(names)}
    for root in (workdir, workdir + "/", f"file://{workdir}"):
        assert {r.filename: r.content for r in read_text_folder(spark, root).collect()} == expected


def test_features_of_a_folder_never_replace_a_table(spark, workdir):
    put(workdir, "in/m/a b.txt", b"one two two")
    put(workdir, "in/m/a%20b.txt", b"one")
    put(workdir, "in/m/blank.txt", b"\f")
    dest = os.path.join(workdir, "features")
    rows = text_corpus.featurize_text_folder(spark, os.path.join(workdir, "in"), dest).collect()
    assert sorted((r.filename, r["count"]) for r in rows) == [("m/a b.txt", 1), ("m/a b.txt", 2), ("m/a%20b.txt", 1)]
    table = spark.read.parquet(dest)
    assert table.columns == ["content", "filename", "words", "rawFeatures", "features"] and table.count() == 3
    with pytest.raises(AnalysisException):
        text_corpus.featurize_text_folder(spark, os.path.join(workdir, "in"), dest)


def test_object_files_listing_and_reading(spark, workdir):
    src = os.path.join(workdir, "src")
    put(src, "pdf/a_1001_001.tar", b"A" * 10)
    put(src, "pdf/sub/b.pdf", b"%PDF-b")
    put(src, "pdf/sub/c.PDF", b"%PDF-c")
    listed = {r.key: r.size for r in list_object_files(spark, src).collect()}
    assert listed == {"pdf/a_1001_001.tar": 10, "pdf/sub/b.pdf": 6, "pdf/sub/c.PDF": 6}
    read = {r.key: (r.content, r.md5) for r in read_object_files(spark, src, "*.pdf").collect()}
    assert read == {"pdf/sub/b.pdf": (bytearray(b"%PDF-b"), hashlib.md5(b"%PDF-b").hexdigest())}
    manifest = spark.createDataFrame([("pdf/a_1001_001.tar", "a_1001_001.tar"), ("pdf/missing.tar", "missing.tar")],
                                     "key string, dest_key string")
    dest = os.path.join(workdir, "dest")
    got = {r.key: (r.bytes, r.ok) for r in copy_objects(manifest, dest, source_root=src).collect()}
    assert got == {"pdf/a_1001_001.tar": (10, True), "pdf/missing.tar": (None, False)}
    with open(os.path.join(dest, "a_1001_001.tar"), "rb") as f:
        assert f.read() == b"A" * 10
