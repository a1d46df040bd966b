"""Archive expansion, winners, object writing and PDF extraction on built inputs."""

from __future__ import annotations

import hashlib
import os
import tarfile

from paperlake.operators.archive import _member_rows, archive_inventory, latest_by_key, regular_members, untar
from paperlake.operators.pdf import document_text, extract_pages, page_rows, page_stats
from paperlake.operators.pdf_decode import PdfError, text_operator_pages
from paperlake.operators.sinks import write_objects
from tests.builders import pdf_bytes, tar_bytes


def archives_df(spark, items):
    return spark.createDataFrame(items, "key string, content binary")


GOOD = tar_bytes([
    ("1001", "dir", b""),
    ("1001/1001.0001.pdf", "file", b"first"),
    ("1001/1001.0002.PDF", "file", b"second!"),
    ("1001/link.pdf", "symlink", b"1001.0001.pdf"),
    ("1001/inner.tar", "file", tar_bytes([("x.pdf", "file", b"nested")])),
    ("../escape.pdf", "file", b"bad"),
    ("/abs.pdf", "file", b"bad2"),
])
LATER = tar_bytes([("1001/1001.0001.pdf", "file", b"first, revised")], compress="gzip")


def test_untar_members_and_errors(spark):
    truncated = GOOD[:700]
    header_cut = GOOD[:512 * 3 + 100]
    df = archives_df(spark, [("a.tar", GOOD), ("b.tar", LATER), ("t.tar", truncated),
                             ("h.tar", header_cut), ("z.tar", b"\0" * 10240), ("j.tar", b"not a tar" * 100),
                             ("g.tar", LATER[:-20]), ("e.tar", b"")])
    rows = {(r.archive, r.member_index): r for r in untar(df).collect()}
    a = [rows[("a.tar", i)] for i in range(7)]
    assert [(r.name, r.kind, r.size) for r in a] == [
        ("1001", "dir", 0), ("1001/1001.0001.pdf", "file", 5), ("1001/1001.0002.PDF", "file", 7),
        ("1001/link.pdf", "link", 0), ("1001/inner.tar", "file", a[4].size), ("../escape.pdf", "file", 3),
        ("/abs.pdf", "file", 4)]
    assert a[1].md5 == hashlib.md5(b"first").hexdigest() and a[0].md5 is None
    assert rows[("b.tar", 0)].md5 == hashlib.md5(b"first, revised").hexdigest()
    for bad in ("t.tar", "h.tar", "j.tar", "g.tar", "e.tar"):
        err = rows[(bad, None)]
        assert err.error and err.name is None and err.size is None
    assert not any(k[0] == "z.tar" for k in rows)


def test_inventory_and_winners(spark, workdir):
    df = archives_df(spark, [("a.tar", GOOD), ("b.tar", LATER), ("t.tar", GOOD[:700]), ("z.tar", b"\0" * 1024)])
    members = untar(df, with_content=True)
    inv = {r.archive: r for r in archive_inventory(df.select("key"), members).collect()}
    assert inv["a.tar"].readable and (inv["a.tar"].members, inv["a.tar"].files, inv["a.tar"].dirs,
                                      inv["a.tar"].links) == (7, 5, 1, 1)
    assert inv["a.tar"].pdf_files == 4 and inv["a.tar"].unsafe_names == 2
    assert not inv["t.tar"].readable and inv["t.tar"].members is None
    assert inv["z.tar"].readable and inv["z.tar"].members == 0 and inv["z.tar"].file_bytes == 0
    files = regular_members(members)
    win = {r.name: r for r in latest_by_key(files.select("name", "archive", "member_index", "content"),
                                           "name", payload=["archive", "member_index", "content"]).collect()}
    assert win["1001/1001.0001.pdf"].archive == "b.tar" and win["1001/1001.0001.pdf"].copies == 2
    status = {r.name: r for r in write_objects(
        latest_by_key(files.select("name", "archive", "member_index", "content"), "name",
                      payload=["archive", "member_index", "content"]).select("name", "content"),
        workdir).collect()}
    assert not status["../escape.pdf"].written and not status["/abs.pdf"].written
    assert status["1001/1001.0001.pdf"].written
    with open(os.path.join(workdir, "1001/1001.0001.pdf"), "rb") as f:
        assert f.read() == b"first, revised"
    assert not os.path.exists(os.path.join(os.path.dirname(workdir), "escape.pdf"))
    leftovers = [n for _, _, names in os.walk(workdir) for n in names if n.endswith(".tmp")]
    assert leftovers == []


def test_decoder_round_trip():
    pages = [["Hello (world) \\ é", "second line"], [], ["third page"]]
    for kwargs in ({}, {"literal": True}, {"compress": True}, {"tj_array": True}):
        got = text_operator_pages(pdf_bytes(pages, **kwargs))
        assert got == ["Hello (world) \\ é\nsecond line\n", "", "third page\n"], kwargs


def test_decoder_rejects_broken_objects():
    good = pdf_bytes([["x"]])
    for bad in (b"", b"<html>error</html>", good[:-10], b"junk" + good, good.replace(b"3 0 obj", b"9 0 obj")):
        try:
            text_operator_pages(bad)
        except PdfError:
            continue
        raise AssertionError(f"accepted {bad[:20]!r}")
    assert text_operator_pages(b"\r\n " + good) == ["x\n"]


def test_pdf_operators(spark):
    pdfs = spark.createDataFrame([
        ("a.pdf", pdf_bytes([["efficient \"it's\"", "b"], ["c"]])),
        ("img.PDF", pdf_bytes([[], []])),
        ("bad.pdf", b"<html>"),
    ], "key string, content binary")
    ext = extract_pages(pdfs)
    rows = sorted((r.key, r.page_no, r.page_text, r.error is None) for r in page_rows(ext).collect())
    assert rows == [("a.pdf", 1, "efficient \"it's\"\nb\n", True), ("a.pdf", 2, "c\n", True),
                    ("bad.pdf", None, None, False), ("img.PDF", 1, "", True), ("img.PDF", 2, "", True)]
    texts = {r.key: r for r in document_text(ext).collect()}
    assert texts["a.pdf"].text == "efficient its\nb\n\fc\n\f" and texts["a.pdf"].text_key == "a.txt"
    assert texts["img.PDF"].text == "\f\f" and not texts["img.PDF"].failed
    assert texts["bad.pdf"].failed and texts["bad.pdf"].text is None
    stats = {r.key: (r.pages, r.empty_pages, r.chars) for r in page_stats(ext).collect()}
    assert stats == {"a.pdf": (2, 0, len("efficient \"it's\"\nb\n") + 2), "img.PDF": (2, 2, 0)}


def test_sparse_members_read_whole(spark):
    # An old-style GNU sparse file of 1 MiB that stores four bytes at its end.
    size = 1 << 20
    info = tarfile.TarInfo("disk.img")
    info.type, info.size = tarfile.GNUTYPE_SPARSE, 4
    header = bytearray(info.tobuf(tarfile.GNU_FORMAT))
    header[386:398], header[398:410] = b"%011o\0" % (size - 4), b"%011o\0" % 4
    header[483:495] = b"%011o\0" % size
    header[148:156] = b" " * 8
    header[148:156] = b"%06o\0 " % sum(header)
    other = tar_bytes([("disk.img", "file", b"again")])
    df = archives_df(spark, [("s.tar", bytes(header) + b"tail".ljust(512, b"\0") + other)])
    rows = sorted(untar(df, with_content=True).collect(), key=lambda r: r.member_index or 0)
    assert [(r.error, r.size) for r in rows] == [(None, size), (None, 5)]
    assert bytes(rows[0].content) == bytes(size - 4) + b"tail"


def test_members_leave_one_at_a_time():
    rows = _member_rows("a.tar", tar_bytes([("x", "file", b"1"), ("y", "file", b"2")]), True)
    assert next(rows)[2] == "x"
    assert next(rows)[-1] == b"2"
