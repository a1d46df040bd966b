"""The trail of every archive, on built inputs and against the jobs that it sums up."""

from __future__ import annotations

from paperlake.plans import ingest, streams
from paperlake.plans.audit import ingest_audit
from tests.builders import pdf_bytes, tar_bytes


def test_states_of_archives(spark, workdir):
    good, bad = pdf_bytes([["text"]]), b"no pdf"
    stored = {
        "pdf/done.tar": tar_bytes([("a.pdf", "file", good), ("b.PDF", "file", good), ("c.txt", "file", bad),
                                   ("../d.pdf", "file", bad), ("e.pdf", "symlink", b"a.pdf")]),
        "pdf/partial.tar": tar_bytes([("a.pdf", "file", good), ("a.pdf", "file", bad)]),
        "pdf/empty.tar": b"\0" * 10240,
        "pdf/broken.tar": b"not an archive",
        "pdf/UPPER.TAR": tar_bytes([("a.pdf", "file", good)]),
    }
    listed = ["pdf/done.tar", "pdf/done.tar", "pdf/gone.tar", "pdf/broken.tar", "pdf/UPPER.TAR", "pdf/readme.txt"]
    lines = [f"2020-01-01 10:00:00    1.5 MiB {k}" for k in listed] + ["", "Total Objects: 6"]
    spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(f"{workdir}/listing_lines.parquet")
    spark.createDataFrame(list(stored.items()), "key string, content binary").write.parquet(f"{workdir}/archives.parquet")
    assert {tuple(r) for r in ingest_audit(spark, workdir).collect()} == {
        ("pdf/done.tar", True, True, 2, 0, "done"),
        ("pdf/partial.tar", False, True, 2, 1, "partial"),
        ("pdf/empty.tar", False, True, 0, 0, "done"),
        ("pdf/broken.tar", True, True, None, None, "unreadable"),
        ("pdf/gone.tar", True, False, None, None, "missing"),
        ("pdf/UPPER.TAR", False, True, 1, 0, "done"),
    }


def test_audit_agrees_with_the_ingest(spark, sf001):
    rows = {r.key: r for r in ingest_audit(spark, sf001).collect()}
    readable = {r.archive: r.readable for r in ingest.archive_inventory_job(spark, sf001).collect()}
    assert {k for k, r in rows.items() if r.landed} == set(readable)
    assert all((rows[k].state != "unreadable") == ok for k, ok in readable.items())
    assert all(r.listed or r.landed for r in rows.values())
    converted = streams.stream_ingest(spark, sf001).where("source is not null").collect()
    for key in (k for k, ok in readable.items() if ok):
        failures = [r.failed for r in converted if r.source == key]
        assert (rows[key].pdfs, rows[key].failed) == (len(failures), sum(failures))
