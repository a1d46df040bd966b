"""Streams equal their batch jobs across stops, restarts and arrival order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paperlake.operators.archive import regular_members, unsafe_member_name, untar
from paperlake.plans import events as ev_jobs
from paperlake.plans import text_corpus
from paperlake.plans.config import TEXT_ROOT, setting
from paperlake.streaming import events as sev
from paperlake.streaming import features as sft
from paperlake.streaming import ingest as sin
from paperlake.streaming.versions import Publisher, read_published
from tests.helpers import assert_same_rows, spark_rows


def land(src: str, landing: str, name: str, parts: list[tuple[int, int]], upto: int) -> None:
    """Copy row slices of a table into the landing folder as separate files."""
    table = pq.read_table(src)
    os.makedirs(landing, exist_ok=True)
    for i, (lo, hi) in enumerate(parts[:upto]):
        path = os.path.join(landing, f"{name}-{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(lo, hi - lo), path)


def halves(n: int, k: int = 2) -> list[tuple[int, int]]:
    step = max(1, -(-n // k))
    return [(i, min(n, i + step)) for i in range(0, n, step)]


def test_stream_untar_restart(spark, sf001, workdir):
    src = os.path.join(sf001, "archives.parquet")
    parts = halves(pq.read_metadata(src).num_rows)
    landing, dest, ckpt = f"{workdir}/land", f"{workdir}/out", f"{workdir}/ckpt"
    land(src, landing, "archives", parts, 1)
    sin.stream_untar(spark, landing, "archives-*.parquet", dest, ckpt)
    first = sin.read_rows(spark, dest).count()
    land(src, landing, "archives", parts, len(parts))
    sin.stream_untar(spark, landing, "archives-*.parquet", dest, ckpt)
    sin.stream_untar(spark, landing, "archives-*.parquet", dest, ckpt)
    rows = sin.read_rows(spark, dest).select("archive", "member_index", "name", "size", "md5")
    batch = (regular_members(untar(spark.read.parquet(src))).where(~unsafe_member_name("name"))
             .select("archive", "member_index", "name", "size", "md5"))
    assert 0 < first < rows.count()
    assert_same_rows(spark_rows(rows), spark_rows(batch))


def test_readers_find_the_newest_complete_version(spark, workdir):
    dest = workdir + "/table"
    with pytest.raises(FileNotFoundError):
        read_published(spark, dest)
    publisher = Publisher(dest, keep=2)
    publisher.publish(spark.range(3))
    begun = read_published(spark, dest)
    second = publisher.publish(spark.range(5))
    assert begun.count() == 3 and read_published(spark, dest).count() == 5
    os.remove(f"{dest}/version={second}/_SUCCESS")  # as if its writer had been lost
    assert read_published(spark, dest).count() == 3
    assert Publisher(dest).publish(spark.range(7)) > second and read_published(spark, dest).count() == 7
    publisher.publish(spark.range(9))
    assert sorted(os.listdir(dest)) == ["version=2", "version=3", "version=4"]


def test_stream_doc_freq_restart(spark, sf001, workdir):
    src = os.path.join(sf001, "text_files.parquet")
    parts = halves(pq.read_metadata(src).num_rows, 3)
    landing, dest, ckpt = f"{workdir}/land", f"{workdir}/table", f"{workdir}/ckpt"
    root = setting(spark, TEXT_ROOT)
    for upto in (1, 3):
        land(src, landing, "text_files", parts, upto)
        sft.stream_doc_freq(spark, landing, "text_files-*.parquet", root, dest, ckpt, max_files_per_trigger=1)
    streamed = sft.idf_from_frequencies(read_published(spark, dest))
    assert_same_rows(spark_rows(streamed), spark_rows(text_corpus.fit_idf_job(spark, sf001)))


def test_stream_event_keys_once(spark, sf001, workdir):
    src = os.path.join(sf001, "object_events.parquet")
    parts = halves(pq.read_metadata(src).num_rows, 2)
    landing, dest, ckpt = f"{workdir}/land", f"{workdir}/out", f"{workdir}/ckpt"
    for upto in (1, 2):
        land(src, landing, "object_events", parts, upto)
        sev.stream_event_keys(spark, landing, "object_events-*.parquet", dest, ckpt)
    rows = sev.read_event_keys(spark, dest)
    batch = (ev_jobs.event_keys(spark, sf001)
             .groupBy("message_id", "record_pos")
             .agg(F.min_by(F.struct("bucket", "key", "event_name", "event_time"), "received").alias("r"),
                  F.min("received").alias("first_received"))
             .select("message_id", "record_pos", "r.bucket", "r.key", "r.event_name", "r.event_time",
                     "first_received"))
    assert rows.groupBy("message_id", "record_pos").count().where("count > 1").count() == 0
    assert_same_rows(spark_rows(rows.select(*batch.columns)), spark_rows(batch))


def test_stream_ingest_restart(spark, sf001, workdir):
    arch_src = os.path.join(sf001, "archives.parquet")
    pdf_src = os.path.join(sf001, "loose_pdfs.parquet")
    arch_parts = halves(pq.read_metadata(arch_src).num_rows)
    pdf_parts = halves(pq.read_metadata(pdf_src).num_rows)
    landing, dest, ckpt = f"{workdir}/land", f"{workdir}/out", f"{workdir}/ckpt"
    for upto in (1, 2):
        land(arch_src, landing, "archives", arch_parts, upto)
        land(pdf_src, landing, "loose_pdfs", pdf_parts, upto)
        sin.stream_ingest(spark, landing, "archives-*.parquet", landing, "loose_pdfs-*.parquet", dest, ckpt)
    rows = sin.read_rows(spark, dest).select("source", "member_index", "key", "text", "failed")
    once = f"{workdir}/once"
    sin.stream_ingest(spark, os.path.dirname(arch_src), "archives.parquet", os.path.dirname(pdf_src),
                      "loose_pdfs.parquet", once, f"{workdir}/ckpt-once")
    whole = sin.read_rows(spark, once).select("source", "member_index", "key", "text", "failed")
    assert_same_rows(spark_rows(rows), spark_rows(whole))
    assert rows.where(F.col("source").isNotNull()).count() > 0


@pytest.mark.parametrize("job, table", [("stream_event_keys", "object_events"), ("stream_untar", "archives"),
                                        ("stream_doc_freq", "text_files"), ("stream_pdf_text", "loose_pdfs")])
def test_a_folder_of_part_files_streams_like_one_file(spark, sf0001, workdir, job, table):
    from paperlake.plans import streams

    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{workdir}/{table}.parquet")
    run = getattr(streams, job)
    assert spark_rows(run(spark, workdir)) == spark_rows(run(spark, sf0001))


def test_redelivery_processed_first_keeps_the_earliest_receipt(spark, workdir):
    # The notification is made up for the test.
    body = '{"Records":[{"eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b"},"object":{"key":"k.pdf"}}}]}'
    landing, dest, ckpt = f"{workdir}/land", f"{workdir}/out", f"{workdir}/ckpt"
    for day in (9, 2, 5):
        spark.createDataFrame([("m", dt.datetime(2020, 1, day), body)],
                              "message_id string, received timestamp, body string") \
            .coalesce(1).write.mode("append").parquet(landing)
        sev.stream_event_keys(spark, landing, "*.parquet", dest, ckpt)
    rows = sev.read_event_keys(spark, dest).collect()
    assert [(r.key, r.first_received) for r in rows] == [("k.pdf", dt.datetime(2020, 1, 2))]
