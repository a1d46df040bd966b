"""Notification parsing and validation; CSV export and object copies."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from paperlake.functions.events import event_records, validation_reason
from paperlake.operators.sinks import copy_objects, export_text_csv, read_text_csv

# Notification bodies below are made up for the test.
GOOD = ('{"Records":[{"eventTime":"2019-01-05T01:57:36.658Z","eventName":"ObjectCreated:Put",'
        '"s3":{"bucket":{"name":"b1"},"object":{"key":"a+b%3D.pdf"}}},'
        '{"eventName":"ObjectRemoved:Delete","s3":{"bucket":{"name":"b1"},"object":{"key":"c%C3%A9.pdf"}}}]}')
NO_KEY = '{"Records":[{"eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b1"},"object":{}}}]}'


def events_df(spark):
    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([
        ("m1", t, GOOD), ("m1", t, GOOD), ("m2", t, '{"Records":[{"eventTime":"2019'),
        ("m3", t, '{"test":true}'), ("m4", t, NO_KEY), ("m5", t, '{"Records":[]}'),
    ], "message_id string, received timestamp, body string")


def test_event_records(spark):
    rows = sorted(tuple(r) for r in event_records(events_df(spark))
                  .select("message_id", "record_pos", "bucket", "key", "event_name", "event_time").collect())
    t0 = dt.datetime(2019, 1, 5, 1, 57, 36, 658000)
    assert rows == [("m1", 0, "b1", "a b=.pdf", "ObjectCreated:Put", t0),
                    ("m1", 0, "b1", "a b=.pdf", "ObjectCreated:Put", t0),
                    ("m1", 1, "b1", "cé.pdf", "ObjectRemoved:Delete", None),
                    ("m1", 1, "b1", "cé.pdf", "ObjectRemoved:Delete", None),
                    ("m4", 0, "b1", None, "ObjectCreated:Put", None)]


def test_validation_reasons(spark):
    got = {r.message_id: r.reason for r in events_df(spark)
           .select("message_id", validation_reason("body").alias("reason")).collect()}
    assert got == {"m1": None, "m2": "invalid_json", "m3": "no_records", "m4": "bad_record", "m5": None}


def test_csv_round_trip(spark, workdir):
    texts = [("k1", ' lead and trail \n'), ("k2", 'say "hi", then\n\n\fpage'), ("k3", ""),
             ("k,4", "tab\there\r\nCRLF")]
    df = spark.createDataFrame(texts, "key string, text string")
    dest = os.path.join(workdir, "csv")
    export_text_csv(df, dest)
    back = sorted(tuple(r) for r in read_text_csv(spark, dest).collect())
    assert back == sorted(texts)
    raw = "".join(open(os.path.join(dest, f), encoding="utf-8").read()
                  for f in sorted(os.listdir(dest)) if f.endswith(".csv"))
    assert '"say ""hi"", then' in raw and '"k1"," lead and trail ' in raw


def test_copy_objects_status(spark, workdir):
    manifest = spark.createDataFrame([("a", "m/a", b"abc"), ("b", "../x", b"zz"), ("c", "m/c", None)],
                                     "key string, dest_key string, content binary")
    got = {r.key: (r.bytes, r.ok) for r in copy_objects(manifest, workdir).collect()}
    assert got == {"a": (3, True), "b": (None, False), "c": (None, False)}
    with open(os.path.join(workdir, "m/a"), "rb") as f:
        assert hashlib.md5(f.read()).hexdigest() == hashlib.md5(b"abc").hexdigest()
    again = {r.key: (r.bytes, r.ok) for r in copy_objects(manifest, workdir).collect()}
    assert again == got
    assert sorted(os.listdir(os.path.join(workdir, "m"))) == ["a"]


def test_write_text_files_utf8(spark, workdir):
    from paperlake.operators.sinks import write_text_files

    texts = spark.createDataFrame([("a/x.txt", "ünïcode\ftext\n"), ("b.txt", None), ("../c.txt", "no")],
                                  "text_key string, text string")
    status = {r.name: r.written for r in write_text_files(texts, workdir).collect()}
    assert status == {"a/x.txt": True, "../c.txt": False}
    with open(os.path.join(workdir, "a/x.txt"), "rb") as f:
        assert f.read() == "ünïcode\ftext\n".encode("utf-8")


def test_text_after_the_json_makes_a_body_invalid(spark):
    from paperlake.functions.events import validation_reason

    bodies = [('{"Records": []}',), ('{"Records": []} junk',), ('{"Records": []}, 1',), ("",), (None,)]
    rows = spark.createDataFrame(bodies, "body string").select(validation_reason("body").alias("reason")).collect()
    assert [r.reason for r in rows] == [None] + ["invalid_json"] * 4


def test_spark_names_of_s3_schemes():
    from paperlake.files import arrow_uri

    assert [arrow_uri(f"{s}://b/k") for s in ("s3a", "s3n", "s3", "hdfs")] == ["s3://b/k"] * 3 + ["hdfs://b/k"]


def test_names_of_250_bytes_are_written(spark, workdir):
    from paperlake.operators.sinks import write_objects

    rows = spark.createDataFrame([("n" * 250, bytearray(b"x"))], "name string, content binary")
    assert [r.written for r in write_objects(rows, workdir).collect()] == [True]
