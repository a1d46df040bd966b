"""Object-arrival notifications: JSON bodies holding a ``Records`` array.

Bodies are parsed with ``try_parse_json`` into a variant and the records cast
to a struct with ``try_variant_get``: a body that is not JSON, or has no
``Records`` array, gives null instead of failing, and a record missing a
field gives null for that field.  Keys are URL-decoded (``+`` is a space,
``%XX`` a byte, bytes read as UTF-8).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS_TYPE = ("array<struct<eventTime: string, eventName: string, "
                "s3: struct<bucket: struct<name: string>, object: struct<key: string>>>>")


def body_json(body="body") -> Column:
    """The body as one JSON value, or null if it isn't one, or if more text follows it."""
    b = F.col(body) if isinstance(body, str) else body
    values = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    return F.when(F.try_variant_get(values, "$[1]", "variant").isNull(), F.try_variant_get(values, "$[0]", "variant"))


def body_records(body="body") -> Column:
    """The ``Records`` array of a body, or null when there is none."""
    return F.try_variant_get(body_json(body), "$.Records", RECORDS_TYPE)


def validation_reason(body="body") -> Column:
    """``invalid_json``, ``no_records``, ``bad_record`` or null for a valid body."""
    records = body_records(body)
    bad = F.exists(records, lambda r: r.isNull() | r["s3"]["bucket"]["name"].isNull()
                   | r["s3"]["object"]["key"].isNull())
    return (F.when(body_json(body).isNull(), F.lit("invalid_json"))
            .when(records.isNull(), F.lit("no_records"))
            .when(bad, F.lit("bad_record")))


def event_records(events: DataFrame) -> DataFrame:
    """One row per record of every parseable message, repeats included.

    Columns: ``message_id, received, record_pos, bucket, key, event_name,
    event_time``.  The parse happens once per row, inside one projection.
    """
    parsed = events.select("message_id", "received", body_records("body").alias("records"))
    exploded = parsed.select("message_id", "received", F.posexplode("records").alias("pos", "r"))
    return exploded.select(
        "message_id", "received",
        F.col("pos").cast("int").alias("record_pos"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.try_url_decode(F.col("r.s3.object.key")).alias("key"),
        F.col("r.eventName").alias("event_name"),
        F.try_to_timestamp(F.col("r.eventTime")).alias("event_time"))


def created(records: DataFrame) -> DataFrame:
    """Records of object creation (``ObjectCreated:*``)."""
    return records.where(F.col("event_name").startswith("ObjectCreated:"))
