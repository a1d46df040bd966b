"""PDF objects to page texts and cleaned document texts.

``extract_pages`` calls a per-object decoder (see
:mod:`paperlake.operators.pdf_decode`) inside ``mapInArrow`` and returns one
row per object with its page texts as an array, so page rows, joined texts
and statistics all follow without a shuffle.  A decoder failure becomes an
``error`` row instead of failing the job.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.keys import has_extension, swap_extension
from paperlake.functions.text import clean_text
from paperlake.operators.pdf_decode import text_operator_pages

PAGES_SCHEMA = "key string, pages array<string>, error string"


def _extract(carried: list[str]):
    def extract(batches):
        for batch in batches:
            keys = batch.column("key").to_pylist()
            contents = batch.column("content")
            pages, errors = [], []
            for i in range(len(keys)):
                try:
                    pages.append(text_operator_pages(contents[i].as_py()))
                    errors.append(None)
                except Exception as exc:
                    pages.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            arrays = [batch.column(c) for c in carried]
            arrays += [pa.array(keys, pa.string()), pa.array(pages, pa.list_(pa.string())),
                       pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=carried + ["key", "pages", "error"])
    return extract


def extract_pages(pdfs: DataFrame) -> DataFrame:
    """``(..., key, pages, error)`` for each ``(key, content)`` PDF object.

    Columns other than ``key`` and ``content`` are carried through.
    """
    carried = [c for c in pdfs.columns if c not in ("key", "content")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in pdfs.schema.fields if f.name in carried)
    schema = (schema + ", " if schema else "") + PAGES_SCHEMA
    return pdfs.select(*carried, "key", "content").mapInArrow(_extract(carried), schema)


def page_rows(extracted: DataFrame) -> DataFrame:
    """``(key, page_no, page_text, error)``: a row per page, or one per failure."""
    per_page = F.transform("pages", lambda p, i: F.struct(
        (i + 1).cast("int").alias("page_no"), p.alias("page_text")))
    failure = F.array(F.struct(F.lit(None).cast("int").alias("page_no"),
                               F.lit(None).cast("string").alias("page_text")))
    rows = F.when(F.col("error").isNull(), per_page).otherwise(failure)
    return extracted.select("key", F.inline(rows), "error")


def join_pages(pages) -> F.Column:
    """Page texts in order, each followed by a form feed."""
    p = F.col(pages) if isinstance(pages, str) else pages
    return F.array_join(F.transform(p, lambda t: F.concat(t, F.lit("\f"))), "")


def page_stats(extracted: DataFrame) -> DataFrame:
    """``(key, pages, empty_pages, chars)`` per readable PDF."""
    ok = extracted.where(F.col("error").isNull())
    return ok.select(
        "key",
        F.size("pages").cast("long").alias("pages"),
        F.size(F.filter("pages", lambda t: t == "")).cast("long").alias("empty_pages"),
        F.aggregate("pages", F.lit(0).cast("long"), lambda acc, t: acc + F.length(t)).alias("chars"))


def document_text(extracted: DataFrame) -> DataFrame:
    """``(key, text_key, text, failed)``: joined pages, cleaned; null text on failure."""
    failed = F.col("error").isNotNull()
    carried = [c for c in extracted.columns if c not in ("key", "pages", "error")]
    return extracted.select(
        *carried, "key",
        swap_extension("key").alias("text_key"),
        F.when(~failed, clean_text(join_pages("pages"))).alias("text"),
        failed.alias("failed"),
        "error")


def pdf_objects(objects: DataFrame, key: str = "key") -> DataFrame:
    """Objects whose key ends in ``.pdf``, any case."""
    return objects.where(has_extension(key, ".pdf"))
