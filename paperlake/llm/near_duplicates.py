"""Near-duplicate documents by circulant MinHash with exact verification.

Documents are sets of five-word shingles.  Two permutations make all
signature coordinates: one scatters shingles over a ring of positions, the
other, shifted by one position for each coordinate, ranks them (C-MinHash).
Bands of coordinates propose candidates, and every link that counts is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.components import connected_components
from paperlake.llm.store import written
from paperlake.llm.words import mix, runs, whole, word_hashes

SHINGLE_WORDS = 5
BANDS = 24
ROWS = 3
_RING = 1 << 20
_SIGNATURE = "id {id}, shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def _rank_windows(coordinates: int) -> np.ndarray:
    """Row ``p`` holds the ranks of ring position ``p`` under every shift."""
    ranks = np.random.Generator(np.random.PCG64(7)).permutation(_RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(
        np.concatenate([ranks, ranks[:coordinates - 1]]), coordinates)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; fewer than five words make one."""
    hashes, first = word_hashes(texts)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs(hashes[a:b], SHINGLE_WORDS))
        elif b > a:
            yield np.array([whole(hashes[a:b])], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    positions = (mix(shingles + np.uint64(1)) >> np.uint64(44)).astype(np.int64)
    least = ranks[positions[0]].copy()
    for k in range(0, len(positions), 4096):
        np.minimum(least, ranks[positions[k:k + 4096]].min(axis=0), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    ranks = _rank_windows(bands * rows)
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
    factors = mix(np.arange(100, 100 + rows, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        sizes, digests, keys = [], np.zeros((batch.num_rows, 2), np.uint64), []
        for i, shingles in enumerate(_shingle_sets(batch.column(1))):
            sizes.append(len(shingles))
            if len(shingles):
                digests[i] = shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)
                least = _signature(shingles, ranks).astype(np.uint64).reshape(bands, rows)
                keys.append(mix((least * factors).sum(axis=1, dtype=np.uint64) + salt).view(np.int64))
            else:
                keys.append(np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests[:, 0].view(np.int64)),
             pa.array(digests[:, 1].view(np.int64)), pa.ListArray.from_arrays(ends, flat)],
            names=["id", "shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            sets = list(_shingle_sets(part.column(1)))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))],
                names=["id", "grams"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough.

    ``b`` may be a text with very many partners: its set joins last, where
    Spark can split a large partition, and is never shuffled per pair.
    """
    a = sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a"))
    b = sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", common.alias("n"), (F.size("grams_a") + F.size("grams_b")).alias("total"))
            .where(F.col("n") * 100 >= (F.col("total") - F.col("n")) * percent).select("a", "b"))


def _sharing_rare_shingles(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different parts that can still be similar enough.

    Similar sets, sorted from the rarest shingle to the most frequent one, have
    an early shingle in common.  Edited copies of one text share its frequent
    shingles but seldom their rare ones, so few of their pairs come up.
    """
    grams = left.select("id").join(sets, "id").select("id", F.explode("grams").alias("gram"))
    ranked = (grams.join(grams.groupBy("gram").agg(F.count("*").alias("n")), "gram")
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams")))
    early = F.slice("grams", 1, F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1)
    early = written(left.join(ranked, "id").select("id", "size", "part", "outer", F.posexplode(early).alias("at", "gram"))
                    .where("gram.n > 1").select("id", "part", "outer", "size", (F.col("size") - F.col("at")).alias("rest"),
                                                "gram.gram"), "rare_shingles")
    x, y = early.where("outer").alias("x"), early.alias("y")
    possible = (F.least("x.rest", "y.rest") * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent)
    return (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.part") != F.col("y.part"))
                   & (~F.col("y.outer") | (F.col("x.id") < F.col("y.id"))) & possible)
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents with a Jaccard similarity of at least ``percent`` are linked;
    ``component_id`` is the smallest id that links reach, and the document
    with that id is kept.  Words are compared with A-Z as a-z.

    Texts with equal sets are one class from the start, however many there
    are.  Within a band's bucket every class is compared with the bucket's
    most typical class, which settles large groups of edited copies in one
    comparison a member.  Classes of a bucket that are still apart are then
    compared with those that share one of their rarest shingles, which finds
    every similar pair among them.

    Null, empty and white-space texts have no shingles and stay alone.  Rows
    with the same id count as one document if their texts are equal.  A null
    id stays a row of its own result and is never another row's component.
    Other columns of ``docs`` are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signatures = written(texts.mapInArrow(lambda b: _signatures(b, bands, rows),
                                          _SIGNATURE.format(id=id_type)), "signatures")
    classes = (signatures.where("shingles > 0 and id is not null").groupBy("set_a", "set_b")
               .agg(F.min("id").alias("id"), F.first("shingles").alias("size"), F.first("bands").alias("bands")))
    members = classes.select("id", "size", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(members.join(shared, ["band", "key"]).select("band", "key", "id", "size"), "buckets")

    wanted = texts.join(members.select("id").distinct(), "id")
    sets = written(wanted.mapInArrow(_sets, f"id {id_type}, grams array<bigint>").dropDuplicates(["id"]), "sets")
    grams = sets.select("id", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("n"), F.min("id").alias("only"))
    lone = common.where("n = 1").groupBy(F.col("only").alias("id")).agg(F.count("*").alias("lone"))
    members = written(members.join(lone, "id", "left").select(
        "band", "key", "id", "size", (F.col("size") - F.coalesce("lone", F.lit(0))).alias("seen")), "members")

    typical = members.groupBy("band", "key").agg(
        F.max_by("id", F.struct(F.col("seen") / F.col("size"), F.xxhash64("id"))).alias("b"))
    stars = (members.join(typical, ["band", "key"]).where("id != b")
             .select(F.col("id").alias("a"), "b").distinct())
    links = written(_confirmed(stars, sets, percent), "links")
    found = written(connected_components(links), "found")

    placed = (members.join(found, members["id"] == found["node"], "left")
              .select("band", "key", "id", "size", "seen", F.coalesce("component", "id").alias("part")))
    sizes = placed.groupBy("band", "key", "part").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("band", "key").agg(F.max_by("part", F.struct("n", "part")).alias("main"),
                                            F.count("*").alias("parts")).where("parts > 1"))
    left = (placed.join(main, ["band", "key"]).where(F.col("seen") * 100 >= F.col("size") * percent)
            .groupBy("id", "size", "part").agg(F.max(F.col("part") != F.col("main")).alias("outer")))
    apart = _sharing_rare_shingles(written(left, "apart"), sets, percent)
    more = _confirmed(apart.join(stars, ["a", "b"], "left_anti"), sets, percent)
    stars = found.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))

    components = connected_components(written(stars.unionByName(more), "links"))
    classes = (classes.join(components, classes["id"] == components["node"], "left")
               .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    alone = F.col("shingles") == 0
    component = F.when(alone, F.col("id")).otherwise(F.coalesce("component", "id"))
    return (signatures.drop("bands").join(classes, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), F.col("shingles").alias("n_shingles"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
