"""A trigram language model in Elias-Fano tries, trained and applied with Spark.

The words of the training texts are ranked by their 64-bit hash.  Every pair of
neighbouring words belongs to one of many tries, chosen by a hash of the pair,
so that the pairs of a frequent word are spread over all of them.  A trie has
three levels: words, the words that follow each of them, and the words that
follow each such pair.  Rising pointers in Elias-Fano code tell where a node's
successors begin and end on the next level, and only that range is searched.
Probabilities and back-off weights are stored as one byte each.

All levels are NumPy files in a shared folder; tasks map them into memory and
look up a batch of texts at a time.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.files import filesystem
from paperlake.llm import elias_fano
from paperlake.llm.store import written
from paperlake.llm.words import mix, word_hashes
from paperlake.session import scratch_path

# Stands for the end of a text, and so also for what comes before its first word.
END = np.uint64(0x8000000000000001)
DISCOUNT = 0.75
_STEPS = 16.0  # quantised log10 values are sixteenths, from 0 down to -15.9
_RESTORED = 10.0 ** (np.arange(256) / -_STEPS)
_TRIE_TOKENS = 2_000_000  # training tokens for each trie, which one task sorts in memory


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end per text, and where each text's tokens begin."""
    words, first = word_hashes(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _parts(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Store arrays as NumPy files under a fresh name."""
    store, base = filesystem(folder)
    name = uuid.uuid4().hex
    for key, values in arrays.items():
        with store.open_output_stream(f"{base}/{name}.{key}") as out:
            head = io.BytesIO()
            np.lib.format.write_array_header_1_0(head, np.lib.format.header_data_from_array_1_0(values))
            out.write(head.getvalue())
            out.write(np.ascontiguousarray(values).data.cast("B") if len(values) else b"")
    return f"{folder}/{name}"


def _load(name: str, keys: list[str]) -> dict[str, np.ndarray]:
    """Arrays of a shard, mapped where the folder is a local or mounted one."""
    store, base = filesystem(name)
    if isinstance(store, fs.LocalFileSystem):
        return {k: np.asarray(np.load(f"{base}.{k}", mmap_mode="r")) for k in keys}
    return {k: np.load(io.BytesIO(store.open_input_stream(f"{base}.{k}").readall())) for k in keys}


class _Counts:
    """Sorted keys with their counts, in shards cut by ranges of keys."""

    def __init__(self, shards: list[dict]):
        self.begins = np.array([s["first"] for s in shards], np.int64)
        self.bases = np.array([s["base"] for s in shards], np.int64)
        self.shards = [_load(s["file"], ["keys", "counts"]) for s in shards]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (-1 if unknown) and count of each key; ``keys`` must be sorted."""
        ranks, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        cuts = np.searchsorted(keys, self.begins).tolist() + [len(keys)]
        for shard, base, a, b in zip(self.shards, self.bases, cuts, cuts[1:]):
            if a < b:
                at = np.minimum(np.searchsorted(shard["keys"], keys[a:b]), len(shard["keys"]) - 1)
                known = shard["keys"][at] == keys[a:b]
                ranks[a:b] = np.where(known, at + base, -1)
                counts[a:b] = np.where(known, shard["counts"][at], 0)
        return ranks, counts

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """Counts by rank; ``ranks`` must be sorted."""
        cuts = np.searchsorted(ranks, self.bases).tolist() + [len(ranks)]
        found = [shard["counts"][ranks[a:b] - base]
                 for shard, base, a, b in zip(self.shards, self.bases, cuts, cuts[1:])]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with one more end before each text, and where each text begins."""
    tokens, first = _tokens(texts)
    return np.insert(tokens, first[:-1], END), first + np.arange(len(first))


def _neighbours(ranks: np.ndarray, first: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranks before and after each token; ``edge`` stands outside of a text."""
    before, after = np.roll(ranks, 1), np.roll(ranks, -1)
    before[first[:-1]] = edge
    after[first[1:] - 1] = edge
    return before, after


def _trie_of(pairs: np.ndarray, tries: int) -> np.ndarray:
    return (mix(pairs.view(np.uint64)) % np.uint64(tries)).astype(np.int64)


def _summed(pairs: np.ndarray, after: np.ndarray, counts: np.ndarray, edge: int) -> tuple[np.ndarray, ...]:
    """Distinct ``(pair, next word)`` in order, with the sums of their counts."""
    unique, place = np.unique(pairs, return_inverse=True)
    keys = place * (edge + 1) + after
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    place, after = np.divmod(keys[at], edge + 1)
    return unique[place], after, np.add.reduceat(counts[order], at)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = np.unique(_tokens(batch.column(0))[0].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])


def _packed(arrays: list[np.ndarray]) -> bytes:
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["pair", "after", "n"])
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _count_triples(batches: Iterator[pa.RecordBatch], shards: list[dict], edge: int,
                   tries: int) -> Iterator[pa.RecordBatch]:
    """One row for each trie and some texts: their word triples with counts, packed."""
    words = _Counts(shards)
    for whole in batches:
        for batch in _parts(whole):
            tokens, first = _padded(batch.column(0))
            unique, back = np.unique(tokens.view(np.int64), return_inverse=True)
            ranks = words.find(unique)[0][back]
            before, after = _neighbours(ranks, first, edge)
            found = _summed(before * (edge + 1) + ranks, after, np.ones(len(ranks), np.int64), edge)
            trie = _trie_of(found[0], tries)
            order = np.argsort(trie, kind="stable")
            numbers, at = np.unique(trie[order], return_index=True)
            rows = [_packed([x[chosen] for x in found]) for chosen in np.split(order, at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(rows, pa.binary())], names=["trie", "triples"])


def _write_counts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    found = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if found:
        keys, counts = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_pylist([{"file": _save(folder, {"keys": keys, "counts": counts}),
                                           "first": int(keys[0]), "size": len(keys), "total": int(counts.sum())}])


def _quantised(shares: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-_STEPS * np.log10(shares)), 0, 255).astype(np.uint8)


def _coded(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    return {f"{name}_{key}": part for key, part in elias_fano.encode(values).items()}


_CODE = ["low", "high", "ones"]
_TRIE = ["words", "seconds", "shares", "weights", "thirds", "third_shares",
         *(f"{name}_{key}" for name in ("second_starts", "third_starts") for key in _CODE)]


def _write_trie(batches: Iterator[pa.RecordBatch], folder: str, shards: list[dict], edge: int) -> Iterator[pa.RecordBatch]:
    """Store one trie; returns its file, and how many successors it holds of each word."""
    rows = [(number, pa.ipc.open_stream(triples.as_buffer()).read_all())
            for b in batches for number, triples in zip(b.column(0).to_pylist(), b.column(1))]
    if not rows:
        return
    pairs, after, counts = _summed(*(np.concatenate([t[name].to_numpy() for _, t in rows])
                                     for name in ("pair", "after", "n")), edge)
    nodes, at = np.unique(pairs, return_index=True)
    inside = after < edge
    followed = np.add.reduceat(np.where(inside, counts, 0), at)
    kinds = np.add.reduceat(inside.astype(np.int64), at)
    before, seconds = np.divmod(nodes, edge + 1)
    words, begins, spread = np.unique(before, return_index=True, return_counts=True)
    inner = words < edge  # the outside of a text is a context, but has no probabilities
    totals = np.ones(len(words), np.int64)
    totals[inner] = _Counts(shards).at(words[inner])
    rank = np.min_scalar_type(edge)
    trie = {"words": words, "seconds": seconds.astype(rank), "thirds": after[inside].astype(rank),
            "shares": _quantised((np.add.reduceat(counts, at) - DISCOUNT) / np.repeat(totals, spread)),
            "weights": _quantised(np.where(kinds > 0, DISCOUNT * kinds / np.maximum(followed, 1), 1.0)),
            "third_shares": _quantised((counts - DISCOUNT)[inside] / np.repeat(followed, kinds))}
    trie |= _coded("second_starts", np.append(begins, len(nodes)))
    trie |= _coded("third_starts", np.concatenate([[0], np.cumsum(kinds)]))
    yield pa.RecordBatch.from_arrays(
        [pa.array([_save(folder, trie)] + [None] * len(words[inner]), pa.string()),
         pa.array(np.concatenate([[rows[0][0]], words[inner]])), pa.array(np.concatenate([[0], spread[inner]]))],
        names=["file", "key", "n"])


_SHARD = "file string, first bigint, size bigint, total bigint"


def _shards(counts: DataFrame, folder: str, name: str) -> list[dict]:
    """Write sorted ranges of ``(key, n)`` as files; returns one entry per file in order."""
    files = written(counts.repartitionByRange("key").sortWithinPartitions("key")
                    .mapInArrow(lambda b: _write_counts(b, folder), _SHARD), name)
    found = [r.asDict() for r in files.orderBy("first").collect()]
    base = 0
    for shard in found:
        shard["base"] = base
        base += shard["size"]
    return found


def train(texts: DataFrame, text_col: str = "text") -> dict:
    """Fit the model on a column of texts; returns the list of its files.

    Smoothing is absolute discounting from word triples to pairs to add-one
    single words.  Every text counts, whole.  Triples are counted for each batch
    before they are shuffled, so a task gets a frequent pair once per batch and
    next word.  Null and empty texts are an end each.
    """
    spark = texts.sparkSession
    folder = scratch_path(spark, "language-model")
    store, base = filesystem(folder)
    store.create_dir(base, recursive=True)
    texts = texts.select(text_col)
    counts = texts.mapInArrow(_count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    words = _shards(counts, folder, "words")
    edge, tokens = sum(s["size"] for s in words), sum(s["total"] for s in words)
    tries = tokens // _TRIE_TOKENS + 1
    triples = texts.mapInArrow(lambda b: _count_triples(b, words, edge, tries), "trie bigint, triples binary")
    made = written(triples.repartitionById(tries, F.col("trie").cast("int"))
                   .mapInArrow(lambda b: _write_trie(b, folder, words, edge), "file string, key bigint, n bigint"), "tries")
    files = {r.key: r.file for r in made.where("file is not null").collect()}
    kinds = made.where("file is null").groupBy("key").agg(F.sum("n").alias("n"))
    return {"words": words, "successors": _shards(kinds, folder, "successors"), "tries": files, "n_tries": tries,
            "size": edge, "tokens": tokens}


def _search(ids: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted id stands in its own sorted range of ``ids``, or -1."""
    result = np.full(len(wanted), -1, np.int64)
    left = np.flatnonzero(begin < end)
    begin, end, wanted = begin[left], end[left], wanted[left]
    while len(left):
        middle = (begin + end) >> 1
        value = ids[middle]
        hit = value == wanted
        result[left[hit]] = middle[hit]
        less = value < wanted
        begin, end = np.where(less, middle + 1, begin), np.where(less, end, middle)
        on = ~hit & (begin < end)
        left, begin, end, wanted = left[on], begin[on], end[on], wanted[on]
    return result


def _successors(trie: dict, level: str, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    code = {key: trie[f"{level}_{key}"] for key in _CODE}
    return elias_fano.at(code, nodes), elias_fano.at(code, nodes + 1)


def _look_up(tries: dict[int, dict], n_tries: int, before: np.ndarray, ranks: np.ndarray, after: np.ndarray,
             edge: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair ``(before, rank)``: its share, its back-off weight, and the share of what comes after it."""
    shares, weights, next_shares = np.zeros(len(ranks)), np.ones(len(ranks)), np.zeros(len(ranks))
    known = np.flatnonzero((before >= 0) & (ranks >= 0))
    number = _trie_of(before[known] * (edge + 1) + ranks[known], n_tries)
    order = np.argsort(number, kind="stable")
    numbers, at = np.unique(number[order], return_index=True)
    for one, part in zip(numbers.tolist(), np.split(order, at[1:])):
        if one not in tries:
            continue
        trie, chosen = tries[one], known[part]
        word = np.minimum(np.searchsorted(trie["words"], before[chosen]), len(trie["words"]) - 1)
        there = trie["words"][word] == before[chosen]
        chosen, word = chosen[there], word[there]
        node = _search(trie["seconds"], *_successors(trie, "second_starts", word), ranks[chosen])
        chosen, node = chosen[node >= 0], node[node >= 0]
        shares[chosen] = _RESTORED[trie["shares"][node]]
        weights[chosen] = _RESTORED[trie["weights"][node]]
        third = _search(trie["thirds"], *_successors(trie, "third_starts", node), after[chosen])
        next_shares[chosen[third >= 0]] = _RESTORED[trie["third_shares"][third[third >= 0]]]
    return shares, weights, next_shares


def _score(batches: Iterator[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    words, successors, edge = _Counts(model["words"]), _Counts(model["successors"]), model["size"]
    tries = {number: _load(file, _TRIE) for number, file in model["tries"].items()}
    for whole in batches:
        for batch in _parts(whole):
            tokens, first = _padded(batch.column(1))
            unique, back = np.unique(tokens.view(np.int64), return_inverse=True)
            rank, count = words.find(unique)
            weight = np.ones(len(unique))
            known = rank >= 0
            weight[known] = DISCOUNT * successors.find(rank[known])[1] / count[known]
            below = ((count + 1) / (model["tokens"] + edge + 1))[back]
            ranks = rank[back]
            before, after = _neighbours(ranks, first, edge)
            shares, weights, next_shares = _look_up(tries, model["n_tries"], before, ranks, after, edge)
            pair = shares + np.roll(weight[back], 1) * below
            full = np.roll(next_shares, 1) + np.roll(weights, 1) * pair
            sums = [np.add.reduceat(np.delete(x, first[:-1]), first[:-1] - np.arange(batch.num_rows))
                    for x in ((count > 0).astype(np.int64)[back], np.log10(below), np.log10(full))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first) - 1), *map(pa.array, sums)],
                                             names=["id", "n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` of every row of ``docs``.

    Scores are log10 probabilities of whole texts with their end: by add-one
    unigrams, and by the model.  Null and empty texts are scored as an end
    alone; null and repeated ids and other columns make no difference.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda b: _score(b, model), f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    ).withColumnRenamed("id", id_col)
