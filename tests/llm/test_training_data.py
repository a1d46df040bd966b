"""Training-data operators against brute force, on small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paperlake.llm import elias_fano, language_model
from paperlake.llm.encoding import TextEncoder, tokenizer_path
from paperlake.llm.leaks import leaks
from paperlake.llm.main_text import extract_main_text, main_text
from paperlake.llm.near_duplicates import near_duplicates
from paperlake.llm.outliers import outliers
from paperlake.llm.packing import pack
from paperlake.llm.repeated_bytes import without_repeated_bytes
from paperlake.llm.repeated_sentences import without_repeated_sentences
from paperlake.llm.store import written
from paperlake.llm.token_files import read_token_files, write_token_files
from paperlake.llm.weak_labels import classify, posteriors, train

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int, rng: random.Random) -> str:
    words = [rng.choice(WORDS) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, n, 9)) + "."


def corpus() -> list[tuple]:
    """Rows of prose with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(11)
    texts = [prose(rng.randint(60, 160), rng) for _ in range(30)]
    texts += [texts[3], texts[3], texts[4].upper(), texts[5] + " one two", "new start " + texts[6]]
    texts += [prose(40, rng) + "\n" + texts[7][:400] + "\n" + prose(40, rng)]
    texts += [None, "", " \n\t ", "word", "word", "a b c", "é" * 70, "é" * 70, "x" * 5000, "same " * 3000]
    return [(i, t, "en", f"s{i % 2}", "extra") for i, t in enumerate(texts)]


SCHEMA = "doc_id bigint, text string, lang string, source string, id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def edited_copies() -> list[tuple]:
    """Copies of one text with up to ten changed words, many of them less similar than a link needs."""
    rng = random.Random(4)
    words = [rng.choice(WORDS) for _ in range(150)]
    rows = []
    for i in range(150):
        copy = list(words)
        for at in rng.sample(range(150), rng.randint(2, 10)):
            copy[at] = rng.choice(WORDS[:3])
        rows.append((i, " ".join(copy), "en", "s", "extra"))
    return rows


@pytest.mark.parametrize("made", [corpus, edited_copies])
def test_near_duplicates_equal_all_pairs(spark, made):
    docs = spark.createDataFrame(made(), SCHEMA).repartition(3)
    sets = {r[0]: shingles(r[1]) for r in made()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


def test_repeated_bytes_equal_brute_force(docs):
    texts = {r[0]: (r[1] or "").encode() for r in corpus()}
    first: dict[bytes, int] = {}
    for i in sorted(texts, reverse=True):
        first.update((texts[i][k:k + 50], i) for k in range(len(texts[i]) - 49))
    for row in without_repeated_bytes(docs).collect():
        data = texts[row.doc_id]
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < row.doc_id:
                gone[k:k + 50] = b"\1" * 50
        assert bytes(row.kept) == bytes(c for c, g in zip(data, gone) if not g)
        assert sum(s.end - s.start for s in row.spans) == sum(gone)


def test_encoder_equals_the_tokenizer():
    whole = Tokenizer.from_file(tokenizer_path())
    encoder = TextEncoder(tokenizer_path())
    odd = ["it's  x_y, 12,5% x²y. ½! 一二。 é, €", " \n\n a\t b c \x1c '", "<|endoftext|> a,b .", "a  <|endoftext|>b<|endoftext|", "١, Ⅻ; i̇, _a"]
    for text in odd + [r[1] for r in corpus() if r[1]]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(docs):
    encoder, start = TextEncoder(tokenizer_path()), 0
    rows = sorted(read_token_files(write_token_files(docs)).collect(), key=lambda r: r.id)
    for row, (doc_id, text, *_) in zip(rows, corpus(), strict=True):
        ids = encoder.encode(text) + np.array([2], "<u4").tobytes()
        assert (row.id, row.start, row.n_tokens, bytes(row.token_ids)) == (doc_id, start, len(ids) // 4, ids)
        start += row.n_tokens


def test_packing_covers_every_token_once(docs):
    encoder, pieces, windows = TextEncoder(tokenizer_path()), {}, {}
    for r in pack(docs).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.token_ids)))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text, *_ in corpus():
        joined = b"".join(ids for _, ids in sorted(pieces[doc_id]))
        assert zlib.crc32(joined) == zlib.crc32(encoder.encode(text) + np.array([1], "<u4").tobytes())
    for held in windows.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        size = sum(n for _, n in held)
        assert size == 2048 or size & (size - 1) == 0


@pytest.mark.parametrize("top", [0, 5000, 1 << 20, 1 << 34])
def test_elias_fano_finds_what_it_stores(top):
    values = np.sort(np.random.default_rng(1).integers(0, top + 1, 5000))
    places = np.random.default_rng(2).permutation(5000)
    assert (elias_fano.at(elias_fano.encode(values), places) == values[places]).all()


def dictionary_model(texts: list[str | None]) -> tuple:
    """A function for log10 probabilities, and the counts of words, pairs and triples behind it."""
    words, pairs, triples, followed = Counter(), Counter(), Counter(), Counter()
    for text in texts:
        line = ["<", "$", *(text or "").lower().split(), "$"]
        words.update(line[2:])
        pairs.update(zip(line[1:], line[2:]))
        triples.update(zip(line, line[1:], line[2:]))
        followed.update(zip(line, line[1:-1]))
    after_one, after_two = Counter(a for a, _ in pairs), Counter(t[:2] for t in triples)

    def log10(text: str | None) -> float:
        line, total = ["<", "$", *(text or "").lower().split(), "$"], 0.0
        for a, b, c in zip(line, line[1:], line[2:]):
            p = (words[c] + 1) / (words.total() + len(words) + 1)
            if words[b]:
                p = max(pairs[b, c] - 0.75, 0) / words[b] + 0.75 * after_one[b] / words[b] * p
            if followed[a, b]:
                p = max(triples[a, b, c] - 0.75, 0) / followed[a, b] + 0.75 * after_two[a, b] / followed[a, b] * p
            total += math.log10(p)
        return total

    return log10


@pytest.mark.parametrize("trie_tokens", [300, 1 << 20])
def test_language_model_equals_a_dictionary_model(spark, monkeypatch, trie_tokens):
    monkeypatch.setattr(language_model, "_TRIE_TOKENS", trie_tokens)
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS[:30], range(30, 0, -1), k=rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n", "one", "One two", texts[0], texts[0], "same " * 3000, "never seen " + texts[1]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    log10 = dictionary_model([t for i, t in enumerate(texts) if i % 4])
    scored = language_model.score(rows, language_model.train(rows.where("doc_id % 4 != 0"))).collect()
    assert len(scored) == len(texts)
    for row in scored:  # each stored byte is at most a thirty-second off
        assert abs(row.score - log10(texts[row.doc_id])) <= row.n_tokens * 2 / 32 + 1e-6
    errors = [(row.score - log10(texts[row.doc_id])) / row.n_tokens for row in scored]
    assert abs(sum(errors) / len(errors)) < 0.01


def test_language_model_beats_unigrams_on_held_out_text(spark):
    rng = random.Random(2)
    lines = [(i, " ".join(x for _ in range(60) for x in rng.choice([("red", "fox"), ("old", "man"), ("big", "sea")])))
             for i in range(40)]
    rows = spark.createDataFrame(lines + [(40, None), (41, "")], "doc_id bigint, text string")
    model = language_model.train(rows.where("doc_id < 30"))
    scored = {r.doc_id: r for r in language_model.score(rows, model).collect()}
    assert all(scored[i].score > scored[i].base_score + 5 for i in range(30, 40))
    assert scored[40].n_tokens == scored[41].n_tokens == 1 and scored[40].score == scored[41].score


def test_leaks_also_with_other_numbers_and_names(spark):
    item = "A train with Anna leaves at 12 and drives 300 km before Anna gets off at 15 near the old harbour"
    other = item.replace("Anna", "Otto").replace("12", "9").replace("300", "450").replace("15", "14")
    mixed = item.replace("before Anna", "before Otto")
    rows = [(1, "Read this. " + item + " and more."), (2, "So. " + other), (3, "So. " + mixed), (4, None), (5, ""),
            (6, "A train is late and nobody knows when it leaves"), (None, item), (1, "Read this. " + item + " and more.")]
    found = leaks(spark.createDataFrame(rows, "doc_id bigint, text string"),
                  spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [(1, 7, False), (2, 7, True)]


def test_leaks_with_moved_parts_and_longer_names(spark):
    item = "a farmer sells 12 red apples to the baker and then walks home with 30 coins in his old bag"
    names = "we know that Anna Maria Lopez owes Otto 12 coins and Anna Maria Lopez pays back 5 of them"
    short = "who painted Mona Lisa Gherardini first"
    inserted, missing = item.replace("baker and", "baker today and"), item.replace("the baker", "baker")
    # Shares more windows than the copy does, but its numbers do not fit.
    decoy = names.replace("12", "7").replace("Anna Maria Lopez pays", "Karl pays")
    rows = [(1, "So " + inserted), (2, "So " + missing), (3, "so " + names.replace("Anna Maria Lopez", "Eva")),
            (4, "so " + decoy + ". " + "It is late and dark. " * 5 + names.replace("of them", "")), (5, "so " + decoy),
            (6, "tell me " + short), (7, "a farmer sells 12 red apples to nobody at all")]
    found = leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(
        [(1, item), (2, names), (3, short)], "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [
        (1, 1, False), (2, 1, False), (3, 2, True), (4, 2, False), (6, 3, False)]


def test_repeated_sentences_stay_in_the_first_document(spark):
    shared = "One is here. Two is here. Three is here. Four is here."
    rows = [(1, "Alpha. " + shared), (2, shared + " Beta."), (3, "One is here. Gamma."), (4, None), (5, "")]
    found = {r.doc_id: r for r in without_repeated_sentences(
        spark.createDataFrame(rows, "doc_id bigint, text string"), length=20).collect()}
    assert found[1].text == rows[0][1] and found[2].text == "Beta." and found[3].text == rows[2][1]
    assert (found[2].n_sentences, found[2].n_removed) == (5, 4) and found[4].text is None and found[5].text == ""


def test_repeated_passages_of_few_sentences_go(spark):
    long = "This one sentence is long enough to be a passage of its own, whatever stands before or after it. "
    pair = "Two short ones. They go together. "
    rows = [(1, "Alpha. " + long + "Beta. " + pair), (2, "Gamma. " + long + "Delta. Beta. Epsilon."), (3, pair + "Zeta.")]
    found = {r.doc_id: r.text for r in without_repeated_sentences(
        spark.createDataFrame(rows, "doc_id bigint, text string"), length=25).collect()}
    assert found == {1: rows[0][1], 2: "Gamma. Delta. Beta. Epsilon.", 3: "Zeta."}


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(12)
    lines = [" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) + "." for _ in range(25)]
    rows = [(i, " ".join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(60)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        sentences = [s + "." for s in text.split(".") if s]
        sizes, gone = [len("".join(s.split())) for s in sentences], set()
        for i in range(len(sentences)):
            end = next((k for k in range(i + 1, min(i + 8, len(sentences)) + 1) if sum(sizes[i:k]) >= 100), None)
            if end:
                run = tuple(s.strip() for s in sentences[i:end])
                gone |= set(range(i, end)) if run in seen else set()
                seen.add(run)
        expected[doc_id] = len(gone)
    found = without_repeated_sentences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == expected


def test_number_series_are_no_leaks(spark):
    item = "Continue the series 3 10 17 24 31 38 45 52 59 66 73 80"
    rows = [(1, " ".join(map(str, range(3200)))), (2, "Now: continue the series 5 9 13 17 21 25 29 33 37 41 45 49")]
    found = leaks(spark.createDataFrame(rows, "doc_id bigint, text string"),
                  spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect()
    assert [(r.doc_id, r.reworded) for r in found] == [(2, True)]


PARAGRAPHS = "".join(f"<p>Paragraph {k} {'word ' * 40}end.</p>" for k in range(5))


@pytest.mark.parametrize("page,first,last", [
    (f'<div class="content no-sidebar"><article><h1>T</h1>{PARAGRAPHS}</article></div>', "T", None),
    (f'<div class="site sticky-header">{PARAGRAPHS}</div><div class=menu>x y</div>', None, None),
    (f'<article><div class="entry-header"><h1>Title</h1></div>{PARAGRAPHS}</article>', "Title", None),
    (f'<p class="notice">We use it<p>{PARAGRAPHS}', None, None),
    (f'<ul><li class="menu-item">Home<li class="menu-item">Shop</ul><div>{PARAGRAPHS}</div>', None, None),
    (f'<div><div>{PARAGRAPHS}</div><div><p>A short end.</p></div></div>', None, "A short end."),
    (f'<article>{PARAGRAPHS}<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> is<script>x</script> it.</p></article>',
     None, "so x=2 is it."),
    (f'<article>{PARAGRAPHS}</article><div class="comments"><article class="comment">{PARAGRAPHS * 3}</article></div>',
     None, None),
])
def test_main_text_keeps_the_whole_article(page, first, last):
    expected = [f"Paragraph {k} {'word ' * 40}end." for k in range(5)]
    assert main_text(page).split("\n\n") == [*[first] * bool(first), *expected, *[last] * bool(last)]


def test_main_text_leaves_furniture_out(spark):
    body = "<h1>Title</h1><p>First &amp; long   paragraph of the text.<br>More of it.<p>Second paragraph, also long."
    page = (f"<body><header>Site</header><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies</div>"
            f"<article>{body}<script>x('</p>')</script><div id=comments><p>A reader's very long comment here</p></div>"
            f"</article><aside>Other</aside><form>Mail<input></form><footer>(c)</footer>")
    expected = "Title\n\nFirst & long paragraph of the text. More of it.\n\nSecond paragraph, also long."
    assert main_text(page) == expected
    rows = extract_main_text(spark.createDataFrame([(1, page), (2, None), (2, "")], "page_id int, html string"))
    assert sorted(r.text for r in rows.collect()) == ["", "", expected]


def test_main_text_of_an_article_in_sections():
    def part(name: str, n: int, size: int) -> list[str]:
        return [f"{name} {k} " + "word " * (size // 5) + "end." for k in range(n)]

    for tag in ("section", "div"):
        for parts in ([part("a", 4, 300), part("b", 4, 300)], [part(x, 5, 300) for x in "abc"],
                      [part("a", 2, 250), part("b", 6, 300), part("c", 1, 40), part("d", 3, 200)]):
            body = "".join(f"<{tag}><h2>Part</h2>" + "".join(f"<p>{p}</p>" for p in ps) + f"</{tag}>" for ps in parts)
            page = f"<body><div>5 min</div><div><h1>Title</h1>{body}</div><div><a href=x>More</a> <a href=y>news</a></div>"
            assert main_text(page).split("\n\n") == ["Title"] + [x for ps in parts for x in ["Part", *ps]]


def test_outliers_counts_and_verdicts(docs):
    found = {r.doc_id: r for r in outliers(docs).collect()}
    assert len(found) == len(corpus())
    for doc_id, text, *_ in corpus():
        words = (text or "").split()
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = {r for r in set(runs) if runs.count(r) > 1} if len(runs) < 500 else set(runs)
        repeated = len({i + k for i, r in enumerate(runs) if r in seen for k in range(3)})
        row = found[doc_id]
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), repeated, sum(map(len, words)))
        assert row.base_failed == (len(words) < 50 or 2 * repeated > len(words))
    assert all(found[i].kept for i in range(30))


def test_labeller_accuracies_are_recovered():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.2
    right = np.array([0.95, 0.85, 0.9])
    votes = np.where(rng.random((20_000, 3)) < right, truth[:, None], ~truth[:, None]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    tables, share, _ = posteriors(patterns, counts.astype(float), rounds=500)
    assert abs(share - 0.2) < 0.03
    assert np.abs((tables[:, 0, 1] + tables[:, 1, 2]) / 2 - right).max() < 0.05


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(8)
    rows = [(i, prose(60, rng) if i % 4 else " ".join(w + "!!" for w in prose(60, rng).upper().split())) for i in range(240)]
    docs = spark.createDataFrame(rows + [(240, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(120)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify(docs, train(docs, labels)[0]).collect()}
    assert np.mean([kept[i] == (i % 4 > 0) for i in range(120, 240)]) > 0.95


def test_classifier_without_annotations(spark):
    rng = random.Random(9)
    rows = [(i, prose(60, rng) if i % 4 else " ".join(w + "!!" for w in prose(60, rng).upper().split())) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify(docs, train(docs, labels)[0]).collect()}
    assert np.mean([kept[i] == (i % 4 > 0) for i in range(200)]) > 0.95


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (near_duplicates(none), without_repeated_bytes(none), read_token_files(write_token_files(none)),
                   pack(none), language_model.score(none, language_model.train(none)), leaks(none, items),
                   without_repeated_sentences(none), outliers(none), classify(none, train(none, labels)[0])):
        assert result.count() == 0


def test_classifier_keeps_columns_of_any_name(spark):
    names = ["doc_id", "text", "counts", "features", "terms", "prediction", "row"]
    docs = spark.createDataFrame([(i, f"some text {i}. " * 9, 1, "x", 2, 3, 4) for i in range(20)], names)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id bigint, quality int, toxic int")
    kept = classify(docs, train(docs, labels)[0])
    assert kept.columns == [*names, "unfit", "kept"] and kept.drop("unfit", "kept").exceptAll(docs).count() == 0


def test_pipeline_gives_repeated_ids_to_one_row_each(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "c"), (None, "d"), (None, "e")]
    docs = written(spark.createDataFrame(rows, "doc_id bigint, text string"), "rows")
    found = corpus_pipeline.with_ids(docs).collect()
    assert sorted(r.text for r in found) == [t for _, t in rows] and len({r.doc_id for r in found}) == 6
    assert {1, 2} <= {r.doc_id for r in found} and [r.text for r in found if r.doc_id == 2] == ["c"]


def test_repeats_keep_every_row_and_column(spark):
    long = "the same long passage of text in both of the documents, whatever else they hold. "
    docs = spark.createDataFrame([(1, long, "x"), (1, long, "x"), (2, "new " + long, "y"), (None, long, "z")],
                                 "doc_id bigint, text string, spans string").withColumn("n_chars", F.length("text").cast("long"))
    found = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text, r.spans, r.n_chars) for r in found) == [
        (0, long, "z", len(long)), (1, long, "x", len(long)), (1, long, "x", len(long)), (2, "new ", "y", 4)]


def test_pipeline_treats_documents_without_an_id_like_others(spark, workdir):
    rng = random.Random(6)
    item = "a farmer sells 12 red apples to the baker and then walks home with 30 coins in his old bag"
    texts = [prose(80, rng) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, prose(80, rng)), (None, prose(80, rng)), (None, texts[3]),
                                                    (None, prose(40, rng) + " So " + item + ". " + prose(40, rng))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, workdir), name)
    assert sorted(r.text for r in docs.collect()) == sorted(texts + [t for _, t in rows[40:42]])


def test_digest_of_kept_bytes_is_stable(docs):
    def digest() -> str:
        rows = sorted((r.doc_id, bytes(r.kept)) for r in without_repeated_bytes(docs.repartition(5)).collect())
        return hashlib.sha256(repr(rows).encode()).hexdigest()

    assert digest() == digest()
