"""The text operators against brute force, round trips and held-out accuracy, on small invented rows."""

import random
import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmill.llm import decontaminate, embedding_dedup, encoding, html_text, language_id, ngram_join
from sparkmill.llm import packing, quality, queries, repeated_text, secrets, stages, texts, token_store

ODD = [None, "", " ", "a", "a", "\n\t", "x" * 5000, "word " * 3000, "é ü 漢字 🙂", "one two three four five six"]


def _docs(spark, rows):
    """Rows with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(rows)], "doc_id long, text string, key string")


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _shingle_set(text, k):
    words = _words(text)
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def _components(n, linked):
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if root[a] != root[b] and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 60)])
def test_shingle_join_finds_all_groups(spark, words, percent):
    rng = random.Random(words)
    base = [[rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(rng.randrange(5, 80))] for _ in range(12)]
    rows = list(ODD)
    for _ in range(140):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
        rows.append(" ".join(text))
    sets = [_shingle_set(t, words) for t in rows]
    want = _components(len(rows), lambda a, b: bool(sets[a]) and
                       100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in ngram_join.similar_texts(_docs(spark, rows), words=words, percent=percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in range(len(rows))}


def test_rows_without_an_id_link_their_copies_and_near_copies(spark):
    def text(name, *changed):
        return " ".join(f"new{name}{k}" if k in changed else f"{name}{k}" for k in range(20))

    # Copies with and without an id have a near copy; a text without an id stands between two that differ more.
    rows = [(None, text("a")), (5, text("a")), (6, text("a")), (3, text("a", 4)),
            (7, text("b", 1, 2)), (None, text("b")), (None, text("b")), (8, text("b", 11, 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in ngram_join.similar_texts(docs, words=1, percent=80).collect())
    assert got == [(0, 3), (0, 7), (0, 7), (3, 3), (5, 3), (6, 3), (7, 7), (8, 7)]


def test_functions_are_sent_without_their_caches():
    from pyspark import cloudpickle
    texts.word_hashes(np.frombuffer(b"some words", np.uint8), np.array([0, 10]))
    assert texts._powers and len(cloudpickle.dumps(ngram_join._signatures(5))) < 100_000


def test_index_keys_of_frequent_shingles_still_meet():
    rng = np.random.default_rng(1)
    often = np.ones(ngram_join.FREQUENCY_CLASSES, bool)
    for size in (10, 25, 60, 300):
        for _ in range(40):
            x = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            y = x.copy()
            change = rng.choice(len(x), len(x) // 20, replace=False)
            y[change] = rng.integers(0, 2**63, len(change)).astype(np.uint64)
            y = np.unique(y)
            assert 100 * len(np.intersect1d(x, y)) >= 90 * len(np.union1d(x, y))
            assert len(np.intersect1d(ngram_join._index_keys(x, often, 90)[0], ngram_join._index_keys(y, often, 90)[0]))


def test_repeated_strings_are_removed(spark, monkeypatch):
    rng = random.Random(3)
    parts = ["".join(rng.choice("abcdé \n") for _ in range(rng.randrange(60, 400))) for _ in range(20)]
    rows = ODD + ["".join(rng.choice(parts) if rng.random() < 0.4 else
                          "".join(rng.choice("abcdeé ") for _ in range(rng.randrange(120))) for _ in range(rng.randrange(6)))
                  for _ in range(150)] + ["xyz" * 200, "a" * 99, "a" * 100, "a" * 350, "xyz" * 200]
    seen, want = set(), {}
    for i, text in enumerate(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(raw, gone) if not g))
    # Small shards must look strings up in each other.
    for shard in (2_000_000, 4000, 150):
        monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
        got = repeated_text.without_repeats(_docs(spark, rows)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_a_passage_quoted_by_many_texts_is_not_searched_in_one_task(spark, monkeypatch):
    rng = random.Random(8)

    def letters(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    passage, most, search = letters(160), 20, repeated_text._search_shards
    rows = [letters(150) + passage + letters(150) for _ in range(90)]

    def watched(length):
        inner = search(length)

        def run(batches):
            def counted():
                stretches = {}
                for batch in batches:
                    for anchor in batch.column(0).to_pylist():
                        stretches[anchor] = stretches.get(anchor, 0) + 1
                        assert stretches[anchor] <= most
                    yield batch
            yield from inner(counted())
        return run

    monkeypatch.setattr(repeated_text, "_search_shards", watched)
    seen, want = set(), {}
    for i, text in enumerate(rows):
        gone = set()
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(text[k:k + 100])
        want[i] = "".join(c for k, c in enumerate(text) if k not in gone).encode()
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.without_repeats(_docs(spark, rows)).collect()} == want


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(2)
    for data in (rng.integers(97, 99, 500).astype(np.uint8), np.full(300, 97, np.uint8)):
        raw = data.tobytes()
        order = repeated_text.suffix_order(data)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = repeated_text.common_prefixes(data, order, 50)
        for k in range(1, len(raw)):
            a, b = raw[order[k - 1]:], raw[order[k]:]
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(n, 50)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_encoding_equals_direct_encoding(name):
    rng = random.Random(5)
    pieces = [" ", "  ", "\n", "\t", "a", "B", "é", "é", "1", "'s", "'", "?!", "<|endoftext|>", "\x1c", "\xa0", " ",
              "漢字", "🙂", ".", " The", "\r\n", "\x85", "|", "\x00"]
    rows = ["".join(rng.choice(pieces) for _ in range(rng.randrange(14))) for _ in range(3000)] + ["Some text. " * 400]
    definition = encoding.read_tokenizer(name)
    tokenizer = Tokenizer.from_str(definition)
    ids, first = encoding.WordEncoder(definition).encode(*texts.utf8_bytes(pa.array(rows)))
    for i, text in enumerate(rows):
        assert ids[first[i]:first[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_in_small_groups(name):
    """Words around and within special tokens keep their ids, and few results are held at once."""
    definition = encoding.read_tokenizer(name)
    tokenizer = Tokenizer.from_str(definition)
    words = [f"w{i:x}" for i in range(12_000)]
    words[70:70] = ["<|endoftext|>", "a<|startoftext|>b", "<|endof", "text|>", "<", "\u00e9<|", "x<|startoftext|><|startoftext|>"]
    encoder, sizes = encoding.WordEncoder(definition), []

    class Counting:
        def encode_batch_fast(self, rows, **options):
            sizes.append(len(rows))
            return tokenizer.encode_batch_fast(rows, **options)

    encoder.tokenizer = Counting()
    ids, first = encoder.encode(*texts.utf8_bytes(pa.array(words)))
    direct = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [e.ids for e in direct]
    assert max(sizes) <= encoding.TEXTS_AT_ONCE


def test_token_store_round_trip(spark, tmp_path):
    definition = encoding.read_tokenizer("word_bpe_49k.json")
    docs = _docs(spark, ODD).repartition(3)
    token_store.write_tokens(docs, str(tmp_path / "tokens"), definition, end_id=2)
    stored = token_store.read_tokens(spark, str(tmp_path / "tokens"))
    tokenizer = Tokenizer.from_str(definition)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in ODD]
    assert {r.id: r.ids for r in stored.collect()} == dict(enumerate(want))
    starts = {r.id: r.start for r in token_store.with_starts(token_store.token_checksums(stored)).collect()}
    assert starts == {i: sum(map(len, want[:i])) for i in range(len(want))}


def test_packing_places_every_id_once_without_gaps(spark):
    rng = random.Random(4)
    rows = ODD + [" ".join(rng.choice(["tree", "house", "river"]) for _ in range(rng.randrange(1, 300))) for _ in range(80)]
    definition = encoding.read_tokenizer("byte_bpe_50k.json")
    pieces = packing.pack(_docs(spark, rows), definition, end_id=1, window=64).collect()
    tokenizer = Tokenizer.from_str(definition)
    for i, text in enumerate(rows):
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == i)
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert [s for s, _ in own] == [0, *np.cumsum([length for _, length in own])[:-1]]
        assert sum(length for _, length in own) == n
        ids = [i for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start) for i in p.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    fills = []
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([length for _, length in own])[:-1]]
        fills.append(sum(length for _, length in own))
    assert max(fills) <= 64 and sum(f < 64 for f in fills) <= 1
    assert sorted(sequences) == list(range(len(sequences)))


def test_benchmark_passages_are_found_and_clean_texts_kept(spark):
    rng = random.Random(6)

    def prose(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    items = [prose(n) for n in (3, 14, 30, 59)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "")],
                                      "item_id long, text string")
    edited = list(items[3])
    edited[0] = "changed"
    rows = ODD + [" ".join(prose(200) + w + prose(50)) for w in items] + [
        " ".join(prose(30) + edited).upper(), " ".join(items[2][:12] + prose(60)), " ".join(prose(900))]
    docs, n = _docs(spark, rows), len(ODD)
    found = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, 0), (n + 1, 1), (n + 2, 2), (n + 3, 3), (n + 4, 3)}
    assert {r.first_word for r in found if r.doc_id < n + 4} == {200}
    kept = decontaminate.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(n), n + 5, n + 6}


def test_texts_a_little_shorter_than_an_item_are_found(spark):
    item = [f"w{k}" for k in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = _docs(spark, [" ".join(item[:28]), " ".join(item[3:]), " ".join(item[:20]), " ".join(item[:3])])
    found = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, round(r.similarity, 3), r.first_word, r.n_words) for r in found} == {
        (0, round(24 / 26, 3), 0, 28), (1, round(23 / 26, 3), 0, 27)}
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, benchmark).collect()} == {2, 3}


# Made-up credentials in the formats that the rules describe.
SECRETS = ODD + ['token=abc token : "abcdefg" PassWord=\'x.y/z+1=\' secret=token: abcdefgh',
                 "AKIAAKIA" + "B" * 12 + " akia AKIA" + "C" * 16, "0123456789abcdef" * 3 + " é🙂 " + "a" * 24,
                 "api_key=api-key:apikey=\"zzzzzz\" apikey=API_KEY=aaaaaaa", "key ghp_" + "A1" * 20]


def test_secret_spans_match_plain_expressions(spark):
    def plain(text):
        found = [(m.start(), rank, m.end(), rule.kind) for rank, rule in enumerate(secrets.RULES)
                 for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
        return sorted(found)

    found = secrets.with_secret_spans(_docs(spark, SECRETS))
    got = {r.doc_id: [tuple(s) for s in r.secret_spans] for r in found.collect()}
    assert got == {i: plain(t) for i, t in enumerate(SECRETS)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    clean = {r.doc_id: r.text for r in secrets.redacted(_docs(spark, SECRETS)).collect()}
    assert clean[len(ODD) + 1] == "[SECRET] akia [SECRET]" and clean[0] is None and clean[9] == ODD[9]


def test_similar_vectors_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 12))
    rows = [(centres[rng.integers(20)] + rng.normal(size=12) * rng.choice([0, 0.1, 0.3])).tolist() for _ in range(200)]
    rows += [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12]
    x = np.array(rows[:200])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = np.zeros((len(rows), len(rows)), bool)
    near[:200, :200] = x @ x.T >= 0.95
    want = _components(len(rows), lambda a, b: near[a, b])
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.similar_vectors(df).collect()}
    assert got == {i: (int(near[i].sum()) - (i < 200), want[i], want[i] == i) for i in range(len(rows))}


def test_languages_are_told_apart_and_code_lengths_are_normalised(spark, sf01):
    rows = queries.document_languages(spark, sf01).join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows if r.lang]) > 0.97
    docs = spark.createDataFrame([(i, "the tree and the house " * 20, "en") for i in range(5)],
                                 "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    p = np.exp2(-model.lengths.reshape(-1, model.size))
    assert np.allclose(p.sum(axis=1), 1, atol=1e-3)
    odd = {r.doc_id: r.lang_pred for r in language_id.predict_languages(_docs(spark, ODD + ["12 !"]), model).collect()}
    assert {odd[0], odd[1], odd[2], odd[10]} == {"und"} and odd[9] == "en"
    assert language_id.fit_languages(docs.limit(0)) is None


def test_quality_on_held_out_labels_and_odd_texts(spark, sf01):
    rows = queries.quality_scores(spark, sf01).join(
        spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.95
    statistics = quality.text_statistics(_docs(spark, ODD))
    model = quality.fit_quality(spark.createDataFrame([], "label int, statistics array<double>"))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(statistics, model).collect())


def test_main_text_of_pages(spark, sf01):
    model = html_text.fit_pages(spark.read.parquet(f"{sf01}/pages.parquet"))
    prose = "A long sentence, with a comma, that goes on for a while. " * 4
    page = (f"<body><div class=menu><a href=x>Home</a></div><div id=sidebar><p>{prose}</p></div><div class=post><h2>One &amp;"
            f"\n two</h2><p>{prose}<a href=y>more</a><p>Last</div><div class=comments><p>{prose}</p></div><script>x</script>")
    assert html_text.main_text(page, model) == f"One & two\n{prose}more\nLast"
    pages = spark.createDataFrame([(1, None, "old"), (2, "", None), (3, page, "old")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, model).collect()}
    assert got[1] == got[2] == "" and got[3].endswith("more\nLast")


@pytest.mark.parametrize("body", ["<body><p>Some text.</p></body>", "<p>Some text.</p>", "Some text.", "<img src=x>Some text."])
def test_a_head_ends_where_the_body_begins(body):
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{body}</html>"
    assert html_text.main_text(page, None) == "Some text."


def test_empty_tables(spark):
    docs, none = _docs(spark, ODD).limit(0), spark.createDataFrame([], "item_id long, text string")
    definition = encoding.read_tokenizer("byte_bpe_50k.json")
    for result in (ngram_join.similar_texts(docs), repeated_text.without_repeats(docs), secrets.redacted(docs),
                   packing.pack(docs, definition, 1), decontaminate.benchmark_passages(docs, none),
                   embedding_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0


def test_stored_steps_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {file.name for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    before = shuffled()
    counts = stages.materialize(spark.range(5000).groupBy((F.col("id") % 700).alias("key")).count(), "counts")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.count() == 700
