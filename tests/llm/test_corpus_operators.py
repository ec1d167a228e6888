"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from beatline.llm import binary_fuse, exact_dedup, mixing, packing, pitman_yor, quality, secret_scan, simhash, topk, toxicity, warc
from beatline.llm.components import components
from beatline.settings import work_root

DOCS = "doc_id long, text string, source string, digest string, fp long"
# made-up texts: copies, near copies, blanks, nulls, marks, one long text
LONG = " ".join(f"word{i % 997} and" for i in range(30_000))
BASE = " ".join(f"w{i}" for i in range(400))
ROWS = [
    (1, "one two three four five", "b"),
    (2, "one two three four five", "a"),
    (3, "One  two three four\tfive", None),
    (4, None, "a"),
    (5, "", None),
    (6, " \n ", "c"),
    (7, LONG, "b"),
    (8, LONG, "b"),
    (9, BASE, "c"),
    (10, BASE + " end", "a"),
    (11, "über <|endoftext|> 漢字   \x1c x", "ä"),
    (12, "one two three four five", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, "clash", 7) for i, t, s in ROWS], DOCS)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_fuse_filter_holds_every_key():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 5, 1_000, 20_000):
        keys = rng.integers(-(2**62), 2**62, n)
        packed = binary_fuse.build_filter(np.r_[keys, keys])
        assert binary_fuse.may_contain(packed, keys).all()
        assert binary_fuse.may_contain(packed, keys + 1).mean() < 0.02 if n >= 1_000 else True


def test_exact_copies(docs, nothing):
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[text or ""].append(i)
    expected = [
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    ]
    found = exact_dedup.find_copies(docs)
    assert rows_of(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected, key=str)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert rows_of(left, "doc_id") == sorted(((max(g),) for g in groups.values()), key=str)
    assert exact_dedup.find_copies(nothing).isEmpty() and exact_dedup.drop_copies(nothing).isEmpty()


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c")], "doc_id long, text string")
    assert rows_of(exact_dedup.drop_copies(rows), "doc_id", "text") == [(1, "a"), (1, "b"), (None, "c")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1_000, 1_000 + i) for i in range(1, 50)] + [(5_000, 5_000), (7, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(201)}, **{1_000 + i: 1_000 for i in range(50)}}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def brute_fingerprint(text, n=4):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_near_copies(docs, nothing):
    prints = {i: brute_fingerprint(t) for i, t, _ in ROWS}
    label = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(docs)
    assert rows_of(found, "doc_id", "fingerprint", "component_id") == sorted(
        ((i, f"{prints[i]:016x}", label[i]) for i in prints), key=str
    )
    assert rows_of(simhash.drop_near_duplicates(docs), "doc_id") == sorted(((i,) for i in set(label.values())), key=str)
    assert simhash.near_duplicates(nothing).isEmpty()


def test_near_links_lose_no_link_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)  # cut groups into parts
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 6, dtype=np.uint64)
    prints = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (60, 2))}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 4)
    found = dict(components(links).collect())
    label = reachable(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {p: found.get(p, p) for p in signed} == label


def test_mix_meets_targets(spark, nothing):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(0, 40)), "abcd"[min(3, i % 7)] if i % 11 else None) for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    source = {i: s for i, _, s in rows}
    size = Counter()
    for i, text, s in rows:
        size[s] += len(text.split())
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, open_, left = {}, set(weight), sum(size.values())
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 3 * size[s]}
        if not full:
            break
        for s in full:
            target[s] = 3 * size[s]
            left -= target[s]
        open_ -= full
    target.update({s: level * weight[s] for s in open_})
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and r.source_size == size[source[r.doc_id]]
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s in target:
        assert abs(taken[s] - target[s]) <= 20
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5)).collect())
    copies = Counter(r.doc_id for r in mixing.mixed(docs).collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in found)
    assert mixing.mix(nothing).isEmpty() and mixing.mixed(nothing).isEmpty()


def test_packing_holds_each_token_once(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack(docs).collect()
    texts, windows = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length * 4 == len(r.ids) > 0
        texts[r.doc_id].append((r.start, r.ids))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in ROWS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert b"".join(part for _, part in sorted(texts[i])) == ids.tobytes()
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert packing.pack(nothing).isEmpty()


def test_packing_keeps_long_white_space(spark):
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_200_000]
    found = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    total = found.groupBy("doc_id").agg(F.sum("length"), F.max("doc_tokens")).collect()
    assert len(total) == 2 and all(placed == tokens > 100_000 for _, placed, tokens in total)


def test_windows_are_near_equal():
    sizes = np.random.default_rng(5).integers(1, 205, 3_000)
    windows = packing.fill_windows(sizes, 1_024)
    assert sorted(i for w in windows for i in w) == list(range(3_000))
    sums = [sizes[w].sum() for w in windows]
    assert max(sums) <= 1_024 and sum(sums) > 0.98 * 1_024 * len(sums)


def test_top_k(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 64)
    rng = np.random.default_rng(6)
    vectors = [(i, (rng.integers(-3, 4, 5) / 4).tolist()) for i in range(300)]  # many ties
    odd = [(1_000, None), (1_050, [1.0, None, 0.0]), (1_100, [float("nan")]), (1_150, [float("inf")]), (1_200, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors} | {1_200: np.zeros(5, int)}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    query = F.col("vec_id") % 50 == 0
    assert rows_of(topk.top_k(df, query), "query_id", "rank", "vec_id", "score") == sorted(expected, key=str)
    assert len(topk.top_k(df.where("vec_id < 3"), query).collect()) == 2
    assert topk.top_k(df.limit(0), query).isEmpty()


def test_archive_is_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2_000)
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("x"), 900).alias("html"))
    found = warc.archive(pages).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in found) == 200 and len(found) >= 4


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3_000)
    big = "<p>\r\n\r\n" + "é" * 700
    pages = [(1, "http://a/%0A b", big), (2, None, big), (3, "u\r\nx", "short"), (4, "v", "short"), (5, "w", None), (6, "", big), (None, "n", big), (7, "z", "q" * 5_000)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    index = warc.write_bundles(df, str(tmp_path / "bundles"))
    found = {r.page_id: r for r in warc.read_bundles(index).collect()}
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        r, payload = found[page_id], (html or "").encode()
        revisit = html == big and page_id != 6
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if revisit else ("response", None))
        assert revisit or bytes(r.payload) == payload
    for row in index.collect():
        assert warc.read_record(row)[0] == row.page_id
    # any reader of Zstandard can decompress a bundle as a whole
    import zstandard

    for path in {r.bundle for r in index.collect()}:
        data = zstandard.ZstdDecompressor().stream_reader(open(path.removeprefix("file://"), "rb"), read_across_frames=True).read()
        assert data.startswith(b"WARC/1.1")
    assert warc.archive(df.limit(0)).isEmpty()


def test_secrets_match_a_full_scan(spark):
    # credentials made up for the test
    texts = [
        "password = 'abcdef123' Token:xyz", "é API_KEY:= abc/def+12 secret=short secret==longer1", "AKIA" + "A1" * 9 + " AKIA123",
        "0123456789abcdef01234567 x " + "f" * 30, None, "", "ghp_" + "a" * 40, "xoxb-1234567890-abc", "-----BEGIN RSA PRIVATE KEY-----",
        "no secret here", LONG + " token=" + "e" * 24, "-----BEGIN " + "A " * 20_000 + "-----BEGIN A B PRIVATE KEY-----",
    ]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[0], "")], "doc_id long, text string, kinds string")
    found = secret_scan.find_secrets(df).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row.doc_id or 0] or ""
        expected = []
        for rank, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(rule.pattern, text):
                if len(m[rule.value_group]) >= rule.least_value:
                    expected.append((m.start(), rank, m.end(), rule.kind))
        assert [tuple(s) for s in row.spans] == sorted(expected)


def test_trigram_queries():
    asked = secret_scan.required_trigrams("(?:cat|bird)s?[0-9]+fish")
    assert {frozenset(o) for o in asked[1]} == {frozenset({"fis", "ish"})}
    assert frozenset({"cat"}) in asked[0] and secret_scan.required_trigrams("[a-f]{9}") == []


def labelled(spark, bad_word):
    """Made-up documents, every third one with words that mark it."""
    rng = np.random.default_rng(8)
    words = ["sun", "moon", "river", "stone", "tree", "cloud", "bread", "light", "and", "the"]
    docs, labels = [], []
    for i in range(600):
        text = [str(w) for w in rng.choice(words, 40)]
        if i % 3 == 0:
            text = bad_word(rng, text)
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 3 != 0), int(i % 3 == 0)))
    docs += [(1_000, None), (1_001, ""), (None, "the sun")]
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_quality_on_held_out_labels(spark):
    docs, labels = labelled(spark, lambda rng, text: [w.upper() + "!!" for w in text])
    model = quality.fit(docs, labels.where("doc_id % 5 > 0"))
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 != 0) for r in scored if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]) > 0.97
    assert quality.keep_good(docs, labels).where("doc_id < 600").count() == 400
    assert quality.fit(docs, labels.limit(0)) == b""


def test_toxic_spans_on_held_out_labels(spark):
    def spoil(rng, text):
        text[int(rng.integers(0, 39))] = "Grumf" + str(rng.choice(["a", "elig", "ost"])) + ","
        return text

    docs, labels = labelled(spark, spoil)
    model = toxicity.fit(docs, labels.where("doc_id % 5 > 0"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in toxicity.score_texts(docs, model).collect():
        assert 0 <= r.score <= 1
        if r.doc_id is not None and r.doc_id < 600:
            assert (r.score >= 0.7) == (r.doc_id % 3 == 0)
            assert all(texts[r.doc_id][a:b].startswith("Grumf") for a, b in zip(r.span_starts, r.span_ends))
    assert toxicity.score_texts(docs.limit(0), b"").isEmpty()


def test_forward_backward_equals_enumeration():
    from itertools import product

    rng = np.random.default_rng(9)
    odds, moves = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    before, after = toxicity.forward_backward(odds, moves)
    weight = {y: np.exp(sum(odds[0, i] * y[i] for i in range(5)) + sum(moves[a, b] for a, b in zip(y, y[1:]))) for y in product((0, 1), repeat=5)}
    total = sum(weight.values())
    exact = [sum(w for y, w in weight.items() if y[i]) / total for i in range(5)]
    assert np.allclose(1 / (1 + np.exp(-(before + after)[0])), exact)


def test_language_model(docs, nothing):
    train = F.col("doc_id") % 4 != 0
    words = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for i, t, _ in ROWS if i % 4 for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    texts = {i: words(t) for i, t, _ in ROWS}
    found = pitman_yor.score_texts(docs, train).collect()
    assert len(found) == len(ROWS)
    for r in found:
        own = texts[r.doc_id]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert pitman_yor.score_texts(nothing, train).isEmpty()


def test_letter_predictions_add_up_to_one():
    codes, _ = pitman_yor.spelling([b"banana", b"bandana", b"cabana", b"", b"an"])
    codes, counts = np.unique(codes, return_counts=True)
    model = pitman_yor.seat_letters(codes, counts.astype(float))
    for context in {int(c) >> 8 for c in codes}:
        every = np.array([(context << 8) | letter for letter in range(256)], np.uint64)
        assert (10 ** pitman_yor.letter_log10(model, every)).sum() == pytest.approx(1, abs=1e-6)


def test_rare_letter_contexts_keep_their_spelling(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "HELD_CONTEXTS", 20)
    words = [f"{a}{b}a{c}o".encode() for a in "bdfgkl" for b in "eiu" for c in "mnrst"] + ["жук".encode(), "жар".encode()]
    rows = [(bytearray(w), 1) for w in words] + [(bytearray("жук1".encode()), 0), (bytearray("1кжу".encode()), 0)]
    found = pitman_yor.with_spelling(spark.createDataFrame(rows, "word binary, n long")).collect()
    score = {bytes(r.word).decode(): r.spelled for r in found}
    assert len(score) == len(rows)
    assert score["жук"] > -6 and score["жук1"] > score["1кжу"] + 3


def test_word_order_counts(spark):
    known = [(i, f"the cat number{i} sat on the mat and the dog ran to a door") for i in range(40)]
    asked = [(100, "the cat sat on the mat"), (101, "mat the on sat cat the")]
    docs = spark.createDataFrame(known + asked, "doc_id long, text string")
    score = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 2


def test_word_predictions_are_means_over_sweeps(spark, monkeypatch):
    # in place of random draws, each sweep of the pairs gives them one table more
    sweeps = []

    def seated(rows, discount, *_):
        if discount == pitman_yor.PAIR_DISCOUNT:
            sweeps.append(1)
            return rows.withColumn("seats", F.least("customers", F.lit(float(len(sweeps)))))
        return rows.withColumn("seats", F.least("customers", F.lit(1.0)))

    monkeypatch.setattr(pitman_yor, "_seated", seated)
    counts = {("a", "b"): 9, ("a", "c"): 1, ("b", "b"): 5, ("b", "a"): 0, ("c", "a"): 2, ("d", "c"): 0}
    spelled = {"a": -1.0, "b": -2.0, "c": -400.0}
    rows = [(bytearray(u.encode()), bytearray(w.encode()), n) for (u, w), n in counts.items()]
    pairs = spark.createDataFrame(rows, "before binary, word binary, n long")
    own = lambda w: [n for (_, v), n in counts.items() if v == w and n]
    words = [(bytearray(w.encode()), sum(own(w)), len(own(w)), x) for w, x in spelled.items()]
    found = pitman_yor.predictions(pairs, spark.createDataFrame(words, "word binary, n long, contexts long, spelled double"))
    chance = {(bytes(r.before).decode(), bytes(r.word).decode()): 10**r.chance for r in found.collect()}

    def expected(u, w, most):
        tables = {pair: min(n, most) for pair, n in counts.items()}
        customers = {v: sum(t for (_, x), t in tables.items() if x == v) for v in spelled}
        parent = customers[w] - 0.6 + (10 + 0.6 * 3) * 10 ** spelled[w]
        parent /= 10 + sum(customers.values())
        guests, opened = (sum(x for (v, _), x in of.items() if v == u) for of in (counts, tables))
        return (counts[u, w] - 0.75 * tables[u, w] + (5 + 0.75 * opened) * parent) / (5 + guests)

    kept = range(pitman_yor.FIRST_WORDS_KEPT + 1, len(sweeps) + 1)
    assert len(kept) > 1
    assert chance == pytest.approx({pair: np.mean([expected(*pair, most) for most in kept]) for pair in counts})


def test_repeats_do_not_depend_on_which_pairs_are_held(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b{i % 3} a b{i % 3} c c c") for i in range(12)], "doc_id long, text string")
    scores = lambda: {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.lit(True)).collect()}
    held = scores()
    monkeypatch.setattr(pitman_yor, "HELD_PAIRS", 0)
    assert scores() == pytest.approx(held, abs=0.05)


def test_word_pairs_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK", 60)
    texts = [f"The cat{i % 5}\tsat on  the mat{i % 3} жук" for i in range(40)] + ["", " the\x0b", "a" * 100_000 + " b"]
    rows = [(bytearray(t.encode()), i != 7) for i, t in enumerate(texts)]
    end, pairs = pitman_yor.TEXT_END, Counter()
    for text, learn in rows:
        words = [*bytes(text).lower().split(), end]
        pairs.update(zip([end, *words], words) if learn else ())
    name = {int(pitman_yor.word_ids([w])[0][0].view(np.int64)): w for pair in pairs for w in pair if w != end} | {int(pitman_yor.END_ID.view(np.int64)): end}
    counts = pitman_yor.pair_counts(spark.createDataFrame(rows, "text binary, learn boolean"), 3)
    assert {(name[r.before], name[r.word]): r.n for r in pitman_yor.found_again(counts).collect()} == {p: n for p, n in pairs.items() if n > 1}
    before, after = Counter(w for _, w in pairs), Counter(u for u, _ in pairs)
    assert {name[r.id]: (r.contexts, r.followers) for r in pitman_yor.neighbours(counts).collect()} == {w: (before[w], after[w]) for w in before}


def test_language_model_leaves_no_tables_it_no_longer_reads(spark):
    folder = Path(work_root(spark).removeprefix("file:")) / "beatline"
    before = set(folder.glob("*"))
    docs = spark.createDataFrame([(i, f"a b{i % 3} a c") for i in range(12)], "doc_id long, text string")
    assert pitman_yor.score_texts(docs, F.lit(True)).count() == 12
    left = {x.name.rsplit("-", 1)[0] for x in set(folder.glob("*")) - before}
    assert left and not left & {"pair-counts", "word-counts", "letter-counts", "letter-scores", "spelled-words"}


@pytest.mark.parametrize("parent", [1e-9, 1e-3, 0.2])
def test_tables_of_frequent_words_follow_the_seating_rule(parent):
    n, discount, strength, all_tables = 50_000, 0.6, 10.0, 1_000.0
    opens, expected = (strength + discount * all_tables) * parent, 1.0
    for seated in range(1, n):
        expected += opens / (opens + seated - discount * expected)
    many = np.full(200, float(n))
    found = pitman_yor.tables(many, np.full(200, parent), discount, strength, np.full(200, all_tables), np.random.default_rng(1))
    assert found.mean() == pytest.approx(expected, rel=0.05)


def test_one_near_copy_stays_without_distinct_ids(spark):
    other = " ".join(f"v{i}" for i in range(400))
    rows = [(None, BASE), (None, BASE + " end"), (None, BASE), (5, other), (5, other + " end"), (5, other)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in left) == [(0, "w"), (5, "v")]


def test_clean_texts_for_training_come_from_all_ids():
    rows = pd.DataFrame({"doc_id": np.arange(1_000), "text": "x", "label": 0})
    mixed = toxicity.in_mixed_order(rows)
    assert 350 < mixed["doc_id"].head(200).mean() < 650
    assert mixed["doc_id"].tolist() == toxicity.in_mixed_order(rows.iloc[::-1])["doc_id"].tolist()
