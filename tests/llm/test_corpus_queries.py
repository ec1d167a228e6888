"""The corpus queries and the pipeline over small tables made up for the tests."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatline.llm import queries
from beatline.llm.exact_dedup import drop_copies
from beatline.llm.mixing import mixed
from beatline.llm.simhash import drop_near_duplicates


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and junk in three sources, with copies, near copies, nulls and secrets, all invented."""
    rng = np.random.default_rng(8)
    words = np.array([f"{a}{b}" for a in ("ba", "ke", "mi", "lo", "su") for b in ("ran", "tel", "vin", "dor", "pu", "s")])
    junk = np.array(["$$$", "click", "!!!", "buy", "xxx", "free", "@@", "win"])
    docs, labels = [], []
    for i in range(400):
        good = i % 4 > 0
        text = " ".join(rng.choice(words if good else junk, int(rng.integers(20, 200))))
        if i % 20 == 1:
            text += " password = 'hunter2abc' " + "0123456789abcdef" * 2
        docs.append((i, text, "en", ["web", "books", None][i % 3], len(text)))
        labels.append((i, int(good), 0))
    docs += [(400 + i, docs[4 * i + 1][1], "en", "web", 0) for i in range(20)]  # exact copies
    docs += [(440, None, None, None, None), (441, "", "en", "web", 0), (442, "\n", "en", "books", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {d[0]: d[1] or "" for d in docs}


def test_quality_is_scored_for_all(spark, corpus):
    folder, texts = corpus
    found = queries.text_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        assert r.held_out == held_out(r.doc_id, 4, 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    unseen = [r.predicted == (r.doc_id % 4 > 0) for r in found if r.held_out and r.doc_id < 400]
    assert np.mean(unseen) > 0.95


def test_copies_and_their_digests(spark, corpus):
    folder, texts = corpus
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    found = {r.doc_id: tuple(r)[1:] for r in queries.exact_copies(spark, folder).collect()}
    for i, text in texts.items():
        keep = max(groups[text])
        assert found[i] == (keep, len(groups[text]), i == keep, hashlib.sha256(text.encode()).hexdigest())


def test_packed_pieces_carry_their_ids(spark, corpus):
    from tokenizers import Tokenizer

    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    placed = Counter()
    for r in queries.packed_sequences(spark, folder).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        placed[r.doc_id] += r.length
    assert placed == {i: len(x) for i, x in ids.items()}


def test_secrets_are_counted_and_listed(spark, corpus):
    folder, texts = corpus
    for r in queries.secret_spans(spark, folder).collect():
        text, spans = texts[r.doc_id], []
        if "password" in text:
            start, digits = text.index("password"), text.index("0123456789")
            spans = [f"assign:{start}:{text.index('abc', start) + 3}", f"hex:{digits}:{digits + 32}"]
        assert (r.n_assign, r.n_access, r.n_hex) == (len(spans) // 2, 0, len(spans) // 2)
        assert r.spans == ",".join(spans) and r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_pipeline_keeps_good_texts_once(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = docs.sparkSession.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        kept = Counter(r.doc_id for r in docs.collect())
        if name == "quality classifier":
            assert sum(i % 4 > 0 for i in kept if i < 400) > 0.97 * 300 and sum(i % 4 == 0 for i in kept if i < 400) < 10
        elif name == "exact dedup":
            assert len({texts[i] for i in kept}) == len(kept) == kept.total()
        assert all(r.text == (texts[r.doc_id] or None) or not r.text for r in docs.collect())
    sequences = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in sequences.select("doc_id").distinct().collect()} <= set(texts)
    assert sequences.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()


@pytest.mark.parametrize("stage", [drop_copies, drop_near_duplicates, mixed])
def test_stages_take_columns_of_any_name(spark, stage):
    names = ["row", "draw_", "copies_", "copy_", "weight_", "cut_", "target_", "text_sha256_", "text_sha256", "digest", "kept", "fp"]
    made = [(i, t, s) for i, t, s in [(1, "a b c", "x"), (1, "a b c", "x"), (None, "a b c", None), (None, None, "x"), (2, "", "y")]]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    docs = docs.select("*", *(F.lit(n).alias(n) for n in names))
    found = stage(docs)
    assert found.columns == docs.columns and all(tuple(r)[3:] == tuple(names) for r in found.collect())
    assert found.count() >= 2 and stage(docs.limit(0)).isEmpty()
