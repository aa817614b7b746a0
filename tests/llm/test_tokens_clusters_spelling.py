"""Byte-level tokens, vector clusters and spelling variants against plain versions. All rows are made up."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from speedwatch.llm import byte_bpe, clusters, spelling
from speedwatch.llm.word_cache import IdCache, gather

TEXTS = [
    "a" * 3000, "ab" * 2000, "é" * 500, "  x　 y", " a\n b\n\nc \n", "", None, "日本語 テキスト です", "x\u0085 y", "don't  'll\t'd",
    "a b ", "\x1c a", " " * 50 + "a", "😀 😀a", "ñ ñ", "<|endoftext|>", "It's 3,000.5 'tis ''s \"x\" y--z\r\n\r\n", "word " * 30_000, "a b ", "a b ",
]


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_the_library_and_decode_to_the_text(spark, tokens):
    docs = spark.createDataFrame([(i or None, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, tokens), tokens).collect()
    expected = Counter((i or None, tuple(library.encode_ordinary(t or "")), t or "") for i, t in enumerate(TEXTS))
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.text) for r in rows) == expected
    assert not byte_bpe.encode_documents(docs.limit(0), tokens).count()


def test_text_is_released_only_when_characters_are_complete(tokens):
    stream = byte_bpe.TextStream(tokens)
    rank = {t: k for k, t in enumerate(tokens)}
    fed = [stream.feed(np.array([rank[bytes([b])]])) for b in "aé€😀".encode()]
    assert fed == ["a", "", "é", "", "", "€", "", "", "", "😀"] and stream.finish() == ""
    assert stream.feed(np.array([rank[b"\xe2"]])) == "" and stream.finish() == "�"


def _plain_clusters(vectors, first, rounds):
    centroids = first.copy()
    for at in range(rounds + 1):
        apart = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = apart.argmin(1)
        for k in set(nearest) if at < rounds else ():
            centroids[k] = vectors[nearest == k].sum(0) // (nearest == k).sum()
    return nearest, apart.min(1), centroids


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    # Few distinct values, so that many distances tie, and rows that must be left out.
    good = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(300)] + [(7, [1.0, 1.0, 1.0, 1.0]), (None, [0.0] * 4)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, 0) for i, v in good + odd], "vec_id long, embedding array<double>, cluster int")
    points = clusters.whole_vectors(table, "embedding", 2, 4)
    first = clusters.first_centroids(points, 9, 2)
    nearest, apart, centroids = _plain_clusters(np.array([v for _, v in good], np.int64) * 2, first, 3)
    rows = clusters.cluster_vectors(table, clusters=9, rounds=3, scale=2, dimensions=4).collect()
    expected = Counter((i, int(k), int(d), int(apart[nearest == k].sum()), int(apart.sum()), tuple(centroids[k])) for (i, _), k, d in zip(good, nearest, apart, strict=True))
    assert Counter((*r[:5], tuple(r.centroid)) for r in rows) == expected
    assert clusters.cluster_vectors(table.limit(0)).count() == 0
    assert clusters.cluster_vectors(table.where("vec_id < 3"), clusters=9, dimensions=4).count() == 3


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("group", [40_000, 7])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "MOST_IN_GROUP", group)
    rng = np.random.default_rng(5)
    words = sorted({"".join(rng.choice(list("abé"), rng.integers(6, 9))) for _ in range(250)} | {"a" * k for k in range(6, 12)} | {"z" * 3000, "z" * 3001})
    counts = {w: int(5 ** rng.integers(1, 4)) + int(rng.integers(0, 3)) for w in words}
    counts |= {"a" * 6: 5, "a" * 7: 26, "a" * 8: 140}
    texts = [" ".join([w.upper() if w.isascii() else w] * n) for w, n in counts.items()] + [None, "", "seldom seldom", "short " * 9]
    docs = spark.createDataFrame([(1, t, "clash") for t in texts], "doc_id long, text string, word string")
    near = {w: [v for v in words if _near(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in words}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert any(form[form[w]] for w in words if form[w]), "some chains have several steps"


def test_no_documents_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_full_cache_keeps_common_texts():
    learned = []

    def learn(texts):
        learned.extend(texts)
        cache.add(texts, np.array([len(t) for t in texts], np.uint32), np.ones(len(texts), np.int64))

    cache = IdCache(learn, 10, keep_common=True)
    for k in range(50):
        texts = ["a", f"rare {k}", "the", f"other {k}", ""]
        places = cache.places_of(pa.array(texts))
        ids, _ = gather(cache.flat, cache.ends, places)
        assert ids.tolist() == [len(t) for t in texts if t]
        assert len(cache.places) <= 10
    assert learned.count("the") == learned.count("a") == 1
