"""Toxicity by subword embeddings: a document is the mean of its words, a word the mean of its n-grams.

Embeddings and a two-class softmax on top are trained together in numpy. Since a misspelt word shares
most character n-grams with the word it stands for, it lands near it without having been seen. Only
the text is an input.

The model is fitted on a bounded sample of labelled documents. Scoring covers every document: a task
scores each distinct word of a block once and averages by document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZES = (4, 5)
# The model is fitted on at most this many labelled documents, drawn by id hash.
MAX_TRAINING_DOCUMENTS = 8_000
DIMENSIONS = 8
# Toxic words are rare even in toxic texts; the mean is stretched so that weights stay moderate.
GAIN = 30.0
# N-grams are learned if they occur in at least and at most these shares of the sample's documents.
MIN_SHARE, MAX_SHARE = 0.003, 0.5
BYTES_AT_ONCE = 4 << 20
MAX_CACHED_WORDS = 500_000
WORDS_AT_ONCE = 20_000
# Everything but letters, digits and the line breaks that part words from each other.
NOT_LETTERS = re.compile(r"[^\w\n]+|_+")
# An n-gram's hash is a polynomial in this odd number, modulo 2 ** 64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' character n-grams and of the whole words, and each one's place in ``words``.

    Words hold no white space. Bare punctuation has no n-grams.
    """
    plain = NOT_LETTERS.sub("", "\n".join(words).lower()).split("\n")
    place = np.array([i for i, w in enumerate(plain) if w], np.int64)
    length = np.array([len(w) + 2 for w in plain if w], np.int64)
    codes = np.frombuffer("".join(f"<{w}>" for w in plain if w).encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(codes):
        return place, place
    start = np.cumsum(length) - length
    owner, size = np.repeat(place, length), np.repeat(length, length)
    left = np.repeat(start + length, length) - np.arange(len(codes))
    powers = np.cumprod(np.full(max(*SIZES, length.max()), BASE))
    hashes, owners = [np.add.reduceat(codes * powers[left - 1], start)], [place]
    for n in SIZES:
        at = np.flatnonzero((left >= n) & (size > n))
        hashes.append(sum(codes[at + k] * powers[n - 1 - k] for k in range(n)))
        owners.append(owner[at])
    buckets = np.concatenate(hashes) >> np.uint64(65 - BUCKETS.bit_length())
    return buckets.astype(np.int64), np.concatenate(owners)


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's n-gram buckets and their shares in its mean."""
    words = Counter(text.split())
    count = np.fromiter(words.values(), np.float64, len(words))
    bucket, owner = subwords(list(words))
    parts = np.bincount(owner, minlength=len(words))
    share = np.bincount(bucket, (count / np.maximum(1, parts))[owner] if len(owner) else None, BUCKETS) / max(1, count.sum())
    index = np.flatnonzero(share)
    return index, share[index]


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs of the trained network: each bucket's push towards class 1, and the bias."""

    push: np.ndarray
    bias: float


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6, seed: int = 1) -> ToxicityModel:
    """Train embeddings and softmax jointly with Adam; without both classes every score is the prior.

    N-grams of too few documents stay out, as they would only let the model learn texts by heart.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    spread = np.zeros(BUCKETS, np.int64)
    for index, _ in bags:
        spread[index] += 1
    common = (spread >= max(2, MIN_SHARE * len(bags))) & (spread <= MAX_SHARE * len(bags))
    place, size = (np.cumsum(common) - 1).clip(0).astype(np.uint16), int(common.sum())
    bags = [(place[index[common[index]]], share[common[index]]) for index, share in bags]
    rng = np.random.default_rng(seed)
    state = [rng.normal(0, 0.1, (size, DIMENSIONS)), rng.normal(0, 0.3, (DIMENSIONS, 2)), np.log([1 - prior, prior])]
    first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            part = order[at : at + 64]
            index = np.concatenate([bags[i][0] for i in part]).astype(np.int64)
            share = np.concatenate([bags[i][1] for i in part])[:, None] * GAIN
            owner = np.repeat(np.arange(len(part)), [len(bags[i][0]) for i in part])
            sums = lambda rows, by, size: np.stack([np.bincount(by, c, size) for c in rows.T], 1)
            embed, weight, bias = state
            hidden = sums(embed[index] * share, owner, len(part))
            logits = hidden @ weight + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = chance / chance.sum(1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            error /= len(part)
            slopes = [sums((error @ weight.T)[owner] * share, index, size), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(state, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    embed, weight, bias = state
    push = np.zeros(BUCKETS, np.float32)
    push[common] = embed @ (weight[:, 1] - weight[:, 0]) * GAIN
    return ToxicityModel(push, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``limit`` of the rows of ``labels`` (``doc_id``, ``toxic``), drawn by id hash.

    One task holds the sample's bags, at most ``limit`` times ``BUCKETS`` pairs, and trains on them;
    only the finished model reaches the driver. Rows without a label or id are not used, nor are
    labels other than 0 and 1.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    kinds = pa.schema({"label": pa.int32(), "index": pa.binary(), "share": pa.binary()})
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                index, share = _bag(text.as_py() or "")
                row = {"label": label, "index": np.array(index, "<u2").tobytes(), "share": np.array(share, "<f4").tobytes()}
                yield pa.RecordBatch.from_pylist([row], kinds)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("index", "label", "share")), strict=True)]
        rows.sort()
        bags = [(np.frombuffer(index, "<u2"), np.frombuffer(share, "<f4")) for index, _, share in rows]
        model = fit(bags, np.array([label for _, label, _ in rows], np.int64))
        yield pa.RecordBatch.from_pylist([{"push": model.push.astype("<f4").tobytes(), "bias": model.bias}])

    counted = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int"))
        .mapInArrow(count, "label int, index binary, share binary")
    )
    learned = counted.repartition(1).mapInArrow(learn, "push binary, bias double").first()
    if learned is None:
        return fit([], np.zeros(0, np.int64))
    return ToxicityModel(np.frombuffer(learned.push, "<f4"), learned.bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) for every row.

    A null text or one without letters gets the score of a text that says nothing either way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        push, bias = shared.value.push, shared.value.bias
        known: dict[str, float] = {}

        def learn(words: list[str]) -> None:
            for at in range(0, len(words), WORDS_AT_ONCE):
                part = words[at : at + WORDS_AT_ONCE]
                bucket, owner = subwords(part)
                total, parts = np.bincount(owner, push[bucket], len(part)), np.bincount(owner, minlength=len(part))
                known.update(zip(part, (total / np.maximum(1, parts)).tolist(), strict=True))

        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(size, dtype=np.int64) // BYTES_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            for at, until in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(at, until - at)
                trimmed = pc.utf8_trim_whitespace(part["text"])
                split = pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
                words = split.flatten().dictionary_encode()
                names = words.dictionary.to_pylist()
                if len(known) + len(names) > MAX_CACHED_WORDS:
                    known.clear()
                learn([w for w in names if w not in known])
                values = np.array([known[w] for w in names], np.float64)
                count = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(count)), count)
                total = np.bincount(owner, values[np.asarray(words.indices)], len(count))
                chance = 1 / (1 + np.exp(-np.clip(total / np.maximum(1, count) + bias, -30, 30)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(chance)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
