"""Quality rules: repetition and length checks, then a likelihood ratio against a trusted target.

Two multinomials over hashed word unigrams and bigrams are compared: one counted over the trusted
documents, one over the whole corpus. A document's score is the mean log ratio of its n-grams, so
long and short texts compare alike; text whose n-grams the trusted documents hardly use (symbol
noise, shouting, markup debris) scores far below zero. Every document gets the same fixed threshold.

Only DataFrame functions run here. The sole data on the driver is the table of bucket counts, whose
size is the number of buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedwatch.llm.words import SPACE, let, words_of

BUCKETS = 1 << 13
# The target distribution is fitted on at most this many trusted documents, drawn by id hash.
MAX_TRUSTED = 20_000
# Weight, in n-grams, of the corpus distribution mixed into the target's counts.
PRIOR = 1000.0
MIN_SCORE = -0.1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _pairs(hashes: Column) -> Column:
    """A hash for each word and its follower; the last word stands alone."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))


def _bucket(value: Column) -> Column:
    return value.bitwiseAND(F.lit(BUCKETS - 1).cast("long")).cast("int")


def choose_trusted(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids of documents labelled good, at most ``limit`` of them, in the order of a hash."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def target_log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of target to corpus probability for every bucket.

    ``trusted`` holds the ids of the target's documents (bounded, see ``choose_trusted``). The corpus
    counts cover all of ``docs``. With no trusted document every ratio is 0.
    """
    marks = trusted.select(F.col("doc_id").alias("trusted_id"), F.lit(1).alias("mark")).dropDuplicates(["trusted_id"])
    word, follower = F.xxhash64("x.word"), F.when(F.col("x.next").isNotNull(), F.xxhash64("x.next"))
    counts = (
        docs.select("doc_id", words_of(F.col("text")).alias("word"))
        .join(F.broadcast(marks), F.col("doc_id") == F.col("trusted_id"), "left")
        .select("mark", F.explode_outer(F.arrays_zip("word", F.slice("word", 2, 1 << 30).alias("next"))).alias("x"))
        .where("x.word is not null")
        .select("mark", F.explode(F.array(_bucket(word), _bucket(F.xxhash64(word, follower)) + BUCKETS)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("bucket").alias("corpus"), F.count("mark").alias("target"))
        .collect()
    )
    total = {"corpus": sum(r.corpus for r in counts), "target": sum(r.target for r in counts)}
    ratios = [0.0] * (2 * BUCKETS)
    for r in counts:
        share = r.corpus / total["corpus"]
        ratios[r.bucket] = math.log((r.target + PRIOR * share) / (total["target"] + PRIOR) / share)
    return ratios


def _repeated_words(hashes: Column, pairs: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more in the text.

    Only texts with an equal pair of windows sort them; for the rest the distinct count settles it.
    """

    def from_starts(starts: Column) -> Column:
        covered = lambda s, i: F.least(F.get(starts, i + 1) - s, F.lit(WINDOW))
        return F.aggregate(F.transform(starts, covered), F.lit(0), lambda total, x: total + x)

    def from_order(order: Column) -> Column:
        twin = lambda x, i: (x["w"] == F.get(order, i - 1)["w"]) | (x["w"] == F.get(order, i + 1)["w"])
        return let(F.sort_array(F.transform(F.filter(order, twin), lambda x: x["i"])), from_starts)

    def from_windows(windows: Column) -> Column:
        order = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(order, from_order)).otherwise(0)

    starts = F.slice(pairs, 1, F.greatest(F.size(pairs) - (WINDOW - 1), F.lit(0)))
    window = lambda pair, i: F.xxhash64(pair, F.get(pairs, i + 2), F.get(hashes, i + 4))
    return let(F.transform(starts, window), from_windows)


def rate_documents(docs: DataFrame, log_ratios: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Each document as ``row``, and as ``rating`` its measures, ``score``, ``base_failed`` and ``kept``.

    A null or empty text has no words, fails the length rule and scores 0. Repeated rows are rated
    one by one, and other columns of ``docs`` stay inside ``row``, whatever their names.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(SPACE)) != "")
    table = F.split(F.lit(",".join(map(repr, log_ratios))), ",").cast("array<double>")
    sum_from = lambda grams, start, first: F.aggregate(grams, start, lambda total, g: total + F.get(table, _bucket(g) + first))
    measures = lambda words, hashes, pairs: F.struct(
        F.size(hashes).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(hashes, pairs).cast("long").alias("n_repeat_words"),
        (sum_from(pairs, sum_from(hashes, F.lit(0.0), 0), BUCKETS) / F.greatest(2 * F.size(hashes), F.lit(1))).alias("score"),
    )
    failed = lambda m: (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
    verdict = lambda m: F.struct(
        *(m[n].alias(n) for n in names),
        failed(m).alias("base_failed"),
        (~failed(m) & (m["score"] >= min_score)).alias("kept"),
    )
    rating = let(let(words_of(text), lambda w: let(_hashes(w), lambda h: let(_pairs(h), lambda p: measures(w, h, p)))), verdict)
    return docs.select(F.struct("*").alias("row")).select("row", rating.alias("rating"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns as they came."""
    ratios = target_log_ratios(docs, choose_trusted(labels))
    return rate_documents(docs, ratios).where("rating.kept").select("row.*")
