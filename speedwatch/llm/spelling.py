"""Spelling variants: which words of a corpus differ by one letter, and which is the usual form.

Two words that differ by one inserted, deleted or replaced letter agree on a whole half of either one. So
words are dealt out by their halves, and those that share one meet in a task. There they are joined
by delimiters and indexed by the ranks of all suffixes: the places where a piece of text occurs are one
interval of ranks, and a letter before the piece narrows it. A search starts at a word's delimiter,
matches the shared half exactly and goes on across the other half, where one error is allowed. An index
of the words serves the second halves, one of the words written backwards the first halves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTED_AT_ONCE = 300_000
MOST_IN_GROUP = 40_000
WORDS_AT_ONCE = 60_000
LETTERS_AT_ONCE = 200_000


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters that is long and frequent enough.

    Letters are A to Z, which are lower-cased, and U+00C0 to U+00FF, which stay as they are. Null texts
    have no words. Each task counts its own documents first, so a frequent word is shuffled a few times only.
    """
    letters = re.compile(f"[a-z\\u00c0-\\u00ff]{{{least_letters},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(letters.findall((text.as_py() or b"").lower().decode(errors="replace")))
                if len(counts) > COUNTED_AT_ONCE:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def deal_out(words: DataFrame, least_letters: int) -> DataFrame:
    """Each word once per half that a near word may share with it, and once per half of its own to ask for it.

    ``side`` is 0 for first halves and 1 for second ones. A half shared by very many words becomes a grid
    of cells, in which every part of its words meets every part of those that ask.
    """
    size = F.char_length("word")
    first = lambda length: F.floor(length / 2).cast("int")
    half = lambda asks, length: [
        F.struct(F.lit(asks).alias("asks"), F.lit(side).alias("side"), text.alias("half"))
        for side, text in enumerate((F.left("word", first(length)), F.right("word", (length - first(length)).cast("int"))))
    ]
    # Near words are a letter shorter, as long or a letter longer, and ask for halves of their own length.
    near = [F.when(size + d >= least_letters, h) for d in (-1, 0, 1) for h in half(False, size + d)]
    halves = F.array_distinct(F.array_compact(F.array(*half(True, size), *near)))
    dealt = words.select("word", "n", F.explode(halves).alias("h")).select("word", "n", "h.*")
    busy = dealt.groupBy("side", "half").agg(F.ceil(F.count("*") / MOST_IN_GROUP).cast("int").alias("parts")).where("parts > 1")
    spread = dealt.join(busy, ["side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    spread = spread.withColumn("own", F.pmod(F.xxhash64("word"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.when(F.col("asks"), F.col("other") * F.col("parts") + F.col("own")).otherwise(F.col("own") * F.col("parts") + F.col("other"))
    return spread.select("side", "half", cell.alias("cell"), "asks", "word", "n")


def code_points(words: list[str]) -> np.ndarray:
    """All words' letters as numbers, with a 0 before and after each word."""
    return np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)


class SuffixIndex:
    """Words joined by delimiters, searched from their ends backwards by intervals of suffix ranks."""

    def __init__(self, words: list[str]) -> None:
        text = code_points(words)
        self.delimiters = np.flatnonzero(text == 0)
        self.size = len(text) + 1
        self.order = self._sorted_suffixes(text)
        self.before = text[self.order - 1]
        self.keys = np.sort(self.before * self.size + np.arange(len(text)))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Where each suffix starts, in order, by sorting twice as many letters at a time."""
        rank, step = text, 1
        while True:
            after = np.zeros_like(rank)
            after[:-step] = rank[step:] + 1
            key = rank * (len(text) + 0x110001) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank[order[-1]] == len(text) - 1:
                return order
            step *= 2

    def narrow(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the same pieces with ``letter`` before them."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For pieces of equal length, the position of each one and a letter that occurs before it.

        Intervals of different pieces don't overlap, so each is read once however many searches share it.
        """
        shared, first, which = np.unique(low, return_index=True, return_inverse=True)
        size = high[first] - shared
        end = np.cumsum(size)
        piece = np.repeat(np.arange(len(shared)), size)
        letter = self.before[np.arange(end[-1] if len(end) else 0) - np.repeat(end - size, size) + shared[piece]]
        found = np.unique(piece[letter > 0] * 0x110000 + letter[letter > 0])
        start = np.searchsorted(found, np.arange(len(shared) + 1) * 0x110000)
        count = np.diff(start)[which]
        at = np.repeat(np.arange(len(low)), count)
        place = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + start[which][at]
        return at, found[place] % 0x110000

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched word and an indexed one that differ by one letter before the last ``exact`` ones."""
        text = code_points(words)
        ends = np.flatnonzero(text == 0)[1:]
        lengths = np.diff(ends, prepend=0) - 1
        # Letter i from the end of each word; 0 beyond its start.
        place = np.arange(lengths.max() + 1)
        letters = np.where(place < lengths[:, None], text[(ends[:, None] - 1 - place).clip(0)], 0)
        word = np.arange(len(letters))
        same = word, np.zeros(len(word), np.int64), np.full(len(word), len(self.delimiters))
        other = tuple(np.zeros(0, np.int64) for _ in range(3))
        found = []

        def go_on(state: tuple, letter: np.ndarray) -> tuple:
            low, high = self.narrow(state[1], state[2], letter)
            some = high > low
            return state[0][some], low[some], high[some]

        for at in range(letters.shape[1]):
            inside = exact[same[0]] <= at
            ready = tuple(x[inside] for x in same)
            which, letter = self.letters_before(ready[1], ready[2])
            grown = go_on(tuple(x[which] for x in ready), letter)
            replaced = letter != letters[ready[0][which], at]
            replaced &= lengths[ready[0][which]] > at
            swapped = go_on(tuple(x[which[replaced]] for x in ready), letter[replaced])
            skipped = tuple(x[lengths[ready[0]] > at] for x in ready)
            other = tuple(np.concatenate(x) for x in zip(other, grown, strict=True))
            over = lengths[other[0]] == at
            ended = go_on(tuple(x[over] for x in other), np.zeros(over.sum(), np.int64))
            found.append((ended[0], ended[1]))
            other = go_on(tuple(x[~over] for x in other), letters[other[0][~over], at])
            other = tuple(np.concatenate(x) for x in zip(other, swapped, skipped, strict=True))
            if len(other[0]):
                once = np.unique((other[0] * self.size + other[1]) * self.size + other[2], return_index=True)[1]
                other = tuple(x[once] for x in other)
            going = lengths[same[0]] > at
            same = go_on(tuple(x[going] for x in same), letters[same[0][going], at])
            if not len(same[0]) and not len(other[0]):
                break
        asked, rank = (np.concatenate(x) for x in zip(*found, strict=True))
        return asked, np.searchsorted(self.delimiters, self.order[rank])


def near_words(words: DataFrame, least_letters: int = 6) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of ``words`` that differ by exactly one letter."""
    groups = deal_out(words, least_letters).repartition("side", "half", "cell").sortWithinPartitions("side", "half", "cell")

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for side in (0, 1):
            part = rows.filter(pc.equal(rows["side"], side))
            texts = part.filter(pc.invert(part["asks"]))
            asking = sorted(part.filter(part["asks"])["word"].unique().to_pylist(), key=len)
            if not len(texts) or not asking:
                continue
            coded = texts["word"].combine_chunks().dictionary_encode()
            names = coded.dictionary.to_pylist()
            counts = np.zeros(len(names), np.int64)
            counts[coded.indices.to_numpy()] = texts["n"].to_numpy()
            turn = slice(None, None, -1 if side == 0 else 1)
            index = SuffixIndex([w[turn] for w in names])
            while asking:
                # Few words at a time if they are long; the longest come first.
                some = asking[-max(1, LETTERS_AT_ONCE // len(asking[-1])) :]
                del asking[-len(some) :]
                size = np.array([len(w) for w in some])
                who, what = index.near([w[turn] for w in some], size // 2 if side == 0 else size - size // 2)
                columns = [pa.array([x[k] for k in at], pa.string()) for x, at in ((some, who), (names, what))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts[what])], ["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = pa.Table.from_batches([batch])
            held = now if held is None else pa.concat_tables([held, now])
            if len(held) >= WORDS_AT_ONCE:
                # Cut between two groups; a group is in one piece.
                group = [held[c].combine_chunks() for c in ("side", "half", "cell")]
                apart = [pc.not_equal(g[1:], g[:-1]).to_numpy(zero_copy_only=False) for g in group]
                ends = np.flatnonzero(np.logical_or.reduce(apart))
                cut = int(ends[-1]) + 1 if len(ends) else 0
                if cut:
                    yield from search(held[:cut])
                    held = held[cut:]
        if held is not None:
            yield from search(held)

    return groups.mapInArrow(run, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of each word's chain of forms. Every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.toDF("root", "next")
        further = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if further.where("moved").isEmpty():
            return roots
        roots = further.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every counted word of ``docs``.

    A word's form is its most frequent near word (ties: the first in code-point order), if that occurs at
    least ``times`` as often; else it is null. Following the forms leads to the word's root, the word itself
    if it has no form. Repeated rows count as often as they occur; ids and other columns do not matter. Needs
    a checkpoint folder.
    """
    words = count_words(docs, least_letters, least_count).checkpoint()
    best = near_words(words, least_letters).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    usual = -F.col("best.minus") >= times * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus")).alias("form_n"),
    ).checkpoint()
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
