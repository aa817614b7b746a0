"""Packing tokenised documents into training sequences of equal length and similar attention cost.

A document of n tokens costs n plus a quadratic attention term. Every task packs blocks of a few
hundred sequences: documents in descending order go to the cheapest sequence that has room for them,
and one that fits nowhere is cut where the most room is. Blocks hold as many tokens as their
sequences, and what is left passes on to the next block; the end of a task's share is cut into
sequences whose lengths are powers of two, so nothing is padded.

Tokenisers that drop white space and case give each word the same ids everywhere, so a worker
tokenises a word once and looks it up afterwards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from speedwatch.llm.word_cache import IdCache, gather, slices_by_size

BLOCK_SEQUENCES = 512
BYTES_AT_ONCE = 2 << 20
WORDS_AT_ONCE = 5_000
MAX_CACHED_WORDS = 600_000
SPLIT_TOKEN = "<|endoftext|>"
LETTERS_THEN_MARKS = r"^(?P<letters>\p{L}+)(?P<marks>[!-/:-@\[-`{-~]*)$"
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_caches: dict[int, "WordIds"] = {}


class WordIds:
    """Token ids by white-space separated word, kept across the tasks of a worker up to a bound.

    A run of letters and the punctuation after it are kept apart, so that each is tokenised once.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.split_id = self.tokenizer.token_to_id(SPLIT_TOKEN)
        self.cache = IdCache(self._learn, MAX_CACHED_WORDS, keep_common=True)

    def _learn_letters(self, words: list[str]) -> list[str]:
        """Tokenise runs of letters by the merges alone; returns those that it leaves to others.

        Each run is one unit to the tokeniser. Plain lower-case letters are their own normal form.
        """
        plain, other = [w for w in words if w.isascii()], [w for w in words if not w.isascii()]
        text = self.tokenizer.normalizer.normalize_str(" ".join(other))
        units = [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if len(units) == len(other):
            plain, units, other = plain + other, plain + units, []
        else:
            units = plain
        ids = [[token.id for token in self.tokenizer.model.tokenize(unit)] for unit in units]
        self.cache.add(plain, np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)))
        return other

    def _learn(self, words: list[str]) -> None:
        """Tokenise new words: letters by their merges, the rest many in one text with a special token between them.

        Words that could hold a special token themselves are tokenised on their own.
        """
        letters = [w for w in words if w.isalpha()]
        words = [w for w in words if not w.isalpha()]
        for at in range(0, len(letters), WORDS_AT_ONCE):
            words += self._learn_letters(letters[at : at + WORDS_AT_ONCE])
        plain = [w for w in words if "<|" not in w and "|>" not in w] if self.split_id is not None else []
        for at in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[at : at + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode(SPLIT_TOKEN.join(part) + SPLIT_TOKEN, add_special_tokens=False).ids, np.int64)
            between = ids == self.split_id
            self.cache.add(part, ids[~between], np.diff(np.flatnonzero(between), prepend=-1) - 1)
        for word in set(words).difference(plain):
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int64)
            self.cache.add([word], ids, np.array([len(ids)]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the end of each text among them."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        cut = pc.extract_regex(words.dictionary, LETTERS_THEN_MARKS)
        letters = pc.coalesce(pc.ascii_lower(pc.struct_field(cut, 0)), words.dictionary)
        parts = self.cache.places_of(pa.concat_arrays([letters, pc.fill_null(pc.struct_field(cut, 1), "")]))
        ids, ends = gather(self.cache.flat, self.cache.ends, parts.reshape(2, -1).T.ravel())
        ids, ends = gather(ids, np.append(ends[1::2], 0), np.asarray(words.indices))
        return ids, np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]


def place_pieces(pieces: list[tuple], capacity: int) -> tuple[list[tuple], list[tuple]]:
    """Fill as many sequences as the pieces can fill completely.

    A piece is (document, start, ids). Returns placed pieces as (piece, sequence, offset) and those
    that are left, which together hold fewer than ``capacity`` ids.
    """
    count = sum(len(p[2]) for p in pieces) // capacity
    free, cost = np.full(count, capacity), np.zeros(count)
    waiting = [(-len(p[2]), k, p) for k, p in enumerate(pieces)]
    heapq.heapify(waiting)
    placed, left, made = [], [], len(pieces)
    while waiting:
        _, _, (doc, start, ids) = heapq.heappop(waiting)
        fits = free >= min(len(ids), capacity)
        to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(free.argmax()) if count else 0
        size = min(len(ids), int(free[to])) if count else 0
        if not size:
            left.append((doc, start, ids))
            continue
        placed.append(((doc, start, ids[:size]), to, capacity - int(free[to])))
        free[to] -= size
        cost[to] += size + size * size / capacity
        if size < len(ids):
            made += 1
            heapq.heappush(waiting, (size - len(ids), made, (doc, start + size, ids[size:])))
    return placed, left


def place_rest(pieces: list[tuple]) -> list[tuple]:
    """Cut what is left into sequences whose lengths are powers of two, longest first."""
    total, placed, sequence, offset = sum(len(p[2]) for p in pieces), [], 0, 0
    room = 1 << total.bit_length() >> 1
    for doc, start, ids in pieces:
        at = 0
        while at < len(ids):
            size = min(len(ids) - at, room - offset)
            placed.append(((doc, start + at, ids[at : at + size]), sequence, offset))
            at, offset = at + size, offset + size
            if offset == room:
                total, sequence, offset = total - room, sequence + 1, 0
                room = 1 << total.bit_length() >> 1
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their place in a sequence and their token ids.

    ``ids`` holds unsigned 32-bit little-endian integers; ``end_id`` closes every document and counts
    in ``doc_tokens``. ``start`` counts the document's ids before the piece. Null and empty texts
    are just the closing id. Repeated rows are packed as often as they occur; rows without an id keep
    a null ``doc_id``. The tokeniser must drop white space and case, and not join letters with marks after them,
    but for an apostrophe.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = SparkContext.getOrCreate().broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        words = _caches.get(hash(text)) or _caches.setdefault(hash(text), WordIds(text))
        base, sequences, held, size = TaskContext.get().partitionId() << 33, 0, [], 0

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            columns = zip(*((doc[0], start, len(ids), doc[1], base + sequences + to, at, ids.astype("<u4").tobytes()) for (doc, start, ids), to, at in placed), strict=True)
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in PACKED.split(", ")])

        for batch in batches:
            for part in slices_by_size(batch, "text", BYTES_AT_ONCE):
                # Mixed corpora read a document several times in a row.
                texts = pc.fill_null(part["text"], "").dictionary_encode()
                ids, ends = words.encode(texts.dictionary)
                which = np.asarray(texts.indices)
                for doc_id, start, end in zip(part["doc_id"].to_pylist(), np.append(0, ends)[which], ends[which], strict=True):
                    held.append(((doc_id, int(end - start) + 1), 0, np.append(ids[start:end], np.uint32(end_id))))
                    size += len(held[-1][2])
                    if size >= BLOCK_SEQUENCES * capacity:
                        placed, held = place_pieces(held, capacity)
                        yield rows(placed)
                        sequences, size = sequences + size // capacity, size % capacity
        for placed, held in [place_pieces(held, capacity)]:
            if placed:
                yield rows(placed)
                sequences += size // capacity
            if held:
                yield rows(place_rest(held))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PACKED)
