"""Byte-level BPE: texts to token ids and back, both as streams.

**Encoding** runs the merges as a transducer over bytes. The tokens of a text's prefix are those of a
shorter prefix and one more, and that last token is the only one that ends there and stays apart from
the token before it. So a state needs the bytes whose tokens later bytes could still change, the last
token before them, and the last token of each prefix of them. A later token can start only where the
bytes since then begin some token; once all those places share their first token, it is emitted. States
are made when a text first reaches them, so only the part of the transducer that the corpus uses exists.

**Decoding** joins the tokens' bytes. A character can be spread over several tokens; a state machine
over UTF-8 bytes, lifted to whole tokens, tells where no character is open, and text is released up to
there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.llm.word_cache import IdCache, gather, slices_by_size

# How byte-level vocabularies of this family split a text before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTES_AT_ONCE = 4 << 20
IDS_AT_ONCE = 1 << 16
MOST_CACHED_TEXTS = 600_000
MOST_TRANSITIONS = 1_000_000

_coders: dict[int, "ByteCoder"] = {}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, one ``base64 rank`` per line, by rank."""
    with open(path, "rb") as file:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [found[rank] for rank in range(len(found))]


class State(dict):
    """Where the transducer is: maps the next byte to the next state and the tokens emitted on the way.

    ``pending`` are the bytes not emitted yet and ``last[k]`` is the last token of their first k bytes;
    ``last[0]`` is the token before them. Where no later token depends on one, it is None. ``starts``
    are the places where a later token can start.
    """

    __slots__ = ("coder", "pending", "last", "starts", "_rest")

    def __init__(self, coder: "ByteCoder", pending: bytes, last: tuple, starts: tuple) -> None:
        self.coder, self.pending, self.last, self.starts, self._rest = coder, pending, last, starts, None

    @property
    def rest(self) -> tuple:
        """The tokens still to emit if the text ends here."""
        if self._rest is None:
            self._rest = self.coder.path(self.last, len(self.pending))
        return self._rest

    def __missing__(self, byte: int) -> tuple["State", tuple]:
        found = self[byte] = self.coder.step(self, byte)
        return found


class ByteCoder:
    """The transducer of one vocabulary, as far as it has been used."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.beginnings = {token[:k] for token in tokens for k in range(1, len(token))}
        self.apart: dict[tuple, bool] = {}
        self.cache = IdCache(self._learn, MOST_CACHED_TEXTS, b"")
        self.restart()

    def restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.made = 0
        self.start = self._state(b"", (None,), (0,))

    def _state(self, pending: bytes, last: tuple, starts: tuple) -> State:
        key = pending, last
        return self.states.get(key) or self.states.setdefault(key, State(self, pending, last, starts))

    def _merge(self, text: bytes) -> list[bytes]:
        """The tokens of a few bytes, by merging the neighbours of lowest rank again and again."""
        parts = [text[k : k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[k] + parts[k + 1], len(self.ranks)), k) for k in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stays_apart(self, left: bytes | None, right: bytes) -> bool:
        """Whether the two are the tokens of their joint bytes; without ``left``, whether ``right`` is one token."""
        key = left, right
        if key not in self.apart:
            self.apart[key] = self._merge((left or b"") + right) == [x for x in key if x]
        return self.apart[key]

    def path(self, last: tuple, end: int) -> tuple:
        """The ranks of the tokens of the first ``end`` pending bytes."""
        found = []
        while end:
            found.append(self.ranks[last[end]])
            end -= len(last[end])
        return tuple(found[::-1])

    def step(self, state: State, byte: int) -> tuple[State, tuple]:
        """The state after one more byte, and the tokens that nothing can change any more."""
        self.made += 1
        pending = state.pending + BYTES[byte]
        ranks, beginnings = self.ranks, self.beginnings
        newest, starts = None, []
        for k in state.starts:
            text = pending[k:]
            if newest is None and text in ranks and self._stays_apart(state.last[k], text):
                newest = text
            if text in beginnings:
                starts.append(k)
        last, end = (*state.last, newest), len(pending)
        starts.append(end)
        if not starts[0]:
            return self._state(pending, last, tuple(starts)), ()
        paths = [self.path(last, k) for k in starts]
        shared = 0
        while all(len(p) > shared and p[shared] == paths[0][shared] for p in paths):
            shared += 1
        out = paths[0][:shared]
        cut = sum(len(self.tokens[t]) for t in out)
        # Keep only what later bytes can refer to, so that different pasts with the same future are one state.
        used = {cut} if out and starts[0] == cut else set()
        for k in starts:
            while k > cut and k not in used:
                used.add(k)
                k -= len(last[k])
        last = tuple(last[k] if k in used else None for k in range(cut, end + 1))
        return self._state(pending[cut:], last, tuple(k - cut for k in starts)), out

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ranks of the tokens of one piece of the split text."""
        state, found = self.start, []
        for byte in piece:
            state, out = state[byte]
            if out:
                found += out
        found += state.rest
        return found

    def _learn(self, texts: list[bytes]) -> None:
        if self.made > MOST_TRANSITIONS:
            self.restart()
            self.apart.clear()
        ids, lengths = [], []
        for text in texts:
            before = len(ids)
            # A word of ASCII letters is one piece, with the blank before it.
            for piece in [text] if text[text[:1] == b" " :].isalpha() else map(str.encode, SPLIT.findall(text.decode(errors="replace"))):
                ids += self.encode_piece(piece)
            lengths.append(len(ids) - before)
        self.cache.add(texts, np.array(ids, np.uint32), np.array(lengths, np.int64))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the end of each text among them."""
        parts, ends = cut_texts(texts)
        places = self.cache.places_of(parts)
        ids, to = gather(self.cache.flat, self.cache.ends, places)
        return ids, np.concatenate([[0], to])[ends]


SPLIT = regex.compile(SPLIT_PATTERN)
BYTES = [bytes([k]) for k in range(256)]
# What a byte is by itself: a letter, a mark, an apostrophe or anything else.
KIND = np.array([1 if chr(k).isalpha() else 3 if k == 39 else 2 if 32 < k < 127 and not chr(k).isdigit() else 0 for k in range(128)] + [0] * 128, np.uint8)


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts at places where the split pattern always ends a piece.

    These are between an ASCII letter and a mark after it, between a mark other than an apostrophe and a
    letter after it, and before a blank or line end with no white space beside it. A neighbour beyond ASCII
    counts as text only if its bytes rule out Unicode's white space. Returns the parts of all texts and how many there are up to each text's end.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    at = np.flatnonzero((data[3:-1] == 32) | (data[3:-1] == 10)) + 3
    before, second, third, after = data[at - 1], data[at - 2], data[at - 3], data[at + 1]
    after_text = ((after > 32) & (after < 128)) | ((after > 0xC2) & ((after < 0xE1) | (after > 0xE3)))
    two_bytes, three_bytes = (second > 0xC2) & (second < 0xE0), (second < 0xC0) & (third > 0xE3)
    before_text = ((before > 32) & (before < 128)) | ((before > 127) & (two_bytes | three_bytes))
    kind = KIND[data]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ((kind[:-1] == 1) & (kind[1:] > 1)) | ((kind[:-1] == 2) & (kind[1:] == 1))
    ends[at[after_text & before_text]] = True
    ends[bounds] = True
    cuts = np.flatnonzero(ends)
    parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))])
    return parts, np.searchsorted(cuts, bounds[1:])


class TextStream:
    """Text from a stream of token ids, released as soon as its characters are complete.

    The state is how many bytes the open character still lacks. ``after[state, token]`` is the state
    after a whole token; most tokens keep the machine at 0 and are skipped.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.after = np.array([[self._run(state, token) for token in tokens] for state in range(4)], np.int8)
        continues = np.array([0x80 <= token[0] < 0xC0 for token in tokens])
        self.plain = (self.after[0] == 0) & ~continues
        self.restart()

    @staticmethod
    def _run(state: int, token: bytes) -> int:
        for byte in token:
            continues = 0x80 <= byte < 0xC0
            state = max(state - 1, 0) if continues else 0 if byte < 0xC0 else 1 if byte < 0xE0 else 2 if byte < 0xF0 else 3
        return state

    def restart(self) -> None:
        self.open, self.held = 0, b""

    def feed(self, ids: np.ndarray) -> str:
        """The text that these ids complete."""
        if not len(ids):
            return ""
        before = -1
        for at in np.flatnonzero(~self.plain[ids]):
            self.open = self.after[self.open if at == before + 1 else 0, ids[at]]
            before = at
        self.open = self.open if before == len(ids) - 1 else 0
        data = self.held + gather(self.flat, self.ends, ids)[0].tobytes()
        end = len(data)
        while self.open and end and data[end - 1] < 0xC0:
            end -= 1
        end -= bool(self.open)
        self.held = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """What is left of a character that never became complete."""
        left = self.held.decode(errors="replace")
        self.restart()
        return left


def encode_documents(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: its text's token ids as little-endian unsigned 32-bit integers.

    ``tokens`` are the vocabulary by rank (``read_ranks``) and must include every single byte. No special
    token is recognised. A null text counts as empty and has no ids; repeated rows and rows without an
    id are returned like any other.
    """
    shared = SparkContext.getOrCreate().broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(tuple(shared.value))
        coder = _coders.get(name) or _coders.setdefault(name, ByteCoder(shared.value))
        for batch in batches:
            for part in slices_by_size(batch, "text", BYTES_AT_ONCE):
                ids, ends = coder.encode(pc.fill_null(part["text"], ""))
                bounds = pa.py_buffer(4 * np.concatenate([[0], ends]).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(part), [None, bounds, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([part["doc_id"], packed], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for.

    Null ids give an empty text. Bytes that are not UTF-8 become the replacement character.
    """
    shared = SparkContext.getOrCreate().broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = TextStream(shared.value)
        for batch in batches:
            for part in slices_by_size(batch, "ids", BYTES_AT_ONCE):
                texts = []
                for row in part["ids"]:
                    ids = np.frombuffer(row.as_buffer() if row.is_valid else b"", "<u4")
                    pieces = [stream.feed(ids[at : at + IDS_AT_ONCE]) for at in range(0, len(ids), IDS_AT_ONCE)]
                    texts.append("".join([*pieces, stream.finish()]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
