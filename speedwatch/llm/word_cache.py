"""Token ids of texts already seen by a worker, kept in flat arrays so that many are read at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_size(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices that hold about ``most`` bytes of ``column``, and one row at least."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)) // most
    bounds = [0, *np.flatnonzero(np.diff(part)) + 1, len(part)]
    for at, end in zip(bounds, bounds[1:], strict=False):
        if end > at:
            yield batch.slice(at, end - at)


def gather(flat: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` at ``places`` one after another, and where each ends there.

    Run k of ``flat`` ends at ``ends[k]``, where the next one starts.
    """
    start = np.where(places > 0, ends[places - 1], 0)
    length = ends[places] - start
    to = np.cumsum(length)
    return flat[np.repeat(start - to + length, length) + np.arange(to[-1] if len(to) else 0)], to


class IdCache:
    """Ids by text, up to ``most`` texts. The empty text has no ids.

    When full it starts afresh. With ``keep_common`` it keeps the texts that were asked for again since
    the last time it was full, unless they are more than half of it.
    """

    def __init__(self, learn: Callable[[list], None], most: int, empty: str | bytes = "", keep_common: bool = False) -> None:
        self.learn, self.most, self.empty, self.keep_common = learn, most, empty, keep_common
        self.clear()

    def clear(self) -> None:
        self.places = {self.empty: 0}
        self.flat = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)
        self.again = np.zeros(1 << 14, bool)

    def make_room(self) -> None:
        """Forget all texts but the common ones."""
        kept = np.flatnonzero(self.again[: len(self.places)]) if self.keep_common else []
        if not 0 < len(kept) <= self.most // 2:
            self.clear()
            return
        names = list(self.places)
        ids, ends = gather(self.flat, self.ends, kept)
        self.clear()
        self.add([names[k] for k in kept], ids, np.diff(ends, prepend=0))

    def add(self, texts: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Store new texts; ``ids`` holds the ids of all, ``lengths`` how many each has."""
        old = len(self.places)
        first = int(self.ends[old - 1])
        while first + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while old + len(texts) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.again = np.concatenate([self.again, np.zeros_like(self.again)])
        self.flat[first : first + len(ids)] = ids
        self.ends[old : old + len(texts)] = first + np.cumsum(lengths)
        self.places.update(zip(texts, range(old, old + len(texts)), strict=True))

    def places_of(self, texts: pa.Array) -> np.ndarray:
        """Where the ids of each text lie; calls ``learn``, which must ``add`` them, with those not seen yet."""
        texts = texts.dictionary_encode()
        names = texts.dictionary.to_numpy(zero_copy_only=False)  # much faster than to_pylist
        if len(self.places) + len(names) > self.most:
            self.make_room()
        places = np.fromiter((self.places.get(w, -1) for w in names), np.int64, len(names))
        new = np.flatnonzero(places < 0)
        self.again[places[places > 0]] = True
        self.learn(names[new].tolist())
        places[new] = [self.places[w] for w in names[new]]
        return places[np.asarray(texts.indices)]
