"""Apply a BPE merge list: the best-ranked merge, leftmost first, until none applies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np

from foreline.llm.batches import batched
from foreline.llm.vocabulary import Vocabulary

# Sentinels that separate concatenated pieces: an invalid UTF-8 byte, and an id that never merges.
_FENCE_BYTE, _FENCE = b"\xff", -1
_PIECES_PER_BATCH = 2048


class Merger:
    """Applies BPE merges to one byte sequence, or to many short pieces in vectorized batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._never = len(vocabulary.merged_ids)
        self._merged_ids = np.array(vocabulary.merged_ids, np.int64)
        self._byte_ids = np.array(vocabulary.byte_ids, np.int64)
        self._byte_ids[ord(_FENCE_BYTE)] = _FENCE
        pairs = _pack_pair(*np.array(list(vocabulary.ranks), np.int64).reshape(-1, 2).T)
        order = pairs.argsort()
        ranks = np.fromiter(vocabulary.ranks.values(), np.int64)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], self._never)

    def merge(self, data: bytes) -> list[int]:
        """Encode a byte sequence as token ids."""
        get_rank = self._vocabulary.ranks.get
        merged_ids = self._vocabulary.merged_ids
        no_merge_rank = self._never
        ids = list(map(self._vocabulary.byte_ids.__getitem__, data))
        ranks = list(map(get_rank, zip(ids, ids[1:]), repeat(no_merge_rank)))
        while ranks and (best_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(best_rank)
            del ranks[index], ids[index]
            ids[index] = token = merged_ids[best_rank]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], token), no_merge_rank)
            if index < len(ranks):
                ranks[index] = get_rank((token, ids[index + 1]), no_merge_rank)
        return ids

    def merge_all(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each piece with its token ids, packed as 32-bit integers."""
        # Batch by length, since pieces of similar length need a similar number of iterations.
        for batch in batched(sorted(pieces, key=len), _PIECES_PER_BATCH):
            delimited = _FENCE_BYTE.join([b"", *map(str.encode, batch), b""])
            ids = self._in_step(
                self._byte_ids[np.frombuffer(delimited, np.uint8)]
            ).astype(np.int32)
            packed = ids.tobytes()
            separator_offsets = np.flatnonzero(ids == _FENCE) * ids.itemsize
            spans = map(
                slice,
                (separator_offsets[:-1] + ids.itemsize).tolist(),
                separator_offsets[1:].tolist(),
            )
            yield from zip(batch, map(packed.__getitem__, spans))

    def _in_step(self, ids: np.ndarray) -> np.ndarray:
        """Merge all pieces in lockstep, applying one merge per unfinished piece per iteration."""
        ranks = np.append(self._rank(ids[:-1], ids[1:]), self._never)
        while True:
            starts = np.flatnonzero(ids == _FENCE)
            best_merges = np.minimum.reduceat(
                _pack_pair(ranks, np.arange(len(ids))), starts
            )
            indices = best_merges[best_merges >> 32 < self._never] & 0xFFFFFFFF
            if not len(indices):
                return ids
            ids[indices] = tokens = self._merged_ids[ranks[indices]]
            ranks[indices - 1] = self._rank(ids[indices - 1], tokens)
            ranks[indices] = self._rank(tokens, ids[indices + 2])
            remaining = np.delete(np.arange(len(ids)), indices + 1)
            ids, ranks = ids[remaining], ranks[remaining]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._never
        )


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low
