"""Streaming byte-level BPE tokenization in constant memory.

The encoder emits a token as soon as it has enough lookahead to know the token cannot change, so
text of any length, even without whitespace, takes linear time and a bounded buffer. The token ids
exactly match those of the ``tokenizers`` library.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.llm.batches import (
    to_list_array,
    iter_list_views,
    batched,
    use_small_batches,
)
from foreline.llm.columns import pack, unpack, sanitize_text
from foreline.llm.merges import Merger
from foreline.llm.vocabulary import Vocabulary

# Chunk size, in characters when encoding and in token ids when decoding.
_CHUNK = 4096
# Uncached short pieces (pre-tokens) from this many chunks are merged in one batch.
_CHUNKS_AT_ONCE = 128
# Approximate capacity of the per-task token id cache, and the maximum length of a cached piece.
_REMEMBERED_PIECES, _SHORT_PIECE = 1 << 17, 64
# Trailing characters of an incomplete piece to rescan, so the regex resumes in the same class.
_REREAD = 3
_ID_BYTES = 4

# Output that further input cannot change: complete short pieces, and packed ids for the rest.
StableSegments = list[str | bytes]


class Encoder:
    """Incrementally encodes text chunks to packed 32-bit token ids. Handles one text at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_reach = len(special_tokens[0]) - 1 if special_tokens else 0
        self._pieces = re.compile(vocabulary.pattern).findall
        self._window = 2 * vocabulary.lookahead + max(
            map(len, vocabulary.spellings.values())
        )
        self._merger = Merger(vocabulary)
        self._remembered: dict[str, bytes] = {}
        # The only stream state: text not yet pre-tokenized, and a piece's bytes not yet emitted.
        self._uncut = ""
        self._unstable = b""

    @property
    def buffered(self) -> int:
        """The number of characters and bytes currently buffered."""
        return len(self._uncut) + len(self._unstable)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """Encode whole texts, yielding ``(text index, packed ids)`` as the ids become stable."""
        indexed_segments = (
            (
                text_idx,
                self._advance(text[pos : pos + _CHUNK], last=pos + _CHUNK >= len(text)),
            )
            for text_idx, text in enumerate(texts)
            for pos in range(0, len(text), _CHUNK)
        )
        for batch in batched(indexed_segments, _CHUNKS_AT_ONCE):
            text_indices, segment_lists = zip(*batch)
            yield from zip(text_indices, self._ids_of(segment_lists))

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Consume ``chunk`` and return the newly stable ids; ``last`` flushes all remaining ids."""
        return self._ids_of([self._advance(chunk, last)])[0]

    def _ids_of(self, segment_lists: Sequence[StableSegments]) -> list[bytes]:
        cache = self._remembered
        if len(cache) > _REMEMBERED_PIECES:
            cache.clear()
        uncached = set(
            filterfalse(cache.__contains__, chain.from_iterable(segment_lists))
        )
        cache.update(
            self._merger.merge_all(
                piece for piece in uncached if isinstance(piece, str)
            )
        )
        return [
            b"".join(map(cache.get, segments, segments)) for segments in segment_lists
        ]

    def _advance(self, chunk: str, last: bool) -> StableSegments:
        text, segments, pos = self._uncut + chunk, [], 0
        # A special token might begin in the last few characters.
        safe_end = len(text) if last else len(text) - self._special_reach
        for special_match in self._specials.finditer(text):
            if special_match.start() >= safe_end:
                break
            segments += self._close(self._pieces(text[pos : special_match.start()]))
            segments.append(
                array("i", [self._vocabulary.special_ids[special_match[0]]]).tobytes()
            )
            pos = special_match.end()
        safe_end = max(safe_end, pos)
        pieces = self._pieces(text[pos:safe_end])
        partial_piece = ""
        if pieces and not last:
            partial_piece = pieces.pop()
            # An apostrophe and one letter may still become a contraction.
            if len(partial_piece) == 1 and pieces[-1:] == ["'"]:
                partial_piece = pieces.pop() + partial_piece
        segments += self._close(pieces)
        segments.append(self._extend_piece(partial_piece[:-_REREAD]))
        self._uncut = partial_piece[-_REREAD:] + text[safe_end:]
        return segments

    def _close(self, pieces: list[str]) -> StableSegments:
        """Finalize ``pieces``; the first may have started in an earlier chunk."""
        first_ids = (
            self._close_piece(pieces.pop(0)) if pieces and self._unstable else b""
        )
        return [
            first_ids,
            *[p if len(p) <= _SHORT_PIECE else self._close_piece(p) for p in pieces],
        ]

    def _close_piece(self, suffix: str) -> bytes:
        stable_ids = self._extend_piece(suffix)
        remainder, self._unstable = self._unstable, b""
        return stable_ids + array("i", self._merger.merge(remainder)).tobytes()

    def _extend_piece(self, suffix: str) -> bytes:
        """Slide a window over a long piece, emitting tokens followed by a full lookahead."""
        data = self._unstable + suffix.encode()
        stable_ids = array("i")
        start = 0
        while len(data) - start > self._window:
            limit = start + self._window - self._vocabulary.lookahead
            for token_id in self._merger.merge(data[start : start + self._window]):
                end = start + len(self._vocabulary.spellings[token_id])
                if end > limit:
                    break
                stable_ids.append(token_id)
                start = end
        self._unstable = data[start:]
        return stable_ids.tobytes()


class Decoder:
    """Incrementally decodes token ids to text, buffering at most one incomplete UTF-8 character."""

    def __init__(self, spellings: dict[int, bytes]) -> None:
        # Pad both ends of the lookup table with empty bytes; out-of-range ids are clipped to these.
        token_ids = range(-1, max(spellings) + 2)
        self._spellings = np.array(
            [spellings.get(token_id, b"") for token_id in token_ids], object
        )
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Decode a whole sequence in chunks, yielding text as characters are completed."""
        for start in range(0, len(ids), _CHUNK):
            yield self.feed(
                ids[start : start + _CHUNK], last=start + _CHUNK >= len(ids)
            )

    def feed(self, ids: Sequence[int] | np.ndarray, last: bool = False) -> str:
        """Consume ``ids`` and return the completed characters. Invalid UTF-8 becomes U+FFFD."""
        token_bytes = self._spellings.take(np.asarray(ids, np.int64) + 1, mode="clip")
        return self._utf8.decode(b"".join(token_bytes.tolist()), last)


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for the full text, with no added tokens or truncation; empty for null text.

    A special token's literal string in the text is encoded as that token.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        return (_encode_batch(encoder, texts) for texts in batches)

    use_small_batches(docs.sparkSession)
    return docs.withColumn("token_ids", encode(sanitize_text()))


def with_decoded_text(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, skipping null and unknown ids."""
    id_to_bytes = vocabulary.spellings

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(id_to_bytes)
        for sequences in batches:
            lengths = sequences.value_lengths().fill_null(0).to_numpy()
            yield _decode_batch(
                decoder, to_list_array(sequences.flatten().fill_null(-1), lengths)
            )

    use_small_batches(encoded_df.sparkSession)
    return encoded_df.withColumn("decoded", decode("token_ids"))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text`` in one Python worker instead of two."""

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary.spellings)
        for texts in batches:
            ids = _encode_batch(encoder, texts)
            yield pa.StructArray.from_arrays(
                [ids, _decode_batch(decoder, ids)], output_cols
            )

    use_small_batches(docs.sparkSession)
    output_cols = ["token_ids", "decoded"]
    return unpack(
        pack(docs, trip=round_trip(sanitize_text())).select("*", "trip.*"), *output_cols
    )


def token_count(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Count the tokens in a text without retaining their ids; 0 for null text."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            lengths = [0] * len(texts)
            for row, ids in encoder.encode(text.as_py() for text in texts):
                lengths[row] += len(ids) // _ID_BYTES
            yield pa.array(lengths, pa.int64())

    return count(sanitize_text(text))


def _encode_batch(encoder: Encoder, texts: pa.Array) -> pa.Array:
    packed_ids = bytearray()
    lengths = [0] * len(texts)
    for row, ids in encoder.encode(text.as_py() for text in texts):
        packed_ids += ids
        lengths[row] += len(ids) // _ID_BYTES
    return to_list_array(np.frombuffer(packed_ids, np.int32), lengths)


def _decode_batch(decoder: Decoder, sequences: pa.Array) -> pa.Array:
    texts = (
        "".join(decoder.decode(ids)).encode() for ids in iter_list_views(sequences)
    )
    return pa.array(texts, pa.string())
