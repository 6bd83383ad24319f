"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from tokenizers import Regex, normalizers

from foreline.errors import ConfigurationError

DEFAULT_FILE = "byte_bpe_50k.json"

Merge = tuple[bytes, bytes]

# Unicode has no letters, digits or whitespace beyond its first four planes.
_SCRIPT_CODE_POINT_LIMIT = 0x40000


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for BPE encoding and decoding.

    ``ranks`` maps each mergeable pair of token ids to its rank, and ``merged_ids`` holds the
    resulting token id for each rank. ``pattern`` is the pre-tokenization regex; merges never cross
    the boundaries of its matches.
    """

    spellings: dict[int, bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]
    pattern: str
    lookahead: int


def build_vocabulary(
    token_ids: dict[bytes, int], merges: Sequence[Merge], special_ids: dict[str, int]
) -> Vocabulary:
    """Build a vocabulary from a token-to-id mapping and merges in priority order."""
    special_tokens = {token_id: text.encode() for text, token_id in special_ids.items()}
    return Vocabulary(
        spellings={token_id: token for token, token_id in token_ids.items()}
        | special_tokens,
        byte_ids=[token_ids[bytes([byte])] for byte in range(256)],
        ranks={
            (token_ids[left], token_ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        merged_ids=[token_ids[left + right] for left, right in merges],
        special_ids=special_ids,
        pattern=_piece_pattern(),
        lookahead=sufficient_lookahead(merges),
    )


def sufficient_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Merges apply in rank order. If a merge's right token depends on unread input, so do its left
    token and its result, which start one token earlier. The dependency can therefore only
    propagate along a chain of merges of increasing rank, and the longest chain bounds the lookahead
    (Berglund and van der Merwe, Formalizing BPE Tokenization, 2023).
    """
    lookahead: dict[bytes, int] = {}
    used_tokens: set[bytes] = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ConfigurationError(
                f"{left + right!r} is merged with others before it is made"
            )
        used_tokens.update((left, right))
        lookahead[left] = max(
            lookahead.get(left, 0), lookahead.get(right, 0) + len(left)
        )
        lookahead[left + right] = max(lookahead.get(left + right, 0), lookahead[left])
    return max(lookahead.values(), default=1)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer file at ``path``, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("Name a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(config):
        raise ConfigurationError(f"{file} is not a plain byte-level BPE tokenizer")
    char_to_byte = _byte_alphabet()

    def to_bytes(token: str) -> bytes:
        return bytes(map(char_to_byte.__getitem__, token))

    model = config["model"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return build_vocabulary(
        {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_ids
        },
        [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
        special_ids,
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, model_options))
        and not any(
            token.get(flag) for token in config["added_tokens"] for flag in token_flags
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte.

    Tokenizer files store printable, non-space bytes as is, and the rest as code points from 256 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = enumerate(sorted(set(range(256)) - set(printable)), start=256)
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte for code_point, byte in remapped
    }


@cache
def _piece_pattern() -> str:
    """Build the byte-level pre-tokenization regex.

    Character classes are expanded with ``tokenizers``, whose Unicode version differs from Python's.
    """
    bmp_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    astral_chars = "".join(map(chr, range(0x10000, _SCRIPT_CODE_POINT_LIMIT)))
    space, letters, digits = (
        _character_class_ranges(char_class, bmp_chars)
        for char_class in (r"\s", r"\p{L}", r"\p{N}")
    )
    astral_letters, astral_digits = (
        _character_class_ranges(char_class, astral_chars)
        for char_class in (r"\p{L}", r"\p{N}")
    )
    # Python scans non-BMP ranges linearly, so a lookahead restricts them to astral characters.
    astral_range = "\U00010000-\U0010ffff"
    char_classes = (
        (letters, astral_letters),
        (digits, astral_digits),
        (
            f"^{space}{letters}{digits}{astral_range}",
            f"^{astral_letters}{astral_digits}",
        ),
    )
    alternatives = "|".join(
        f"(?:[{bmp}]+|(?=[{astral_range}])[{astral}])+" for bmp, astral in char_classes
    )
    return f"'(?:s|t|re|ve|m|ll|d)| ?(?:{alternatives})|[{space}]+(?![^{space}])|[{space}]+"


def _character_class_ranges(char_class: str, sorted_chars: str) -> str:
    """Return the ``sorted_chars`` matching ``char_class`` as regex ranges, without brackets."""
    runs = (
        normalizers.Replace(Regex(f"[^{char_class}]+"), ",")
        .normalize_str(sorted_chars)
        .split(",")
    )
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs if run)
