"""Tests for the streaming BPE codec and token length statistics, against the tokenizers library."""

from __future__ import annotations

import math
import os
import random
from array import array
from fractions import Fraction
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foreline import ConfigurationError
from foreline.llm import bpe, queries, token_counts
from foreline.llm.vocabulary import (
    DEFAULT_FILE,
    build_vocabulary,
    load_vocabulary,
    sufficient_lookahead,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_data_dir

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_FILE))
VOCABULARY = load_vocabulary()
ENCODER = bpe.Encoder(VOCABULARY)

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sldrev1!é日🙂\xa0",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, chunk_size):
    chunks = [
        encoder.feed(text[i : i + chunk_size]) for i in range(0, len(text), chunk_size)
    ]
    return array("i", b"".join([*chunks, encoder.feed("", last=True)])).tolist()


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40),
    st.integers(1, 20),
)
def test_token_ids_are_independent_of_chunk_boundaries(fragments, chunk_size):
    text = "".join(fragments)
    assert encode_in_chunks(ENCODER, text, chunk_size) == library_ids(text)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "01", " ", " \n", "-=_*.'", "ÃÂ", "日本語"]
)
def test_buffer_stays_bounded_for_very_long_pretoken(alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_000)) + "s end"
    emitted, max_buffered = b"", 0
    for i in range(0, len(text), 50):
        emitted += ENCODER.feed(text[i : i + 50])
        max_buffered = max(max_buffered, ENCODER.buffered)
    assert array("i", emitted + ENCODER.feed("", last=True)).tolist() == library_ids(
        text
    )
    assert max_buffered <= 2 * VOCABULARY.lookahead + 200 < 2000


def test_unicode_character_classes_match_reference():
    text = "".join(
        f"a{chr(cp)}'s" for cp in range(0, 0x34000, 7) if not 0xD800 <= cp < 0xE000
    )
    assert encode_in_chunks(ENCODER, text, 4096) == library_ids(text)


def test_high_code_point_splitting_matches_reference():
    text = "".join(f"a{chr(cp)}'s" for cp in range(0x34000, 0x110000, 251))
    assert encode_in_chunks(ENCODER, text, 4096) == library_ids(text)


def test_batch_encoding_preserves_per_text_ids_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 50)
    monkeypatch.setattr(bpe, "_CHUNKS_AT_ONCE", 3)
    rng = random.Random(2)
    fragments = [*EDGE_CASE_FRAGMENTS, "aaaa", "ÿ", "x" * 70]
    texts = [
        "".join(rng.choices(fragments, k=size))
        for size in (0, 5000, 1, 0, 40, 2000, 7, 0)
    ]
    actual = [array("i") for _ in texts]
    for text_index, ids in bpe.Encoder(VOCABULARY).encode(texts):
        actual[text_index].frombytes(ids)
    assert [ids.tolist() for ids in actual] == list(map(library_ids, texts))


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    letters = [bytes([byte]) for byte in b"abcdefghij"]
    merges = list(zip(letters, letters[1:]))[::-1]
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"".join(merge) for merge in merges
    ]
    encoder = bpe.Encoder(
        build_vocabulary({t: i for i, t in enumerate(tokens)}, merges, {})
    )

    assert sufficient_lookahead(merges) == 9
    for shift in range(25):
        actual = [
            tokens[i]
            for i in encode_in_chunks(
                encoder, "z" * shift + "abcdefghijabcdefghi" * 3, 1
            )
        ]
        assert actual[shift:] == b"ab cd ef gh ij a bc de fg hi".split() * 3
    with pytest.raises(ConfigurationError, match="before it is made"):
        sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(90, 255) | st.integers(50_250, 50_260) | st.integers(0, 50_000)
    )
)
def test_incremental_decoding_matches_reference(ids):
    decoder = bpe.Decoder(VOCABULARY.spellings)
    text = "".join(
        [*(decoder.feed([token]) for token in ids), decoder.feed([], last=True)]
    )
    assert text == REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ConfigurationError, match="not a plain byte-level"):
        load_vocabulary(str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_edge_case_documents_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|>b", "één woord 🙂 " * 20_000, "one"]
    encoded_df = bpe.with_token_ids(
        with_conflicting_columns(make_documents(spark, texts)), VOCABULARY
    )
    rows = bpe.with_decoded_text(encoded_df, VOCABULARY).collect()
    assert [row[-2:] for row in rows] == [
        (library_ids(text), text or "") for text in texts
    ]
    assert bpe.with_round_trip(encoded_df, VOCABULARY).collect() == rows
    assert preserves_conflicting_columns(rows)
    assert bpe.with_token_ids(make_documents(spark, []), VOCABULARY).isEmpty()

    invalid_df = table(
        spark, "token_ids array<int>", [(None,), ([64, None, 99_999, 65],)]
    )
    decoded = bpe.with_decoded_text(invalid_df, VOCABULARY).collect()
    assert [row.decoded for row in decoded] == ["", "ab"]


def test_sample_corpus_encoding_and_token_counts_match_reference(spark):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    sample_dir = sample_data_dir("sf0.001")
    corpus = queries.documents(spark, sample_dir).collect()
    docs = [(row.doc_id, row.text, library_ids(row.text)) for row in corpus]
    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir),
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
            for doc_id, text, ids in docs
        ],
    )
    (row,) = (
        queries.token_length_histogram(spark, sample_dir)
        .filter("n_tokens = 512")
        .collect()
    )
    assert row.truncated_tokens == sum(min(len(ids), 512) for *_, ids in docs)


def test_suffix_sums_give_exact_truncation_totals_and_quantiles(spark, split_hot_keys):
    texts = [
        *EDGE_CASE_TEXTS,
        *["same text"] * 20,
        *("word " * n for n in range(70)),
        "long " * 30_000,
    ]
    lengths = sorted(len(library_ids(text)) for text in texts)
    docs_df = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "documents", F.lit(7)
    )
    histogram_df = token_counts.length_histogram(
        docs_df, bpe.token_count(VOCABULARY), [2, 1000]
    ).cache()

    def compute_stats(limit):
        longer = [n for n in lengths if n > limit]
        return (
            len(longer),
            sum(longer),
            1 - len(longer) / 100,
            sum(min(n, limit) for n in lengths),
        )

    expected = [
        (n, lengths.count(n), *compute_stats(n), 100, sum(lengths))
        for n in {*lengths, 1000}
    ]
    assert_same_rows(histogram_df, expected)
    limits = [0, 3, 500, 10**6]
    quantiles = ["0", "0.07", "0.5", "0.99", "1"]
    assert_same_rows(
        token_counts.truncated_totals(histogram_df, limits),
        [(n, *compute_stats(n)[::3]) for n in limits],
    )
    assert_same_rows(
        token_counts.length_quantiles(histogram_df, list(map(float, quantiles))),
        [
            (float(q), lengths[max(math.ceil(Fraction(q) * 100) - 1, 0)])
            for q in quantiles
        ],
    )


def test_empty_corpus_histogram_contains_only_limit_rows(spark):
    histogram_df = token_counts.length_histogram(
        make_documents(spark, []), F.length("text"), [8]
    )
    assert histogram_df.collect() == [(8, 0, 0, 0, None, 0, 0, 0)]
