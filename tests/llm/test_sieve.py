"""Tests that Bloom filters have no false negatives and a low false positive rate."""

from __future__ import annotations

import pyarrow as pa

from foreline.llm import sieve
from tests.llm.support import make_documents


def test_no_false_negatives_and_few_false_positives(spark):
    matches = (
        spark.range(20_000)
        .filter(sieve.might_contain(spark.range(1000), "id"))
        .collect()
    )
    assert {row.id for row in matches} >= set(range(1000)) and len(matches) < 2000
    assert spark.range(100).filter(sieve.might_contain(spark.range(0), "id")).isEmpty()


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_MOST_WORDS", 2)
    assert (
        spark.range(5000).filter(sieve.might_contain(spark.range(5000), "id")).count()
        == 5000
    )


def test_python_filter_handles_unicode_strings_of_varying_length(spark):
    keys = [char * length for char in "aé語🙂\0" for length in range(100)]
    might_contain = sieve.build_string_bloom_filter(make_documents(spark, keys), "text")
    assert might_contain(pa.array(keys)).all()
    assert might_contain(pa.array(map(str, range(5000)))).mean() < 0.1
    assert not len(might_contain(pa.array([], pa.string())))
