"""Tests for the class bigram model against reference counts and on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foreline.llm import neighbours, queries
from foreline.llm.class_model import score_texts, train_class_model
from foreline.llm.exchange import likelihood, move_gains
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, sample_data_dir

GRAMMAR = [["the", "a"], ["cat", "dog", "owl", "fox"], ["runs", "sleeps", "eats"]]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choice(category) for category in GRAMMAR * 4) for _ in range(count)
    ]


TRAINING_TEXTS = [*generate_sentences(1, 150), *EDGE_CASE_TEXTS, "x" * 100]


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(
        make_documents(spark, TRAINING_TEXTS), classes=5, lexicon_words=10
    )


def test_exchange_clustering_separates_parts_of_speech(model):
    word_to_class = {row.word: row["class"] for row in model.vocabulary.collect()}
    class_sets = [{word_to_class[word] for word in category} for category in GRAMMAR]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))


def test_scores_match_reference_for_words_in_and_out_of_lexicon(spark, model):
    def to_classes(text):
        units = model.lexicon.units_of(pa.array(words_of(text), pa.string()))
        return [0, *model.classes[units], 0]

    counts = Counter(
        word for text in TRAINING_TEXTS for word in [*words_of(text), None]
    )
    bigram_counts = Counter(
        pair
        for text in TRAINING_TEXTS
        for pair in zip(to_classes(text), to_classes(text)[1:])
    )
    assert bigram_counts == {pair: n for pair, n in np.ndenumerate(model.bigrams) if n}
    assert model.transitions().sum(axis=1) == pytest.approx(1)
    class_totals = Counter()
    for word in counts.keys() - {None}:
        class_totals[to_classes(word)[1]] += counts[word] + 0.1

    def build_expected_row(doc_id, text):
        tokens = [*words_of(text), None]
        classes = to_classes(text)
        total = counts.total() + 0.1 * (len(counts) + 1)
        base_score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        emission_probs = (
            (counts[w] + 0.1) / (class_totals[c] + 0.1)
            for w, c in zip(tokens, classes[1:-1])
        )
        score = np.log10(
            [*emission_probs, *model.transitions()[classes[:-1], classes[1:]]]
        ).sum()
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            float(score),
        )

    texts = [
        *TRAINING_TEXTS[-12:],
        "the unseen cat",
        " ".join(generate_sentences(2, 3000)),
    ]
    rows = [*enumerate(texts), (0, "one"), (None, "one one")]
    docs = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    assert_same_rows(
        score_texts(docs, model).drop("perplexity"),
        [build_expected_row(*row) for row in rows],
    )
    assert score_texts(docs.limit(0), model).isEmpty()


def test_move_gains_match_likelihood_deltas():
    rng = np.random.default_rng(1)
    tokens = np.append(rng.integers(8, size=300), 0)
    assignments = rng.integers(4, size=8)
    tokens[0], pair_counts = 0, np.zeros((8, 8))
    np.add.at(pair_counts, (tokens[:-1], tokens[1:]), 1)

    def count_bigrams(classes):
        membership = np.eye(4)[classes]
        return membership.T @ pair_counts @ membership

    for unit in range(8):
        other_membership = np.eye(4)[assignments] * (np.arange(8) != unit)[:, None]
        context_counts = np.stack(
            [
                pair_counts[unit] @ other_membership,
                pair_counts[:, unit] @ other_membership,
            ]
        )
        gains = move_gains(
            count_bigrams(assignments),
            assignments[unit],
            context_counts,
            pair_counts[unit, unit],
        )
        likelihoods = [
            likelihood(count_bigrams(np.where(np.arange(8) == unit, c, assignments)))
            for c in range(4)
        ]
        assert gains - gains[0] == pytest.approx(np.array(likelihoods) - likelihoods[0])


def test_classes_are_independent_of_partitioning(spark, model):
    retrained = train_class_model(
        make_documents(spark, TRAINING_TEXTS).repartition(3),
        classes=5,
        lexicon_words=10,
    )
    assert (retrained.classes == model.classes).all()


def test_every_frequent_word_is_clustered_by_its_own_context(spark):
    # The synthetic words share a suffix, so only their context distinguishes the two groups.
    texts = [f"{'ab'[n % 2]} w{n:05}ing {'yz'[n % 2]}" for n in range(17_000)]
    docs = make_documents(spark, [" ".join(texts)] * 8)
    vocabulary = train_class_model(
        docs, classes=8, lexicon_words=10
    ).vocabulary.collect()
    word_to_class = {row.word: row["class"] for row in vocabulary}
    even, odd = (
        {word_to_class[f"w{n:05}ing"] for n in range(start, 17_000, 2)}
        for start in (0, 1)
    )
    assert not even & odd


@pytest.mark.parametrize("lexicon_words", [0, 12])
def test_model_is_independent_of_lexicon_size(spark, configure, lexicon_words):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    words = ["w", "x" * 100, *(f"w{n}" for n in range(300))]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        *TRAINING_TEXTS,
        *(" ".join(rng.choices(words, weights, k=n)) for n in range(80)),
    ]
    texts += ["left middle right"] * 8
    train_docs = make_documents(spark, texts)
    eval_docs = make_documents(spark, [*texts, "w9 unseen w20 w20 new newer"])
    baseline_model = train_class_model(train_docs, classes=5, rounds=2)
    small_lexicon_model = train_class_model(
        train_docs, classes=5, rounds=2, lexicon_words=lexicon_words
    )
    assert (small_lexicon_model.bigrams == baseline_model.bigrams).all()
    assert sorted(small_lexicon_model.vocabulary.collect()) == sorted(
        baseline_model.vocabulary.collect()
    )
    expected = [tuple(row) for row in score_texts(eval_docs, baseline_model).collect()]
    assert_same_rows(score_texts(eval_docs, small_lexicon_model), expected)

    word_to_class = {
        row.word: row["class"] for row in small_lexicon_model.vocabulary.collect()
    }
    class_sequences = (
        [0, *map(word_to_class.get, words_of(text)), 0] for text in texts
    )
    bigram_counts = Counter(
        pair for seq in class_sequences for pair in zip(seq, seq[1:])
    )
    assert bigram_counts == {
        pair: n for pair, n in np.ndenumerate(small_lexicon_model.bigrams) if n
    }


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    empty_model = train_class_model(make_documents(spark, []), rounds=1)
    rows = score_texts(
        make_documents(spark, [None, "new words"]), empty_model
    ).collect()
    assert all(row.n_known == 0 and -math.inf < row.score < 0 for row in rows)
    assert [row.base_score for row in rows] == pytest.approx([0, 0])


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    scores = queries.class_model_scores(spark, sample_data_dir("sf0.01")).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores.n_tokens.sum() - held_out.n_tokens.sum()}
    assert (
        held_out.score - held_out.base_score
    ).sum() / held_out.n_tokens.sum() > math.log10(2)


def test_rare_words_are_counted_without_lookup(spark, monkeypatch):
    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    original_materialize = neighbours.materialize
    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    docs = make_documents(
        spark, [*(f"one{n} two{n}" for n in range(1000)), *["often seen"] * 10]
    )
    trained_model = train_class_model(docs, classes=3, rounds=0, lexicon_words=0)
    (lookup_count,) = (
        df.count() for df in materialized_dfs if "next_word" in df.columns
    )
    assert 20 <= lookup_count < 200
    assert trained_model.bigrams.sum() == 3 * 1010
