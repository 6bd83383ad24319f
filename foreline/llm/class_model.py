"""Score texts with a class-based bigram model (Brown et al., 1992).

A word's probability is the transition probability P(class | previous class) times the emission
probability P(word | class). The counts and classes of all words stay in a distributed table. Tasks
hold only a bounded lexicon of frequent words in memory; rare words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    row_slices,
    split_words,
    use_small_batches,
)
from foreline.llm.columns import sanitize_text
from foreline.llm.exchange import exchange_classes
from foreline.llm.lexicon import (
    BOUNDARY,
    SLICE_BYTES,
    Lexicon,
    count_words,
    frequent_words,
    assign_unit_ids,
)
from foreline.llm.neighbours import count_neighbours
from foreline.sources.scratch import materialize

# Additive smoothing for every word count, including each distribution's single unknown word.
SMOOTHING = 0.1
# Sentinel for a neighbour whose class has not been looked up yet.
_PENDING = -1


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` holds the ``(word, count, class)`` of every training word. ``classes`` maps each
    lexicon unit to its class, ``bigrams`` holds the class bigram counts, and ``class_words`` the
    number of distinct words per class. Words that occur fewer than ``least_count`` times use the
    class of their suffix.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    bigrams: np.ndarray
    class_words: np.ndarray
    least_count: int

    def transitions(self) -> np.ndarray:
        """Return class transition probabilities, with Witten-Bell backoff to class unigrams."""
        class_counts = self.bigrams.sum(axis=1)
        n_successors = np.count_nonzero(self.bigrams, axis=1).clip(1)[:, None]
        prior = (class_counts + 1) / (class_counts + 1).sum()
        return (self.bigrams + n_successors * prior) / (
            class_counts[:, None] + n_successors
        )

    def emission_totals(self) -> np.ndarray:
        """Return each class's emission denominator. The end token is emitted with probability 1."""
        totals = self.bigrams.sum(axis=1) + SMOOTHING * (self.class_words + 1)
        totals[BOUNDARY] = 1
        return totals


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    rounds: int = 6,
    n_suffix_units: int = 1 << 12,
    min_count: int = 8,
    lexicon_words: int = 1 << 18,
) -> ClassModel:
    """Count the unigrams and bigrams in ``text``, then run ``rounds`` of exchange clustering.

    Words that occur at least ``min_count`` times are clustered individually; the rest are grouped
    by suffix into ``n_suffix_units`` buckets. ``lexicon_words`` limits how many words are sent to
    the tasks and does not affect the model. A model trained on empty input has an empty vocabulary
    but can still score any text.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    vocabulary = count_words(texts)
    frequent = frequent_words(vocabulary, lexicon_words)
    counts = frequent["count"].to_numpy()
    n_word_units = int((counts >= min_count).sum())
    lexicon = Lexicon(
        frequent["word"].combine_chunks(), counts, n_word_units, n_suffix_units
    )
    is_outer = (F.col("count") >= min_count) & ~lexicon.lists()
    outer_words, n_outer_units = assign_unit_ids(
        vocabulary.filter(is_outer), lexicon.units
    )
    neighbours = count_neighbours(texts, lexicon, outer_words)
    clustering = exchange_classes(neighbours, lexicon, n_outer_units, classes, rounds)
    assignments = clustering.assigned

    @F.arrow_udf("long")
    def lookup_class(words: pa.Array) -> pa.Array:
        return pa.array(assignments[lexicon.units_of(words)])

    inner_vocab = vocabulary.filter(~is_outer).withColumn("class", lookup_class("word"))
    outer_vocab = outer_words.join(clustering.outer, "unit").select(
        *inner_vocab.columns
    )
    vocabulary = materialize(inner_vocab.union(outer_vocab))
    class_sizes = dict(vocabulary.groupBy("class").count().collect())
    class_words = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(classes + 1)]
    )
    return ClassModel(
        vocabulary, lexicon, assignments, clustering.bigrams, class_words, min_count
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each ``(doc_id, text)`` row, including rows with duplicate or null IDs.

    Tokens are the words, with ASCII letters lowercased, plus an end token; a null text has only the
    end token. Other input columns are ignored.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
    probability under the model), ``perplexity``, and ``base_score`` (log10 probability under a
    smoothed unigram baseline).
    """
    numbered = _score_frequent_words(docs, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partials = materialize(numbered)
    word_class = F.when(F.col("count") >= model.least_count, F.struct("at", "class"))
    rare_stats = (
        partials.select("row", F.posexplode("rare").alias("at", "word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_logs"),
            F.collect_list(word_class).alias("own_classes"),
        )
    )
    n_texts = model.bigrams[BOUNDARY].sum()
    n_train_tokens = model.bigrams.sum()
    vocab_size = model.class_words.sum() + (n_texts > 0)
    n_tokens = F.col("n_words") + 1
    log_count_sum = F.col("word_logs") + F.zeroifnull("rare_logs")
    n_known = F.col("n_frequent") + F.zeroifnull("rare_known") + int(n_texts > 0)
    score = log_count_sum + F.col("class_logs") + F.col("rare_steps")
    log_norm = math.log10(n_train_tokens + SMOOTHING * (vocab_size + 1))
    joined = partials.join(rare_stats, "row", "left").withColumn(
        "rare_steps", _rare_transition_log_prob(model)
    )
    return joined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (log_count_sum + math.log10(n_texts + SMOOTHING) - n_tokens * log_norm).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _rare_transition_log_prob(model: ClassModel) -> Column:
    """Sum the log10 transition scores into and out of a row's rare words after class lookup."""
    log_transitions = np.log10(model.transitions() / model.emission_totals())

    @F.arrow_udf("double")
    def score_transitions(contexts: pa.Array, word_classes: pa.Array) -> pa.Array:
        left, current, right = contexts.flatten().to_numpy().reshape(-1, 3).T.copy()
        n_rare = contexts.value_lengths().to_numpy() // 3
        matches = word_classes.flatten()
        n_matches = word_classes.value_lengths().fill_null(0).to_numpy()
        idx = (
            np.repeat(lengths_to_offsets(n_rare)[:-1], n_matches)
            + matches.field("at").to_numpy()
        )
        current[idx] = matches.field("class").to_numpy()
        scores = log_transitions[
            np.where(left == _PENDING, np.roll(current, 1), left), current
        ]
        scores += np.where(right == _PENDING, 0, log_transitions[current, right])
        row_ids = np.repeat(np.arange(len(contexts)), n_rare)
        return pa.array(np.bincount(row_ids, scores, len(contexts)).astype(float))

    return score_transitions("around", "own_classes")


def _score_frequent_words(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the partial scores that need no join, treating ``rare`` words as unknown for now.

    Transitions involving rare words are excluded. ``around`` holds three classes per rare word: the
    previous token's, its own suffix class, and the next token's.
    """
    lexicon, classes = model.lexicon, model.classes
    log_transitions = np.log10(model.transitions() / model.emission_totals())

    def score_slice(batch: pa.RecordBatch, log_counts: np.ndarray) -> pa.RecordBatch:
        words = split_words(batch["text"])
        rows = np.arange(len(batch))
        distinct_ranks = lexicon.ranks(words.distinct)
        ranks = distinct_ranks[words.codes]
        row_ids = np.repeat(rows, words.per_text)
        is_rare = ranks == len(lexicon.words)
        stream, is_pending = lexicon.unit_stream(words, distinct_ranks)
        path = np.where(is_pending, _PENDING, classes[stream])
        idx = np.flatnonzero(is_pending)
        scores = np.where(
            is_pending[:-1] | is_pending[1:], 0, log_transitions[path[:-1], path[1:]]
        )
        contexts = np.column_stack([path[idx - 1], classes[stream[idx]], path[idx + 1]])
        n_rare = np.bincount(row_ids[is_rare], minlength=len(rows))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.per_text,
                "n_frequent": words.per_text - n_rare,
                "word_logs": np.bincount(row_ids, log_counts[ranks], len(rows)).astype(
                    float
                ),
                "class_logs": np.bincount(np.repeat(rows, words.per_text + 1), scores),
                "rare": to_list_array(
                    words.distinct.take(words.codes[is_rare]), n_rare
                ),
                "around": to_list_array(contexts.ravel().astype(np.int32), 3 * n_rare),
            }
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)
        for batch in batches:
            for row_slice in row_slices(batch["text"], SLICE_BYTES):
                yield score_slice(batch[row_slice], log_counts)

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    score_ddl = "n_words long, n_frequent long, word_logs double, class_logs double"
    rare_ddl = "rare array<string>, around array<int>"
    return texts.mapInArrow(
        score_batches, f"doc_id {texts.dtypes[0][1]}, {score_ddl}, {rare_ddl}"
    )
