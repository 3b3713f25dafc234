"""Binary text classifier over a bag of subwords (Joulin et al., 2017; Bojanowski et al., 2017).

Each character n-gram of each word is hashed to a row of an embedding table. A text's embeddings are mean-pooled and
passed to a linear softmax layer. An unseen misspelling still shares most of its n-grams with the correct spelling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from motorlake.llm.adam import Adam
from motorlake.llm.batches import TextBatch, ascii_lower, between, factorize

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 19
NUM_BUCKETS = 2**BUCKET_BITS
# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

EMBEDDING_RATE = 30.0
OUTPUT_RATE = 0.025
BIAS_RATE = 0.1
# Pseudo-count used to smooth each bucket's positive rate towards the overall rate.
PRIOR_COUNT = 30


class SubwordBags(NamedTuple):
    """Sparse n-gram features for a batch: weighted (text, word) pairs and the hash buckets of each distinct word."""

    n_texts: int
    text_of_use: np.ndarray
    word_of_use: np.ndarray
    share_of_use: np.ndarray
    ngrams_of_word: np.ndarray
    bucket_of_ngram: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Build features from lowercased alphanumeric words. A single inner symbol, as in ``n!ce``, stays in its word."""
        texts = ascii_lower(texts)
        is_alnum = (
            between(texts.data, ord("a"), ord("z"))
            | between(texts.data, ord("0"), ord("9"))
            | (texts.data >= 0x80)
        )
        words = texts.runs(
            is_alnum | (texts.in_words() & np.roll(is_alnum, 1) & np.roll(is_alnum, -1))
        )
        word_codes, vocabulary = factorize(texts.cut(words))
        ngram_counts, bucket_ids = _hash_ngrams(TextBatch.of(vocabulary))
        pair_keys, pair_counts = np.unique(
            word_codes * texts.size + words.owners, return_counts=True
        )
        word_ids, text_ids = (
            part.astype(np.int32) for part in np.divmod(pair_keys, texts.size)
        )
        weights = (
            pair_counts
            / np.bincount(text_ids, pair_counts * ngram_counts[word_ids])[text_ids]
        )
        return cls(
            texts.size,
            text_ids,
            word_ids,
            weights.astype(np.float32),
            ngram_counts,
            bucket_ids,
        )

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the bucket values over each text's n-grams, returning 0 for texts with no n-grams."""
        word_offsets = np.cumsum(self.ngrams_of_word) - self.ngrams_of_word
        word_sums = np.add.reduceat(
            bucket_values.take(self.bucket_of_ngram), word_offsets
        )
        return np.bincount(
            self.text_of_use,
            word_sums.take(self.word_of_use) * self.share_of_use,
            self.n_texts,
        )

    def spread(self, text_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets. This is the transpose of ``mean``."""
        return self.gather(text_gradients[self.text_of_use] * self.share_of_use)

    def gather(self, pair_values: np.ndarray) -> np.ndarray:
        """Sum the values of (text, word) pairs into the buckets of each word's n-grams."""
        word_sums = np.bincount(self.word_of_use, pair_values, len(self.ngrams_of_word))
        return np.bincount(
            self.bucket_of_ngram, np.repeat(word_sums, self.ngrams_of_word), NUM_BUCKETS
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary classifier with per-bucket ``embeddings`` and per-class ``output`` weights and ``bias``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[SubwordBags],
        labels: np.ndarray,
        embedding_dim: int = 4,
        steps: int = 50,
        seed: int = 0,
    ) -> Self:
        """Train the embeddings and softmax layer jointly with a class-balanced cross-entropy loss.

        If either label (0 or 1) is absent, return a constant model that predicts the smoothed class prior.
        """
        output = (
            np.random.default_rng(seed)
            .normal(0, (2 * embedding_dim) ** -0.5, (embedding_dim, 2))
            .astype(np.float32)
        )
        model = cls(
            np.zeros((NUM_BUCKETS, embedding_dim), np.float32), output, np.zeros(2)
        )
        class_counts = np.bincount(labels, minlength=2)
        if not class_counts.all():
            return cls(model.embeddings, output, np.log(class_counts + [1, 0.5]))
        labels_by_batch = np.split(
            labels, np.cumsum([bags.n_texts for bags in batches])[:-1]
        )
        learning_rates = [
            EMBEDDING_RATE
            * _compute_bucket_learning_rates(batches, labels_by_batch)[:, None],
            OUTPUT_RATE,
            BIAS_RATE,
        ]
        optimizer = Adam([model.embeddings, model.output, model.bias], learning_rates)
        # The two probabilities sum to 1, so their errors differ only in sign and one determines the whole gradient.
        class_signs = np.array([-1, 1], np.float32)
        for _ in range(steps):
            predict_proba = model.predictor()
            errors = [
                (predict_proba(bags) - y) / class_counts[y]
                for bags, y in zip(batches, labels_by_batch)
            ]
            bucket_gradients = sum(map(SubwordBags.spread, batches, errors)).astype(
                np.float32
            )
            optimizer.step(
                np.outer(bucket_gradients, model.output @ class_signs),
                np.outer(bucket_gradients @ model.embeddings, class_signs),
                sum(map(np.sum, errors)) * class_signs,
            )
        return model

    def predictor(self) -> Callable[[SubwordBags], np.ndarray]:
        """Return a function that computes each text's softmax probability of class 1.

        The output layer is linear, so it is applied once to the embedding table instead of to every pooled text.
        """
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bias = self.bias[1] - self.bias[0]
        return lambda bags: 0.5 + 0.5 * np.tanh((bags.mean(margins) + bias) / 2)


def _compute_bucket_learning_rates(
    batches: Sequence[SubwordBags], labels: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a learning rate multiplier in [0, 1] per bucket, higher for buckets more skewed towards one class.

    With a uniform rate, the model would overfit rare n-grams before learning the few discriminative ones.
    """
    positive_counts = sum(
        bags.gather(y[bags.text_of_use]) for bags, y in zip(batches, labels)
    )
    total_counts = sum(bags.gather(np.ones(len(bags.text_of_use))) for bags in batches)
    base_rate = positive_counts.sum() / max(total_counts.sum(), 1)
    class_skew = np.abs(
        (positive_counts + PRIOR_COUNT * base_rate) / (total_counts + PRIOR_COUNT)
        - base_rate
    )
    return ((class_skew / (class_skew.max() or 1)) ** 3).astype(np.float32)


def _hash_ngrams(words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's n-gram count and the n-gram bucket IDs in word order. Newlines act as word boundary markers."""
    lowercased = "\n" + words.data.tobytes().decode(errors="replace").lower()
    code_points = np.frombuffer(lowercased.encode("utf-32-le"), np.uint32)
    word_ids = np.cumsum(code_points == ord("\n"), dtype=np.int32)
    hashes = code_points * HASH_MULTIPLIER
    buckets = np.full((len(code_points), len(NGRAM_LENGTHS)), -1, np.int32)
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint64(32)) ^ code_points[length - 1 :]
        ) * HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            within_word = word_ids[: len(hashes)] == word_ids[length - 2 : -1]
            leading_bits = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            buckets[: len(hashes), NGRAM_LENGTHS.index(length)] = np.where(
                within_word, leading_bits, -1
            )
    padded_lengths = np.diff(np.flatnonzero(code_points == ord("\n"))) + 1
    return (
        sum(np.maximum(padded_lengths - length + 1, 0) for length in NGRAM_LENGTHS),
        buckets[buckets >= 0],
    )
