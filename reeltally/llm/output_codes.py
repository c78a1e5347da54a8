"""Language classification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1/-1 bits. Each bit is predicted by a linear classifier over
hashed byte n-grams, and decoding selects the language whose codeword minimizes the loss. Each bit's
loss is weighted by its reliability for that language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BITS = 17
NUM_BUCKETS = 1 << _HASH_BITS

# Knuth's multiplicative hashing constant.
_HASH_MULTIPLIER = np.uint32(2654435761)

_MAX_NGRAM_BYTES = 4
_CHUNK_BYTES = 1 << 14

_SPACE = ord(" ")
# Maps ASCII digits, punctuation and whitespace to a space, and every other byte to itself.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)

# Probability mass added uniformly across all buckets of a language's n-gram distribution.
_SMOOTHING = 0.02
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier parameters.

    `codewords` and `loss_weights` have one row per language; `weights` has one per n-gram bucket.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to a probability distribution over languages."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.loss_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return scores / scores.sum(axis=1, keepdims=True)


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to five languages, or a Hadamard code for more.

    In both cases, any two codewords differ in more than half of their bits.
    """
    row_indices = np.arange(num_languages)[:, None]
    if num_languages <= 5:
        bits = np.arange(1, (1 << num_languages) // 2) >> row_indices & 1
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 1 << (num_languages - 1).bit_length()) & row_indices
            )
            & 1
        )
    return np.where(bits, 1, -1)


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count n-gram occurrences per hash bucket across all texts."""
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for text in _lowercase_texts(texts):
        for buckets in _hash_ngrams(text):
            np.add.at(counts, buckets, 1)
    return counts


def log_odds(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute Naive Bayes weights for each bit from one row of n-gram counts per language."""
    frequencies = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + _SMOOTHING / NUM_BUCKETS
    )
    positive, negative = (
        frequencies.T @ mask / mask.sum(axis=0)
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def bit_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute the margin per text and bit: the sum of n-gram weights / sqrt(n-gram count)."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for margin, text in zip(margins, _lowercase_texts(texts)):
        num_ngrams = 0
        for buckets in _hash_ngrams(text):
            margin += np.einsum("gb->b", weights.take(buckets, axis=0))
            num_ngrams += len(buckets)
        margin /= num_ngrams**0.5
    return margins


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a small ridge logistic regression on +1/-1 labels and return its coefficients.

    Uses Newton's method.
    """
    features = features * labels[:, None]
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        errors = np.exp(-np.logaddexp(0, features @ coefficients))
        hessian = (features.T * errors * (1 - errors)) @ features + np.eye(
            len(coefficients)
        )
        coefficients += np.linalg.solve(hessian, features.T @ errors - coefficients)
    return coefficients


def _lowercase_texts(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_buffer().to_pybytes() for text in pc.utf8_lower(texts))


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all 2- to 4-byte n-grams, one bounded chunk of text at a time."""
    data = np.frombuffer(
        b" " + text.translate(_LETTER_TRANSLATION_TABLE) + b" ", np.uint8
    )
    data = np.append(data[0], data[1:][(data[1:] != _SPACE) | (data[:-1] != _SPACE)])
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk_size = min(_CHUNK_BYTES, len(data) - start)
        chunk = np.full(chunk_size + _MAX_NGRAM_BYTES - 1, _SPACE, np.uint32)
        chunk[: len(data) - start] = data[start : start + len(chunk)]
        ngrams = [chunk[:chunk_size]]
        for offset in range(1, _MAX_NGRAM_BYTES):
            ngrams.append(ngrams[-1] << 8 | chunk[offset : offset + chunk_size])
        yield (np.concatenate(ngrams[1:]) * _HASH_MULTIPLIER) >> (32 - _HASH_BITS)
