"""A bag-of-subwords text classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word's vector is the mean embedding of its hashed character n-grams and of the word itself. A text's vector is
the mean over its words, and a linear softmax layer predicts the class from it. Both layers are trained jointly. An
out-of-vocabulary misspelling shares most n-grams, and so most of its vector, with the correct spelling.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.text_arrays import (
    SLICE_BYTES,
    RangeHasher,
    TextKernel,
    sizes_to_offsets,
    split_normalized_words,
    raw_bytes,
    sigmoid,
    slice_by_size,
    slice_texts,
    window_starts,
)

NGRAM_SIZES = (4, 5, 6)
BUCKET_BITS = 22
# Added to every text's word count so that a single unusual word cannot dominate a very short text.
PADDING_WORDS = 30
# A bucket gets an embedding only if its class distribution is at least this many standard deviations from chance.
MIN_EVIDENCE = 4.0

_SMOOTHING = 10.0
_MAX_CELLS_PER_BATCH = 1 << 17
_CLASS_SIGNS = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros(len(is_nonempty))
        sums[is_nonempty] = np.add.reduceat(
            self.values * vector[self.columns], self.offsets[:-1][is_nonempty]
        )
        return sums

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        sums = np.zeros(n_columns, vector.dtype)
        sizes = np.diff(self.offsets)
        for rows in slice_by_size(sizes, _MAX_CELLS_PER_BATCH):
            cells = slice(self.offsets[rows.start], self.offsets[rows.stop])
            np.add.at(
                sums,
                self.columns[cells],
                self.values[cells] * np.repeat(vector[rows], sizes[rows]),
            )
        return sums

    def only_columns(self, indices: np.ndarray) -> "SparseRows":
        """Select the columns at ``indices``, which must be sorted in ascending order."""
        cells = np.flatnonzero(pc.is_in(self.columns, pa.array(indices, pa.int32())))
        return SparseRows(
            cells.searchsorted(self.offsets),
            indices.searchsorted(self.columns[cells]),
            self.values[cells],
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary softmax classifier with one row of ``embeddings`` per entry in ``buckets``; other buckets are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self) -> TextKernel:
        """Return a function that maps texts to the probability of class 1.

        Averaging is linear, so the embeddings can be projected onto the difference of the two logits beforehand.
        """
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ self.output @ _CLASS_SIGNS

        def score(texts: pa.Array) -> pa.Array:
            words, word_freqs = compute_word_frequencies(texts)
            return pa.array(
                sigmoid(
                    word_freqs.times(compute_subword_frequencies(words).times(margins))
                    + self.bias @ _CLASS_SIGNS
                )
            )

        return score


def fit_classifier(
    texts: pa.Array,
    labels: np.ndarray,
    embedding_dim: int = 8,
    steps: int = 100,
    learning_rate: float = 0.3,
    seed: int = 42,
) -> SubwordClassifier:
    """Train the embeddings and softmax layer jointly with Adam, minimising cross-entropy on 0/1 labels.

    Mean pooling dilutes the few informative words of a long text, and unconstrained embeddings tend to overfit.
    Uninformative buckets therefore stay zero, and the others' learning rates scale with their squared class log ratio.
    Without examples of both classes the model is constant, and with no examples at all it predicts class 0.
    """
    output = np.random.default_rng(seed).normal(size=(embedding_dim, 2))
    if len(np.unique(labels)) < 2:
        prior = np.log(np.bincount(labels, minlength=2) + [1.0, 0.5])
        return SubwordClassifier(
            np.zeros(0, np.int64), np.zeros((0, embedding_dim)), output, prior
        )
    words, word_freqs = compute_word_frequencies(texts)
    subword_freqs = compute_subword_frequencies(words)
    informative_buckets, log_ratios = _select_informative_buckets(
        word_freqs, subword_freqs, labels
    )
    subword_freqs = subword_freqs.only_columns(informative_buckets)
    embeddings = np.zeros((len(log_ratios), embedding_dim))
    bias = np.zeros(2)
    optimisers = [
        _Adam(embeddings, learning_rate * log_ratios[:, None] ** 2),
        _Adam(output, learning_rate),
        _Adam(bias, learning_rate),
    ]
    for _ in range(steps):
        direction = output @ _CLASS_SIGNS
        probabilities = sigmoid(
            word_freqs.times(subword_freqs.times(embeddings @ direction))
            + bias @ _CLASS_SIGNS
        )
        errors = (probabilities - labels) / len(labels)
        bucket_grad = subword_freqs.transposed_times(
            word_freqs.transposed_times(errors, len(words)), len(embeddings)
        )
        output_grad = np.outer(bucket_grad @ embeddings, _CLASS_SIGNS)
        gradients = (
            np.outer(bucket_grad, direction),
            output_grad,
            errors.sum() * _CLASS_SIGNS,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return SubwordClassifier(informative_buckets, embeddings, output, bias)


def compute_word_frequencies(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return the vocabulary and a document-term matrix of word counts divided by padded text length."""
    vocabularies = []
    sizes = []
    columns = []
    frequencies = []
    vocab_offset = 0
    for chunk in slice_texts(texts):
        words, bounds = split_normalized_words(texts[chunk])
        encoded = words.dictionary_encode()
        lengths = np.diff(bounds)
        cells = (
            np.repeat(np.arange(len(lengths)), lengths) << 32
            | encoded.indices.to_numpy()
        )
        cells, counts = np.unique(cells, return_counts=True)
        vocabularies.append(encoded.dictionary)
        sizes.append(np.bincount(cells >> 32, minlength=len(lengths)))
        columns.append(((cells & 0xFFFFFFFF) + vocab_offset).astype(np.int32))
        frequencies.append(
            (counts / (lengths + PADDING_WORDS)[cells >> 32]).astype(np.float32)
        )
        vocab_offset += len(encoded.dictionary)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    word_indices = merged.indices.to_numpy()[np.concatenate(columns)]
    return merged.dictionary, SparseRows(
        sizes_to_offsets(np.concatenate(sizes)),
        word_indices,
        np.concatenate(frequencies),
    )


def compute_subword_frequencies(words: pa.Array) -> SparseRows:
    """Return a word-by-bucket matrix that weights each word's n-grams and the word itself equally."""
    word_chunks = [words[chunk] for chunk in slice_texts(words, SLICE_BYTES // 8)] or [
        words
    ]
    sizes, buckets = map(np.concatenate, zip(*map(_subword_buckets, word_chunks)))
    return SparseRows(
        sizes_to_offsets(sizes),
        buckets,
        np.repeat((1 / sizes).astype(np.float32), sizes),
    )


def _subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's subword count and the hash buckets ordered by word. '<' and '>' mark word boundaries."""
    prefix, suffix, separator = (
        pa.scalar(marker, words.type) for marker in ("<", ">", "")
    )
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(prefix, words, suffix, separator)
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    bounds = np.searchsorted(char_offsets, offsets)
    hasher = RangeHasher(data)
    word_indices = [np.arange(len(words))]
    hashes = [hasher(offsets[:-1], offsets[1:])]
    for size in NGRAM_SIZES:
        ngram_word_indices, starts = window_starts(bounds, size)
        word_indices.append(ngram_word_indices)
        hashes.append(hasher(char_offsets[starts], char_offsets[starts + size]))
    word_indices = np.concatenate(word_indices)
    buckets = (np.concatenate(hashes) >> (64 - BUCKET_BITS)).astype(np.int32)
    return np.bincount(word_indices), buckets[np.argsort(word_indices, kind="stable")]


def _select_informative_buckets(
    word_freqs: SparseRows, subword_freqs: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that meet ``MIN_EVIDENCE`` and the log ratio of their rates in the two classes."""
    word_presence, subword_presence = (
        replace(matrix, values=np.ones(len(matrix.columns), bool))
        for matrix in (word_freqs, subword_freqs)
    )
    n_words = len(subword_freqs.offsets) - 1
    word_counts = (
        word_presence.transposed_times(np.float32(labels == label), n_words)
        for label in (0, 1)
    )
    neg_counts, pos_counts = (
        subword_presence.transposed_times(counts, 1 << BUCKET_BITS)
        for counts in word_counts
    )
    seen = np.flatnonzero(np.logical_or(neg_counts, pos_counts))
    neg_counts, pos_counts, total = (
        neg_counts[seen],
        pos_counts[seen],
        neg_counts[seen] + pos_counts[seen],
    )
    pos_rate = (pos_counts.sum() + 1) / (total.sum() + 2)
    is_informative = np.abs(pos_counts - total * pos_rate) >= MIN_EVIDENCE * np.sqrt(
        total * pos_rate * (1 - pos_rate) + 1
    )
    log_ratios = np.log(
        (pos_counts / pos_rate + _SMOOTHING)
        / (neg_counts / (1 - pos_rate) + _SMOOTHING)
    )
    return seen[is_informative], log_ratios[is_informative]


class _Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) for one array. Full-batch gradients need little smoothing."""

    _DECAY = 0.9

    def __init__(self, values: np.ndarray, learning_rate: float | np.ndarray):
        self._values, self._rate = values, learning_rate
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._weight = 0.0

    def step(self, gradient: np.ndarray) -> None:
        self._mean += (1 - self._DECAY) * (gradient - self._mean)
        self._square += (1 - self._DECAY) * (gradient**2 - self._square)
        self._weight += (1 - self._DECAY) * (1 - self._weight)
        self._values -= (
            self._rate
            * self._mean
            / self._weight
            / (np.sqrt(self._square / self._weight) + 1e-8)
        )
