"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's vector sums the embeddings of the word, its prefixes and its suffix, so unseen forms of a
known stem are recognised. Filters of several widths are convolved over the whole text, and k-max
pooling keeps the top two activations of each. Activations can only increase the score, so a toxic
phrase is not diluted by a long, benign text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.adam import Adam
from linkrank.llm.arrays import hash_rows, lengths_to_offsets, concat_ranges
from linkrank.llm.words import Words, iter_text_slices

KERNEL_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_POOL_TOP_K = 2
_EMBEDDING_DIM = 8
_SLOT_BITS = 20

_PREFIX_BYTES = (4, 5, 6)
_SUFFIX_BYTES = 5

# Features that occur in fewer training texts would only cause overfitting.
_MIN_DOC_FREQUENCY = 3

_WINDOWS_PER_BATCH = 100_000

_TEXTS_PER_BATCH = 32
_EMBEDDING_LEARNING_RATE = 0.5
_EMBEDDING_DECAY = 1e-3
_INIT_NOISE_SCALE = 0.02

_IS_LETTER = np.array([chr(byte).isalnum() or byte > 0x7F for byte in range(256)])


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric and non-ASCII bytes, excluding U+0080-00BF and U+2000-203F."""
    mask = _IS_LETTER.take(data)
    c2_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    for starts, length in ((c2_starts, 2), (e2_starts[data[e2_starts + 1] == 0x80], 3)):
        mask[starts[:, None] + np.arange(length)] = False
    return mask


class _HashedTexts:
    """Tokenised texts: ``words`` indexes columns of hashed ``features``; ``counts`` is words per text."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.split(pc.utf8_lower(texts), _is_word_byte)
        word_ids, hashes = pd.factorize(words.hashes())
        self.words = word_ids.astype(np.int32)
        self.counts = words.counts
        occurrence_indices = np.empty(len(hashes), np.intp)
        occurrence_indices[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence_indices]
        ends = words.ends[occurrence_indices]
        affix_spans = [
            (starts, np.minimum(starts + size, ends)) for size in _PREFIX_BYTES
        ]
        affix_spans.append((np.maximum(ends - _SUFFIX_BYTES, starts), ends))
        affix_hashes = [
            hash_rows([words.load(start, end - start), np.full(len(start), affix_type)])
            for affix_type, (start, end) in enumerate(affix_spans)
        ]
        self.features = np.stack([hashes, *affix_hashes])


@dataclass(frozen=True)
class TextCnn:
    """A text CNN that looks up embeddings by hash slot, the high bits of a feature's hash.

    ``owners`` holds the feature hash each embedding was trained for. Colliding features map to
    embedding 0, the zero vector, so a benign word never gets a toxic word's embedding.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int = 500, seed: int = 0
    ) -> TextCnn:
        """Train on binary ``labels``. If either class is missing, all texts get the same score."""
        if not 0 < labels.sum() < len(labels):
            model = cls._start(
                np.zeros(0, np.uint64), np.zeros(0), np.random.default_rng(seed)
            )
            model.bias[:] = 5 if labels.any() else -5
            return model
        features, word_ids, counts = _hash_corpus(texts)
        rng = np.random.default_rng(seed)
        model = cls._start(
            *_select_and_score_features(features, word_ids, counts, labels), rng
        )
        embedding_ids = model._rows_of(features)
        offsets = lengths_to_offsets(counts)
        weights = [
            model.embeddings,
            model.filters,
            model.filter_bias,
            model.output,
            model.bias,
        ]
        optimiser = Adam(weights[1:], 0.01)
        averaged_weights = [param.copy() for param in weights]
        for step in range(steps):
            batch = rng.integers(len(labels), size=_TEXTS_PER_BATCH)
            local_ids, vocab = pd.factorize(
                word_ids[concat_ranges(offsets[batch], counts[batch])]
            )
            optimiser.step(
                model._learn(
                    embedding_ids[:, vocab], local_ids, counts[batch], labels[batch]
                )
            )
            np.maximum(model.output, 0, out=model.output)
            # Average the weights, favouring later steps, to reduce noise from the last few batches.
            for average, param in zip(averaged_weights, weights, strict=True):
                average += (param - average) * 3 / (step + 3)
        # Prune the embeddings that still hold only initialisation noise, which is most of them.
        embeddings, *other_weights = averaged_weights
        trained_ids = np.append(
            0, np.flatnonzero(abs(embeddings).max(axis=1) > 3 * _INIT_NOISE_SCALE)
        )
        return cls(model.owners[trained_ids], embeddings[trained_ids], *other_weights)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text, without truncating it."""
        scores = np.empty(len(texts))
        for text_slice in iter_text_slices(texts):
            scores[text_slice] = self._probability(
                self._pool_in_stretches(_HashedTexts(texts[text_slice]))
            )
        return scores

    def _pool_in_stretches(self, texts: _HashedTexts) -> np.ndarray:
        """Apply k-max pooling in chunks to bound memory use for texts of any length."""
        embedding_ids, (sequence, offsets) = self._rows_of(texts.features), _pad_texts(
            texts.words, texts.counts
        )
        pooled = np.zeros((*self.output.shape, len(texts.counts)), np.float32)
        for start in range(0, offsets[-1], _WINDOWS_PER_BATCH):
            end = min(start + _WINDOWS_PER_BATCH, offsets[-1])
            low = np.searchsorted(offsets, start, "right") - 1
            high = np.searchsorted(offsets, end)
            windows = self._windows(
                embedding_ids, sequence[start : end + max(KERNEL_WIDTHS)]
            )
            chunk_pooled, _ = self._pool(
                windows, offsets[low : high + 1].clip(start, end) - start
            )
            merged = np.sort(
                np.concatenate([pooled[..., low:high], chunk_pooled]), axis=0
            )
            pooled[..., low:high] = merged[::-1][:_POOL_TOP_K]
        return pooled

    @classmethod
    def _start(
        cls, features: np.ndarray, feature_scores: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialise the model so that the first filter responds to the feature scores.

        Max pooling only propagates gradients to the word with the highest activation. With random
        initialisation that is rarely the relevant word, and the network overfits small datasets.
        """
        score_order = np.argsort(-feature_scores, kind="stable")
        selected = score_order[
            np.unique(_hash_to_slot(features[score_order]), return_index=True)[1]
        ]
        embeddings = rng.normal(
            0, _INIT_NOISE_SCALE, (len(selected) + 1, _EMBEDDING_DIM)
        )
        embeddings[0], embeddings[1:, 0] = 0, feature_scores[selected]
        filters = rng.normal(0, 0.3, _FILTER_MASK.shape) * _FILTER_MASK
        filters[:, ::_EMBEDDING_DIM] = 0
        filters[0] = np.arange(filters.shape[1]) == 0
        output = rng.uniform(0, 0.3, (_POOL_TOP_K, len(filters)))
        output[:, 0] = 2
        weights = embeddings, filters, np.zeros(len(filters)), output, np.array([-4])
        feature_hashes = np.append(np.uint64(0), features[selected])
        return cls(feature_hashes, *(param.astype(np.float32) for param in weights))

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        slots[_hash_to_slot(self.owners[1:])] = np.arange(1, len(self.owners))
        return slots

    def _rows_of(self, features: np.ndarray) -> np.ndarray:
        embedding_ids = self._slots.take(_hash_to_slot(features))
        return embedding_ids * (self.owners.take(embedding_ids) == features)

    def _windows(self, embedding_ids: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Return one column per position, stacking the current and preceding word vectors."""
        vectors = np.pad(
            self.embeddings.take(embedding_ids, axis=0).sum(axis=0).T, ((0, 0), (0, 1))
        )
        vectors, max_width = vectors.take(sequence, axis=1), max(KERNEL_WIDTHS)
        return np.concatenate(
            [
                vectors[:, max_width - lag : len(sequence) - lag]
                for lag in range(max_width)
            ]
        )

    def _pool(
        self, windows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k activations, indexed by (rank, filter, text), and their window positions."""
        responses = self.filters @ windows
        filter_indices = np.arange(len(self.filters))[:, None]
        spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
        top_responses, positions = [], []
        for _ in range(_POOL_TOP_K):
            max_indices = [
                responses[:, start:end].argmax(axis=1) for start, end in spans
            ]
            positions.append(np.array(max_indices).T + offsets[:-1])
            top_responses.append(responses[filter_indices, positions[-1]])
            responses[filter_indices, positions[-1]] = -np.inf
        return np.maximum(
            np.array(top_responses) + self.filter_bias[:, None], 0
        ), np.array(positions)

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        logits = (np.einsum("rf,rft->t", self.output, pooled) + self.bias).astype(float)
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def _learn(
        self,
        embedding_ids: np.ndarray,
        word_ids: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
    ) -> list[np.ndarray]:
        """Update the embeddings from one batch, and return the gradients of the other weights."""
        sequence, offsets = _pad_texts(word_ids, counts)
        windows = self._windows(embedding_ids, sequence)
        pooled, positions = self._pool(windows, offsets)
        errors = (self._probability(pooled) - labels) / len(labels)
        response_grad = self.output[:, :, None] * errors * (pooled > 0)
        for lag, taps in enumerate(np.split(self.filters, max(KERNEL_WIDTHS), axis=1)):
            active_ids = np.pad(embedding_ids, ((0, 0), (0, 1)))[
                :, sequence[positions + max(KERNEL_WIDTHS) - lag]
            ]
            update = (
                _EMBEDDING_LEARNING_RATE * response_grad[..., None] * taps[:, None, :]
            )
            np.subtract.at(self.embeddings, active_ids, update.astype(np.float32))
        self.embeddings[0] = 0
        self.embeddings[:] *= 1 - _EMBEDDING_DECAY
        filter_grad = (
            np.einsum("rft,drft->fd", response_grad, windows[:, positions])
            * _FILTER_MASK
        )
        return [
            filter_grad,
            response_grad.sum(axis=(0, 2)),
            pooled @ errors,
            errors.sum(keepdims=True),
        ]


# All filters share one matrix, so narrower filters mask out the earlier words of a window.
_FILTER_MASK = (
    np.arange(max(KERNEL_WIDTHS) * _EMBEDDING_DIM)
    < _EMBEDDING_DIM * np.repeat(KERNEL_WIDTHS, _FILTERS_PER_WIDTH)[:, None]
)


def _hash_to_slot(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - _SLOT_BITS)).view(np.int64)


def _pad_texts(
    word_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word IDs with -1 padding around each text, and each text's window offset."""
    sequence = np.insert(
        word_ids, np.repeat(lengths_to_offsets(counts), max(KERNEL_WIDTHS)), -1
    )
    return sequence, lengths_to_offsets(counts + max(KERNEL_WIDTHS))


def _hash_corpus(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary's hashed features, the word IDs of all texts, and per-text word counts."""
    features = np.zeros((len(_PREFIX_BYTES) + 2, 0), np.uint64)
    word_ids = []
    counts = []
    for text_slice in iter_text_slices(texts, 2 << 20):
        hashed = _HashedTexts(texts[text_slice])
        vocab_size = features.shape[1]
        global_ids = pd.factorize(np.append(features[0], hashed.features[0]))[0][
            vocab_size:
        ]
        features = np.concatenate(
            [features, hashed.features[:, global_ids >= vocab_size]], axis=1
        )
        word_ids.append(global_ids.astype(np.int32)[hashed.words])
        counts.append(hashed.counts)
    return features, np.concatenate(word_ids), np.concatenate(counts)


def _select_and_score_features(
    features: np.ndarray, word_ids: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent features and a 0-1 score of how strongly each alone predicts label 1."""
    feature_ids, unique_features = pd.factorize(features.ravel())
    feature_ids = feature_ids.reshape(features.shape)
    doc_frequency = np.zeros((2, len(unique_features)))
    for label, text_word_ids in zip(labels, np.split(word_ids, np.cumsum(counts)[:-1])):
        doc_frequency[label, feature_ids[:, text_word_ids]] += 1
    is_frequent = doc_frequency.sum(axis=0) >= _MIN_DOC_FREQUENCY
    n_negative, n_positive = doc_frequency[:, is_frequent]
    prior = labels.mean()
    rate = np.clip(n_positive / (n_positive + n_negative), prior, 1 - 1e-9)
    llr = n_positive * np.log(rate / prior) + n_negative * np.log(
        (1 - rate) / (1 - prior)
    )
    # Correct for multiple comparisons: with n features, the log-likelihood ratio (LLR) can reach
    # log(n) by chance alone.
    confidence = 0.5 + 0.5 * np.tanh((llr - np.log(len(rate) + 1)) / 2)
    return (
        unique_features[is_frequent],
        confidence * ((rate - prior) / (1 - prior)) ** 2,
    )
