"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over the byte embeddings of a fixed-length window, then
max-pooled and fed to a softmax over the languages. Each text is split into windows, and its
probabilities are the mean of the window probabilities, weighted by window length in bytes.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    unpack_binary_column,
)
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.weights import load_weights, save_weights
from tallyhouse.operators.columns import literal_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_DIM = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ID = 256
_EXCERPT_LENGTH = 2 * WINDOW_BYTES


class Network(NamedTuple):
    """CNN weights. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the convolution inputs and feature maps, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_DIM
        ]
        inputs = np.ascontiguousarray(patches.swapaxes(0, 1))
        feature_maps = inputs.reshape(-1, len(self.filters)) @ self.filters
        return inputs, feature_maps.reshape(*inputs.shape[:2], -1)

    def classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled features and language probabilities for each window."""
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in field order."""
        inputs, feature_maps = self.respond(windows)
        pooled, grad_logits = self.classify(feature_maps)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        grad_maps = np.zeros_like(feature_maps)
        np.put_along_axis(
            grad_maps, feature_maps.argmax(axis=0)[None], grad_pooled[None], axis=0
        )
        grad_maps = grad_maps.reshape(-1, pooled.shape[1])
        grad_inputs = (grad_maps @ self.filters.T).reshape(-1, EMBEDDING_DIM)
        byte_ids = (
            sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)
            .swapaxes(0, 1)
            .ravel()
        )
        return [
            np.column_stack(
                [np.bincount(byte_ids, grad, _PADDING_ID + 1) for grad in grad_inputs.T]
            ),
            inputs.reshape(len(grad_maps), -1).T @ grad_maps * (self.filters != 0),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 20_000,
        steps: int = 800,
        seed: int = 42,
    ) -> Self:
        """Train on ``text`` and ``lang``, ignoring rows with no label or no letters.

        Training uses one excerpt from each of at most ``max_documents`` documents, sampled by
        hash and roughly balanced across languages. If there are no usable rows, the model
        predicts ``und`` for every text. The corpus rules apply.
        """
        labelled = select_texts(docs, "lang").filter(
            col("lang").isNotNull() & _has_letter()
        )
        sample = _sample_excerpts(labelled, max_documents, seed)
        languages = sorted({row.lang for row in sample})
        rng = np.random.default_rng(seed)
        network = _init_network(max(len(languages), 1), rng)
        if sample:
            labels = np.searchsorted(languages, [row.lang for row in sample])
            _train(network, [bytes(row.excerpt) for row in sample], labels, steps, rng)
        return cls(tuple(languages), network)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict ``lang_pred`` and its probability, ``score``, from each document's full text.

        Null texts and texts with no letters get ``und`` with score 0. Ties resolve to the first
        language in sorted order. The corpus rules apply, and empty input returns no rows.
        """
        can_classify = _has_letter() & lit(bool(self.languages))
        texts = select_texts(docs).withColumn(
            "text", when(can_classify, col("text")).otherwise("")
        )
        predict = partial(_predict, network=self.network, languages=self.languages)
        return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")

    def save(self, spark: SparkSession, path: str) -> None:
        save_weights(spark, path, [np.array(self.languages, str), *self.network])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        languages, *weights = load_weights(spark, path)
        return cls(tuple(languages.tolist()), Network(*weights))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(labelled: DataFrame, max_documents: int, seed: int) -> list:
    labelled = labelled.withColumn("lang", col("lang").cast("string"))
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise InputError(f"there are more than {MAX_LANGUAGES} language labels")
    rates = [
        (lang, max_documents / len(lang_counts) / count) for lang, count in lang_counts
    ]
    rates = literal_table(labelled.sparkSession, rates, "lang string, rate double")
    doc_hash = pmod(xxhash64("doc_id", lit(seed)), lit(1 << 52))
    start = doc_hash % greatest(octet_length("text") - _EXCERPT_LENGTH, lit(1)) + 1
    excerpt = substring(
        col("text").cast("binary"), start.cast("int"), lit(_EXCERPT_LENGTH)
    )
    return (
        labelled.join(broadcast(rates), "lang")
        .withColumn("turn", doc_hash / (1 << 52) / col("rate"))
        .filter("turn < 1")
        .select("turn", "doc_id", "lang", excerpt.alias("excerpt"))
        .orderBy("turn", "doc_id")
        .limit(max_documents)
        .collect()
    )


def _init_network(languages: int, rng: np.random.Generator) -> Network:
    fan_in = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_DIM
    filter_mask = np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)[:, None] < fan_in
    weights = (
        rng.normal(size=(_PADDING_ID + 1, EMBEDDING_DIM)) / 2,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(size=(len(fan_in), languages)) / len(fan_in),
        np.zeros(languages),
    )
    return Network(*(param.astype(np.float32) for param in weights))


def _train(network: Network, excerpts: list[bytes], labels, steps: int, rng) -> None:
    """Train in place with Adam. Half the windows are truncated to mimic a text's final window."""
    data, offsets = unpack_binary_column(pa.array(excerpts, pa.binary()))
    cum_weights = np.cumsum(1 / np.bincount(labels)[labels])
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = np.searchsorted(cum_weights, rng.random(48) * cum_weights[-1])
        available = offsets[rows + 1] - offsets[rows]
        lengths = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, len(rows)),
            available.clip(0, WINDOW_BYTES),
        )
        starts = offsets[rows] + rng.integers(0, available - lengths + 1)
        grads = network.gradient(_build_windows(data, starts, lengths), labels[rows])
        learning_rate = (
            0.02 * (1.05 - step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)


def _build_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row per window, padded so that the widest filter fits at every position."""
    positions = np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    windows = data.take(starts[:, None] + positions, mode="clip")
    return np.where(positions < lengths[:, None], windows, np.int16(_PADDING_ID))


def _predict(batches, network: Network, languages: tuple[str, ...]):
    labels = np.array([*languages, UNDETERMINED])
    for chunk in split_batches(batches, "text"):
        data, offsets = unpack_binary_column(chunk["text"])
        text_lengths = np.diff(offsets)
        window_counts = -(-text_lengths // WINDOW_BYTES)
        rows = offsets_to_row_indices(lengths_to_offsets(window_counts))
        starts = offsets[rows] + WINDOW_BYTES * concat_ranges(0, window_counts)
        lengths = np.minimum(offsets[rows + 1] - starts, WINDOW_BYTES)
        scores = np.zeros((len(chunk), len(network.output_bias)))
        # Process windows in small blocks so that their feature maps stay in the CPU cache.
        for block in (slice(i, i + 32) for i in range(0, len(starts), 32)):
            _, feature_maps = network.respond(
                _build_windows(data, starts[block], lengths[block])
            )
            np.add.at(
                scores,
                rows[block],
                network.classify(feature_maps)[1] * lengths[block, None],
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels[
                    np.where(text_lengths > 0, scores.argmax(axis=1), -1)
                ],
                "score": np.minimum(
                    scores.max(axis=1) / np.maximum(text_lengths, 1), 1.0
                ),
            }
        )
