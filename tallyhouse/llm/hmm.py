"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

A text is tokenized into words, with A-Z lowercased, followed by one end token. States emit
*symbols*: the most frequent tokens each have a dedicated symbol, and the rest are hashed by suffix
into shared symbols. Within a shared symbol, token probabilities use add-one smoothing, with one
extra pseudocount reserved for unseen tokens. Every token's probability therefore depends on its
own count, while only the fixed-size matrices need to be broadcast.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, pairwise, starmap
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, length, lit, struct

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    offsets_to_row_indices,
    unpack_binary_column,
)
from tallyhouse.llm.corpus import ScratchTables, session_settings, stored, select_texts
from tallyhouse.llm.weights import load_weights, save_weights
from tallyhouse.llm.words import Words
from tallyhouse.operators.selection import select_rows_by_rank
from tallyhouse.sources.tables import write_parquet

# Symbol IDs fit in 16 bits: 0 is the end token, followed by suffix buckets, then word symbols.
SUFFIX_BUCKETS = 4093
MAX_WORD_SYMBOLS = 61_440
_FIRST_WORD_SYMBOL = 1 + SUFFIX_BUCKETS
_COUNT_BLOCK_SIZE = 1 << 14
# Training holds a state distribution per token in memory, so texts are split at this many tokens.
TRAINING_RUN = 512
# Sorting words is slow. Spark uses a shuffled hash join if all partitions of one side are this small.
_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
}


class Parameters(NamedTuple):
    """Probabilities or expected counts, indexed by state, (state, next state), (symbol, state)."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A fitted HMM. ``vocabulary`` counts every training word; other fields have bounded size."""

    vocabulary: DataFrame
    own_tokens: pa.Array
    symbol_counts: np.ndarray
    symbol_types: np.ndarray
    parameters: Parameters
    training_scores: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 16,
        iterations: int = 6,
        own_symbols: int = MAX_WORD_SYMBOLS,
        seed: int = 42,
    ) -> Self:
        """Fit the model on every token of every document. The corpus input rules apply.

        ``training_scores`` records the log10 likelihood of the corpus's symbols before each
        iteration. Empty input produces a model with an empty vocabulary.
        """
        if states < 1 or not 0 < own_symbols <= MAX_WORD_SYMBOLS:
            raise InputError(
                f"a model needs a state, and 1 to {MAX_WORD_SYMBOLS} own symbols"
            )
        texts = select_texts(docs)
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "token binary, count long"
        )
        vocabulary = stored(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        own_tokens = _most_frequent_words(vocabulary, own_symbols)
        counts, type_counts = _symbol_totals(vocabulary, own_tokens, texts.count())
        model = cls(
            vocabulary,
            own_tokens,
            counts,
            type_counts,
            _init_parameters(counts, states, seed),
        )
        with ScratchTables(docs.sparkSession) as scratch:
            sequences = scratch.store(model._encode(texts).select("symbols"))
            for _ in range(iterations):
                model = model._reestimate(sequences)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``score`` (log10 probability of its full text) and a baseline.

        ``n_tokens`` includes the end token, so it is 1 for a null or empty text. ``n_known`` is
        how many of those tokens were seen in training, and ``train_tokens`` is the training token
        count. ``base_score`` is the log10 probability under a unigram model with add-one
        smoothing. The corpus input rules apply, and empty input produces no rows.
        """
        counts = self.symbol_counts
        type_counts = self.symbol_types
        is_shared = np.isin(np.arange(len(counts)), range(1, _FIRST_WORD_SYMBOL))
        symbol_stats = {
            "own_known": (counts > 0) & ~is_shared,
            "own_log_counts": np.log10(counts + 1) * ~is_shared,
            "shared_log_totals": np.log10(counts + type_counts + 1) * is_shared,
        }
        model = docs.sparkSession.sparkContext.broadcast(
            (*self.parameters, symbol_stats)
        )
        schema = ", ".join(f"{name} double" for name in ["symbol_score", *symbol_stats])
        with ScratchTables(docs.sparkSession) as scratch, session_settings(
            docs.sparkSession, _HASH_JOIN_SETTINGS
        ):
            encoded = scratch.store(self._encode(select_texts(docs)))
            # The forward pass is vectorized across texts, and is fastest when lengths are similar.
            sorted_by_length = encoded.drop("rare").sortWithinPartitions(
                length("symbols")
            )
            symbol_scores = sorted_by_length.mapInArrow(
                partial(_score_symbols, model=model),
                f"doc_id long, n_tokens long, {schema}",
            )
            rare_token_stats = (
                encoded.select("doc_id", explode("rare").alias("token"))
                .join(self.vocabulary, "token")
                .groupBy("doc_id")
                .agg(
                    F.count("*").alias("known"),
                    F.sum(expr("log10(count + 1)")).alias("logs"),
                )
            )
            rare_known = coalesce("known", lit(0))
            rare_log_counts = coalesce("logs", lit(0.0))
            log_normalizer = col("n_tokens") * float(
                np.log10(counts.sum() + type_counts.sum() + 1)
            )
            return stored(
                symbol_scores.join(rare_token_stats, "doc_id", "left").select(
                    "doc_id",
                    "n_tokens",
                    (col("own_known").cast("long") + rare_known).alias("n_known"),
                    lit(int(counts.sum())).cast("long").alias("train_tokens"),
                    (col("own_log_counts") + rare_log_counts - log_normalizer).alias(
                        "base_score"
                    ),
                    (
                        col("symbol_score") + rare_log_counts - col("shared_log_totals")
                    ).alias("score"),
                )
            )

    def save(self, folder: str) -> None:
        """Save the model as two tables, overwriting any existing model."""
        write_parquet(self.vocabulary, f"{folder}/vocabulary")
        arrays = [
            *unpack_binary_column(self.own_tokens),
            self.symbol_counts,
            self.symbol_types,
            *self.parameters,
        ]
        save_weights(self.vocabulary.sparkSession, f"{folder}/weights", arrays)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        data, offsets, counts, type_counts, *parameters = load_weights(
            spark, f"{folder}/weights"
        )
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            vocabulary,
            pack_binary_column(data, offsets),
            counts,
            type_counts,
            Parameters(*parameters),
        )

    def _encode(self, texts: DataFrame) -> DataFrame:
        schema = "doc_id long, symbols binary, rare array<binary>"
        return texts.mapInArrow(
            partial(_encode_texts, own_tokens=self.own_tokens), schema
        )

    def _reestimate(self, sequences: DataFrame) -> Self:
        """Run one Baum-Welch iteration, summing the per-partition counts by block."""
        parameters = sequences.sparkSession.sparkContext.broadcast(
            tuple(self.parameters)
        )
        schema = "block long, counts binary"
        blocks = (
            sequences.mapInArrow(
                partial(_expected_counts, parameters=parameters), schema
            )
            .repartition("block")
            .mapInArrow(_sum_blocks, schema)
            .toArrow()
        )
        parameters.destroy()
        if not len(blocks):
            return self
        flat_counts, _ = unpack_binary_column(
            blocks.sort_by("block")["counts"], np.float64
        )
        *count_arrays, score = np.split(
            flat_counts, np.cumsum([param.size for param in self.parameters])
        )
        counts = Parameters(
            *map(np.reshape, count_arrays, (param.shape for param in self.parameters))
        )
        # Unseen suffix buckets share a single pseudocount.
        pseudocounts = np.where(self.symbol_counts > 0, 1, 1 / SUFFIX_BUCKETS)
        return replace(
            self,
            parameters=_normalize(
                counts, self.symbol_counts + self.symbol_types + pseudocounts
            ),
            training_scores=(*self.training_scores, float(score[0])),
        )


def _init_parameters(symbol_counts: np.ndarray, states: int, seed: int) -> Parameters:
    """Initialize randomly, favoring self-transitions so states quickly learn languages and topics."""
    rng = np.random.default_rng(seed)
    transition = 0.9 * np.eye(states) + 0.1 * rng.dirichlet(np.ones(states), states)
    emission = (symbol_counts[:, None] + 1) * rng.gamma(
        1.0, size=(len(symbol_counts), states)
    )
    return Parameters(
        np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
    )


def _normalize(counts: Parameters, symbol_totals: np.ndarray) -> Parameters:
    """Convert expected counts to smoothed probabilities.

    Each symbol gets one pseudocount, split by state occupancy, and is then rescaled to its total.
    """
    occupancy = counts.emission.sum(axis=0) + 1
    emission = counts.emission + occupancy / occupancy.sum()
    emission *= (symbol_totals / emission.sum(axis=1))[:, None]
    initial = counts.initial + 0.1
    transition = counts.transition + 0.1
    return Parameters(
        initial / initial.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _count_words(batches):
    for words in batched(
        (Words(chunk["text"]).strings() for chunk in split_batches(batches, "text")), 32
    ):
        word_counts = pc.value_counts(pa.chunked_array(words))
        yield pa.record_batch(word_counts.flatten(), ["token", "count"])


def _most_frequent_words(vocabulary: DataFrame, count: int) -> pa.Array:
    """Return the ``count`` most frequent words, using rank selection to find the cutoff.

    A plain top-k would collect k rows from every task. Instead, words are bucketed by the bit
    length of their counts, and only the bucket containing the cutoff is searched.
    """
    bit_length = length(F.bin("count"))
    sort_cols = ["rarity", "token"]
    words = vocabulary.withColumns(
        {"column_name": bit_length.cast("string"), "rarity": -col("count")}
    )
    for bucket, bucket_size in sorted(
        vocabulary.groupBy(bit_length).count().collect(), reverse=True
    ):
        if count <= bucket_size:
            candidates = words.filter(bit_length == bucket)
            _, rows_by_rank = select_rows_by_rank(
                candidates, sort_cols, lambda _: [count - 1]
            )[str(bucket)]
            rarity, token = rows_by_rank[count - 1]
            cutoff = struct(lit(rarity).cast("long"), lit(token))
            words = words.filter(struct(*sort_cols) <= cutoff)
            break
        count -= bucket_size
    top_words = (
        words.select(sort_cols)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )
    return top_words["token"].combine_chunks()


def _tokens_to_symbols(tokens: pa.Array, own_tokens: pa.Array) -> np.ndarray:
    symbols = (
        pc.index_in(tokens, own_tokens).fill_null(-1).to_numpy() + _FIRST_WORD_SYMBOL
    )
    rare_idx = np.flatnonzero(symbols < _FIRST_WORD_SYMBOL)
    data, offsets = unpack_binary_column(tokens)
    suffix_hash = np.zeros(len(rare_idx), np.int64)
    for offset_from_end in (3, 2, 1):
        suffix_hash = (
            suffix_hash * 257
            + data[
                np.maximum(offsets[rare_idx + 1] - offset_from_end, offsets[rare_idx])
            ]
        )
    symbols[rare_idx] = 1 + suffix_hash % SUFFIX_BUCKETS
    return symbols.astype(np.uint16)


def _symbol_totals(
    vocabulary: DataFrame, own_tokens: pa.Array, num_docs: int
) -> np.ndarray:
    """Return the total and distinct token counts for each symbol."""

    def map_to_symbols(batches):
        for batch in batches:
            symbols = _tokens_to_symbols(batch["token"], own_tokens).astype(np.int32)
            yield pa.record_batch({"symbol": symbols, "count": batch["count"]})

    symbol_ids, *aggregates = (
        vocabulary.mapInArrow(map_to_symbols, "symbol int, count long")
        .groupBy("symbol")
        .agg(F.sum("count"), F.count("*"))
        .toArrow()
        .columns
    )
    totals = np.zeros((2, _FIRST_WORD_SYMBOL + len(own_tokens)), np.int64)
    totals[:, symbol_ids.to_numpy()] = [column.to_numpy() for column in aggregates]
    totals[:, 0] = num_docs, min(num_docs, 1)
    return totals


def _encode_texts(batches, own_tokens: pa.Array):
    for chunk in split_batches(batches, "text", 2 << 20):
        words = Words(chunk["text"])
        tokens = words.strings()
        symbols = _tokens_to_symbols(tokens, own_tokens)
        rare_idx = np.flatnonzero(symbols < _FIRST_WORD_SYMBOL)
        symbols_with_eos = np.insert(symbols, words.offsets[1:], 0)
        rare_offsets = np.searchsorted(rare_idx, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "symbols": pack_binary_column(
                    symbols_with_eos, words.offsets + np.arange(len(chunk) + 1)
                ),
                "rare": pa.ListArray.from_arrays(rare_offsets, tokens.take(rare_idx)),
            }
        )


class _PackedSequences:
    """Sequences packed in time-major order, longest first, to vectorize each time step.

    ``symbols`` holds the first symbol of every sequence, then the second, and so on. ``steps``
    holds the slice for each time step, and ``sequences`` the sequence index of each symbol.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(active_counts)
        self.sequences = np.argsort(-lengths, kind="stable")[
            concat_ranges(0, active_counts)
        ]
        self.symbols = symbols[
            offsets[self.sequences] + offsets_to_row_indices(step_offsets)
        ].astype(np.intp)
        self.steps = list(starmap(slice, pairwise(step_offsets.tolist())))


def _forward(packed: _PackedSequences, parameters: Parameters):
    """Run the scaled forward algorithm over a batch of sequences.

    Each step yields the state distributions given the symbols so far, and the scaling factors,
    which are the conditional probabilities of the current symbols.
    """
    predicted = parameters.initial[None, :]
    ones = np.ones_like(parameters.transition)
    for step in packed.steps:
        alpha = parameters.emission.take(packed.symbols[step], axis=0)
        alpha *= predicted[: len(alpha)]
        # Dividing by a full matrix of row sums is faster than NumPy broadcasting.
        row_sums = alpha.dot(ones)
        alpha /= row_sums
        predicted = alpha.dot(parameters.transition)
        yield alpha, row_sums[:, 0].copy()


def _score_symbols(batches, model):
    *parameters, symbol_stats = model.value
    for chunk in split_batches(batches, "symbols", 4 << 20):
        symbols, offsets = unpack_binary_column(chunk["symbols"], np.uint16)
        packed = _PackedSequences(symbols, offsets)
        scales = np.concatenate(
            [scale for _, scale in _forward(packed, Parameters(*parameters))]
        )
        sums = {"symbol_score": np.bincount(packed.sequences, np.log10(scales))}
        for name, values in symbol_stats.items():
            sums[name] = np.bincount(packed.sequences, values[packed.symbols])
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": np.diff(offsets)} | sums
        )


def _expected_counts(batches, parameters):
    """Run the E-step on one partition and yield the results as blocks of one flat vector.

    The backward pass needs no emission probabilities: the evidence about a state from the current
    and all later symbols is the ratio of its posterior to its predicted probability.
    """
    model = Parameters(*(param.astype(np.float32) for param in parameters.value))
    initial, transition, emission = (np.zeros(param.shape) for param in model)
    score = np.zeros(1)
    transition_transposed = np.ascontiguousarray(model.transition.T)
    for chunk in split_batches(batches, "symbols"):
        symbols, offsets = unpack_binary_column(chunk["symbols"], np.uint16)
        segment_counts = -(-np.diff(offsets) // TRAINING_RUN)
        segment_starts = (
            np.repeat(offsets[:-1], segment_counts)
            + concat_ranges(0, segment_counts) * TRAINING_RUN
        )
        packed = _PackedSequences(symbols, np.append(segment_starts, len(symbols)))
        alphas, scales = zip(*_forward(packed, model), strict=True)
        score += np.log10(np.concatenate(scales)).sum(dtype=np.float64)
        chunk_emission = np.zeros_like(model.emission)
        next_posterior = alphas[-1][:0]
        for step, alpha in zip(reversed(packed.steps), reversed(alphas), strict=True):
            # Update alpha to the posterior in place. Segments ending at this step need no update.
            active_alpha = alpha[: len(next_posterior)]
            ratio = active_alpha.dot(model.transition)
            np.divide(next_posterior, ratio, out=ratio)
            transition += active_alpha.T.dot(ratio)
            active_alpha *= ratio.dot(transition_transposed)
            _add_rows(chunk_emission, packed.symbols[step], alpha)
            next_posterior = alpha
        initial += next_posterior.sum(axis=0)
        emission += chunk_emission
    if initial.any():
        flat_counts = np.concatenate(
            [initial, transition * model.transition, emission, score], axis=None
        )
        block_offsets = np.append(
            np.arange(0, len(flat_counts), _COUNT_BLOCK_SIZE), len(flat_counts)
        )
        blocks = pack_binary_column(flat_counts.astype(np.float32), block_offsets)
        yield pa.record_batch({"block": np.arange(len(blocks)), "counts": blocks})


def _add_rows(totals: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add ``values`` into the given ``rows`` of ``totals`` in place.

    Flat indices use the fast path of ``np.add.at``. A complex view adds two columns at once.
    """
    if totals.shape[1] % 2 == 0:
        totals = totals.view(np.complex64)
        values = values.view(np.complex64)
    flat_idx = np.add.outer(np.arange(totals.shape[1]), rows * totals.shape[1])
    np.add.at(totals.ravel(), flat_idx.ravel(), values.T.ravel())


def _sum_blocks(batches):
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        values, offsets = unpack_binary_column(batch["counts"], np.float32)
        for block_id, counts in zip(
            batch["block"].tolist(), np.split(values, offsets[1:-1])
        ):
            sums[block_id] = sums.get(block_id, 0) + counts.astype(np.float64)
    for block_id, counts in sums.items():
        yield pa.record_batch({"block": [block_id], "counts": [counts.tobytes()]})
