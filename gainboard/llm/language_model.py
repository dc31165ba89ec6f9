"""Text scoring with a Katz backoff n-gram model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words plus one end token. Let c be the counts in the training
texts, d their Good-Turing discounts and h' the context h without its first token:

    P(w | h) = d(c(h w)) * c(h w) / c(h)    if c(h w) > 0
               backoff(h) * P(w | h')       otherwise

The backoff weight redistributes exactly the probability mass freed by discounting to the tokens not seen
after h. A context whose counts are all too large to be discounted reserves one extra count. The mass freed
from unigrams goes to out-of-vocabulary words, whose number is assumed to be the vocabulary size plus one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    distinct_hashes,
    mix64,
    is_run_start,
    compress_array,
    ranges,
    decompress_array,
)
from gainboard.llm.sharded import (
    Columns,
    Row,
    ShardedTable,
    Sharding,
    exchange_sums,
    read_lookup_results,
    iter_rows,
)
from gainboard.llm.steps import store
from gainboard.llm.text import SLICE_BYTES, TextBatch, iter_text_slices
from gainboard.sources import files

# Counts above this are considered reliable and aren't discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing pseudocount for the unigram baseline.
BASELINE_PRIOR = 0.1
BLOCK_BYTES = 8 << 20

_BYTES_PER_TOKEN = 6
_START, _END = np.uint64(1), np.uint64(2)
_BLOCK_SCHEMA = "doc_ids array<long>, trained binary, lengths binary, vocabulary binary, tokens binary, size long"
_COUNTS = {"count": np.int64}
_CONTEXT_SUM_TYPES = {
    "askers": np.int32,
    "count": np.int64,
    "shorter": np.int64,
    "freed": np.float64,
    "kept": np.float64,
}
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramStatistics:
    """Statistics for one n-gram order: total and distinct counts, discounts by count, and the mass they free."""

    total: int
    distinct: int
    discounts: Sequence[float]
    freed: float

    @classmethod
    def good_turing(
        cls, total: int, distinct: int, count_of_counts: Sequence[int]
    ) -> NgramStatistics:
        """Compute Katz discounts, where `count_of_counts[r]` is the number of n-grams seen r times.

        Discounts outside (0, 1] are replaced with 1.
        """
        counts = np.arange(len(count_of_counts))
        count_of_counts = np.array(count_of_counts, float)
        with np.errstate(divide="ignore", invalid="ignore"):
            cutoff_correction = counts[-1] * count_of_counts[-1] / count_of_counts[1]
            turing_ratios = (
                counts[1:] * count_of_counts[1:] / (counts[:-1] * count_of_counts[:-1])
            )
            discounts = (turing_ratios - cutoff_correction) / (1 - cutoff_correction)
        discounts = np.append(
            np.where((discounts > 0) & (discounts <= 1), discounts, 1), 1
        )
        return cls(
            total,
            distinct,
            discounts.tolist(),
            float((counts * count_of_counts) @ (1 - discounts)),
        )

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts, counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: statistics and counts from order 1, context totals and backoff weights from order 2."""

    statistics: Sequence[NgramStatistics]
    counts: Sequence[ShardedTable]
    contexts: Sequence[ShardedTable]

    def save(self, path: str) -> None:
        """Write the model to a new directory. Unsaved tables last only as long as the Spark application."""
        metadata = {
            "statistics": [asdict(statistics) for statistics in self.statistics]
        }
        for name, tables in {"counts": self.counts, "contexts": self.contexts}.items():
            metadata[name] = [
                table.save(f"{path}/{name}/{i}") for i, table in enumerate(tables)
            ]
        files.write_text_atomic(
            self.counts[0].rows.sparkSession, f"{path}/model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        counts, contexts = (
            [
                ShardedTable.load(spark, f"{path}/{name}/{i}", layout)
                for i, layout in enumerate(metadata[name])
            ]
            for name in ("counts", "contexts")
        )
        return cls(
            [NgramStatistics(**statistics) for statistics in metadata["statistics"]],
            counts,
            contexts,
        )

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score new documents. The output has the same schema as the scores from `fit_and_score`."""
        enriched = blocks = _build_token_blocks(docs, F.lit(False), block_bytes)
        for length, table in enumerate(self.counts, 1):
            enriched = enriched.join(_look_up_counts(table, blocks, length), "block")
        for length, table in enumerate(self.contexts, 2):
            keys_fn = partial(
                _unresolved_context_keys, statistics=self.statistics[:length]
            )
            enriched = enriched.join(
                table.look_up(enriched, keys_fn, f"contexts_{length}"), "block", "left"
            )
        return enriched.mapInArrow(
            partial(_scores, statistics=self.statistics), _SCORE_SCHEMA
        )


def fit_and_score(
    docs: DataFrame,
    training: Column | bool = True,
    order: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model with n-grams of up to `order` tokens on the rows where `training` is true, and score all rows.

    Each scored row has `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training), `score` (the
    text's log10 probability) and `base_score` (its log10 probability under a smoothed unigram baseline).

    An empty text has only the end token. Ids are just passed through, so they may be null, and duplicate
    rows are each counted. Without training rows all scores are 0. A task holds `block_bytes` of text at a
    time. The model's tables are materialized only when it is saved or used to score other documents.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    enriched = blocks = _build_token_blocks(docs, F.lit(training), block_bytes)
    num_tokens = blocks.agg(F.sum("size")).first()[0] or 0
    sharding = Sharding.for_keys(
        num_tokens, per_block=block_bytes // _BYTES_PER_TOKEN + 1
    )
    statistics, counts, contexts = [], [], []
    for length in range(1, order + 1):
        counts.append(
            ShardedTable.of_sums(
                blocks,
                partial(_count_training_ngrams, length=length),
                _COUNTS,
                sharding,
            )
        )
        entries_fn = partial(
            _count_all_ngrams, length=length, as_contexts=length < order
        )
        dtypes = _COUNTS | ({"untrained": np.int32} if length < order else {})
        results = exchange_sums(
            blocks,
            entries_fn,
            dtypes,
            sharding,
            f"counts_{length}",
            _flag_untrained,
            summarize=_summarize_counts,
        )
        statistics.append(_build_ngram_statistics(results))
        enriched = enriched.join(results.drop("summaries"), "block")
        if length > 1:
            entries_fn = partial(_context_sums, statistics=tuple(statistics))
            all_entries_fn = partial(entries_fn, for_all=True)
            contexts.append(
                ShardedTable.of_sums(
                    enriched,
                    all_entries_fn,
                    _CONTEXT_SUM_TYPES,
                    sharding,
                    _backoff_weights,
                )
            )
            results = exchange_sums(
                enriched,
                entries_fn,
                _CONTEXT_SUM_TYPES,
                sharding,
                f"contexts_{length}",
                _backoff_weights,
                asking="askers",
            )
            enriched = enriched.join(results.drop("summaries"), "block", "left")
    scores = enriched.mapInArrow(partial(_scores, statistics=statistics), _SCORE_SCHEMA)
    return KatzModel(statistics, counts, contexts), scores


class _Block:
    """A batch of complete tokenized texts and the lookup results joined to it so far."""

    def __init__(self, row: Row):
        self.row = row
        self.lengths = decompress_array(row["lengths"].as_py(), np.int64)
        self.trained = decompress_array(row["trained"].as_py(), np.bool_)
        self.tokens = decompress_array(row["vocabulary"].as_py(), np.uint64)[
            decompress_array(row["tokens"].as_py(), np.int32)
        ]
        self.in_training = np.repeat(self.trained, self.lengths)
        self._places, self._counts = {}, {}

    def context_keys(self, length: int) -> np.ndarray:
        """Hash the `length - 1` tokens before each token, left-padding each text with start tokens."""
        keys = np.zeros(len(self.tokens), np.uint64)
        for lag in range(1, length):
            lagged_tokens = np.roll(self.tokens, lag)
            lagged_tokens[
                ranges(
                    sizes_to_offsets(self.lengths)[:-1], np.minimum(self.lengths, lag)
                )
            ] = _START
            keys = mix64(keys + lagged_tokens)
        return keys

    def gram_keys(self, length: int) -> np.ndarray:
        return mix64(self.context_keys(length) * GOLDEN_RATIO_64 + self.tokens)

    def counts(self, length: int) -> np.ndarray:
        """Return the training count of the n-gram ending at each token."""
        if length not in self._counts:
            self._counts[length] = self._of_grams(length, "count", np.int64)
        return self._counts[length]

    def _of_grams(self, length: int, column: str, dtype: type) -> np.ndarray:
        if length not in self._places:
            self._places[length] = distinct_hashes(self.gram_keys(length))[1]
        return read_lookup_results(self.row[f"counts_{length}"], column, dtype)[
            self._places[length]
        ]

    def context_counts(self, length: int) -> np.ndarray:
        """Return the training count of each token's context, the (n-1)-gram ending at the previous token."""
        counts = np.roll(self.counts(length - 1), 1)
        # The start context has the same count as the end token, which is always the block's last token.
        counts[sizes_to_offsets(self.lengths)[:-1]] = self.counts(1)[-1]
        return counts

    def is_open(self, statistics: Sequence[NgramStatistics]) -> np.ndarray:
        """Return a mask of tokens whose context requires a lookup.

        A discounted n-gram needs no lookup, because its context cannot have reserved an extra count.
        """
        length = len(statistics)
        return (statistics[-1].discount(self.counts(length)) == 1) & (
            self.context_counts(length) > 0
        )

    def may_be_open(self, statistics: Sequence[NgramStatistics]) -> np.ndarray:
        """Return a mask of tokens whose context any block might look up: it either precedes a token in a
        non-training text or is frequent enough to have an undiscounted n-gram.
        """
        length = len(statistics)
        min_undiscounted_count = statistics[-1].discounts.index(1, 1)
        in_held_out = np.roll(self._of_grams(length - 1, "untrained", np.bool_), 1)
        in_held_out[sizes_to_offsets(self.lengths)[:-1]] = True
        return in_held_out | (self.context_counts(length) >= min_undiscounted_count)

    def contexts(
        self, statistics: Sequence[NgramStatistics]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context total and backoff weight. The weight is valid only for unseen n-grams."""
        length = len(statistics)
        stats = statistics[-1]
        size = len(self.tokens)
        if length == 1:
            total = stats.total + (stats.freed == 0)
            return np.broadcast_to(total, size), np.broadcast_to(
                (stats.freed or 1) / total / (stats.distinct + 1), size
            )
        totals = np.maximum(self.context_counts(length), 1)
        weights = np.ones(size)
        if len(requested := np.flatnonzero(self.is_open(statistics))):
            results = self.row[f"contexts_{length}"]
            inverse = distinct_hashes(self.context_keys(length)[requested])[1]
            totals[requested] = read_lookup_results(results, "total", np.int64)[inverse]
            weights[requested] = read_lookup_results(results, "backoff", np.float64)[
                inverse
            ]
        return totals, weights

    def probabilities(self, statistics: Sequence[NgramStatistics]) -> np.ndarray:
        """Return each token's probability under the model of order `len(statistics)`."""
        *lower_order_stats, stats = statistics
        lower_order_probs = (
            self.probabilities(lower_order_stats) if lower_order_stats else 1
        )
        counts, (totals, weights) = self.counts(len(statistics)), self.contexts(
            statistics
        )
        return np.where(
            counts > 0,
            stats.discount(counts) * counts / totals,
            lower_order_probs * weights,
        )


def _distinct_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[is_run_start(keys)]


def _build_token_blocks(
    docs: DataFrame, training: Column, block_bytes: int
) -> DataFrame:
    rows = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.nvl(training, F.lit(False)).alias("trained"),
    )
    blocks = rows.mapInArrow(partial(_tokenize, block_bytes=block_bytes), _BLOCK_SCHEMA)
    return store(blocks.withColumn("block", F.monotonically_increasing_id()))


def _tokenize(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], min(block_bytes, SLICE_BYTES)):
            texts = TextBatch(pc.ascii_lower(batch["text"][row_slice]))
            tokens = np.insert(texts.word_hashes, texts.word_bounds[1:], _END)
            is_training = batch["trained"][row_slice].to_numpy(zero_copy_only=False)
            buffer.append(
                (
                    batch["doc_id"][row_slice].to_pylist(),
                    is_training,
                    texts.word_counts + 1,
                    tokens,
                )
            )
            # Assume a minimum size per token, so a block's token count is bounded even with very short words.
            buffered_bytes += max(len(texts.data), _BYTES_PER_TOKEN * len(tokens))
            if buffered_bytes >= block_bytes:
                yield _build_block_row(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_block_row(buffer)


def _build_block_row(parts: Sequence[tuple]) -> pa.RecordBatch:
    ids, *arrays = zip(*parts, strict=True)
    is_training, lengths, tokens = map(np.concatenate, arrays)
    vocabulary, inverse = distinct_hashes(tokens)
    # Assign the smallest ids to the most frequent tokens for better compression.
    frequency_order = np.argsort(-np.bincount(inverse), kind="stable")
    return pa.record_batch(
        {
            "doc_ids": pa.array([list(chain.from_iterable(ids))], pa.list_(pa.int64())),
            "trained": [compress_array(is_training)],
            "lengths": [compress_array(lengths)],
            "vocabulary": [compress_array(vocabulary[frequency_order])],
            "tokens": [
                compress_array(np.argsort(frequency_order).astype(np.int32)[inverse])
            ],
            "size": [len(tokens)],
        }
    )


def _look_up_counts(table: ShardedTable, blocks: DataFrame, length: int) -> DataFrame:
    return table.look_up(
        blocks,
        lambda row: _distinct_keys(_Block(row).gram_keys(length)),
        f"counts_{length}",
    )


def _unresolved_context_keys(
    row: Row, statistics: Sequence[NgramStatistics]
) -> np.ndarray:
    block = _Block(row)
    return _distinct_keys(
        block.context_keys(len(statistics))[block.is_open(statistics)]
    )


def _count_training_ngrams(row: Row, length: int) -> tuple[np.ndarray, Columns]:
    block = _Block(row)
    keys, counts = np.unique(
        block.gram_keys(length)[block.in_training], return_counts=True
    )
    return keys, {"count": counts}


def _count_all_ngrams(
    row: Row, length: int, as_contexts: bool
) -> tuple[np.ndarray, Columns]:
    """Like `_count_training_ngrams`, but return training counts for the n-grams of all texts. If `as_contexts`
    is set, also flag those that occur in a non-training text as `untrained`.
    """
    block = _Block(row)
    keys, inverse = distinct_hashes(block.gram_keys(length))
    columns = {"count": np.bincount(inverse[block.in_training], minlength=len(keys))}
    if as_contexts:
        columns["untrained"] = np.zeros(len(keys), np.int32)
        columns["untrained"][inverse[~block.in_training]] = 1
    return keys, columns


def _flag_untrained(sums: Columns) -> Columns:
    return {
        name: values > 0 if name == "untrained" else values
        for name, values in sums.items()
    }


def _summarize_counts(sums: Columns) -> list[int]:
    """Return the total count, the number of distinct n-grams and a histogram of the small counts."""
    counts = sums["count"][sums["count"] > 0]
    max_count = MAX_DISCOUNTED_COUNT + 1
    return [
        counts.sum(),
        len(counts),
        *np.bincount(counts[counts <= max_count], minlength=max_count + 1),
    ]


def _build_ngram_statistics(results: DataFrame) -> NgramStatistics:
    sums = [f"nvl(sum(figures[{i}]), 0)" for i in range(MAX_DISCOUNTED_COUNT + 4)]
    total, distinct, *count_of_counts = (
        results.selectExpr("explode(summaries) AS figures").selectExpr(*sums).first()
    )
    return NgramStatistics.good_turing(total, distinct, count_of_counts)


def _context_sums(
    row: Row, statistics: Sequence[NgramStatistics], for_all: bool = False
) -> tuple[np.ndarray, Columns]:
    """Compute a block's partial aggregates for each context.

    `freed` is the mass freed by discounting. `kept` is the sum of the discounted lower-order counts of the
    tokens seen after the context; each of an n-gram's c occurrences contributes 1/c of its term.

    For the contexts it requests, the block also emits the context count and the lower-order context total.
    It requests the contexts that need a lookup or, if `for_all` is set, all contexts in its training texts.
    Contexts that no block can request are omitted.
    """
    block, length = _Block(row), len(statistics)
    is_training = (
        block.in_training
        if for_all
        else block.in_training & block.may_be_open(statistics)
    )
    is_requested = is_training if for_all else block.is_open(statistics)
    is_emitted = is_training | is_requested
    keys, inverse = distinct_hashes(block.context_keys(length)[is_emitted])
    sums = {
        name: np.zeros(len(keys), dtype) for name, dtype in _CONTEXT_SUM_TYPES.items()
    }
    requested_idx = inverse[is_requested[is_emitted]]
    training_idx = inverse[is_training[is_emitted]]
    sums["askers"][requested_idx] = 1
    sums["count"][requested_idx] = block.context_counts(length)[is_requested]
    sums["shorter"][requested_idx] = block.contexts(statistics[:-1])[0][is_requested]
    counts = block.counts(length)[is_training]
    lower_order_counts = block.counts(length - 1)[is_training]
    np.add.at(sums["freed"], training_idx, 1 - statistics[-1].discount(counts))
    np.add.at(
        sums["kept"],
        training_idx,
        statistics[-2].discount(lower_order_counts) * lower_order_counts / counts,
    )
    return keys, sums


def _backoff_weights(sums: Columns) -> Columns:
    """Compute each context's total and backoff weight. Contexts that no block requested get a weight of 0.

    Every requesting block sends the same count and lower-order total, so dividing the sums by `askers`
    recovers them.
    """
    requested = np.flatnonzero(sums["askers"])
    reserved = sums["freed"] == 0
    totals = sums["count"] // np.maximum(sums["askers"], 1) + reserved
    weights = np.zeros(len(reserved))
    seen_mass = sums["kept"][requested] / (
        sums["shorter"][requested] // sums["askers"][requested]
    )
    weights[requested] = (
        (sums["freed"] + reserved)[requested] / totals[requested] / (1 - seen_mass)
    )
    return {"total": totals, "backoff": weights}


def _scores(
    batches: Iterator[pa.RecordBatch], statistics: Sequence[NgramStatistics]
) -> Iterator[pa.RecordBatch]:
    smoothed_total = statistics[0].total + BASELINE_PRIOR * (statistics[0].distinct + 1)
    for block in map(_Block, iter_rows(batches)):
        sum_per_text = partial(
            np.add.reduceat, indices=sizes_to_offsets(block.lengths)[:-1]
        )
        counts = block.counts(1)
        yield pa.record_batch(
            {
                "doc_id": block.row["doc_ids"].values,
                "trained": block.trained,
                "n_tokens": block.lengths,
                "n_known": sum_per_text(counts > 0),
                "base_score": sum_per_text(
                    np.log10((counts + BASELINE_PRIOR) / smoothed_total)
                ),
                "score": sum_per_text(np.log10(block.probabilities(statistics))),
            }
        )
