"""Pack documents into fixed-length training sequences, grouping each with its lexical nearest neighbours.

The BM25 index is sharded by document. Each pass broadcasts a few thousand seeds to all shards and merges the
top unused documents from each shard into one candidate list per seed. Sequences consume their lists in turn,
which resolves conflicts. A sequence that exhausts its list searches again in the next pass, so the search is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gainboard.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    is_run_start,
    offsets_to_parent_indices,
    compress_array,
    ranges,
    decompress_array,
)
from gainboard.llm.steps import (
    collect,
    release_transfers,
    broadcast_with_class,
    store,
    aggregate_text_counters,
)
from gainboard.llm.text import TextBatch, iter_text_slices
from gainboard.llm.tokens import BytePairEncoder

# BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
# Number of hash buckets used to count document frequencies.
TERM_SLOTS = 1 << 20
# Minimum size counted per document, so a shard's byte budget also bounds its document count.
_MIN_BYTES = 1024
# Batch limits: neighbours per pass, seeds per scoring block, and pieces per stored table.
_PASS_NEIGHBOURS = 1 << 22
_BLOCK_SEEDS = 512
_PIECES_PER_TABLE = 1 << 17
# Approximate total text size of the seeds whose terms are collected and broadcast in one request.
_REQUEST_BYTES = 32 << 20
# Number of shards' worth of documents that a task sorts by vocabulary before indexing.
_SHARDS_PER_SORT = 16
# Vocabulary clustering: frequent terms used as features, initial cluster count, and cosine threshold for merging.
_NUM_MARKER_TERMS = 256
_NUM_VOCABULARY_CLUSTERS = 24
_VOCABULARY_SIMILARITY_THRESHOLD = 0.8
# A term shared by more than this fraction of query-document pairs is cheaper to score by matmul than by postings.
_DENSE_SHARE = 1 / 60
# Expand postings into about this many matches at a time, so the arrays fit in the CPU cache.
_CACHED_POSTINGS = 1 << 18
# Maximum number of seed-document scores that a task holds in memory.
_MAX_SCORED_PAIRS = 3 << 20
# Extra candidates a task returns beyond its expected share, as a multiple of sqrt(neighbours per seed).
_SPARE_NEIGHBOURS = 3

_ENCODED_SCHEMA = """doc_id long, identity long, copies long, room long, doc_tokens long, marks binary,
              ids binary, terms binary, repeats binary"""
_CANDIDATE_LISTS_SCHEMA = "first long, sizes binary, numbers binary, places binary"
_PLACEMENT_COLUMNS = ["row", "start", "length", "sequence_id", "offset", "instance"]


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    shard_bytes: int = 3 << 20,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces that fill sequences of `window` tokens.

    Each sequence starts with a seed document, followed by unused documents from the whole corpus, ranked by
    BM25 score against the seed's full text. A document that overflows is split, and its remainder seeds another
    sequence. Incomplete sequences are repacked in the same way, so only the final one needs padding.
    Each task indexes about `shard_bytes` of text at a time, which does not affect the choice of neighbours.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id` (with the seed's shard in the upper 32 bits), `offset` (in the sequence), `instance`, and
    `ids` as little-endian unsigned 32-bit integers.

    Every row is packed; an empty text yields only `end_id`. Document ids may be null or duplicated: `instance`
    distinguishes the rows, and duplicate rows share a sequence only if no other unused documents remain.
    Ties are broken by the smaller document id.
    """
    if window < 1:
        raise ValueError(f"the window must hold at least one id, not {window}")
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64("doc_id", "text").alias("identity"),
    )
    # Deduplicate rows so that each is encoded and indexed only once.
    rows = rows.groupBy("doc_id", "identity").agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )
    encoder, dtype = _broadcast_encoder(spark, tokenizer_path)
    corpus = broadcast_with_class(
        spark,
        _CorpusStatistics.of(
            aggregate_text_counters(docs, TERM_SLOTS + 2, _accumulate_term_counts)
        ),
    )
    encode = partial(_encode_documents, encoder=encoder, corpus=corpus, end_id=end_id)
    encoded_df = rows.mapInArrow(encode, _ENCODED_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )
    # Use zstd: the default codec only compresses repeated runs, which are rare in token ids and terms.
    encoded_df = store(encoded_df, compression="zstd")

    packer = _Packer(_collect_document_metadata(encoded_df), window, shard_bytes)
    by_row = spark.sparkContext.broadcast(
        (np.sort(packer.rows), np.argsort(packer.rows).astype(np.uint32))
    )
    search = _CandidateSearch(
        encoded_df, packer.rows, packer.room, by_row, corpus, shard_bytes
    )

    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        offsets, values = from_binary_array(ids, dtype)
        return to_binary_array(offsets, values.astype("<u4"))

    piece_dfs = map(
        spark.createDataFrame, _iter_piece_tables(packer.pieces(search.neighbours))
    )
    empty_df = spark.range(0).select(
        *(F.col("id").alias(name) for name in _PLACEMENT_COLUMNS)
    )
    exploded = F.inline(F.arrays_zip(*_PLACEMENT_COLUMNS))
    placements_df = reduce(
        DataFrame.union, (store(df.select(exploded)) for df in piece_dfs), empty_df
    )
    piece_ids = F.expr(
        f"substring(ids, int(start * {dtype.itemsize} + 1), int(length * {dtype.itemsize}))"
    )
    ids = F.arrow_udf(cast_to_uint32, "binary")(piece_ids).alias("ids")
    return placements_df.join(encoded_df, "row").select(
        "doc_id", "start", "length", "doc_tokens", *_PLACEMENT_COLUMNS[3:], ids
    )


def assemble_sequences(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `length`, `doc_ids` and zero-padded `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids_expr = f"rpad(aggregate(pieces.ids, X'', (ids, piece) -> concat(ids, piece)), {4 * window}, X'00') AS ids"
    return sequences_df.selectExpr(
        "sequence_id", "length", "pieces.doc_id AS doc_ids", ids_expr
    )


class _QueryIndex:
    """Inverted index from terms to queries, with one posting list per term and block of consecutive queries.

    `block_sizes` gives the number of queries per block. Query i has distinct terms `terms[offsets[i]:offsets[i + 1]]`.
    """

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, block_sizes: list[int]):
        self.count = len(offsets) - 1
        self.widths = np.array(block_sizes)
        block_offsets = sizes_to_offsets(block_sizes)
        self.blocks, self.dtype = [
            slice(*bounds) for bounds in pairwise(block_offsets.tolist())
        ], np.min_scalar_type(self.count)
        terms, query_ids = _sorted_pairs(terms, offsets_to_parent_indices(offsets))
        block_ids = offsets_to_parent_indices(block_offsets).astype(self.dtype)[
            query_ids
        ]
        starts = np.flatnonzero(is_run_start(terms) | is_run_start(block_ids))
        self.lists = to_binary_array(
            np.append(starts, len(terms)), query_ids.astype(self.dtype)
        )
        self.sizes = np.diff(starts, append=len(terms))
        self.block_of = block_ids[starts]
        self.firsts = np.flatnonzero(is_run_start(terms[starts]))
        self.terms, self.n_lists = terms[starts[self.firsts]], np.diff(
            self.firsts, append=len(starts)
        )

        # Posting lists dense enough for matrix multiplication are also stored as bitmaps.
        self.shares = self.sizes / self.widths[self.block_of]
        is_dense = self.shares > _DENSE_SHARE
        self._bit_rows = np.cumsum(is_dense) - 1
        self._bits = np.zeros((is_dense.sum(), -(-max(block_sizes) // 8)), np.uint8)
        bit_positions = ranges(0, self.widths)[
            query_ids[np.repeat(is_dense, self.sizes)]
        ]
        byte_indices = np.repeat(
            self._bit_rows[is_dense] * self._bits.shape[1], self.sizes[is_dense]
        ) + (bit_positions >> 3)
        np.add.at(
            self._bits.reshape(-1),
            byte_indices,
            (0x80 >> (bit_positions & 7)).astype(np.uint8),
        )

    def matrix(self, lists: np.ndarray, block: int) -> np.ndarray:
        """Return an indicator matrix for one block, with a row per given dense list and a column per query."""
        return np.unpackbits(
            self._bits[self._bit_rows[lists]], axis=1, count=self.widths[block]
        ).astype(float)


class InvertedIndex:
    """BM25-weighted postings for one shard. Document i has distinct terms `terms[offsets[i]:offsets[i + 1]]`."""

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        repeats: np.ndarray,
        idf: np.ndarray,
        avg_doc_length: float,
    ):
        self.count = len(offsets) - 1
        self.owners = offsets_to_parent_indices(offsets)
        length_norm = K1 * (
            1 - B + B * np.bincount(self.owners, repeats, self.count) / avg_doc_length
        )
        self.weights = idf * repeats * (K1 + 1) / (repeats + length_norm[self.owners])
        # Postings stay in document order, and each stores the index of its term in `self.terms`.
        terms, order = _sorted_pairs(terms, np.arange(len(terms)))
        starts = np.flatnonzero(is_run_start(terms))
        self.terms = terms[starts]
        self.sizes = np.diff(starts, append=len(terms))
        self.places = np.empty(len(terms), np.int32)
        self.places[order] = np.repeat(
            np.arange(len(starts), dtype=np.int32), self.sizes
        )

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of document `seed` as the query."""
        terms = self.terms[self.places[self.owners == seed]]
        return self.search(_QueryIndex(np.array([0, len(terms)]), terms, [1]))[0]

    def search(self, queries: _QueryIndex) -> np.ndarray:
        """Return a matrix of BM25 scores with a row per query and a column per document."""
        query_term_indices = np.searchsorted(queries.terms, self.terms)
        term_indices = np.flatnonzero(query_term_indices < len(queries.terms))
        term_indices = term_indices[
            queries.terms[query_term_indices[term_indices]] == self.terms[term_indices]
        ]
        n_lists = queries.n_lists[query_term_indices[term_indices]]
        lists = ranges(queries.firsts[query_term_indices[term_indices]], n_lists)
        term_indices = np.repeat(term_indices, n_lists)
        is_dense = (
            queries.shares[lists] * (self.sizes[term_indices] / self.count)
            > _DENSE_SHARE
        )
        scores = self._multiply(queries, lists[is_dense], term_indices[is_dense])
        self._add_postings(scores, queries, lists[~is_dense], term_indices[~is_dense])
        return scores.T

    def _multiply(
        self, queries: _QueryIndex, lists: np.ndarray, term_indices: np.ndarray
    ) -> np.ndarray:
        """Return document-by-query scores for the given dense terms, restricted to the queries in their `lists`."""
        dense_terms = np.unique(term_indices)
        term_rows = np.full(len(self.terms), -1, np.int32)
        term_rows[dense_terms] = np.arange(len(dense_terms))
        posting_rows = term_rows.take(self.places)
        postings = np.flatnonzero(posting_rows >= 0)
        weights = np.zeros((len(dense_terms), self.count))
        weights[posting_rows[postings], self.owners[postings]] = self.weights[postings]
        scores = np.empty((self.count, queries.count))
        block_ids = queries.block_of[lists]
        for block_id, block in enumerate(queries.blocks):
            in_block = block_ids == block_id
            if in_block.any():
                np.matmul(
                    weights[term_rows[term_indices[in_block]]].T,
                    queries.matrix(lists[in_block], block_id),
                    out=scores[:, block],
                )
            else:
                scores[:, block] = 0
        return scores

    def _add_postings(
        self,
        scores: np.ndarray,
        queries: _QueryIndex,
        lists: np.ndarray,
        term_indices: np.ndarray,
    ) -> None:
        """Add the weights of the given sparse terms to the scores of the queries in their `lists`, in place."""
        offsets, query_ids = from_binary_array(queries.lists.take(lists), queries.dtype)
        offsets = offsets[
            sizes_to_offsets(np.bincount(term_indices, minlength=len(self.terms)))
        ]
        queries_by_term = to_binary_array(offsets, query_ids)
        sizes = np.diff(offsets).take(self.places)
        postings = np.flatnonzero(sizes > 0)
        posting_terms = pa.array(self.places[postings])
        sizes = sizes[postings]
        weights = self.weights[postings]
        doc_offsets = np.append(
            np.flatnonzero(is_run_start(self.owners[postings])), len(postings)
        )
        documents = self.owners[postings[doc_offsets[:-1]]].tolist()
        match_offsets = sizes_to_offsets(sizes)[doc_offsets]
        # Copy whole lists and sum them per document to avoid computing an output index for every match.
        for chunk in _slice_by_size(np.diff(match_offsets), _CACHED_POSTINGS):
            posting_slice = slice(doc_offsets[chunk.start], doc_offsets[chunk.stop])
            query_ids = from_binary_array(
                queries_by_term.take(posting_terms[posting_slice]), queries.dtype
            )[1]
            match_weights = np.repeat(weights[posting_slice], sizes[posting_slice])
            chunk_offsets = (
                match_offsets[chunk.start : chunk.stop + 1] - match_offsets[chunk.start]
            ).tolist()
            for document, (start, end) in zip(
                documents[chunk], pairwise(chunk_offsets), strict=True
            ):
                scores[document] += np.bincount(
                    query_ids[start:end], match_weights[start:end], queries.count
                )


def _sorted_pairs(
    keys: np.ndarray, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort 32-bit keys and their associated numbers by key, then by number."""
    packed = keys.astype(np.uint64) << 32
    packed |= numbers.view(np.uint64)
    packed.sort()
    return (packed >> 32).astype(np.uint32), packed.astype(np.int32)


@dataclass(frozen=True)
class _CorpusStatistics:
    """Corpus-wide statistics broadcast to all shards (under 5 MB)."""

    rarity: np.ndarray
    mean_words: float
    commonest: np.ndarray

    @classmethod
    def of(cls, tally: np.ndarray) -> _CorpusStatistics:
        doc_freqs, (n_docs, n_words) = np.split(tally, [TERM_SLOTS])
        idf = np.log1p((np.maximum(n_docs - doc_freqs, 0) + 0.5) / (doc_freqs + 0.5))
        marker_slots = np.sort(np.argsort(doc_freqs)[-_NUM_MARKER_TERMS:]).astype(
            np.uint32
        )
        return cls(
            idf.astype(np.float32), max(n_words, 1) / max(n_docs, 1), marker_slots
        )

    def index(self, shard: pa.RecordBatch) -> InvertedIndex:
        offsets, terms = from_binary_array(shard["terms"], np.uint32)
        term_freqs = from_binary_array(shard["repeats"], np.uint16)[1].astype(float)
        return InvertedIndex(
            offsets,
            terms,
            term_freqs,
            self.rarity[terms & TERM_SLOTS - 1],
            self.mean_words,
        )

    def marks(self, bags: _BagsOfWords) -> pa.Array:
        """Return a bitmap per text indicating which of the most frequent terms it contains."""
        slots = bags.terms & TERM_SLOTS - 1
        marker_indices = np.flatnonzero(np.isin(slots, self.commonest, kind="table"))
        has_marker = np.zeros((len(bags.room), _NUM_MARKER_TERMS), bool)
        has_marker[
            offsets_to_parent_indices(bags.bounds)[marker_indices],
            np.searchsorted(self.commonest, slots[marker_indices]),
        ] = True
        return to_binary_array(
            np.arange(len(has_marker) + 1) * _NUM_MARKER_TERMS // 8,
            np.packbits(has_marker),
        )


class _BagsOfWords:
    """Each text's distinct terms, term frequencies, and the bytes it counts towards a shard's size."""

    def __init__(self, column: pa.Array):
        texts = TextBatch(pc.ascii_lower(column))
        terms = (texts.word_hashes >> 32).view(np.int64)
        doc_term_keys, self.repeats = np.unique(
            texts.word_owners << 32 | terms, return_counts=True
        )
        self.terms = doc_term_keys.astype(np.uint32)
        self.bounds = np.searchsorted(doc_term_keys, np.arange(texts.count + 1) << 32)
        self.room = np.maximum(np.diff(texts.bounds), _MIN_BYTES)


def _accumulate_term_counts(tally: np.ndarray, column: pa.Array) -> None:
    bags = _BagsOfWords(column)
    np.add.at(tally, bags.terms & TERM_SLOTS - 1, 1)
    tally[-2:] += len(column), bags.repeats.sum()


def _broadcast_encoder(
    spark: SparkSession, path: str | None
) -> tuple[Broadcast, np.dtype]:
    """Return the broadcast encoder and its token dtype. Workers reuse the encoder and its word cache across tasks."""
    tokenizer = BytePairEncoder(path)
    return broadcast_with_class(spark, tokenizer), np.dtype(tokenizer.dtype)


def _slice_by_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Split items into contiguous slices whose sizes, excluding the last item, sum to less than `total`."""
    starts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // total))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def _collect_document_metadata(encoded_df: DataFrame) -> dict[str, np.ndarray]:
    """Collect the metadata needed for packing, sorted by document id. This order defines the document indices."""
    columns = ["row", "doc_tokens", "room", "copies"]
    batches = (
        encoded_df.orderBy(F.asc_nulls_last("doc_id"), "identity")
        .select(columns)
        .toArrow()
        .to_batches()
    )
    return {
        name: np.concatenate(
            [np.zeros(0, np.int64), *(batch[name] for batch in batches)]
        )
        for name in columns
    }


def _iter_piece_tables(pieces: Iterator[tuple]) -> Iterator[pa.Table]:
    """Yield tables of up to `_PIECES_PER_TABLE` pieces.

    List columns avoid keeping an object per piece in Python or in the query plan.
    """
    while len(
        chunk := np.fromiter(
            islice(pieces, _PIECES_PER_TABLE), (np.int64, len(_PLACEMENT_COLUMNS))
        )
    ):
        offsets = np.append(np.arange(0, len(chunk), 4096), len(chunk))
        yield pa.table(
            [to_list_array(offsets, column.copy()) for column in chunk.T],
            _PLACEMENT_COLUMNS,
        )


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    corpus: Broadcast,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Compute the token ids and BM25 terms of each document."""
    for batch in batches:
        for rows in (batch[chunk] for chunk in iter_text_slices(batch["text"])):
            bags = _BagsOfWords(rows["text"])
            id_offsets, ids = encoder.value.encode(rows["text"])
            terminated_ids = np.insert(ids, id_offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "identity": rows["identity"],
                    "copies": rows["copies"],
                    "room": bags.room,
                    "doc_tokens": np.diff(id_offsets).astype(np.int64) + 1,
                    "marks": corpus.value.marks(bags),
                    "ids": to_binary_array(
                        id_offsets + np.arange(len(id_offsets)), terminated_ids
                    ),
                    "terms": to_binary_array(bags.bounds, bags.terms),
                    # Clipping term frequencies to uint16 is safe because BM25 has saturated by then.
                    "repeats": to_binary_array(
                        bags.bounds, np.minimum(bags.repeats, 0xFFFF).astype(np.uint16)
                    ),
                }
            )


class _CandidateSearch:
    """Distributed search that scores seeds against all unused documents.

    `rows` and `room` hold each document's row id and byte size. `by_row` maps sorted row ids to document indices.
    """

    def __init__(
        self,
        encoded_df: DataFrame,
        rows: np.ndarray,
        room: np.ndarray,
        by_row: Broadcast,
        corpus: Broadcast,
        shard_bytes: int,
    ):
        self._spark = encoded_df.sparkSession
        self._rows = rows
        self._room = room
        self._by_row = by_row
        self._shard_bytes = shard_bytes
        self._rank = partial(
            _rank, by_row=by_row, corpus=corpus, shard_bytes=shard_bytes
        )
        self._all_terms = encoded_df.select("row", "room", "marks", "terms", "repeats")
        self._read(self._all_terms, np.ones(len(rows), bool))

    def _read(self, terms: DataFrame, included: np.ndarray) -> None:
        """Use `terms` for subsequent searches. `included` is a mask of the documents it contains."""
        self._terms, self._listed = terms, included
        # Each task returns a list for every seed, so coalesce to the number of tasks that can run concurrently.
        self._searched = terms.coalesce(self._spark.sparkContext.defaultParallelism)
        max_share_df = (
            self._searched.groupBy(F.spark_partition_id())
            .count()
            .select(F.max("count") / F.sum("count"))
        )
        self._largest_share = max_share_df.first()[0]

    def _narrow(self, required: np.ndarray) -> None:
        """Materialize only the `required` documents once most of the scanned data has already been packed."""
        if (required & ~self._listed).any():
            self._read(self._all_terms, np.ones(len(required), bool))
        prunable_bytes = self._room[self._listed & ~required].sum()
        if prunable_bytes > max(
            2 * self._room[required].sum(), _SHARDS_PER_SORT * self._shard_bytes
        ):
            by_row = self._by_row
            required_bitmap = np.packbits(required)

            def filter_required(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in _filter_unused_rows(
                    batches, by_row, np.unpackbits(required_bitmap).view(bool)
                ):
                    yield batch.drop_columns("number")

            self._read(
                store(
                    self._terms.mapInArrow(filter_required, self._terms.schema),
                    compression="zstd",
                ),
                required,
            )

    def neighbours(
        self, seeds: list[int], unused: np.ndarray, k: int
    ) -> dict[int, np.ndarray]:
        """Return the top `k` unused documents for each seed, best first."""
        seeds, k, candidates = np.unique(seeds), min(k, np.count_nonzero(unused)), {}
        required = unused.copy()
        required[seeds] = True
        self._narrow(required)
        # Documents are hash-partitioned, so a task rarely holds much more than its share of the top k.
        k_per_task = min(
            k, int(k * self._largest_share + _SPARE_NEIGHBOURS * k**0.5) + 1
        )
        for chunk in _slice_by_size(self._room[seeds], _REQUEST_BYTES):
            candidates |= self._ask(seeds[chunk].tolist(), unused, k, k_per_task)
            if retry_seeds := [
                seed for seed in seeds[chunk].tolist() if len(candidates[seed]) < k
            ]:
                candidates |= self._ask(retry_seeds, unused, k, k)
        return candidates

    def _ask(
        self, seeds: list[int], unused: np.ndarray, k: int, k_per_task: int
    ) -> dict[int, np.ndarray]:
        """Merge each task's top `k_per_task` documents per seed, returning only the prefix known to be exact."""
        seeds, request = self._request(seeds, unused)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _merge_candidate_lists(batches, k)

        rank_partition = partial(self._rank, request=request, count=k_per_task)
        ranked_df = self._searched.mapInArrow(
            rank_partition, "first long, seeds long, cut boolean, ranks binary"
        )
        merged = collect(
            ranked_df.groupBy("first").applyInArrow(merge, _CANDIDATE_LISTS_SCHEMA)
        )
        request.destroy()
        release_transfers(self._spark)
        return {
            seeds[i]: candidates
            for block in merged
            for i, candidates in enumerate(_unpack_candidate_lists(block), block.first)
        }

    def _request(
        self, seeds: list[int], unused: np.ndarray
    ) -> tuple[list[int], Broadcast]:
        """Return the seeds ordered by vocabulary cluster, and a broadcast of their term blocks and the unused mask."""
        seeds_df = self._spark.createDataFrame(
            pa.table({"row": self._rows[seeds], "seed": np.array(seeds)})
        )
        seed_terms_df = self._terms.join(F.broadcast(seeds_df), "row").select(
            "seed", "marks", "terms"
        )
        seeds, marks, terms = zip(*sorted(seed_terms_df.collect()), strict=True)
        clusters = _cluster_by_vocabulary(
            pa.array(marks, pa.binary()), self._room[list(seeds)]
        )
        blocks = [
            block
            for cluster in clusters
            for block in np.array_split(cluster, -(-len(cluster) // _BLOCK_SEEDS))
        ]
        request = [[terms[i] for i in block] for block in blocks], np.packbits(unused)
        return [
            seeds[i] for block in blocks for i in block
        ], self._spark.sparkContext.broadcast(request)


def _rank(
    batches: Iterator[pa.RecordBatch],
    request: Broadcast,
    count: int,
    by_row: Broadcast,
    corpus: Broadcast,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield this task's top `count` rank keys per seed, one row per seed block. `cut` flags truncated results."""
    blocks, unused_bitmap = request.value
    terms = pa.array(chain.from_iterable(blocks), pa.binary())
    queries = _QueryIndex(*from_binary_array(terms, np.uint32), [*map(len, blocks)])
    top_keys, n_scored = [np.zeros((len(block), 0), np.int64) for block in blocks], 0
    unused_batches = _filter_unused_rows(
        batches, by_row, np.unpackbits(unused_bitmap).view(bool)
    )
    for shard in _build_shards(
        unused_batches, shard_bytes, max(_MAX_SCORED_PAIRS // queries.count, 1)
    ):
        scores, tiebreakers = (
            corpus.value.index(shard).search(queries),
            ~shard["number"].to_numpy(),
        )
        top_keys = [
            _update_top_k(rank_keys, scores[block], tiebreakers, count)
            for rank_keys, block in zip(top_keys, queries.blocks, strict=True)
        ]
        n_scored += len(shard)
        del scores
    for block, rank_keys in zip(queries.blocks, top_keys, strict=True):
        yield pa.record_batch(
            {
                "first": [block.start],
                "seeds": [len(rank_keys)],
                "cut": [n_scored > count],
                "ranks": [rank_keys.tobytes()],
            }
        )


def _merge_candidate_lists(batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Merge task results for one seed block, truncating each list where a document a task dropped could rank next."""
    top_keys, cutoff = None, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        rank_keys = np.frombuffer(row["ranks"], np.int64).reshape(row["seeds"], -1)
        top_keys = rank_keys if top_keys is None else _greatest(top_keys, rank_keys, k)
        if row["cut"]:
            cutoff = np.maximum(cutoff, rank_keys.min(axis=1, keepdims=True))
    top_keys = np.sort(top_keys)[:, ::-1]
    is_exact = top_keys >= cutoff
    # Similar seeds share candidates, so dictionary-encode the document indices.
    doc_indices, codes = np.unique(
        ~top_keys[is_exact].astype(np.uint32), return_inverse=True
    )
    columns = {"sizes": is_exact.sum(axis=1), "numbers": doc_indices, "places": codes}
    compressed = {
        name: [compress_array(values.astype(np.uint32))]
        for name, values in columns.items()
    }
    return pa.record_batch({"first": [row["first"]], **compressed})


def _unpack_candidate_lists(block: Row) -> list[np.ndarray]:
    """Decode the candidate lists produced by `_merge_candidate_lists`."""
    sizes, doc_indices, codes = (
        decompress_array(block[name], np.uint32)
        for name in ("sizes", "numbers", "places")
    )
    return np.split(doc_indices[codes], sizes_to_offsets(sizes)[1:-1])


def _filter_unused_rows(
    batches: Iterator[pa.RecordBatch], by_row: Broadcast, unused: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Keep only unused documents, adding the document index as a `number` column."""
    row_ids, all_doc_indices = by_row.value
    for batch in batches:
        doc_indices = all_doc_indices[np.searchsorted(row_ids, batch["row"].to_numpy())]
        yield batch.append_column("number", pa.array(doc_indices)).filter(
            unused[doc_indices]
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int, max_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield shards of similar vocabulary, each with about `shard_bytes` of text and at most `max_docs` documents.

    Such a shard shares few terms with seeds in another language. Long documents come first because they tend
    to score highest, so few of the later documents need to be ranked.
    """
    while True:
        buffered, size_bytes = [], 0
        while (
            size_bytes < _SHARDS_PER_SORT * shard_bytes
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            size_bytes += batch["room"].to_numpy().sum()
        if not size_bytes:
            return
        buffered = pa.concat_batches(buffered)
        size_bytes = np.maximum(
            buffered["room"].to_numpy(), -(-shard_bytes // max_docs)
        )
        for cluster in _cluster_by_vocabulary(
            buffered["marks"], buffered["room"].to_numpy()
        ):
            yield from (
                buffered.take(cluster[chunk])
                for chunk in _slice_by_size(size_bytes[cluster], shard_bytes)
            )


def _cluster_by_vocabulary(marks: pa.Array, room: np.ndarray) -> list[np.ndarray]:
    """Cluster texts by frequent terms (roughly by language) and return each cluster's indices, longest text first.

    Uses cosine k-means, dropping small clusters and near-duplicate centroids. Clustering only affects search cost.
    """
    marks = (
        np.unpackbits(from_binary_array(marks, np.uint8)[1])
        .reshape(len(room), -1)
        .astype(np.float32)
    )
    order = np.argsort(-room, kind="stable")
    centroids = marks[
        order[: len(order) // 2 + 1 : len(order) // (2 * _NUM_VOCABULARY_CLUSTERS) + 1]
    ]
    for _ in range(4):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
        centroids = centroids[
            ~np.tril(
                centroids @ centroids.T > _VOCABULARY_SIMILARITY_THRESHOLD, -1
            ).any(axis=1)
        ]
        labels = (marks @ centroids.T).argmax(axis=1)
        large_clusters = np.flatnonzero(
            np.bincount(labels) * 2 * _NUM_VOCABULARY_CLUSTERS >= len(order)
        )
        centroids = (labels == large_clusters[:, None]).astype(np.float32) @ marks
    return np.split(
        order[np.argsort(labels[order], kind="stable")],
        np.flatnonzero(is_run_start(np.sort(labels)))[1:],
    )


def _encode_rank_keys(scores: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
    """Build int64 keys that sort documents by score, then by tiebreaker."""
    # Scores are non-negative, so their bit patterns sort in the same order as their values.
    return (
        scores.astype(np.float32, order="C").view(np.int32).astype(np.int64) << 32
        | tiebreakers
    )


def _update_top_k(
    top_keys: np.ndarray, scores: np.ndarray, tiebreakers: np.ndarray, count: int
) -> np.ndarray:
    """Merge a shard's scores into each seed's top `count` rank keys, skipping scores too low for a full list."""
    if top_keys.shape[1] == count:
        min_keys = top_keys.min(axis=1, keepdims=True)
        min_scores = (min_keys >> 32).astype(np.int32).view(np.float32)
        is_candidate = scores > np.nextafter(min_scores, np.float32(0)).astype(float)
        # A list whose minimum score is 0 also accepts any document that wins the tiebreak.
        if len(zero_score_seeds := np.flatnonzero(min_scores == 0)):
            is_candidate[
                np.ix_(zero_score_seeds, np.flatnonzero(tiebreakers > min_keys.min()))
            ] = True
        if np.count_nonzero(is_candidate) < scores.size // 4:
            documents, seeds = np.divmod(np.flatnonzero(is_candidate.T), len(scores))
            candidate_keys = _encode_rank_keys(
                scores[seeds, documents], tiebreakers[documents]
            )
            accepted = np.flatnonzero(candidate_keys > min_keys.take(seeds))
            seeds, accepted = _sorted_pairs(seeds[accepted], accepted)
            updated_seeds, sizes = np.unique(seeds, return_counts=True)
            new_keys = np.full((len(updated_seeds), sizes.max(initial=0)), -1)
            new_keys[np.arange(new_keys.shape[1]) < sizes[:, None]] = candidate_keys[
                accepted
            ]
            top_keys[updated_seeds] = _greatest(
                top_keys[updated_seeds], new_keys, count
            )
            return top_keys
    return _greatest(top_keys, _encode_rank_keys(scores, tiebreakers), count)


def _greatest(some: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Return the `count` largest values per row across two matrices, unsorted."""
    combined = np.hstack([some, others])
    if combined.shape[1] > count:
        combined.partition(-count)
    return combined[:, -count:].copy()


class _DocumentRemainder(NamedTuple):
    """The tokens of one copy of a document, from offset `start` onwards."""

    document: int
    copy: int
    start: int


class _Packer:
    """Assigns documents to sequences. Holds only per-document metadata, not token ids or terms."""

    def __init__(self, metadata: dict[str, np.ndarray], window: int, shard_bytes: int):
        self._window = window
        self._shard_bytes = shard_bytes
        self.rows = metadata["row"]
        self.room = metadata["room"]
        self._sizes = metadata["doc_tokens"]
        self._unused = metadata["copies"]
        self._places = sizes_to_offsets(self.room * self._unused)
        self._returned = defaultdict(list)
        self._sequences = Counter()

    def pieces(
        self,
        find_neighbours: Callable[[list[int], np.ndarray, int], dict[int, np.ndarray]],
    ) -> Iterator[tuple]:
        """Yield a tuple of `_PLACEMENT_COLUMNS` values for each piece."""
        # Every document has at least one token, so k candidates are enough to fill the first sequence of a pass.
        k, pending = max(self._window, _BLOCK_SEEDS), []
        max_seeds = max(_PASS_NEIGHBOURS // k, 1)
        while self._unused.any():
            unused = np.flatnonzero(self._unused)
            new_seeds = unused[: max_seeds - len(pending)].tolist()
            candidates = find_neighbours(
                [parts[0].document for parts in pending] + new_seeds,
                self._unused > 0,
                k,
            )
            fill = partial(self._fill, lists=candidates, complete=len(unused) <= k)
            for parts in pending:
                yield from fill(parts)
            pending = [parts for parts in pending if parts]
            for seed in new_seeds:
                while self._unused[seed] and len(pending) < max_seeds:
                    parts = [self._take(seed)]
                    yield from fill(parts)
                    if parts:
                        pending.append(parts)
            # Free the candidate lists before the next pass fetches new ones.
            candidates.clear()
            if len(pending) > 1 and not self._unused.any():
                for part in (part for parts in pending for part in parts):
                    self._returned[part.document].append(part)
                    self._unused[part.document] += 1
                pending = []
        for parts in pending:
            yield from self._close(parts)

    def _fill(
        self,
        parts: list[_DocumentRemainder],
        lists: dict[int, np.ndarray],
        complete: bool,
    ) -> Iterator[tuple]:
        """Fill a sequence and any seeded by its overflow. If candidates run out, the partial one stays in `parts`."""
        while parts:
            tokens_needed = self._window - sum(map(self._length, parts))
            if tokens_needed > 0 and parts[0].document in lists:
                for document in self._choices(
                    lists[parts[0].document], parts, complete
                ):
                    parts.append(self._take(document))
                    tokens_needed -= self._length(parts[-1])
                    if tokens_needed <= 0:
                        break
            if tokens_needed > 0:
                return
            yield from self._close(parts)

    def _choices(
        self, candidates: np.ndarray, parts: list[_DocumentRemainder], complete: bool
    ) -> Iterator[int]:
        """Yield unused candidates not yet in the sequence, then duplicates if the corpus has no other documents left."""
        in_sequence, candidates = {part.document for part in parts}, candidates[
            self._unused[candidates] > 0
        ]
        yield from (
            document for document in map(int, candidates) if document not in in_sequence
        )
        while complete and len(candidates := candidates[self._unused[candidates] > 0]):
            yield from candidates.tolist()

    def _take(self, document: int) -> _DocumentRemainder:
        self._unused[document] -= 1
        if self._returned.get(document):
            return self._returned[document].pop()
        return _DocumentRemainder(document, int(self._unused[document]), 0)

    def _length(self, part: _DocumentRemainder) -> int:
        return int(self._sizes[part.document]) - part.start

    def _close(self, parts: list[_DocumentRemainder]) -> Iterator[tuple]:
        """Yield the pieces of one sequence, leaving any overflow in `parts`."""
        seed, offset = parts[0], 0
        shard = (
            int(self._places[seed.document] + seed.copy * self.room[seed.document])
            // self._shard_bytes
        )
        sequence_id = (shard << 32) + self._sequences[shard]
        self._sequences[shard] += 1
        for part in parts:
            length = min(self._length(part), self._window - offset)
            yield self.rows[
                part.document
            ], part.start, length, sequence_id, offset, part.document << 32 | part.copy
            offset += length
        parts[:] = (
            [part._replace(start=part.start + length)]
            if length < self._length(part)
            else []
        )
