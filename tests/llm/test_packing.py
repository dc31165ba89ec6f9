from __future__ import annotations

import math
import os
import time
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gainboard.llm import packing
from gainboard.llm.packing import InvertedIndex, assemble_sequences, pack_documents
from gainboard.llm.queries import packed_pieces, read_table
from gainboard.llm.tokens import DEFAULT_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    generate_text,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def group_contiguous_segments(
    segments: list, key: str, position: str
) -> dict[int, list]:
    """Group segments by key in position order, asserting that each group has no gaps or overlaps."""
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[position]):
        groups[segment[key]].append(segment)
    for group in groups.values():
        assert [segment[position] for segment in group] == [
            0,
            *accumulate(segment.length for segment in group[:-1]),
        ]
    return groups


def test_every_token_appears_in_exactly_one_segment(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 5 * n) for n in range(60))]
    rows = [*enumerate(texts), *[(3, "one")] * 150, (None, "no id")]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    segments = pack_documents(docs, window=64, shard_bytes=40_000).collect()
    packed = Counter(
        (
            group[0].doc_id,
            group[0].doc_tokens,
            b"".join(segment.ids for segment in group),
        )
        for group in group_contiguous_segments(segments, "instance", "start").values()
    )
    assert packed == Counter(
        (doc_id, len(ids_of(text)), ids_of(text).tobytes()) for doc_id, text in rows
    )
    lengths = [
        sum(segment.length for segment in group)
        for group in group_contiguous_segments(
            segments, "sequence_id", "offset"
        ).values()
    ]
    shards = {segment.sequence_id >> 32 for segment in segments}
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= len(shards)
    assert (
        len({segment.sequence_id >> 32 for segment in segments if segment.doc_id == 3})
        >= 3
    )


def test_each_sequence_has_one_topic_and_no_duplicates(spark):
    topics = [
        " cat dog fish bird cow",
        " red blue green pink black",
        " one two three four five",
    ]
    texts = [f"{topics[n % 3]} the{topics[n % 3][:4]}" for n in range(12)]
    segments = pack_documents(documents(spark, texts * 2, [*range(12)] * 2), window=32)
    sequences = assemble_sequences(segments, window=40).collect()
    assert sorted(sequence.doc_ids for sequence in sequences) == sorted(
        [[*range(n, 12, 3)] for n in range(3)] * 2
    )
    assert {(sequence.length, len(sequence.ids)) for sequence in sequences} == {
        (32, 160)
    }


def test_each_neighbour_is_top_scoring_unused_document_across_shards(spark, ids_of):
    texts = [generate_text(n, 20 + n % 30) for n in range(80)]
    bags = [Counter(tokenize_lowercase(text)) for text in texts]
    doc_freqs = Counter(word for bag in bags for word in bag)
    avg_length = sum(bag.total() for bag in bags) / 80

    def bm25_score(seed: int, bag: Counter) -> float:
        norm = 1.2 * (0.25 + 0.75 * bag.total() / avg_length)
        return sum(
            math.log(81 / (doc_freqs[word] + 0.5)) * bag[word] / (bag[word] + norm)
            for word in bags[seed]
        )

    unused, seed, offset, expected = list(range(80)), 0, 0, {}
    while unused:
        best = (
            max(unused, key=lambda n: bm25_score(seed, bags[n]))
            if offset
            else unused[0]
        )
        unused.remove(best)
        expected[best], end = offset, offset + len(ids_of(texts[best]))
        seed, offset = best if not offset or end > 512 else seed, end % 512
    segments = pack_documents(
        documents(spark, texts), window=512, shard_bytes=8_000
    ).collect()
    assert {
        segment.doc_id: segment.offset for segment in segments if segment.start == 0
    } == expected


def test_search_is_retried_for_seeds_with_conflicting_neighbours(
    spark, ids_of, monkeypatch
):
    monkeypatch.setattr("gainboard.llm.packing._BLOCK_SEEDS", 8)
    monkeypatch.setattr("gainboard.llm.packing._PASS_NEIGHBOURS", 16 * 12)
    texts = [" cat dog fish bird cow hen"] * 40
    segments = pack_documents(
        documents(spark, texts), window=16, shard_bytes=4_000
    ).collect()
    packed = [
        b"".join(segment.ids for segment in group)
        for group in group_contiguous_segments(segments, "doc_id", "start").values()
    ]
    assert packed == [ids_of(text).tobytes() for text in texts]
    lengths = [
        sum(segment.length for segment in group)
        for group in group_contiguous_segments(
            segments, "sequence_id", "offset"
        ).values()
    ]
    assert set(sorted(lengths)[1:]) == {16}


@pytest.fixture
def requests(spark, monkeypatch) -> list[int]:
    """Record the number of seed documents in each term lookup request."""
    batch_sizes = []
    original_create = type(spark).createDataFrame

    def create_dataframe_spy(session, data, *args, **kwargs):
        if (
            "row" in (columns := getattr(data, "column_names", []))
            and "start" not in columns
        ):
            batch_sizes.append(len(data))
        return original_create(session, data, *args, **kwargs)

    monkeypatch.setattr(type(spark), "createDataFrame", create_dataframe_spy)
    return batch_sizes


def test_terms_of_long_seeds_are_collected_in_small_batches(
    spark, requests, monkeypatch
):
    docs = documents(spark, [generate_text(n, 500)[:2000] for n in range(6)])
    expected = sorted(pack_documents(docs).collect())
    requests.clear()
    monkeypatch.setattr(packing, "_REQUEST_BYTES", 6000, raising=False)
    assert sorted(pack_documents(docs).collect()) == expected
    assert max(requests) == 3


def test_buffers_are_released_after_every_request(spark, requests, monkeypatch):
    released = []
    monkeypatch.setattr(
        packing, "release_transfers", lambda _: released.append(len(requests))
    )
    monkeypatch.setattr(packing, "_REQUEST_BYTES", 2048)
    pack_documents(documents(spark, ["one", "two", "three", "four"]))
    assert released == [1, 2]


def test_releasing_buffers_returns_memory_to_os(spark):
    jvm = spark._jvm
    statm_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/statm")

    def get_rss_bytes() -> int:
        return int(statm_path.read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    # The retained buffers fragment memory, so the allocator cannot return the freed ones to the OS on its own.
    allocate = jvm.java.nio.ByteBuffer.allocateDirect
    buffers = [allocate(100_000) for _ in range(1000)]
    buffers[:] = buffers[::20]
    for _ in range(4):
        time.sleep(0.5)
        jvm.System.gc()
    time.sleep(0.5)
    rss_before = get_rss_bytes()
    packing.release_transfers(spark)
    assert rss_before - get_rss_bytes() > 50_000_000


def test_collected_neighbour_lists_use_under_two_bytes_per_entry(spark, monkeypatch):
    collected, original_collect = [], packing.collect

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(packing, "collect", collect_spy)
    pack_documents(documents(spark, [generate_text(n, 10) for n in range(200)]))
    assert (
        0
        < sum(
            len(value)
            for row in collected[0]
            for value in row
            if isinstance(value, bytes)
        )
        < 2 * 200 * 200
    )


def test_neighbour_lists_are_complete_when_top_matches_are_in_one_partition(
    spark, requests, monkeypatch
):
    monkeypatch.setattr(packing, "_BLOCK_SEEDS", 16)
    topics = [" cat dog fish", " red blue green", " one two three", " sun moon star"]
    docs = documents(spark, [topic for topic in topics for _ in range(16)])
    expected = sorted(pack_documents(docs, window=16).collect())
    baseline_request_count = len(requests)
    original_store = packing.store

    def store_partitioned_by_topic(df, **kwargs):
        return original_store(
            df.repartitionByRange(4, "doc_id") if "terms" in df.columns else df,
            **kwargs,
        )

    requests.clear()
    monkeypatch.setattr(packing, "store", store_partitioned_by_topic)
    monkeypatch.setattr(packing, "_SPARE_NEIGHBOURS", 0)
    assert sorted(pack_documents(docs, window=16).collect()) == expected
    assert len(requests) > baseline_request_count


def test_top_k_update_ranks_only_scores_above_current_cutoff(monkeypatch):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 4, (6, 4000)).astype(float)
    tiebreakers = rng.permutation(4000).astype(np.uint32)
    scores[0] = 0
    top_k = np.zeros((6, 0), np.int64)
    ranked_counts = []
    original_greatest = packing._greatest

    def greatest_spy(current, candidates, count):
        ranked_counts.append(candidates.size)
        return original_greatest(current, candidates, count)

    monkeypatch.setattr(packing, "_greatest", greatest_spy)
    for shard in np.split(np.arange(4000), 20):
        top_k = packing._update_top_k(top_k, scores[:, shard], tiebreakers[shard], 10)
    expected = [
        tiebreakers[np.lexsort([tiebreakers, row])[-10:]].tolist() for row in scores
    ]
    assert np.sort(top_k).astype(np.uint32).tolist() == expected
    assert sum(ranked_counts) < scores.size / 10


@pytest.fixture
def stored(monkeypatch) -> list:
    """Record every DataFrame materialised during packing."""
    tables, original_store = [], packing.store

    def store_spy(*args, **kwargs):
        tables.append(original_store(*args, **kwargs))
        return tables[-1]

    monkeypatch.setattr(packing, "store", store_spy)
    return tables


def test_duplicate_rows_are_encoded_and_stored_once(spark, stored):
    segments = pack_documents(
        documents(spark, [generate_text(n, 30) for n in range(5)] * 3, [*range(5)] * 3)
    )
    assert segments.where("start = 0").count() == 15
    assert [table.count() for table in stored if "terms" in table.columns] == [5]


def test_token_ids_are_stored_with_zstd_compression(spark, stored):
    pack_documents(documents(spark, [generate_text(0, 30)]))
    footers = [
        pq.read_metadata(uri.removeprefix("file://")) for uri in stored[0].inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_later_searches_skip_already_packed_documents(spark, stored, monkeypatch):
    monkeypatch.setattr(packing, "_PASS_NEIGHBOURS", 512 * 16)
    docs = documents(spark, [generate_text(n, 10 + n % 7) for n in range(60)])
    expected = sorted(pack_documents(docs, window=128).drop("sequence_id").collect())
    stored.clear()
    assert (
        sorted(
            pack_documents(docs, window=128, shard_bytes=1024)
            .drop("sequence_id")
            .collect()
        )
        == expected
    )
    initial_count, *remaining_counts = [
        table.count() for table in stored if "terms" in table.columns
    ]
    assert initial_count == 60 and remaining_counts and max(remaining_counts) < 20


def test_languages_sharing_most_frequent_word_are_clustered_separately():
    texts = pa.array(
        [
            "in "
            + " ".join(f"{'ab'[n % 2]}{word}" for word in range(40) if (word + n) % 11)
            for n in range(44)
        ]
    )
    term_counts = np.zeros(packing.TERM_SLOTS + 2, np.int64)
    packing._accumulate_term_counts(term_counts, texts)
    clusters = packing._cluster_by_vocabulary(
        packing._CorpusStatistics.of(term_counts).marks(packing._BagsOfWords(texts)),
        np.arange(44),
    )
    assert sorted(cluster.tolist() for cluster in clusters) == [
        [*range(42, -1, -2)],
        [*range(43, 0, -2)],
    ]


def test_search_scores_common_and_rare_terms_for_any_block_size():
    has_term = np.random.default_rng(0).random((700, 2000)) < 5 / np.arange(5, 2005)
    has_term[3] = False
    offsets = np.array([0, *accumulate(has_term.sum(axis=1))])
    terms = has_term.nonzero()[1].astype(np.uint32)
    index = InvertedIndex(
        offsets, terms, np.ones(len(terms)), np.log(terms + 2.0), 30.0
    )
    weights = (
        has_term
        * np.log(np.arange(2, 2002))
        * 2.2
        / (1 + 1.2 * (0.25 + 0.75 * has_term.sum(axis=1, keepdims=True) / 30))
    )
    np.testing.assert_allclose(
        index.search(packing._QueryIndex(offsets, terms, [3, 1, 509, 187])),
        has_term @ weights.T,
    )


@pytest.mark.parametrize("at_a_time", [1, 5_000, 10**6])
def test_rare_terms_are_scored_without_matmul_or_per_match_indices(
    monkeypatch, at_a_time
):
    has_term = np.random.default_rng(0).random((300, 400)) < 0.06
    has_term[[0, 150, 299]] = False
    offsets = np.array([0, *accumulate(has_term.sum(axis=1))])
    terms = has_term.nonzero()[1].astype(np.uint32)
    index = InvertedIndex(
        offsets, terms, np.ones(len(terms)), np.log(terms + 2.0), 30.0
    )
    queries = packing._QueryIndex(offsets, terms, [300])
    allocated_arrays = []

    def track_allocations(func):
        def wrapper(*args):
            allocated_arrays.append(func(*args))
            return allocated_arrays[-1]

        return wrapper

    monkeypatch.setattr(packing, "_CACHED_POSTINGS", at_a_time)
    monkeypatch.setattr(packing, "ranges", track_allocations(packing.ranges))
    monkeypatch.setattr(queries, "matrix", track_allocations(queries.matrix))
    weights = (
        has_term
        * np.log(np.arange(2, 402))
        * 2.2
        / (1 + 1.2 * (0.25 + 0.75 * has_term.sum(axis=1, keepdims=True) / 30))
    )
    np.testing.assert_allclose(index.search(queries), has_term @ weights.T, rtol=1e-12)
    assert sum(array.size for array in allocated_arrays) < len(terms)


def test_inverted_index_returns_bm25_scores():
    bags = [{1: 2, 2: 1}, {2: 3, 3: 1, 9: 4}, {}, {1: 1, 9: 1}, {7: 1}]
    terms = np.array([term for bag in bags for term in bag], np.uint32)
    term_freqs = np.array([count for bag in bags for count in bag.values()], float)
    index = InvertedIndex(
        np.array([0, *accumulate(map(len, bags))]),
        terms,
        term_freqs,
        np.log(terms + 1.0),
        3.0,
    )

    def bm25_weight(term: int, bag: dict[int, int]) -> float:
        return (
            math.log(term + 1)
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * sum(bag.values()) / 3))
        )

    for seed, query in enumerate(bags):
        expected = [
            sum(bm25_weight(term, bag) for term in query if term in bag) for bag in bags
        ]
        assert index.scores(seed).tolist() == pytest.approx(expected)


def test_packed_samples_have_correct_checksums_and_minimal_padding(
    spark, sample_data, ids_of
):
    data_dir = str(sample_data / "sf0.001")
    ids = {
        row.doc_id: ids_of(row.text) for row in read_table(spark, data_dir).collect()
    }
    segments = packed_pieces(spark, data_dir).collect()
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert total_tokens > 0.99 * 1024 * len(
        group_contiguous_segments(segments, "sequence_id", "offset")
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
