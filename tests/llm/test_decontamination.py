"""Tests comparing Wu-Manber search with a brute-force scan."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import queries, wu_manber
from rollcall.llm.decontamination import _WindowIndex, find_contamination
from rollcall.llm.words import ALPHANUMERIC, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_by_id,
    digest,
    plain_words,
    prose,
    read_table,
    windows,
    words,
)
from tests.support import to_multiset, make_df


def brute_force_contamination(texts, items, width=13):
    """Yield the word count, matched word positions and matched item ids for each text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in windows(plain_words(text), width):
            item_ids_by_window[window].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for text in texts:
        tokens = plain_words(text)
        positions = set()
        item_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(tokens, length)):
                if window in item_ids_by_window:
                    positions.update(range(start, start + len(window)))
                    item_ids |= item_ids_by_window[window]
        yield len(tokens), sorted(positions), sorted(map(str, item_ids - {None}))


def search(texts, items, width):
    columns = {
        "item_id": [str(item_id) for item_id, _ in items],
        "text": [t for _, t in items],
    }
    table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )
    counts, *list_columns = _WindowIndex.of(table, width).hits(
        pa.array(texts, pa.string())
    )
    return list(zip(counts, *(column.to_pylist() for column in list_columns)))


SENTENCES = st.lists(st.sampled_from(["a", "B", "b", "é"]), max_size=12).map(", ".join)


@given(st.lists(SENTENCES, min_size=1, max_size=30), st.lists(SENTENCES, max_size=5))
def test_search_matches_brute_force(texts, items):
    items = list(enumerate(items, start=8))
    assert search(texts, items, 6) == list(brute_force_contamination(texts, items, 6))


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        wu_manber,
        "_block_hashes",
        lambda _, starts, width: np.zeros(len(starts), np.uint64),
    )
    assert search(["a b c d"], [(1, "b c"), (2, "c a")], 13) == [(4, [1, 2], ["1"])]


def test_shifts_skip_most_positions(monkeypatch):
    items, text = (Words.of(pa.array([prose(n, 9000)]), ALPHANUMERIC) for n in (1, 2))
    patterns = wu_manber.PatternSet.of(items, np.arange(8000), 13)
    scanned_positions = []
    original_block_hashes = wu_manber._block_hashes

    def spy_block_hashes(tokenized, starts, width):
        scanned_positions.extend(starts)
        return original_block_hashes(tokenized, starts, width)

    monkeypatch.setattr(wu_manber, "_block_hashes", spy_block_hashes)
    patterns.search(text)
    assert len(scanned_positions) < 9000 / 6


@pytest.mark.parametrize("index_bytes", [1 << 20, 400])
def test_edge_case_rows_and_partitioned_benchmark_index(spark, index_bytes):
    items = [
        *((n, prose(n, 30)) for n in (9, 10, 11)),
        (12, prose(9, 14)),
        (9, "Short, ITEM"),
    ]
    items += [(None, "no name"), (13, None), (14, " ... "), items[0]]
    excerpt = " ".join(words(10, 13))
    texts = [
        f"{prose('x', 247)} {excerpt}",
        f"{prose('x', 248)} {excerpt}",
        prose(10, 12),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{prose(11, 20)} short item! {prose(9, 30)} {excerpt}",
        "no name",
        "short",
        "item",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "no name"),
        (None, texts[-4]),
        (None, None),
    ]
    result_df = find_contamination(
        make_df(spark, rows, "doc_id long, text string"),
        make_df(spark, items, SCHEMAS["benchmark"]),
        index_bytes=index_bytes,
    )
    expected = [
        (
            doc_id,
            n_words,
            positions,
            item_ids,
            bool(positions) and 20 * len(positions) >= n_words,
        )
        for (doc_id, _), (n_words, positions, item_ids) in zip(
            rows, brute_force_contamination([t for _, t in rows], items)
        )
    ]
    assert [row[-1] for row in expected[:3]] == [True, False, False]
    assert to_multiset(result_df) == to_multiset(
        make_df(spark, expected, result_df.schema)
    )


def test_query_matches_brute_force(spark, corpus_dir):
    texts = dict(read_table(corpus_dir, "documents", "doc_id", "text"))
    matches = brute_force_contamination(
        texts.values(), read_table(corpus_dir, "benchmark", "item_id", "text")
    )
    expected = {
        doc_id: (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            digest(item_ids),
            0 < n_words <= 20 * len(positions),
        )
        for doc_id, (n_words, positions, item_ids) in zip(texts, matches)
    }
    assert any(row[-1] for row in expected.values())
    assert collect_by_id(queries.benchmark_contamination(spark, corpus_dir)) == expected
