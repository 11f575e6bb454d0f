"""Tests comparing compact windows and passage deduplication with brute-force window matching."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.arrays import mix64
from rollcall.llm.compact_windows import compact_windows, signature_runs, token_hashes
from rollcall.llm.passage_matcher import PassageMatcher
from rollcall.llm.passages import remove_duplicate_passages
from rollcall.llm.words import NON_SPACE, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_words,
    prose,
    read_table,
    spaced_words,
    windows,
    words,
)
from tests.support import make_df


def repeated_words(texts, min_jaccard):
    """Return (doc_id, position) for words in 50-word windows that match an earlier document.

    Two windows match if their Jaccard similarity is at least `min_jaccard`.
    """
    prefix_index, covered = defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        doc_windows = [
            window for window in windows(spaced_words(text), 50) if len(window) == 50
        ]
        shingle_sets = [
            frozenset([window] if min_jaccard == 1 else windows(window, 5))
            for window in doc_windows
        ]
        covered[doc_id] = set()
        for start, shingles in enumerate(shingle_sets):
            candidates = set().union(
                *(prefix_index[shingle] for shingle in sorted(shingles)[:12])
            )
            if any(
                len(shingles & c) >= min_jaccard * len(shingles | c) for c in candidates
            ):
                covered[doc_id].update(range(start, start + 50))
        for shingles in shingle_sets:
            for shingle in sorted(shingles)[:12]:
                prefix_index[shingle].add(shingles)
    return {(doc_id, pos) for doc_id, positions in covered.items() for pos in positions}


def brute_force_passage_words(texts):
    """Find word positions in duplicate passages by comparing all windows sharing an LSH band."""
    signature_index = defaultdict(list)
    covered = set()
    for doc_id, text in sorted(texts.items()):
        tokens, sizes = Words.of(pa.array([text]), NON_SPACE).shingles(5)
        doc_windows = [
            (signature, pos, frozenset(tokens[pos : pos + 46].tolist()))
            for first, last, _, signature in zip(*PassageMatcher().runs(tokens, sizes))
            for pos in range(first, last + 1)
        ]
        matches_by_source = defaultdict(lambda: defaultdict(set))
        for signature, pos, shingles in doc_windows:
            for source_id, source_shingles in signature_index[signature]:
                if len(shingles & source_shingles) >= 0.75 * len(
                    shingles | source_shingles
                ):
                    matches_by_source[source_id][pos] |= source_shingles
        for matches in matches_by_source.values():
            starts = np.array(sorted(matches))
            for chain in np.split(starts, np.flatnonzero(np.diff(starts) >= 46) + 1):
                chain_shingles = set().union(*(matches[pos] for pos in chain))
                positions = [
                    pos
                    for pos in range(chain[0], chain[-1] + 46)
                    if int(tokens[pos]) in chain_shingles
                ]
                if positions[-1] + 5 - positions[0] >= 50:
                    covered |= {
                        (doc_id, word_pos)
                        for word_pos in range(positions[0], positions[-1] + 5)
                    }
        for signature, _, shingles in doc_windows:
            signature_index[signature].append((doc_id, shingles))
    return covered


def check_and_get_removed_words(rows_by_id, texts):
    """Check text and counts against the reported passages and return removed word positions."""
    removed = set()
    source_ids = {
        passage.source_id for row in rows_by_id.values() for passage in row.passages
    }
    for doc_id, row in rows_by_id.items():
        removed_positions = {
            pos for start, end, _ in row.passages for pos in range(start, end)
        }
        original = spaced_words(texts[doc_id])
        assert all(source_id < doc_id for _, _, source_id in row.passages)
        assert (row.n_words, row.n_cut_words) == (len(original), len(removed_positions))
        assert spaced_words(row.text) == [
            w for pos, w in enumerate(original) if pos not in removed_positions
        ]
        assert row.repeated == (bool(removed_positions) or doc_id in source_ids)
        assert removed_positions or row.text == texts[doc_id]
        removed |= {(doc_id, pos) for pos in removed_positions}
    assert rows_by_id.keys() == texts.keys()
    return removed


@given(st.lists(st.lists(st.integers(1, 9), max_size=30), min_size=1, max_size=4))
def test_runs_partition_passages_by_minhash(texts):
    flat_tokens = [token for text in texts for token in text]
    tokens = mix64(np.array(flat_tokens, np.uint64))
    sizes = np.array(list(map(len, texts)))
    ends = np.cumsum(sizes)
    starts = [
        pos for end, size in zip(ends, sizes) for pos in range(end - size, end - 3)
    ]

    runs = compact_windows(tokens, sizes, 4, seed=0)
    hashes = token_hashes(tokens, seed=0)
    actual = [
        (pos, min_pos)
        for first, last, min_pos, _ in zip(*runs)
        for pos in range(first, last + 1)
    ]
    assert [pos for pos, _ in actual] == starts
    assert all(
        0 <= min_pos - pos < 4 and hashes[min_pos] == hashes[pos : pos + 4].min()
        for pos, min_pos in actual
    )

    signatures = defaultdict(set)
    for first, last, _, signature in zip(*signature_runs(tokens, sizes, 4, 2, 3)):
        for pos in range(first, last + 1):
            signatures[frozenset(flat_tokens[pos : pos + 4])].add(signature)
    assert all(len(band_signatures) == 2 for band_signatures in signatures.values())


@pytest.mark.parametrize("large", [False, True])
def test_removes_only_near_duplicate_passages(spark, request, large):
    if large:
        request.getfixturevalue("sliced")
    passages = [
        words(f"shared{i}", length) for i, length in enumerate([51, 90, 160, 30])
    ]
    contents = [
        [
            *words(n, n % 40),
            *mutate_words(passages[n % 4], n, n % 3),
            *words(-n - 100, n % 25),
        ]
        for n in range(48)
    ]
    duplicates = [
        prose("copy", 50),
        prose("short copy", 49),
        "la " * 200,
        *EDGE_CASE_TEXTS,
    ] * 2
    texts = dict(
        enumerate([*map(" \n".join, contents), *duplicates, "LA " * 70], start=-5)
    )
    removed = check_and_get_removed_words(
        collect_by_id(
            remove_duplicate_passages(documents(spark, texts), shard_bytes=9000)
        ),
        texts,
    )
    near_duplicate_words = repeated_words(texts, 0.75)
    assert repeated_words(texts, 1) < removed <= near_duplicate_words
    assert len(removed) > 0.85 * len(near_duplicate_words)


def test_finds_source_despite_earlier_partial_matches(spark):
    """With one MinHash, the first document with each signature has only part of the passage."""
    passage = words("passage", 52)
    partial_docs = [
        [*words(n, 30), *passage[n % 48 : n % 48 + 5], *words(-n - 1, 30)]
        for n in range(480)
    ]
    texts = dict(
        enumerate(map(" ".join, [*partial_docs, ["one", *passage], [*passage, "two"]]))
    )
    matcher = PassageMatcher(bands=1, hashes_per_band=1)
    result_df = remove_duplicate_passages(documents(spark, texts), matcher).where(
        "n_cut_words > 0"
    )
    assert result_df.select("doc_id", "passages", "text").collect() == [
        (481, [(0, 52, 480)], "two")
    ]


@pytest.mark.parametrize("line", [40, 44])
def test_finds_near_duplicate_source_despite_frequent_line(spark, line):
    """A shared 44-word line is enough for windows to match, but too short to be a passage."""
    contents, expected = [], {}
    for case in range(40):
        passage = words(f"passage{case}", 50)
        contents += [
            [*passage[:line], *words(f"tail{case}x{n}", 20)] for n in range(12)
        ]
        contents += [passage, [*passage[:44], "changed", *passage[45:]]]
        expected[len(contents) - 1] = [(0, 50, len(contents) - 2)]
    texts = dict(enumerate(map(" ".join, contents)))
    candidate_ids = {doc_id for doc_id, _ in brute_force_passage_words(texts)}
    actual = collect_by_id(
        remove_duplicate_passages(documents(spark, texts)).where("n_cut_words > 0")
    )
    assert len(candidate_ids) > 0.9 * len(expected)
    assert {doc_id: row.passages for doc_id, row in actual.items()} == {
        k: expected[k] for k in candidate_ids
    }


def test_checks_every_document_and_run_sharing_a_signature(spark, sliced):
    repeated_span = words("refrain", 42)
    passages = [words("one", 70), words("two", 150), words("loop", 30) * 3]
    passages.append([*repeated_span, *words("a", 9), *repeated_span, *words("b", 20)])
    contents = [
        mutate_words(passages[n % 4][n % 7 * 3 :], n, 1 + n % 5) for n in range(120)
    ]
    texts = dict(enumerate(map(" ".join, contents), start=-60))
    actual = collect_by_id(
        remove_duplicate_passages(documents(spark, texts), shard_bytes=4000)
    )
    assert (
        brute_force_passage_words(texts)
        <= check_and_get_removed_words(actual, texts)
        <= repeated_words(texts, 0.75)
    )
    assert actual == collect_by_id(remove_duplicate_passages(documents(spark, texts)))


def test_verifies_near_duplicate_of_later_source_run():
    for case in range(40):
        passage = words(f"passage{case}", 50)
        source = " ".join([*passage[:40], *words(case, 60), *passage])
        near_duplicate = " ".join([*passage[:44], "changed", *passage[45:]])
        matches = PassageMatcher().verify(
            pa.array([near_duplicate]), pa.array([source]), np.array([0])
        )
        removed = {
            (1, pos) for _, start, end in zip(*matches) for pos in range(start, end)
        }
        assert brute_force_passage_words({0: source, 1: near_duplicate}) <= removed


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    frequent_passage = prose("hot", 60)
    doc_ids = random.Random(0).sample(range(10_000), 900)
    texts = {
        doc_id: f"a{doc_id} {frequent_passage if doc_id % 3 == 0 else prose(doc_id, 60)}\nz{doc_id}"
        for doc_id in doc_ids
    }
    first_id = min(doc_id for doc_id in doc_ids if doc_id % 3 == 0)
    for doc_id, row in collect_by_id(
        remove_duplicate_passages(documents(spark, texts))
    ).items():
        assert row.text == (
            texts[doc_id]
            if doc_id % 3 or doc_id == first_id
            else f"a{doc_id} z{doc_id}"
        )


def test_very_long_and_repetitive_texts(spark):
    long_text = prose("long", 200_000)
    repetitive_text = "la " * 100_000
    docs_df = documents(
        spark, [long_text, f"a {long_text} z", repetitive_text, f"b {repetitive_text}y"]
    )
    actual = collect_by_id(remove_duplicate_passages(docs_df))
    assert [actual[doc_id].text for doc_id in range(4)] == [
        long_text,
        "a z",
        repetitive_text,
        "b y",
    ]


def test_query_removes_all_exact_duplicate_passages(spark, corpus_dir):
    texts = dict(read_table(corpus_dir, "documents", "doc_id", "text"))
    removed = check_and_get_removed_words(
        collect_by_id(queries.repeated_passages(spark, corpus_dir)), texts
    )
    assert set() < repeated_words(texts, 1) <= removed


def test_duplicate_and_null_ids(spark):
    text = prose(0, 60)
    docs_df = make_df(
        spark,
        [(2, text), (1, text), (1, text), (None, text)],
        "doc_id long, text string",
    )
    assert sorted(remove_duplicate_passages(docs_df).collect()) == [
        (1, True, [], 60, 0, text),
        (2, True, [(0, 60, 1)], 60, 60, ""),
    ]
