"""Tests for spelling suggestions against a brute-force comparison of searches and stored names."""

import random
import unicodedata
from collections import defaultdict

from rollcall.reports.spellings import suggest_spellings
from rollcall.schemas import NAME_SEARCH, STORED_PROFILE
from rollcall.sources.tables import Tables
from tests.support import make_df, physical_plan, user, write_tables


def key(name):
    return unicodedata.normalize("NFC", name or "").lower().strip(" ")


def edits(one, other):
    """Return the edit distance, capped at 2."""
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(one + "$", other + "#")) if a != b)
    )
    one, other = one[prefix_len:], other[prefix_len:]
    return 0 if one == other else 1 if {one, one[1:]} & {other, other[1:]} else 2


def test_suggestions_match_brute_force(spark):
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        " ",
        "DELETED",
        "deleted",
        "я" * 1500,
        "я" * 700 + "b" + "я" * 800,
    ]

    def random_name():
        letters = rng.choices(
            ["a", "B", "Я", "😀", "é", "e\u0301", " "], k=rng.randint(1, 4)
        )
        return rng.choice(edge_cases) if rng.random() < 0.15 else "".join(letters)

    users = [
        user(n // 2, first_name=random_name(), last_name=random_name())
        for n in range(900)
    ] * 2
    searches = [
        (n, *(("a", "b") if n % 3 else (random_name(), random_name())))
        for n in range(900)
    ]
    ids_by_name = defaultdict(set)
    for row in users:
        names = row["first_name"], row["last_name"]
        if all(map(key, names)) and "DELETED" not in names:
            ids_by_name[tuple(map(key, names))].add(row["id"])
    expected = []
    for search_id, *search_terms in searches:
        if all(search_terms := list(map(key, search_terms))):
            for keys, ids in ids_by_name.items():
                if max(distances := list(map(edits, search_terms, keys))) <= 1:
                    expected.append((search_id, *keys, sum(distances), len(ids)))

    tables = make_df(spark, searches, NAME_SEARCH), make_df(
        spark, users, STORED_PROFILE
    )
    assert {row[3] for row in expected} == {0, 1, 2}
    assert sorted(suggest_spellings(*tables).collect()) == sorted(expected)


def test_probes_and_searches_are_not_broadcast_for_small_files(spark, tmp_path):
    names = {"first_name": "Ann", "last_name": "Berg"}
    folder = write_tables(
        tmp_path, users=[user(1, **names)], name_searches=[{"search_id": 7, **names}]
    )
    tables = Tables(spark, folder)
    suggestions = suggest_spellings(tables.name_searches, tables.users)
    assert "Broadcast" not in physical_plan(suggestions)
    assert suggestions.collect() == [(7, "ann", "berg", 0, 1)]
