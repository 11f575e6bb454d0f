"""Synthetic corpus builders and naive reference implementations of the operators."""

import hashlib
import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import arrow, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\0",
    "É é \u00a0 İ 😀 ▁ \u2028 �",
    "w" * 70_000,
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_FUNCTION_WORDS = "the of and to a in is that it for was with".split()
_SYLLABLES = "ba ke lo mi nu ra se ti vo za dré fü gon hil pel".split()


def words(seed, count):
    """Generate synthetic words, about a third of which are English function words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))

    return [generate_word() for _ in range(count)]


def prose(seed, count):
    return " ".join(words(seed, count))


def mutate_words(original, seed, n_edits):
    """Return a copy of the words with random substitutions, deletions and insertions."""
    rng, result = random.Random(seed), list(original)
    for i in range(n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.choice([0, 1, 1])] = [f"new{seed}x{i}"] * rng.choice(
            [0, 1, 1]
        )
    return result


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(sequence, width):
    """Return all sliding windows of this width; a shorter, non-empty sequence is one window."""
    starts = range(max(len(sequence) - width + 1, bool(sequence)))
    return [tuple(sequence[start : start + width]) for start in starts]


def least_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def digest(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def documents(spark, texts):
    """Build a documents DataFrame from a dict keyed by id, or a sequence numbered from 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, rows, SCHEMAS["documents"])


def write_corpus(data_dir, **tables):
    """Write all corpus tables as Parquet. Rows may omit trailing columns; omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = (dict(zip(schema.names, row)) for row in tables.get(name, ()))
        pq.write_table(arrow(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_table(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
