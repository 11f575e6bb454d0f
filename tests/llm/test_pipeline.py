"""Test the pipeline on a corpus with one known case per stage.

The insults and personal data are synthetic.
"""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import (
    STAGES,
    drop_near_duplicates,
    drop_toxic,
    mask_personal_data,
    run,
)
from rollcall.llm.tables import DOCUMENT_COLUMNS, Corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_by_id,
    documents,
    mutate_words,
    prose,
    words,
    write_corpus,
)
from tests.llm.test_classifiers import insulting
from tests.support import to_multiset, make_df

LABELLED = {
    doc_id: (prose if doc_id % 4 else insulting)(doc_id, 80) for doc_id in range(200)
}
CASES = {
    300: insulting("unlabelled", 90),
    301: prose("original", 200),
    302: prose("original", 200),
    303: " ".join(mutate_words(words("original", 200), 1, 2)),
    304: f"{prose('leak', 60)} {prose('item', 20)}",
    305: f"{prose('letter', 40)} jo@mail.example.com",
    306: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=(LABELLED | CASES).items(),
        labels=[(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in LABELLED],
        benchmark=[(1, prose("item", 30))],
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    expected = {doc_id: text for doc_id, text in LABELLED.items() if doc_id % 4}
    expected |= {301: CASES[301], 305: f"{prose('letter', 40)} [EMAIL]", 306: ""}
    actual = collect_by_id(run(spark, folder))
    assert {doc_id: row.decoded for doc_id, row in actual.items()} == expected
    assert all(
        row.n_tokens == len(row.ids) == len(row.starts) for row in actual.values()
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_keeps_clean_edge_case_rows_and_handles_empty_input(
    spark, folder, name, stage
):
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[2:])
    ]
    docs_df = make_df(
        spark, [*rows, (-1, "", "en", None, 0), (-2,), ()], SCHEMAS["documents"]
    )
    conflicting_columns = (
        "score",
        "contaminated",
        "component_id",
        "spans",
        "ids",
        "n_tokens",
        "count",
    )
    input_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, lit("extra")))
    result = stage(spark, input_df, folder)
    empty_result = stage(spark, input_df.limit(0), folder)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
    if name == STAGES[-1][0]:
        assert to_multiset(result.select("doc_id")) == to_multiset(
            docs_df.select("doc_id")
        )
    else:
        assert result.dtypes == Corpus(spark, folder).documents.dtypes
        assert to_multiset(result) == to_multiset(docs_df)


def test_deduplicates_repeated_rows(spark, folder):
    docs_df = make_df(spark, [(1, "a b")] * 3 + [(2, "A B")] * 2, SCHEMAS["documents"])
    assert drop_near_duplicates(spark, docs_df, folder).collect() == [
        (1, "a b", None, None, None)
    ]


def test_masking_updates_n_chars(spark, folder):
    (row,) = mask_personal_data(
        spark, documents(spark, ["é 10.20.30.40"]), folder
    ).collect()
    assert (row.text, row.n_chars) == ("é [IP]", 6)
    assert tuple(row.asDict()) == DOCUMENT_COLUMNS


def test_drop_toxic_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    unlabelled_dir = write_corpus(tmp_path, documents=CASES.items())
    assert drop_toxic(spark, documents(spark, CASES), unlabelled_dir).count() == len(
        CASES
    )
