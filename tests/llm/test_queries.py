"""Test every corpus query's output schema and its handling of empty and edge-case tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.llm import queries
from rollcall.llm.__main__ import main
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMAS, prose, write_corpus
from tests.support import physical_plan

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"

# These queries return one row per input row and never shuffle the texts they evaluate.
PER_ROW_SCHEMAS = {
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.piece_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,"
    "decoded_sha256:string,n_source_bytes:bigint",
    queries.page_main_text: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.license_notices: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    queries.toxicity_scores: PREDICTION_SCHEMA,
}
# These queries return one row per id.
PER_ID_SCHEMAS = {
    queries.near_duplicate_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.near_duplicate_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,"
    "kept:boolean",
    queries.repeated_passages: "doc_id:bigint,repeated:boolean,"
    "passages:array<struct<first_word:bigint,end_word:bigint,source_id:bigint>>,"
    "n_words:bigint,n_cut_words:bigint,text:string",
}
OUTPUT_SCHEMAS = PER_ROW_SCHEMAS | PER_ID_SCHEMAS

TEXTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(key, prose(0, 80)) for key in (7, 7, 7, 8, None)],
    (None, None),
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """Write a corpus with nulls, duplicate rows and extra columns named like intermediate ones."""
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=TEXTS,
        benchmark=TEXTS,
        labels=[
            (0, 0, 1),
            (7, 1, 0),
            (7, 1, 0),
            (8, None, 1),
            (99, 1, 1),
            (None, 0, 0),
            (),
        ],
        pages=[(key, None, text) for key, text in TEXTS],
        embeddings=[(key, [1.0, 2.0] if text else None) for key, text in TEXTS],
    )
    conflicting_columns = "score label digest count size node root spans n_words held_out ids bytes".split()
    for name in SCHEMAS:
        table = pq.read_table(f"{corpus_dir}/{name}.parquet")
        for extra_column in {*conflicting_columns, "text", "n_chars"} - set(
            table.column_names
        ):
            table = table.append_column(extra_column, pa.array(["extra"] * len(table)))
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return corpus_dir


@pytest.mark.parametrize("query", OUTPUT_SCHEMAS)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert result.schema.simpleString() == f"struct<{OUTPUT_SCHEMAS[query]}>"
    assert result.collect() == []


@pytest.mark.parametrize("query", OUTPUT_SCHEMAS)
def test_edge_case_tables_return_rows_without_unexpected_nulls(
    spark, odd_corpus, query
):
    result = query(spark, odd_corpus)
    assert result.schema.simpleString() == f"struct<{OUTPUT_SCHEMAS[query]}>"
    rows = result.drop("url", "first_word", "last_word", "text").collect()
    assert len(rows) == (len(TEXTS) if query in PER_ROW_SCHEMAS else 9)
    assert not any(None in row[1:] for row in rows)
    assert query in PER_ID_SCHEMAS or "Exchange" not in physical_plan(result)


def test_cli_writes_result_and_does_not_overwrite(spark, odd_corpus, tmp_path):
    args = ["page_main_text", odd_corpus, f"{tmp_path}/texts"]
    main(args)
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(TEXTS)
    with pytest.raises(FileExistsError):
        main(args)
