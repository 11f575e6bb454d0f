"""Corpus preprocessing: toxicity filtering, deduplication, decontamination, PII masking, encoding.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return the ``documents`` schema; extra input columns are ignored, regardless of
name. Empty input produces empty output, and null text is treated as an empty string.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from rollcall.llm.decontamination import find_contamination
from rollcall.llm.jaccard_join import jaccard_components
from rollcall.llm.pieces import encode_texts, load_model
from rollcall.llm.pii import PiiModel, mask_spans
from rollcall.llm.queries import MIN_TOXICITY, TOXICITY_HOLDOUT
from rollcall.llm.staging import join_narrow_table, deduplicate_by_key, store
from rollcall.llm.tables import DOCUMENT_COLUMNS, Corpus
from rollcall.llm.toxicity import ToxicityModel
from rollcall.session import build_session
from rollcall.sources.storage import Storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus's labelled documents.

    Rows are scored independently. If the corpus has no training labels, no rows are dropped.
    """
    corpus = Corpus(spark, sf_dir)
    model = ToxicityModel.fit(
        corpus.documents, corpus.labels.where(~TOXICITY_HOLDOUT.holds())
    )
    scored = model.score(docs, keep=DOCUMENT_COLUMNS)
    return scored.where(col("score") < MIN_TOXICITY).drop("score")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Rows are also deduplicated by ``doc_id``. Rows with a null id or no words are retained.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    components = jaccard_components(docs)
    duplicate_ids = store(
        components.where("doc_id != component_id").select("doc_id"), "duplicates"
    )
    deduplicated = join_narrow_table(
        deduplicate_by_key(docs, "doc_id"), duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% of their words covered by benchmark n-grams."""
    flagged = find_contamination(
        docs, Corpus(spark, sf_dir).benchmark, keep=DOCUMENT_COLUMNS
    )
    return flagged.where(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, keeping every row.

    ``n_chars`` is recomputed from the masked text. Rows with null text are unchanged.
    """
    text = col("text")
    masked_text = mask_spans(text, PiiModel.fit(docs).spans())
    masked_docs = docs.select(*DOCUMENT_COLUMNS).withColumn("text", masked_text)
    return masked_docs.withColumn("n_chars", coalesce(length(text), "n_chars"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into token ``ids``, byte spans in the masked text, and decoded text."""
    passthrough_cols = ("doc_id", "lang", "source")
    encoded = encode_texts(docs, load_model(), passthrough_cols, decoded=True)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to ``documents``.

    Intermediate results are checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor never recomputes an earlier stage. The caller writes the final result.
    """
    docs = Corpus(spark, sf_dir).documents
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(description="Clean and encode the documents of a corpus.")
    parser.add_argument(
        "data", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    settings = parser.parse_args()
    spark = build_session()
    Storage(spark).refuse_existing(settings.output)
    run(spark, settings.data).write.parquet(settings.output)


if __name__ == "__main__":
    main()
