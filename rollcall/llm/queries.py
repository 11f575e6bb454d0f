"""Queries that run each operator on its full input table with default parameters.

Results use counts and SHA-256 digests instead of long arrays, so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
)

from rollcall.llm.decontamination import find_contamination
from rollcall.llm.embedding_dedup import embedding_components
from rollcall.llm.expressions import array_sha256
from rollcall.llm.html_text import extract_main_text
from rollcall.llm.jaccard_join import jaccard_components
from rollcall.llm.labels import Fold
from rollcall.llm.license_templates import NAME_TEMPLATES, TEMPLATES
from rollcall.llm.licenses import scan_licenses
from rollcall.llm.passages import remove_duplicate_passages
from rollcall.llm.pieces import encode_texts, load_model
from rollcall.llm.pii import find_pii
from rollcall.llm.pii_kinds import PII_KINDS
from rollcall.llm.quality import score_quality
from rollcall.llm.tables import Corpus
from rollcall.llm.toxicity import ToxicityModel

QUALITY_HOLDOUT, MIN_QUALITY = Fold(2, of=4), 0.7
TOXICITY_HOLDOUT = Fold(0, of=5)
MIN_TOXICITY = 0.5


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and hash each document's ``certain`` PII spans; list all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def count_spans(kind_name: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind_name)).cast("long")

    return find_pii(Corpus(spark, sf_dir).documents).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.certain
        ),
        array_sha256(format_spans(F.filter("spans", lambda span: span.certain))).alias(
            "base_sha256"
        ),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark n-grams, and summarize the matched items."""
    corpus = Corpus(spark, sf_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        array_sha256(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle set size and the first document in its duplicate cluster."""
    return jaccard_components(Corpus(spark, sf_dir).documents)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token and source byte counts, and digests of its IDs and decoded text."""
    encoded_df = encode_texts(
        Corpus(spark, sf_dir).documents, load_model(), decoded=True
    )
    n_source_bytes = try_element_at("ends", lit(-1)) - get("starts", 0)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        array_sha256(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(n_source_bytes, lit(0)).cast("long").alias("n_source_bytes"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95, its cluster, and its keep flag."""
    return embedding_components(Corpus(spark, sf_dir).embeddings)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = extract_main_text(Corpus(spark, sf_dir).pages)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's passages duplicated from earlier ones, and its deduplicated text."""
    return remove_duplicate_passages(Corpus(spark, sf_dir).documents)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% from training."""
    corpus = Corpus(spark, sf_dir)
    scored_df = score_quality(
        corpus.documents, corpus.labels.where(~QUALITY_HOLDOUT.holds())
    )
    return _select_predictions(scored_df, QUALITY_HOLDOUT, MIN_QUALITY)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license family name positions, all labels, and maximum coverage."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices.label)), ",")

    name_template_ids = [TEMPLATES.index(template) for template in NAME_TEMPLATES]
    name_matches = F.filter(
        "notices", lambda notice: notice.template.isin(name_template_ids)
    )
    return scan_licenses(Corpus(spark, sf_dir).documents).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.first_word).alias("first_word"),
        array_max(name_matches.first_word).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.coverage"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% from training."""
    corpus = Corpus(spark, sf_dir)
    model = ToxicityModel.fit(
        corpus.documents, corpus.labels.where(~TOXICITY_HOLDOUT.holds())
    )
    return _select_predictions(
        model.score(corpus.documents), TOXICITY_HOLDOUT, MIN_TOXICITY
    )


def _select_predictions(
    scored_df: DataFrame, holdout: Fold, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", holdout.holds().alias("held_out"), "score", predicted
    )
