"""Queries that run each corpus operator with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from hopstrata.llm.language import identify_languages, train_language_model
from hopstrata.llm.license_training import train_license_model
from hopstrata.llm.licenses import scan_licenses
from hopstrata.llm.mixing import Mixture, cyclic_weights
from hopstrata.llm.neighbours import HashIndex
from hopstrata.llm.packing import pack_pieces
from hopstrata.llm.simhash import find_near_duplicate_groups
from hopstrata.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from hopstrata.llm.tokens import tokenize_into_pieces
from hopstrata.llm.toxicity import THRESHOLD, score_toxicity
from hopstrata.llm.toxicity_training import train_toxicity_model
from hopstrata.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table

STANDARD_MIXTURE = Mixture(cyclic_weights((3, 1, 2)), scale=1.5, max_copies=2)

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a quarter of them from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = in_fold(2, 4)
    model = train_toxicity_model(
        docs, LABELS.read(spark, data_dir).filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies of each document to sample to reach the target source weights."""
    return STANDARD_MIXTURE.plan(DOCUMENTS.read(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence, offset and token id checksum of every piece of ``docs``."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the manifest."""
    return build_packing_manifest(DOCUMENTS.read(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a fifth of them from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = in_fold(0, 5)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return HashIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), neighbours=20
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the supporting paragraphs."""
    docs = DOCUMENTS.read(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL or an alias."""
    return classify_urls(
        PAGES.read(spark, data_dir), build_rule_table(spark, URL_RULES)
    )
