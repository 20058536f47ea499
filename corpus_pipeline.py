"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve their input columns. See each operator's docstring for how it
handles null, empty and duplicate rows; an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hopstrata.llm.language import filter_known_languages, train_language_model
from hopstrata.llm.queries import STANDARD_MIXTURE, in_fold, build_packing_manifest
from hopstrata.llm.simhash import drop_near_duplicates
from hopstrata.llm.tables import DOCUMENTS, LABELS
from hopstrata.llm.toxicity import drop_toxic
from hopstrata.llm.toxicity_training import train_toxicity_model
from hopstrata.storage.workspace import new_scratch_path, scoped_scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labelled languages."""
    return filter_known_languages(docs, train_language_model(docs))


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents. Labels held out for evaluation are excluded from training."""
    train_labels = LABELS.read(spark, sf_dir).filter(~in_fold(2, 4))
    return drop_toxic(docs, train_toxicity_model(docs, train_labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    return STANDARD_MIXTURE.apply(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy to a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", deduplicate),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each output to the shared scratch folder and reading it back."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        with scoped_scratch_folder(spark):
            result, output_path = stage(spark, docs, sf_dir), new_scratch_path(
                spark, name
            )
            result.write.parquet(output_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
    return docs
