"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Every stage takes a SparkSession, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
regardless of column names. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.llm.decontamination import drop_contaminated
from ebbtide.llm.jaccard_join import drop_near_duplicates
from ebbtide.llm.mixing import mix_sources
from ebbtide.llm.quality import fit_quality_model, ratings_from_labels
from ebbtide.llm.queries import TRAINING_MIXTURE, export_token_ids
from ebbtide.llm.rows import store
from ebbtide.sources.tables import load_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than not. Documents with no words are dropped."""
    ratings = ratings_from_labels(load_tables(spark, sf_dir)("labels"))
    return fit_quality_model(docs, ratings).select(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard on 5-word shingles).

    Duplicate rows are kept once, and documents with no words never match other documents.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null texts are kept."""
    return drop_contaminated(docs, load_tables(spark, sf_dir)("benchmark"))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that every source, including null, meets its target."""
    return mix_sources(docs, TRAINING_MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each row's location. Null text encodes as the end token."""
    return export_token_ids(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", resample_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet."""
    docs = load_tables(spark, sf_dir)("documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
