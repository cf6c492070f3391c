"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder of tables) and works on all documents that the stage before it kept. Stages but the last return
the columns of ``documents``, whatever further columns it has; their results are written as Parquet in the cluster's shared folder
and read again. An empty table passes through. Documents without a letter go at the first stage that can tell languages apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.decontamination import without_benchmark
from shopflow.llm.language import UNDETERMINED, fit_languages, language_of
from shopflow.llm.packing import pack_documents
from shopflow.llm.quality import fit_quality, score_quality
from shopflow.llm.queries import GOOD, tokenizer_file
from shopflow.llm.simhash import without_near_duplicates
from shopflow.llm.storage import stored, table

KNOWN = 0.3  # a text belongs to no known language if fewer of its n-grams are known


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the languages that ``docs`` is labelled with; all of them if it has no labels."""
    languages = fit_languages(docs)
    if not languages.languages:
        return docs
    found = docs.select(F.struct("*").alias("document"), language_of(F.col("text"), languages, spark).alias("found"))
    return found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= KNOWN)).select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model, learned from ``labels``, takes for good; all of them without labels."""
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = score_quality(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.where(F.col("score") >= GOOD).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, words=4, distance=4)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that contain no test item of ``benchmark``."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as token ids in sequences of 4096."""
    return pack_documents(docs, tokenizer_file(), end=2, sequence=4096)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
