"""Each operator over its whole table, with production parameters: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.alignment import align_tokenizers
from shopflow.llm.clustering import cluster_vectors
from shopflow.llm.decontamination import contaminated_documents
from shopflow.llm.embeddings import near_duplicate_embeddings
from shopflow.llm.language import fit_languages, identify_languages
from shopflow.llm.packing import pack_documents
from shopflow.llm.quality import fit_quality, score_quality
from shopflow.llm.sharding import shard_documents
from shopflow.llm.simhash import near_duplicate_documents
from shopflow.llm.storage import table
from shopflow.llm.urls import UrlRule, judge_urls
from shopflow.llm.warc import read_captures, write_archives
from shopflow.workspace import run_folder

SHARDS = 24
GOOD = 0.7  # texts of at least this score count as good
URL_RULES = [
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in TOKENIZER_DIR, by default the word-level tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by its id alone; never for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of at least 0.98."""
    return near_duplicate_embeddings(table(spark, folder, "embeddings"), 0.98)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the documents is held out from learning."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels").select("doc_id", "quality")
    held = _held_out(4, 2)
    model = fit_quality(documents.where(~held).select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    documents, held = table(spark, folder, "documents"), _held_out(3, 1)
    languages = fit_languages(documents.where(~held))
    return identify_languages(documents.select("doc_id", "text"), languages).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score"
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over four-word shingles, and groups of those at most four bits apart."""
    return near_duplicate_documents(table(spark, folder, "documents"), words=4, distance=4)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards, by the law ``key``: doc_id and the number of shards decide."""
    return shard_documents(table(spark, folder, "documents"), SHARDS).withColumn("law", F.lit("key"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, each ended by id 2, packed into sequences of 4096."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(), end=2, sequence=4096)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document, with up to one edit for 20 characters."""
    return contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back: payload size and digest, and which page a revisit refers to."""
    path = run_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    captures = read_captures(spark, path, payloads=False)
    about = F.col("metadata.fields")
    return captures.select(
        about["page-id"].cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        about["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the url of every page."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in eight clusters after ten rounds, in integer arithmetic."""
    return cluster_vectors(table(spark, folder, "embeddings"), clusters=8, rounds=10, dimensions=64)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of a byte-level and a piece tokenizer aligned in every document, with corpus-wide counts of the ids that meet."""
    return align_tokenizers(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
