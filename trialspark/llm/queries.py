"""Corpus jobs over a folder that holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark``.

Each job is a function of the session and the folder and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.decontamination import find_contaminated
from trialspark.llm.license_scan import scan_licenses
from trialspark.llm.line_dedup import repeated_lines
from trialspark.llm.mixing import mix_sources
from trialspark.llm.ngram_join import ngram_components
from trialspark.llm.sharding import place_on_shards
from trialspark.llm.toxicity import TOXIC_SCORE, ToxicityModel, score_toxicity, train_toxicity
from trialspark.llm.url_rules import judge_urls
from trialspark.llm.vector_search import nearest_vectors

#: The longest rule that fits a url decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(id_col: str = "doc_id"):
    """A fixed third of all ids, never used to learn labels."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the labelled documents outside the held-out third."""
    known = labels.where(~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return train_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    docs = _read(spark, root, "documents")
    scores = score_toxicity(docs, toxicity_model(docs, _read(spark, root, "labels")))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending"
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(_read(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_components(_read(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in each document."""
    return scan_licenses(_read(spark, root, "documents"))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document that nearly repeat an earlier line of the corpus."""
    return repeated_lines(_read(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    return nearest_vectors(_read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return place_on_shards(_read(spark, root, "documents").select("doc_id"), SHARDS)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 1, 2 and 3 takes."""
    return mix_sources(_read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return find_contaminated(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
