"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkeep.llm import bpe, decontaminate, line_templates, quality, simhash
from netkeep.llm.rows import row_hash, without
from netkeep.llm.words import default_vocabulary
from netkeep.sources.storage import stored

_HASH = "_document"


def _marked(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_HASH, row_hash(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return without(docs, quality.judge(_marked(docs), [_HASH]).where("not kept").select(_HASH), "rejected_documents")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes recurring boilerplate lines out of the texts."""
    kept = line_templates.drop_recurring_lines(docs, counted=None)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    It is the one with the smallest id; documents without an id come last. Different
    documents that share an id are told apart, and equal rows count as one document.
    """
    rank = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", row_hash(docs).alias("hash"))
    groups = simhash.near_duplicates(docs.select("text", rank.alias("rank")), doc_id="rank", shingle_words=3, bits=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id.hash").alias(_HASH))
    return _marked(docs).join(first, _HASH, "left_semi").dropDuplicates([_HASH]).select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = decontaminate.contamination(_marked(docs), items, [_HASH])
    return without(docs, found.where("n_hit > 0").select(_HASH), "contaminated_documents")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "source", "lang", bpe.encode(F.col("text"), default_vocabulary()).alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
