"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so a change never needs the corpus: an inserted document adds its tokens, a
deleted one subtracts them, and a revised count does both. Each batch of changes is summed up
and appended under its batch id. A batch that is committed again, after a failure or by
mistake, is recognised by its id and counts once. From time to time ``compact`` adds up all
batches, so reading totals stays as fast as on the first day.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkeep.llm.words import WordIds, WordSplitter
from netkeep.sources.storage import new_version

DIMENSIONS = ["source", "lang", "tokenizer"]
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
_TEXTS_AT_ONCE = 256
# Readers of the store's own files pass over names that start with an underscore.
_COMPACTED = "_compacted"


def tokenizer_version(vocabulary: str) -> str:
    """A name that changes whenever the vocabulary file does."""
    with open(vocabulary, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()[:12]


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Number of tokens (long) of a text column; zero for a null or empty text."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordIds(WordSplitter(vocabulary))
        for texts in batches:
            parts = (texts.slice(at, _TEXTS_AT_ONCE).to_pylist() for at in range(0, len(texts), _TEXTS_AT_ONCE))
            yield pa.array([len(ids) for part in parts for ids in words.of(part)], pa.int64())

    return counts(text)


def signed(docs: DataFrame, sign: int, vocabulary: str, text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Changes for documents that enter (sign 1) or leave (sign -1) the corpus."""
    return docs.select(
        F.col(source).cast("string").alias("source"),
        F.col(lang).cast("string").alias("lang"),
        F.lit(tokenizer_version(vocabulary)).alias("tokenizer"),
        F.lit(sign).cast("long").alias("documents"),
        (sign * count_tokens(F.col(text), vocabulary)).alias("tokens"),
    )


def _current(spark: SparkSession, store: str) -> str:
    """The folder that holds all that counts: the newest complete compaction, or the store itself."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/{_COMPACTED}/*/*.parquet")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    newest = max((file.getPath().getParent().getName() for file in found), default=None)
    return f"{store}/{_COMPACTED}/{newest}" if newest else store


def commit(changes: DataFrame, store: str, batch: str) -> None:
    """Appends the sums of one batch of changes to the store, a folder that all executors share.

    The few sums go to a single file, which appears as a whole or not at all.
    """
    sums = changes.groupBy(*DIMENSIONS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(new_version())}).repartition(1).write.mode("append").parquet(
        _current(changes.sparkSession, store)
    )


def compact(spark: SparkSession, store: str) -> None:
    """Adds up all batches so far; later commits and totals start from there.

    The batch ids are kept, so a batch that is committed again still counts once. The sums go to
    a single file in a new folder: a stop leaves the earlier state, whose files stay. No commit
    may run meanwhile. Compacting an empty store or doing so twice changes no total.
    """
    seen = spark.read.schema(_SCHEMA).parquet(_current(spark, store)).select("batch").distinct()
    # An empty attempt comes before all others, so it is the one that counts.
    ids = seen.where("batch != ''").select("batch", F.lit("").alias("attempt"), F.lit(0).alias("documents"), F.lit(0).alias("tokens"))
    sums = totals(spark, store).withColumns({"batch": F.lit(""), "attempt": F.lit("")})
    both = sums.unionByName(ids, allowMissingColumns=True).repartition(1)
    both.write.parquet(f"{store}/{_COMPACTED}/{new_version()}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all batches, each counted once.

    Null is a source or language like others. Groups without documents and tokens are left out.
    """
    sums = spark.read.schema(_SCHEMA).parquet(_current(spark, store))
    first = sums.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        sums.join(first, ["batch", "attempt"])
        .groupBy(*DIMENSIONS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
