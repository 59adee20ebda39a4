"""Each corpus operation applied to the whole ``documents`` table with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkeep.llm import (
    bpe, decontaminate, fill_in_middle, language, line_templates, packed_ids, quality, secrets, sharding, simhash, url_filter
)
from netkeep.llm.words import default_vocabulary

END_OF_DOCUMENT = 2
SHARDS = 8
# Hosts and paths that pages are allowed or blocked by: (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _spans(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    vocabulary = default_vocabulary()
    ids = _table(spark, sf_dir, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    both = ids.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and in which items."""
    found = decontaminate.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, bits=2)


def packed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as packed token ids and returns what the files hold for each."""
    files = packed_ids.write_packed(_table(spark, sf_dir, "documents"), default_vocabulary(), END_OF_DOCUMENT)
    return packed_ids.read_packed(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, from a model fitted on four fifths of the labelled ones."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.label(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in every document with their places; the base kinds are counted one by one."""
    found = _table(spark, sf_dir, "documents").select("doc_id", secrets.scan(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*[r.kind for r in secrets.BASE_RULES]))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(r.kind) for r in secrets.BASE_RULES], F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("found")).alias("spans")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, with nearly equal bytes in each of eight shards."""
    keep = {"doc_id": F.col("doc_id"), "text_crc32": F.crc32(F.coalesce("text", F.lit("")))}
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    placed = sharding.balance(_table(spark, sf_dir, "documents"), SHARDS, size, F.col("text"), keep)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge(_table(spark, sf_dir, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def recurring_lines_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the boilerplate lines that recur across them."""
    return line_templates.drop_recurring_lines(_table(spark, sf_dir, "documents"))


def filtered_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(_table(spark, sf_dir, "pages"), rules, ["page_id"])


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from that."""
    draws = fill_in_middle.draws(F.col("doc_id"))
    docs = _table(spark, sf_dir, "documents").select("doc_id", fill_in_middle.rearrange(F.col("text"), draws).alias("fim"))
    return docs.select("doc_id", "fim.*").select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
