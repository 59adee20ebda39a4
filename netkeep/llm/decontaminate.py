"""Finding benchmark passages in training documents by winnowing.

Every run of ``SPAN`` words shared by a document and a benchmark item counts. Both
sides hash all their five-word grams and keep, of every six neighbouring grams,
the smallest hash. A shared run of ten words has the same six grams on both
sides, so both keep the same one: no shared run can be missed, though only about
two in seven grams are stored and joined. A joined gram is then extended word by
word to both sides, and counts if the agreement reaches ten words.

Items of fewer than ten words count as a whole and are looked up by the hash of
all their words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep.llm.rows import sized

SPAN = 10
GRAM = 5
_REACH = SPAN - GRAM  # words that a shared run can extend beyond a gram, to either side
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Up to this many distinct short items, documents are filtered by them before the join.
_LISTED = 1000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in order: runs of ASCII letters, digits and all non-ASCII characters.

    Only A-Z is lower-cased. A null text has no words.
    """
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _starts(count: Column) -> Column:
    """0 to count - 1; no element for a count below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _gram(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(length)])


def _mark(length: int, at: Column, gram: Column) -> Column:
    return F.struct(F.lit(length).alias("length"), at.alias("at"), gram.alias("hash"))


def _whole_items(count: Column, length: int, listed: list[int] | None) -> Column:
    """Marks of all runs of ``length`` words, or only of those whose hash is listed."""
    marks = F.transform(_starts(count - length + 1), lambda i: _mark(length, i, _gram(F.col("words"), i, length)))
    return marks if listed is None else F.filter(marks, lambda m: m["hash"].isin(listed))


def _fingerprints(rows: DataFrame, short: dict[int, list[int] | None]) -> DataFrame:
    """Adds ``marks``: (length, at, hash) of the kept grams, and of whole-item grams for each length in short.

    Unpack them with explode_outer: for explode, the optimizer adds a filter on the array and
    repeats all of the steps below inside it, once per word.
    """
    count = F.size("words")
    window = SPAN - GRAM + 1
    rows = rows.withColumn("grams", F.transform(_starts(count - GRAM + 1), lambda i: _gram(F.col("words"), i, GRAM)))
    rows = rows.withColumn(
        "least",
        F.transform(
            _starts(count - SPAN + 1), lambda i: F.least(*[F.get("grams", i + k) for k in range(window)])
        ),
    )
    # A gram is kept if it is the smallest of some window that holds it.
    kept = F.filter(
        _starts(F.when(count >= SPAN, count - GRAM + 1).otherwise(0)),
        lambda i: F.get("grams", i) == F.greatest(*[F.get("least", i - k) for k in range(window)]),
    )
    marks = [F.transform(kept, lambda i: _mark(SPAN, i, F.get("grams", i)))]
    marks += [_whole_items(count, length, listed) for length, listed in short.items()]
    return rows.withColumn("marks", F.concat(*marks)).drop("grams", "least")


def _around() -> Column:
    """The words of a kept gram with those around it; null beyond the text's ends."""
    pad = F.array_repeat(F.lit(None).cast("long"), _REACH)
    return F.concat(pad, F.col("words"), pad)


def _agreeing(steps: list[int]) -> Column:
    """How many of the steps away from a gram agree before the first that doesn't."""
    same = [F.coalesce(F.get("around", F.lit(s)) == F.get("item_around", F.lit(s)), F.lit(False)) for s in steps]
    return reduce(lambda rest, s: F.when(s, rest + 1).otherwise(0), reversed(same), F.lit(0))


def contamination(
    docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For every row of docs: the columns in keep, n_words, n_hit and item_ids.

    n_hit counts the document's words inside any run of ten words (or a whole shorter
    item) that it shares with an item; item_ids lists those items, sorted as strings.
    Texts that are null or have no words share nothing, nor do items without words.
    Repeated documents are judged each, repeated items count once, and an item
    without an id adds to n_hit only.
    """
    known = items.select(F.col(item_id).cast("string").alias("item_id"), word_hashes(F.col(item_text)).alias("words")).where(
        F.size("words") > 0
    )
    brief = known.where(F.size("words") < SPAN)
    short: dict[int, list[int] | None] = {}
    for row in brief.groupBy(F.size("words").alias("n")).agg(F.count("*").alias("items")).collect():  # nine rows at most
        short[row.n] = None
        if row["items"] <= _LISTED:
            whole = brief.where(F.size("words") == row.n).select(_gram(F.col("words"), F.lit(0), row.n)).distinct()
            short[row.n] = [r[0] for r in whole.collect()]
    item_marks = (
        _fingerprints(known, {n: None for n in short})
        .select("item_id", "words", F.explode_outer("marks").alias("mark"))
        .where((F.col("mark.length") == SPAN) | (F.col("mark.length") == F.size("words")))
        .select("item_id", "mark.length", "mark.hash", F.slice(_around(), F.col("mark.at") + 1, SPAN + _REACH).alias("item_around"))
        .distinct()
    )

    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
        F.monotonically_increasing_id().alias("row"),
        word_hashes(F.col(text)).alias("words"),
    )
    # One mark of length zero stands for the document itself, so that clean documents stay.
    itself = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).alias("at"), F.col("row").alias("hash")))
    rows = _fingerprints(rows, short).withColumn("marks", F.concat(itself, "marks")).withColumn("padded", _around())
    marks = rows.select("kept", "row", F.size("words").alias("n_words"), "padded", F.explode_outer("marks").alias("mark")).select(
        "kept", "row", "n_words", "mark.length", "mark.at", "mark.hash",
        F.slice("padded", F.col("mark.at") + 1, SPAN + _REACH).alias("around"),
    )
    met = marks.join(sized(item_marks, "benchmark_fingerprints"), ["length", "hash"], "left").where(
        "length = 0 or item_around is not null"
    )
    before = F.when(F.col("length") == SPAN, _agreeing(list(range(_REACH - 1, -1, -1)))).otherwise(0)
    after = F.when(F.col("length") == SPAN, GRAM + _agreeing(list(range(SPAN, SPAN + _REACH)))).otherwise(F.col("length"))
    spans = met.select("kept", "row", "n_words", "length", "item_id", (F.col("at") - before).alias("start"), (F.col("at") + after).alias("end"))
    hit = F.when((F.col("length") > 0) & (F.col("end") - F.col("start") >= F.col("length")), F.struct("start", "end"))
    # Overlapping spans of one document are merged by listing their word positions once.
    return (
        spans.withColumn("hit", hit)
        .groupBy("row", "kept", "n_words")
        .agg(F.collect_set("hit").alias("hits"), F.collect_set(F.when(F.col("hit").isNotNull(), F.col("item_id"))).alias("item_ids"))
        .select(
            "kept.*",
            F.col("n_words").cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1))))).cast("long").alias("n_hit"),
            F.array_sort("item_ids").alias("item_ids"),
        )
    )
