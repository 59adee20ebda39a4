"""Dropping boilerplate lines that recur across documents, variable fields included.

Lines are parsed by a tree of fixed depth, as log parsers do: first by their number of
tokens, then by their leading tokens. Among enough words, tokens with a digit are variable
fields from the start; rows of figures are compared exactly. A leaf can hold many templates.
Its lines are grouped by what they say at further places, and each is compared with the most
common line of every group it is in: if the two agree in most places, that line is its
template and the rest are variable fields. A line that agrees with none stands for itself.

A template found in enough documents is boilerplate, and so is a long line that two
documents share word for word. Its lines stay in the first of
those documents and are dropped from the others, so no content is lost to the corpus.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep.llm.rows import BUSY_KEYS, join_counted, row_hash, sized
from netkeep.sources.storage import stored

LEADING_TOKENS = 3
# Share of a line's tokens, other than those with a digit, that must agree with its template.
SIMILARITY = 0.8
# The tokens after the leading ones are cut into up to so many stretches; lines are compared if one is equal.
STRETCHES = 8
MIN_DOCUMENTS = 3
# Shorter lines recur by chance.
MIN_TOKENS = 4
# Lines from this length on don't: two documents with the same one are enough.
LONG_TOKENS = 8
# A line's figures are variable fields if it has so many words, and they are half of its tokens.
MIN_WORDS = 3
# A line without blanks, such as a long address, counts as one token for so many bytes.
TOKEN_BYTES = 16
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words: two characters are a token.
_UNSPACED = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3001}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
_BLANKS = r" *[\t\x0B\f\r\x{A0}\x{3000}][ \t\x0B\f\r\x{A0}\x{3000}]*| {2,}"


def _spaced(text: Column) -> Column:
    """text with single blanks between the tokens of each line."""
    # Plain searches for bytes come first: most texts need neither expression.
    blanks = reduce(or_, [F.contains(text, F.lit(blank)) for blank in ("  ", "\t", "\r", "\x0b", "\f", "\xa0", "\u3000")])
    unspaced = (F.octet_length(text) != F.char_length(text)) & text.rlike(_UNSPACED)
    spaced = F.regexp_replace(F.regexp_replace(text, f"({_UNSPACED}{{2}})", "$1 "), _BLANKS, " ")
    return F.when(blanks | unspaced, spaced).otherwise(text)


def _line_hashes(text: Column) -> Column:
    """Hashes (leaf, line, copy) and whether the line is long, per line; all null for a line too short to count."""

    def masked(line: Column) -> Column:
        fields = F.when(line.rlike("[0-9]"), F.regexp_replace(line, "[^ ]*[0-9][^ ]*", "<*>")).otherwise(line)
        return F.struct(line.alias("whole"), fields.alias("fields"))

    def chosen(both: Column) -> Column:
        line, fields = both["whole"], both["fields"]
        words = F.regexp_count(fields, F.lit(r"\p{L}[^ ]*"))
        figures_only = (line != fields) & ((words < MIN_WORDS) | (2 * words < _token_count(line)))
        return F.struct(line.alias("whole"), F.when(figures_only, line).otherwise(fields).alias("line"), figures_only.alias("exact"))

    def hashes(chosen: Column) -> Column:
        line = chosen["line"]
        # Leading tokens and the token count need no array of all tokens: blanks are counted instead.
        tokens = _token_count(line)
        # A line that is compared exactly has a leaf of its own.
        leaf = F.when(chosen["exact"], F.xxhash64(line)).otherwise(F.xxhash64(tokens, F.substring_index(line, " ", LEADING_TOKENS)))
        length = F.greatest(tokens, F.octet_length(line) / TOKEN_BYTES)
        found = F.struct(
            leaf.alias("leaf"), F.xxhash64(line).alias("line"), F.xxhash64(chosen["whole"]).alias("copy"), (length >= LONG_TOKENS).alias("long")
        )
        return F.when(length >= MIN_TOKENS, found)

    # Several passes: inside one lambda, each use of a masked line would mask it anew.
    return F.transform(F.transform(F.transform(F.transform(F.split(_spaced(text), "\n"), lambda line: F.trim(line)), masked), chosen), hashes)


def _token_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def _tokens(line: Column) -> Column:
    """Hashes of the tokens between single blanks, equal for all tokens with a digit."""
    return F.transform(F.split(line, " "), lambda t: F.when(t.rlike("[0-9]"), 0).otherwise(F.xxhash64(t)))


def _count_lines(lines: DataFrame) -> DataFrame:
    """Each line with its leaf, number of documents, number of copies and first copy."""
    first = F.min(F.struct("doc.hash", "number")).alias("first")
    counts = lines.groupBy("leaf", "line").agg(F.count_distinct("doc").alias("documents"), F.count("*").alias("copies"), first)
    return stored(counts, "line_counts")


def _with_templates(lines: DataFrame, counted: DataFrame, templates: DataFrame) -> DataFrame:
    """lines with their template, null if they stand for themselves.

    All copies of a common line would meet in one task, so they stay where they are and the
    few common lines come to them; other lines are dealt by their hash.
    """
    templates = sized(templates, "joined_lines")
    total = counted.agg(F.sum("copies")).first()[0] or 0
    common = counted.where(F.col("copies") * BUSY_KEYS > total).select("line").distinct().join(templates, "line", "left")
    common = common.select("line", F.struct("template").alias("_common"))
    dealt_by = F.when(F.col("_common").isNull(), F.col("line")).otherwise(F.xxhash64("doc", "number"))
    marked = lines.join(F.broadcast(common), "line", "left").withColumn("_dealt_by", dealt_by)
    found = marked.join(templates.select(F.col("line").alias("_dealt_by"), "template"), "_dealt_by", "left")
    template = F.when(F.col("_common").isNull(), F.col("template")).otherwise(F.col("_common.template"))
    return found.withColumn("template", template).drop("_common", "_dealt_by")


def _templates(docs: DataFrame, text: str, counted: DataFrame, min_documents: int) -> DataFrame:
    """(line, template) for lines that share a template with others instead of standing for themselves."""
    leaves = counted.groupBy("leaf").agg(F.count("*").alias("variants"), F.sum("documents").alias("documents"))
    leaves = leaves.where((F.col("variants") > 1) & (F.col("documents") >= min_documents)).select("leaf")
    variants = counted.join(leaves, "leaf").select("leaf", "line", "documents", F.col("first.hash").alias("doc"), "first.number")
    # Only these lines are read again, one copy of each.
    wanted = variants.groupBy("doc").agg(F.collect_list(F.struct("number", "leaf", "line", "documents")).alias("wanted"))
    again = docs.select(row_hash(docs).alias("doc"), F.split(F.col(text), "\n").alias("lines")).join(sized(wanted, "line_variants"), "doc")
    tokens = again.select("lines", F.explode("wanted").alias("w")).select(
        "w.leaf", "w.line", "w.documents", _tokens(F.trim(_spaced(F.get("lines", F.col("w.number"))))).alias("tokens")
    )
    tokens = stored(tokens.dropDuplicates(["leaf", "line"]), "line_tokens")
    # Each stretch of tokens names a group, whose most common line is compared with the others.
    width = F.greatest(F.ceil((F.size("tokens") - LEADING_TOKENS) / STRETCHES), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(LEADING_TOKENS + 1), F.greatest(F.size("tokens"), F.lit(LEADING_TOKENS + 1)), width)
    groups = F.transform(starts, lambda at: F.xxhash64("leaf", at, F.slice("tokens", at, width)))
    grouped = tokens.where(F.size("tokens") > LEADING_TOKENS).select("line", "documents", F.explode(groups).alias("group"))
    common = grouped.groupBy("group").agg(F.max(F.struct("documents", "line")).alias("top"), F.count("*").alias("n")).where("n > 1")
    pairs = grouped.join(sized(common.select("group", F.col("top.line").alias("common")), "line_groups"), "group")
    pairs = stored(pairs.select("line", "documents", "common").distinct(), "line_pairs")
    models = tokens.join(pairs.select(F.col("common").alias("line")).distinct(), "line", "left_semi")
    models = sized(models.select(F.col("line").alias("common"), F.col("tokens").alias("model")), "common_lines")
    # Tokens with a digit are 0: they are no evidence for a template.
    words = F.size(F.filter("tokens", lambda t: t != 0))
    agreeing = F.size(F.filter("tokens", lambda t, i: (t != 0) & (t == F.get("model", i))))
    alike = pairs.join(tokens.select("line", "tokens"), "line").join(models, "common").where(agreeing >= SIMILARITY * words)
    alike = stored(alike.select("line", "documents", "common"), "alike_lines")
    # Of several, a line takes the template that most documents have, as its fellows do.
    spread = alike.groupBy("common").agg(F.sum("documents").alias("n"), F.count("*").alias("variants")).where("variants > 1")
    best = alike.join(sized(spread, "template_spread"), "common").groupBy("line").agg(F.max(F.struct("n", "common")).alias("best"))
    return best.select("line", F.xxhash64(F.lit("template"), "best.common").alias("template"))


def drop_recurring_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_documents: int = MIN_DOCUMENTS,
    counted: str | None = "n_dropped",
) -> DataFrame:
    """docs with recurring lines taken out of the text; a column named by counted (long) tells how many.

    A template recurs if at least min_documents documents have it, a long line also if two have
    exact copies. All of its lines stay in the
    document with the smallest doc_id (null before all others). Rows that are equal in every column are one document
    here and keep the same text. Null texts stay null, lines of fewer than four tokens (or 64 bytes) stay, and a
    document may end up with an empty text. All columns and rows of docs are returned; the count takes the
    place of an own column of its name, and is left out if counted is None.
    """
    marked = docs.select(F.struct(F.col(doc_id).alias("id"), row_hash(docs).alias("hash")).alias("doc"), _line_hashes(F.col(text)).alias("lines"))
    lines = marked.select("doc", F.posexplode_outer("lines").alias("number", "hashes")).select("doc", "number", "hashes.*")
    lines = stored(lines.where("line is not null").distinct(), "document_lines")
    counted_lines = _count_lines(lines)
    joined = _with_templates(lines, counted_lines, _templates(docs, text, counted_lines, min_documents))
    # A long line counts as itself too, unless that is its template.
    template = F.struct(F.coalesce("template", "line").alias("template"), F.lit(min_documents).alias("needed"))
    copy = F.struct(F.col("copy").alias("template"), F.lit(min(2, min_documents)).alias("needed"))
    own = F.col("template").isNull() & (F.col("line") == F.col("copy"))
    names = F.when(~F.col("long"), F.array(template)).when(own, F.array(copy)).otherwise(F.array(template, copy))
    named = joined.select("doc", "number", F.explode(names).alias("name")).select("doc", "number", "name.*")
    named = stored(named, "line_templates")
    recurring = (
        named.groupBy("template", "doc").agg(F.min("needed").alias("needed"), F.count("*").alias("lines"))
        .groupBy("template")
        .agg(F.count("*").alias("documents"), F.min("doc").alias("first"), F.min("needed").alias("needed"), F.sum("lines").alias("lines"))
        .where("documents >= needed")
        .select("template", "first", "lines")
    )
    recurring = stored(recurring, "recurring_templates")
    dropped = join_counted(named, recurring, "template", "lines").where("doc.hash != first.hash").groupBy(F.col("doc.hash").alias("doc")).agg(F.collect_set("number").alias("_dropped"))
    held = docs.select(F.struct("*").alias("row"), row_hash(docs).alias("doc"), F.col(text).alias("text"))
    held = held.join(sized(dropped, "dropped_lines"), "doc", "left")
    rest = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i)), "\n")
    )
    names = [F.col(f"row.`{c}`") if c != text else rest.alias(c) for c in docs.columns if c != counted]
    count = [F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias(counted)] if counted else []
    return held.select(*names, *count)
