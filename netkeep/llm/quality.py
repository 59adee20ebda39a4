"""Document quality: fixed rules, then robust multivariate outliers.

The fixed rules reject very short documents and documents that repeat themselves.
The others are compared with their peers, the documents of the same language and
source: a vector of word length, share of symbols and share of echoed words is an
outlier if its Mahalanobis distance is beyond the cut-off. Mean and covariance come from the minimum-
covariance-determinant (MCD) method: they are estimated on the three quarters of
the peers that lie closest together, so junk cannot hide by shifting them.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep.llm.rows import sized
from netkeep.sources.storage import stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
_SPACE = r"[\x09-\x0D\x20]+"

# Share of the peers that the estimates rest on, and steps that re-select them.
CORE_SHARE = 0.75
STEPS = 4
# Fewer peers than this are pooled by language, then compared with all documents.
MIN_PEERS = 200
_ALL = 0
# What a language's usual word length weighs against a document's own, in documents: the median of a few says little.
STEADY_DOCUMENTS = 20
# Quantiles of the chi-squared distribution with one degree of freedom per feature: a document
# is rejected beyond the 99.9 % one, and the median puts the scale of the distances right.
CUT_OFF = 16.27
_CHI2_MEDIAN = 2.366
# Each feature's variance is that of the core plus the square of this: where most peers agree
# exactly, as on having no symbols, a stray one is still no sign of junk.
FEATURES = {"word_length": 0.1, "symbol_share": 0.03, "echo_share": 0.05}
# Every text counts as having this many ordinary words more, so a few words can't make a short one an outlier.
ORDINARY_WORDS = 10


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns in keep and the statistics that the rules read, for every row of docs.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words inside any run of five words
    that occurs more than once) and n_echoes (words that equal the word before them).
    All are zero for a null text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
        whole.alias("text"),
        F.array_remove(F.split(whole, _SPACE), "").alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    symbols = sum((F.octet_length("text") - F.octet_length(F.replace("text", F.lit(c))) for c in SYMBOLS), F.lit(0))
    rows = rows.select(
        "kept",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        symbols.alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    count = F.col("n_words") - WINDOW + 1
    places = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    # Runs are sorted by hash with their place in the low bits, so equal runs become neighbours.
    bits = F.ceil(F.log2(F.col("n_words") + 2.0)).cast("int")
    rows = rows.withColumn("bits", bits).withColumn(
        "runs", F.transform(places, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    )
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    rows = rows.withColumn("low", low).withColumn(
        "sorted",
        F.sort_array(F.transform("runs", lambda run, i: run.bitwiseAND(F.bitwise_not("low")).bitwiseOR(i.cast("long")))),
    )

    def same_run(run: Column, other: Column) -> Column:
        place = lambda r: r.bitwiseAND(F.col("low")).cast("int")
        return (run.bitwiseXOR(other) <= F.col("low")) & (run.bitwiseXOR(other) >= 0) & (
            F.get("runs", place(run)) == F.get("runs", place(other))
        )

    repeated = F.filter(
        "sorted",
        lambda run, i: F.coalesce(same_run(run, F.get("sorted", i - 1)), F.lit(False))
        | F.coalesce(same_run(run, F.get("sorted", i + 1)), F.lit(False)),
    )
    rows = rows.withColumn("repeated", F.sort_array(F.transform(repeated, lambda run: run.bitwiseAND(F.col("low")))))
    # Each repeated run adds the words up to the next one, or all of its own.
    covered = F.aggregate(
        F.transform("repeated", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, more: total + more,
    )
    return rows.select(
        "kept.*",
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols")],
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("long").alias("n_echoes"),
    )


def base_failed() -> Column:
    """Whether the fixed rules reject a row of text_statistics."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _features(word_length: Column) -> Column:
    """Vector of FEATURES, given the usual word length of the language; square roots steady the spread of shares."""
    words = F.col("n_words") + ORDINARY_WORDS
    chars = F.col("word_chars") + ORDINARY_WORDS * word_length
    return F.array(F.log(chars / word_length / words), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_echoes") / words))


def _distance(means: Column, spread: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance of ``x`` from the factor (lower triangle) of a covariance matrix."""
    steps: list[Column] = []
    for i in range(len(FEATURES)):
        rest = F.get("x", F.lit(i)) - F.get(means, F.lit(i))
        for j, done in enumerate(steps):
            rest = rest - spread[i, j] * done
        steps.append(rest / spread[i, i])
    return sum((s * s for s in steps), F.lit(0.0))


def _factor(estimates: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of a covariance matrix in columns c_i_j as l_i_j."""
    for i, floor in enumerate(FEATURES.values()):
        for j in range(i + 1):
            known = F.col(f"c_{j}_{i}") + (floor**2 if i == j else 0)
            for k in range(j):
                known = known - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            # With the floor added the matrix is positive definite; the bound only absorbs rounding.
            value = F.sqrt(F.greatest(known, F.lit(floor**2 / 2))) if i == j else known / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", value)
    return estimates


def outlier_distances(rows: DataFrame, id_column: str) -> DataFrame:
    """(id_column, distance) for rows of text_statistics with id_column, lang and source.

    Peers are the rows of a language and source (null is a value like others). Too small
    groups are pooled by language; what is then still too small is compared with all rows.
    """
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = sizes.groupBy("lang").agg(F.sum(F.when(F.col("n") < MIN_PEERS, F.col("n"))).alias("pooled"))
    own_length = F.col("word_chars") / F.col("n_words")
    lengths = rows.groupBy("lang").agg(F.percentile_approx(own_length, 0.5).alias("word_length"), F.count("*").alias("n_lang"))
    by_lang = by_lang.alias("b").join(lengths.alias("w"), F.col("b.lang").eqNullSafe(F.col("w.lang"))).select("b.*", "word_length", "n_lang")
    groups = sizes.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")), "left").select(
        F.col("s.lang").alias("g_lang"),
        F.col("s.source").alias("g_source"),
        F.when(F.col("n") >= MIN_PEERS, F.xxhash64(F.lit(2), F.col("s.lang").isNull(), "s.lang", "s.source"))
        .when(F.col("pooled") >= MIN_PEERS, F.xxhash64(F.lit(1), F.col("s.lang").isNull(), "s.lang"))
        .otherwise(F.lit(_ALL))
        .alias("peers"),
        "word_length",
        (F.col("n_lang") / (F.col("n_lang") + STEADY_DOCUMENTS)).alias("weight"),
    )
    joined = rows.join(
        sized(groups, "quality_peers"), F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    )
    usual = F.pow("word_length", "weight") * F.pow(own_length, 1 - F.col("weight"))
    rows = stored(joined.select(id_column, "peers", _features(usual).alias("x")), "quality_vectors")
    # Rows that a group's estimates rest on: its own, or all of them.
    members = rows.select("peers", "x")
    if not rows.where(F.col("peers") == _ALL).isEmpty():
        members = members.union(rows.where(F.col("peers") != _ALL).select(F.lit(_ALL), "x"))

    n = range(len(FEATURES))
    x = [F.get("x", F.lit(i)) for i in n]
    factor = {(i, j): F.col(f"l_{i}_{j}") for i in n for j in range(i + 1)}
    moments = [F.array(*[F.avg(v) for v in x]).alias("means"), *[F.covar_pop(x[i], x[j]).alias(f"c_{i}_{j}") for i, j in combinations_with_replacement(n, 2)]]
    # The search for the core starts twice: from the rows nearest the medians, each statistic
    # in units of its floor, and from those nearest the mean under the covariance of all.
    medians = members.groupBy("peers").agg(F.array(*[F.percentile_approx(v, 0.5) for v in x]).alias("means")).select(
        "peers", F.lit(0).alias("start"), "means",
        *[F.lit(floor if i == j else 0.0).alias(f"l_{i}_{j}") for i, floor in enumerate(FEATURES.values()) for j in range(i + 1)],
    )
    plain = _factor(members.groupBy("peers").agg(*moments)).withColumn("start", F.lit(1)).select(*medians.columns)
    estimates = sized(medians.union(plain), "quality_estimates")
    for _ in range(STEPS):
        near = members.join(estimates, "peers").select("peers", "start", "x", _distance(F.col("means"), factor).alias("d"))
        limits = near.groupBy("peers", "start").agg(F.percentile_approx("d", CORE_SHARE).alias("limit"))
        core = near.join(sized(limits, "quality_limits"), ["peers", "start"]).where("d <= limit")
        estimates = sized(_factor(core.groupBy("peers", "start").agg(*moments)), "quality_estimates")
    # Of the two cores, the one whose covariance has the smaller determinant counts.
    log_determinant = sum((F.log(factor[i, i]) for i in n), F.lit(0.0))
    columns = ["means", *[f"l_{i}_{j}" for i, j in factor]]
    best = estimates.groupBy("peers").agg(F.min_by(F.struct(*columns), F.struct(log_determinant, "start")).alias("best")).select("peers", "best.*")
    best = sized(best, "quality_estimates")
    # A core understates the spread; the median distance of all peers puts it right.
    scale = members.join(best, "peers").groupBy("peers").agg(
        F.greatest(F.percentile_approx(_distance(F.col("means"), factor), 0.5) / _CHI2_MEDIAN, F.lit(1.0)).alias("scale")
    )
    final = sized(best.join(scale, "peers"), "quality_scale")
    return rows.join(final, "peers").select(id_column, (_distance(F.col("means"), factor) / F.col("scale")).alias("distance"))


def judge(docs: DataFrame, keep: list[str], text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """For every row of docs: the columns in keep, its statistics, base_failed, distance and kept.

    kept is false if the fixed rules reject the document or its distance from its peers is
    beyond the cut-off. distance is null where the fixed rules reject. Repeated rows are judged each.
    """
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("given"), F.col(lang).cast("string").alias("lang"),
        F.col(source).cast("string").alias("source"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"),
    )
    statistics = stored(text_statistics(marked, ["given", "lang", "source", "row"]), "quality_statistics")
    statistics = statistics.withColumn("base_failed", base_failed())
    passed = statistics.where("not base_failed").select("row", "lang", "source", "n_words", "word_chars", "n_symbols", "n_echoes")
    return statistics.join(outlier_distances(passed, "row"), "row", "left").select(
        "given.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUT_OFF)).alias("kept"),
    )
