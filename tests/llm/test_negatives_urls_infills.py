from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from netkeep.llm import fill_in_middle, hard_negatives, queries, url_filter

VECTORS = "vec_id long, embedding array<float>, label int, part int"


def _hard_negatives(rows, k, low=80):
    """Every score compared with every other."""
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label, _ in rows]
    for a, x, own in (r for r in rows if r[0] % 10 == 0):
        scores = sorted((-int(x @ y), i, label) for i, y, label in rows)
        for p, pid, _ in [s for s in scores if s[2] == own and s[1] != a][:k]:
            fit = [s for s in scores if s[2] != own and low * -p <= 100 * -s[0] <= 100 * -p]
            yield from ((a, pid, r, i, -p, -n) for r, (n, i, _) in enumerate(fit[:k], 1))


@pytest.mark.parametrize("low", [0, 80])
def test_hard_negatives_equal_comparing_all_rows_in_several_blocks(spark, monkeypatch, low):
    # Coarse values, so that many scores are equal.
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "MOST_COMPONENTS", 60)
    draw = random.Random(1)
    rows = [(k, [draw.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(4)], draw.choice([0, 0, 0, 1, 2]), 0) for k in range(300)]
    found = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), F.expr("vec_id % 10 = 0"), 3, 3, (low, 100))
    assert sorted(map(tuple, found.collect())) == sorted(_hard_negatives(rows, 3, low))


def test_reading_stops_early_where_few_rows_score_high():
    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.integers(0, 5, (5000, 8)), draw.integers(90, 100, (20, 8))]).astype(float)
    lists, looked_up = hard_negatives.SortedLists(np.arange(5020), vectors), []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            looked_up.append(len(at))
            return np.asarray(self)[at]

    lists.vectors = vectors.view(Counted)
    best = lists.best(np.ones(8), [(-math.inf, math.inf)], 5)[0]
    assert best[:, 1].tolist() == sorted(vectors.sum(1))[:-6:-1] and sum(looked_up) < 1000


def test_vectors_that_take_no_part_and_unequal_lengths(spark):
    rows = [
        (0, [1.0, 0.0], 1, 0), (1, [1.0], 1, 0), (2, [0.9, 0.5], 2, 0), (2, [0.9, 0.5], 2, 0), (None, [1.0], 2, 0),
        (3, None, 2, 0), (4, [1.0, None], 2, 0), (5, [1.0, math.nan], 2, 0), (6, [math.inf, 0.0], 2, 0), (7, [0.95], None, 0), (8, [], 2, 0),
    ]
    table = spark.createDataFrame(rows, VECTORS)
    found = lambda t: list(map(tuple, hard_negatives.mine(t, F.expr("vec_id = 0")).collect()))
    assert found(table) == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert found(table.where("false")) == []
    with pytest.raises(ValueError, match="2\\^53"):
        found(spark.createDataFrame([(0, [1e9], 1, 0)], VECTORS))


def _fits(rule, host, path):
    return (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1])


def test_urls_get_the_longest_fitting_rule(spark):
    draw = random.Random(2)
    hosts = [".".join(draw.choices(["a", "b", "net", "example"], k=draw.randint(1, 4))) for _ in range(40)]
    paths = ["", "/", "/a", "/a/", "/ab/c", "/a/b/", "/a//b", "/é/"]
    rules = list({(draw.choice(hosts), draw.choice(paths)): draw.choice(["allow", "block"]) for _ in range(30)}.items())
    rules = [(*r, v) for r, v in rules]
    urls = [f"http://{draw.choice(hosts).upper()}{draw.choice(paths)}{draw.choice(['', 'x', '?q=/a/', '#a'])}" for _ in range(400)]
    urls += ["http://" + "x." * 5000 + "a" + "/a" * 5000, "http://net?x://y/a", "no scheme", "", None, "://", "http:///a/"]
    made = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, host int")
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("a", None, "block"), ("a/b", "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: r for r in url_filter.judge(made, table, ["page_id"]).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = host.lower()
        best = max(((len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if _fits((h, p), host, path)), default=(0, 0, 0, None, "allow"))
        assert (got[k].host, got[k].path, got[k].rule, got[k].verdict) == (host, path, *best[3:])


def test_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("NET", "/", "allow")], "host string, path string, verdict string")
    assert [r.verdict for r in url_filter.judge(pages, rules, ["page_id"]).collect()] == ["block"]
    assert [(r.rule, r.verdict) for r in url_filter.judge(pages, rules.where("false"), ["page_id"]).collect()] == [(None, "allow")]
    assert url_filter.judge(pages.where("false"), rules, ["page_id"]).count() == 0


def _infill(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output), from a list of all tokens."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_tokens_and_restored(spark, odd_documents, monkeypatch):
    draw = random.Random(3)
    texts = ["".join(draw.choices(["ab", "C", " ", "é", "😀", "\n", "1", "<P", ">", "<", "M>"], k=draw.randint(0, 60))) for _ in range(300)]
    texts += ["word" * 5000 + " é" * 5000, "x" * 9000, "<M>", "<<S", "é" * 4096]
    made = spark.createDataFrame([(k, t, None, None, k) for k, t in enumerate(texts, 100)], odd_documents.schema).union(odd_documents)
    fim = fill_in_middle.rearrange(F.col("text"), fill_in_middle.draws(F.col("doc_id")))
    rows = made.select("doc_id", "text", fim.alias("f")).withColumn("restored", fill_in_middle.restore(F.col("f.output"), F.col("f.form"))).collect()
    assert len(rows) == len(texts) + 8 and {r.f.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r.f) == _infill(r.doc_id, r.text) and r.restored == (r.text or "")


@pytest.mark.parametrize("block", [1, 3, 64])
def test_cuts_found_down_the_tree_equal_a_plain_count(block, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", block)
    for text in ["", "a", "ab cd", "ééé", "abcdefgh" * 9, "x é yy 😀 zzzz" * 7]:
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        tree = fill_in_middle.BlockTree(np.frombuffer(text.encode(), np.uint8))
        assert tree.n_tokens == len(tokens)
        assert [tree.characters_before(k) for k in range(len(tokens) + 1)] == [len("".join(tokens[:k])) for k in range(len(tokens) + 1)]


def test_registered_jobs_carry_whole_results(spark, odd_documents, scratch):
    odd_documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    assert sorted(map(tuple, queries.filtered_urls(spark, scratch).collect())) == [(1, "a.net", "/x", "net/", "block"), (2, "", "", None, "allow")]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = [(r.doc_id, *_infill(r.doc_id, r.text), r.text or "") for r in odd_documents.collect()]
    want = [(*w[:5], sha(w[5]), sha(w[6])) for w in want]
    assert sorted(map(tuple, queries.fill_in_middle_texts(spark, scratch).collect()), key=str) == sorted(want, key=str)
