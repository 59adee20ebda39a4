from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from netkeep.llm import decontaminate, language, line_templates, quality, secrets, sharding, simhash
from netkeep.llm.rows import join_counted


def test_close_fingerprints_form_one_group_in_small_and_crowded_blocks(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(63) for _ in range(20)]
    values += [values[0] ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(40)]
    values = sorted(set(values))
    groups = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    for crowded in (4, 1000):
        found = simhash.connected_components(simhash.linked_fingerprints(fps, 2, crowded))
        got = {r.node: r.component for r in found.collect()}
        assert {v: got.get(v, v) for v in values} == groups


def test_busy_keys_join_like_any_other(spark):
    keys = [7] * 3000 + list(range(2000)) + [None]
    rows = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "k long, row long")
    keyed = spark.createDataFrame([(k, f"<{k}>", keys.count(k)) for k in (7, *range(100, 1500))], "k long, name string, n long")
    got = sorted(map(tuple, join_counted(rows, keyed, "k", "n").collect()))
    assert got == sorted((k, n, f"<{k}>") for n, k in enumerate(keys) if k == 7 or k is not None and 100 <= k < 1500)
    assert join_counted(rows, keyed.limit(0), "k", "n").count() == 0


def test_common_lines_get_their_template_like_any_other(spark):
    copies = {1: 3000, 2: 3000, **{n: 1 for n in range(3, 2000)}}
    lines = [((n, line), 0, line) for n, line in enumerate(line for line, n in copies.items() for _ in range(n))]
    lines = spark.createDataFrame(lines, "doc struct<id: long, hash: long>, number int, line long")
    counted = spark.createDataFrame(list(copies.items()), "line long, copies long")
    templates = spark.createDataFrame([(line, -line) for line in (1, *range(3, 1000))], "line long, template long")
    found = line_templates._with_templates(lines, counted, templates).groupBy("line", "template").count().collect()
    assert {r.line: (r.template, r["count"]) for r in found} == {
        line: (None if line == 2 or line >= 1000 else -line, n) for line, n in copies.items()
    }


def test_shared_passages_are_found_exactly(spark, odd_documents):
    draw = random.Random(4)
    words = lambda n: " ".join(draw.choice("ab cd ef gh ij".split()) for _ in range(n))
    items = [("long", words(30)), ("brief", "ab cd ef gh"), ("none", " -- "), ("none", None)]
    docs = [(k, words(draw.randint(0, 60)) + " " + items[0][1][: draw.randint(0, 80)]) for k in range(60)]
    windows = {}
    for item, text in items:
        w = (text or "").replace("-", "").split()
        for k in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.contamination(table, spark.createDataFrame(items, "item_id string, text string"), ["doc_id"])
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    for doc_id, text in docs:
        w, hit, names = text.split(), set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= own
        assert got[doc_id] == (len(w), len(hit), sorted(names))
    odd = decontaminate.contamination(odd_documents, spark.createDataFrame(items, "item_id string, text string"), ["doc_id"])
    assert odd.count() == 8 and odd.where("n_hit > 0").count() == 0


def test_recurring_templates_stay_in_their_first_document_only(spark):
    rows = [(k, f"Own line number one of {'abcdefgh'[k]} here\nOrder 10{k} was shipped to our customer today") for k in range(5)]
    rows += [(7, None), (8, ""), (9, "Too short\n")]
    kept = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in kept.collect()}
    assert "shipped" in got[0].text and not any("shipped" in got[k].text for k in range(1, 5))
    assert got[7].text is None and got[8].text == "" and got[9].text == "Too short\n"


def _dropped(spark, texts):
    kept = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [r.n_dropped for r in kept.orderBy("doc_id").collect()]


def test_a_template_is_found_among_other_lines_with_the_same_opening(spark):
    # Made-up bylines and other lines of ten words.
    bylines = [f"This article was written by {name} for the Daily News" for name in ("Ann", "Bob", "Cem", "Dora", "Eve")]
    others = [f"This article was {a} on {b} after some {c} talks" for a, b, c in ("abc", "def", "ghi", "jkl", "mno", "pqr")]
    assert _dropped(spark, bylines + others) == [0, 1, 1, 1, 1] + [0] * 6


def test_lines_without_blanks_recur_too(spark):
    # Made-up notices: Chinese, Thai, tab-separated, and one long address.
    notices = ["本文版权归每日新闻社所有未经许可不得转载", "สงวนลิขสิทธิ์ตามกฎหมายห้ามทำซ้ำ", "all\trights\tare\treserved", "example.org/" + "terms-of-use/" * 6]
    assert _dropped(spark, ["\n".join(notices)] * 1 + [f"{k}\n" + "\n".join(notices) for k in "ab"]) == [0, 4, 4]


def test_rows_of_figures_are_no_template(spark):
    rows = ["12 7 9 30", "5 81 2 4", "6 6 1 3", "| 4 | 5 | 6 |", "| 7 | 8 | 9 |", "| 1 | 2 | 3 |"]
    assert _dropped(spark, rows) == [0] * 6
    assert _dropped(spark, [f"{k}\n12 7 9 30" for k in "abc"]) == [0, 1, 1]


def test_two_documents_are_enough_for_a_long_copy_only(spark):
    passage = "the river rose in the night and took the old bridge with it"
    assert _dropped(spark, [f"one\n{passage}", f"two\n{passage}"]) == [0, 1]
    assert _dropped(spark, ["one\nsee the next page", "two\nsee the next page"]) == [0, 0]
    assert _dropped(spark, [f"{passage} in 1910", f"{passage} in 1920"]) == [0, 0]


def test_secrets_match_the_rules_one_by_one():
    # Made-up fragments, not real credentials.
    parts = ["ghp_", "sk_live_", "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----", "token", "secret", "API_Key", "passwd", "=", ":", " ", '"', "é", "AKIA", "X1Y2", "0123456789abcdef", "abcdefgh", "\n", "==", "s"]
    scanner, draw = secrets.Scanner(), random.Random(7)
    whole = [(r, re.compile(r.pattern)) for r in secrets.RULES]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 20)))
        want = [
            (m.start(), k, m.end()) for k, (r, p) in enumerate(whole) for m in p.finditer(text) if m.end() - m.start(p.groups) >= r.min_length
        ]
        assert scanner.scan(text) == [(secrets.RULES[k].kind, a, b) for a, k, b in sorted(want)]


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(k, "same" if k % 3 == 0 else f"text {k}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.balance(docs, 4, F.octet_length("text"), F.col("text"), {"doc_id": F.col("doc_id")})
    by = placed.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("d")).collect()
    assert len(by) == 4 and max(r.size for r in by) - min(r.size for r in by) < 0.02 * max(r.size for r in by)
    assert all(r.n == r.d == r.last + 1 for r in by) and sum(r.n for r in by) == 3000


def test_mixed_text_gets_spans(spark):
    model = language.fit(spark.createDataFrame(
        [("the house and the garden with the river " * 20, "en"), ("der Garten und das Haus mit dem Fluss " * 20, "de"), ("река и дом " * 20, "ru")],
        "text string, lang string",
    ))
    texts = ["the garden and the house with the river der Garten und das Haus mit dem Fluss", "дом", "", None, "123 !"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", language.label(F.col("text"), model).alias("l")).collect()
    got = {r.text: r.l for r in found}
    assert [s.lang for s in got[texts[0]].spans] == ["en", "de"] and got["дом"].lang == "ru"
    assert all(got[t].lang == "und" and got[t].score == 0 for t in texts[2:])


def test_text_without_letters_has_no_language(spark):
    # The flag of England is made of tag characters, which are no letters; U+20000 is an ideograph.
    flag = "\U0001f3f4" + "".join(chr(0xE0000 + ord(c)) for c in "gbeng") + chr(0xE007F)
    model = language.fit(spark.createDataFrame([("der Garten", "de"), ("\U00020000\U00020001", "zh")], "text string, lang string"))
    found = spark.createDataFrame([(1, flag), (2, "\U00020001"), (3, "Garten " * 250_000)], "k int, text string")
    assert {r.k: r.l.lang for r in found.select("k", language.label(F.col("text"), model).alias("l")).collect()} == {1: "und", 2: "zh", 3: "de"}


def _prose(draw, n):
    """Made-up text of n words."""
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(n))


def test_lists_of_symbols_and_echoed_words_are_outliers_and_a_repeated_opening_line_is_none(spark):
    draw = random.Random(3)
    rows = [(k, _prose(draw, draw.randint(20, 90)), "en", "web") for k in range(300)]
    opening = _prose(draw, 6)
    # Made-up junk and a made-up clean text that says its first line twice.
    rows += [(1000, _prose(draw, 40).replace(" ", " | "), "en", "web"), (1001, " ".join(f"{w} {w}" for w in _prose(draw, 20).split()), "en", "web")]
    rows += [(2000, f"{opening}\n{opening}\n{_prose(draw, 80)}", "en", "web"), (2001, "Soup & bread " + _prose(draw, 9), "en", "web")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"])
    assert {r.doc_id for r in judged.where("not kept").collect()} == {1000, 1001}


def test_small_tables_and_rare_languages_are_judged_too(spark):
    draw = random.Random(4)
    junk = lambda k, lang: (k, _prose(draw, 40).replace(" ", " | "), lang, "web")  # made up for the test
    rows = [(k, _prose(draw, 60), "en", "web") for k in range(40)] + [(50, _prose(draw, 60), "fi", "web"), junk(100, "en"), junk(101, "fi")]
    for more in (0, 300):
        table = rows + [(1000 + k, _prose(draw, 60), "en", "web") for k in range(more)]
        judged = quality.judge(spark.createDataFrame(table, "doc_id long, text string, lang string, source string"), ["doc_id"])
        assert {r.doc_id for r in judged.where("not kept").collect()} == {100, 101}


def test_stages_keep_unusual_columns(spark, scratch):
    spark.createDataFrame([("q", "alpha beta")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(
        [(1, "red green blue", "en", "a", {"k": "v"}, 7, 8), (2, "sun moon star", "en", "a", None, 9, None)],
        "doc_id long, text string, lang string, source string, extra map<string,string>, n_dropped int, `dotted.name` int",
    )
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        assert sorted(map(tuple, stage(spark, docs, scratch).collect())) == sorted(map(tuple, docs.collect())), name
    assert corpus_pipeline.quality_rules(spark, docs, scratch).columns == docs.columns


@pytest.mark.parametrize("empty", [False, True])
def test_stages_accept_odd_and_empty_tables(spark, odd_documents, scratch, empty):
    docs = odd_documents.where("false") if empty else odd_documents
    spark.createDataFrame([("q", "alpha beta")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
        assert stage(spark, docs, scratch).count() <= docs.count()
    assert quality.judge(docs, ["doc_id"]).count() == docs.count()
    assert simhash.near_duplicates(docs).count() == docs.count()


def test_near_dedup_keeps_one_of_each_group_and_every_other_document(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text.upper()), (None, text), (7, "red green blue"), (7, "cat dog bird"), (None, "sun moon star"), (8, "left right"), (8, "left right")]
    kept = corpus_pipeline.near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    want = [(3, text.upper()), (7, "red green blue"), (7, "cat dog bird"), (8, "left right"), (None, "sun moon star")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
