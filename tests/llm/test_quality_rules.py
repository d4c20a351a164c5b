"""Quality rules against brute force. All texts are made up for the tests."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from creditlab.llm import quality_rules as Q

SCHEMA = "doc_id long, text string, source string, kept string, `row` string, document string"  # the last names clash with inner ones
WORD = r"[^\x20\x09-\x0D]+"


def made_up_rows():
    draw = random.Random(8)
    words = [f"wort{i}ä" for i in range(400)] + ["#$", "<b>", "A&B"]
    menu = ["Home | News  | Page 12", "All rights reserved to nobody in particular since 1999", "\tSign up for our weekly letter  and never miss a thing again "]
    texts = [None, "", " \n\t \n", "y" * 40_000, "again and again " * 5000, "one two three one two three"]
    for k in range(90):
        lines = [" ".join(draw.choices(words, k=draw.choice([1, 4, 12]))) for _ in range(draw.choice([2, 8, 14]))]
        if k % 2:
            lines += [re.sub("12", str(k), m) for m in menu * draw.choice([1, 4])]
        draw.shuffle(lines)
        texts.append("\n".join(lines + draw.choice([[], [""], lines[:2]])))
    rows = [(i, t, ["h1", "h1", "h1", "h2", None][i % 5]) for i, t in enumerate(texts)]
    copies = [(1000 + i, "\n".join(f"line {chr(97 + k)} of a page with many exact copies" for k in range(12)), "h2") for i in range(30)]
    return [(*r, "x", None, "y") for r in rows + copies + [rows[9], (None, texts[11], "h1"), (None, None, None)]]


def normal(line):
    return re.sub("[0-9]+", "0", " ".join(line.split()).lower())


def expected(rows):
    holders, out = defaultdict(set), []
    for _, text, host, *_ in rows:
        for line in (text or "").split("\n"):
            holders[host, normal(line)].add(text)
    for doc_id, text, host, *_ in rows:
        text = text or ""
        words, lines = re.findall(WORD, text), text.split("\n")
        windows = defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k:k + 3])].append(k)
        inside = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(3)}
        repeats = sum(bool(line.split()) and line in lines[:k] for k, line in enumerate(lines))
        frequent = [bool(line.split()) and len(holders[host, normal(line)]) > 10 for line in lines]
        removed = sum(len(line.split()) for line, gone in zip(lines, frequent) if gone)
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        kept = not failed and removed <= 0.5 * len(words)
        out.append(((doc_id, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), repeats, len(inside), failed, kept),
                    "\n".join(line for line, gone in zip(lines, frequent) if not gone)))
    return out


def test_rules_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = Q.judged_texts(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").alias("host"), "text"))
    got = judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    want = expected(rows)
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(stats) for stats, _ in want)
    assert any(not s[6] and not s[7] for s, _ in want) and any(s[7] for s, _ in want)

    cleaned = Q.clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert sorted(repr((r.doc_id, r.text)) for r in cleaned.collect()) == sorted(repr((s[0], text)) for s, text in want if s[7])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert Q.clean_documents(empty).count() == 0
