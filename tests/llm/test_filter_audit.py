"""The filter audit against a version that walks through every order. All texts are made up for the tests."""

import random
import re
from itertools import permutations

from creditlab.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, `row` string, filter string"  # the last names clash with the result's


def made_up_rows():
    draw = random.Random(5)
    words = [f"word{i}" for i in range(200)]
    texts = [None, "", " \n\t ", "a|b " * 60, "SHOUTING " * 60, "x" * 40_000, "same " * 9000]
    for _ in range(60):
        text = draw.choices(words[:draw.choice([10, 200])], k=draw.choice([5, 49, 50, 80]))
        text += draw.choice([[], ["LOUD", "WORDS"], ["$1"], ["&", "MORECAPITALLETTERS"]])
        texts += [" ".join(text)] * draw.choice([1, 1, 2, 4])
    rows = [(i, t, draw.choice(["s1", "s2", "", None]), "x", None, "A") for i, t in enumerate(texts)]
    return rows + [rows[7], (None, texts[7], "s1", None, None, None), (None, None, None, None, None, None)]


def failures(rows):
    """Names of the filters that each row fails."""
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
        found.append({name for name, failed in fails.items() if failed})
    return found


def test_audit_matches_a_walk_through_every_order(spark):
    rows = made_up_rows()
    labels = [(i, draw, 1 - (draw or 0)) for i, draw in enumerate([0, 1, 1, None] * 15)] + [(None, 1, 1), (9, None, None), (9, 1, 0)]
    good, toxic = {i for i, q, _ in labels if i is not None and q == 1}, {i for i, _, t in labels if i is not None and t == 1}
    judged = filter_audit.judged_documents(spark.createDataFrame(rows, SCHEMA))
    tables = filter_audit.failing_tables(judged, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
           for r in filter_audit.audit_filters(judged, tables, "ABCDE").collect()}

    failed, want, total = failures(rows), {}, {}
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[part, name] = total.get((part, name), 0) + len(gone)
                want[part, order, step] = [len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                                           len([i for i in gone if i in good]), len([i for i in gone if i in toxic]), name]
    assert got == {key: (*counts, total[key[0], name]) for key, (*counts, name) in want.items()}
    for chain in ("", "B", "AE", "ABCDE"):
        assert filter_audit.survivors(judged, tables, chain).count() == sum(not f & set(chain) for f in failed)


def test_empty_table(spark):
    judged = filter_audit.judged_documents(spark.createDataFrame([], SCHEMA))
    tables = filter_audit.failing_tables(judged, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_filters(judged, tables, "ABCDE").count() == 0
