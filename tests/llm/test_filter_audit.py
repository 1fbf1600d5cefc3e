"""Text counts and the audit of filter orders against brute force, on made-up rows."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sirenflow.llm import filter_audit, queries
from sirenflow.llm.text_counts import COUNTS, count_texts

LONG = "x" * 70


def odd_texts():
    #: Made-up texts: empty, of white space only, with accents and emoji, with long words that differ at the end.
    pick = random.Random(7)
    return [None, "", " \n\t", "a b", " a", "b ", "Éa éa ÉA\n", "🚑 🚑", f"{LONG} {LONG}y {LONG}z {LONG}", *(
        "".join(pick.choice("ab \n\tAé#1.") for _ in range(pick.randint(0, 60))) for _ in range(500))]


def test_text_counts():
    texts = odd_texts()
    found = count_texts(pa.array(texts))
    for n, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        kinds = [len(re.findall(kind, text)) for kind in (r"\n", "[A-Z]", "[a-z]", "[0-9]", r"[#$%&*|]")]
        assert [int(found[name][n]) for name in COUNTS[:8]] == [len(text), len(words), len(set(words)), *kinds]


def brute_force_audit(rows, names):
    """Run every order of the filters over all rows; rows are (part, letters of failed filters, marked)."""
    found, removals = {(part, order, step): Counter() for part in {r[0] for r in rows} for order in map("".join, permutations(names)) for step in range(1, len(names) + 1)}, Counter()
    for part, order, _ in [key for key in found if key[2] == 1]:
        for _, fails, marked in [r for r in rows if r[0] == part]:
            left = True
            for step, name in enumerate(order, 1):
                counts = found[part, order, step]
                counts["kept"] += left and name not in fails
                if name in fails:
                    counts["removed" if left else "redundant"] += 1
                    counts["unique_fails"] += fails == name
                    counts["marked"] += left and marked
                    removals[part, name] += left
                    left = False
    return {key: (*(counts[c] for c in ("kept", "removed", "redundant", "unique_fails", "marked")), removals[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_audit_of_all_orders(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["web", "", "Web"]), "".join(name for name in "ABC" if pick.random() < 0.4), pick.random() < 0.5) for _ in range(200)]
    docs = spark.createDataFrame([(part or None, fails, marked, 1) for part, fails, marked in rows], "part string, fails string, marked boolean, n int")
    filters = {name: F.when(F.col("fails").contains(name), True) for name in "ABC"}  # a passed filter is null here
    found = filter_audit.audit_filters(docs, F.col("part"), filters, {"marked": F.col("marked")})
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.marked, r.shapley) for r in found.collect()} == brute_force_audit(rows, "ABC")
    assert filter_audit.audit_filters(docs.limit(0), F.col("part"), filters, {}).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(docs, F.col("part"), {}, {})


def test_documents_audited_by_source(spark, tmp_path):
    prose = " ".join(f"word{n}" for n in range(250))
    texts = [prose, prose, "short", None, "", prose + " 5%", prose.upper(), "again and again " * 100, prose.upper()]
    docs = [(n, text, ["web", None][n % 2], 0) for n, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, is_copy int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (6, 0, 1), (99, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    fails = ["", "E", "A", "A", "AE", "D", "C", "B", "CE"]
    found = {(r.part, r.filter_order, r.step): r for r in queries.filter_orders(spark, str(tmp_path)).collect()}
    for marked, column in ((1, "good_lost"), (6, "toxic_lost")):
        want = brute_force_audit([(source or "", fails[n], n == marked) for n, _, source, _ in docs], "ABCDE")
        assert {key: (r.kept, r.removed, r.redundant, r.unique_fails, r[column], r.shapley) for key, r in found.items()} == want
