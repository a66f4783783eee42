"""The filter audit against a plain count over all orders."""

import re
from itertools import permutations

import pytest
from test_operators import made

from jamcurve.llm import filter_audit
from jamcurve.llm.tables import read_documents

LONG = made(1, 150)
TEXTS = [LONG, "short", LONG, "a b " * 80, made(2, 120).upper(), made(3, 130) + " #", "short", None, "", LONG, "x | Y", made(4, 100), made(4, 99)]
LANGS = ["en", "de", None, "en", "", "en"]
ROWS = [(i, TEXTS[i % len(TEXTS)], LANGS[i % len(LANGS)]) for i in range(60)] + [(3, TEXTS[3], "de"), (0, LONG, "en"), (0, LONG, "en")]
LABELS = [(i, int(i % 3 == 0) if i % 5 else None, int(i % 7 == 0)) for i in range(0, 80, 2)]


def counted(rows, labels):
    """{(part, order, step): counts} by going through all documents for each order."""
    first, labels = {}, {i: (q, t) for i, q, t in labels}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    out = {}
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        good, toxic = labels.get(i, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order):
                earlier = any(fails[f] for f in order[:step])
                removed = fails[name] and not earlier
                row = out.setdefault((lang or "", order, step + 1), [0] * 6)
                for k, x in enumerate([not fails[name] and not earlier, removed, fails[name] and earlier, fails[name] and sum(fails.values()) == 1, removed and good == 1, removed and toxic == 1]):
                    row[k] += x
    for (part, order, step), row in out.items():
        row.append(sum(r[1] for (p, o, s), r in out.items() if p == part and o[s - 1] == order[step - 1] and len(r) >= 6))
    return out


@pytest.mark.parametrize("files, batches", [(1, 1), (7, 7), (7, 3)])
def test_all_orders(spark, tmp_path, files, batches):
    docs = spark.createDataFrame([(*r, "x", "y") for r in reversed(ROWS)], "doc_id long, text string, lang string, fails string, part string")
    docs.repartition(files).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audit_documents(spark, str(tmp_path), batches).collect()}
    assert found == counted(ROWS, LABELS)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_audit.audit_documents(spark, str(tmp_path)).count() == 0


def test_new_files_continue_the_ledger(spark, tmp_path):
    docs = lambda ids: spark.createDataFrame([(i, LONG, "en") for i in ids], "doc_id long, text string, lang string").coalesce(1)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    where = f"{tmp_path}/documents.parquet"
    for ids, holder in (([5, 7], 5), ([6], 5), ([2, 9], 2)):
        docs(ids).write.mode("append").parquet(where)
        filter_audit.follow(spark, where, labels, f"{tmp_path}/ledger", f"{tmp_path}/checkpoint", 1)
        sums = spark.read.parquet(f"{tmp_path}/ledger").where("not again").groupBy("doc_id").sum("change").where("`sum(change)` <> 0").collect()
        assert [tuple(r) for r in sums] == [(holder, 1)]
    total = spark.read.parquet(f"{tmp_path}/ledger").selectExpr("sum(change)").first()[0]
    assert total == read_documents(spark, str(tmp_path)).count() == 5
