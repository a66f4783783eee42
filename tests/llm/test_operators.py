"""Each operator on small tables against plain Python, with nulls, empty texts, repeats and clashing columns."""

import base64
import hashlib
import json
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jamcurve.llm import bpe, fingerprints, hashing, licenses, near_duplicates, packing, quality, repeats, secrets, tables, tool_calls, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, node string, kept string"


def made(seed: int, n: int) -> str:
    """Made-up prose of n words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["an", "to", "re", "li", "ko", "mu", "é"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def table(spark, texts):
    """Documents with two columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", "web", "x", None) for i, t in enumerate(texts)], SCHEMA)


BASE = made(1, 300)
TEXTS = [BASE, BASE, BASE.replace(" ", "\n", 3), made(2, 200), made(3, 80) + " " + BASE[200:900], None, "", "  \n ", "one", made(4, 60) * 2, made(5, 3000)]


def rows(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("operator", [
    lambda d: d.select("doc_id", fingerprints.fingerprint("text").alias("f")), lambda d: d.select("doc_id", secrets.secret_spans("text").alias("s")),
    quality.judged, licenses.licensed, repeats.without_repeats, near_duplicates.near_duplicates, near_duplicates.one_of_each])
def test_empty_table_and_odd_rows(spark, operator):
    odd = spark.createDataFrame([(None, None, None, None, None, None), (1, "a b", None, None, None, None), (1, "a b", None, None, None, None)], SCHEMA)
    assert operator(odd.limit(0)).count() == 0
    assert operator(odd).count() == (2 if operator is near_duplicates.one_of_each else 3)


def test_fingerprints(spark):
    found = rows(table(spark, TEXTS).select("doc_id", fingerprints.fingerprint("text").alias("f")))
    assert found[0].f == found[1].f == found[2].f and found[5].f == found[6].f == found[7].f == "" and found[8].f
    near = lambda a, b: spark.range(1).select(fingerprints.containment(F.lit(found[a].f), F.lit(found[b].f))).first()[0]
    assert near(0, 1) == 1 and near(0, 3) < 0.1 and near(5, 0) == 0 and 0.2 < near(0, 4) < 0.8
    joint = fingerprints.merged(spark.createDataFrame([(1, found[0].f), (1, found[3].f)], "g int, fingerprint string"), ["g"]).first().fingerprint
    assert set(fingerprints.unpack(joint)) == set(fingerprints.unpack(found[0].f)) | set(fingerprints.unpack(found[3].f))


def test_secrets_by_structure():
    # All keys and tokens here are made up for the test.
    numbers = b"".join(b"\x02\x01" + bytes([i]) for i in range(1, 9))
    key = b"\x30" + bytes([len(numbers) + 3]) + b"\x02\x01\x00" + numbers
    text = f"é key {base64.b64encode(key).decode()} end"
    assert [(k, text[a:b]) for k, a, b in secrets.secrets(text)] == [("private_key", base64.b64encode(key).decode())]
    assert secrets.secrets(base64.b64encode(key[:-1] + b"").decode()) == []
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    assert [k for k, *_ in secrets.secrets(f"use {head}.abc123.def456 now")] == ["signed_token"]
    assert secrets.secrets("token: secret: abcdefghijklm") == [] and secrets.secrets("Thequickbrownfoxjumpsoverthelazydogs") == []
    assert secrets.secrets('API_key = "abcdefghijkl"') == [("assign", 0, 23)]


@pytest.mark.parametrize("before, between", [
    ("", "\n"), ("key: |\n    ", "\n    "), ("> ", "\r\n> "), ('{"key": "-----BEGIN PRIVATE KEY-----\\n', "\\n"), ("\\\\n", "\\\\r\\\\n"), ('k = "', '\\n" +\n    "'), ("# ", "\n# ")])
def test_keys_over_several_lines(before, between):
    # The keys are made up for the test: their numbers are random bytes.
    numbers = b"".join(b"\x02\x40" + random.Random(i).randbytes(64) for i in range(8))
    key = base64.b64encode(b"\x30\x82" + (len(numbers) + 3).to_bytes(2, "big") + b"\x02\x01\x00" + numbers).decode()
    shown = between.join(key[i:i + 64] for i in range(0, len(key), 64))
    spans = lambda text: [text[a:b] for kind, a, b in secrets.secrets(text) if kind == "private_key"]
    assert spans(f"é {before}{shown}{between}-----END") == [shown]
    assert spans(f"{before}{'0a' * 32}{between}{shown}{between}end") == [shown]
    assert spans(f"{before}{shown[:-90]}") == []
    short = [base64.b64encode(bytes.fromhex("302e020100300506032b657004220420") + random.Random(i).randbytes(32)).decode() for i in range(3)]
    assert spans(before + between.join(short)) == short


def test_masked_secrets(spark):
    # The password is made up for the test.
    out = table(spark, ["a password=abcdefghijkl b", None, "x"]).select("doc_id", secrets.masked("text").alias("t"))
    assert [r.t for r in sorted(out.collect())] == ["a <removed> b", None, "x"]


def test_quality_statistics(spark):
    texts = TEXTS + ["a b c a b c\na b c\na b c\n\n# $"]
    found = rows(quality.judged(table(spark, texts)).select("doc_id", "stats.*", "base_failed"))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert found[i].base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_quality_outliers(spark):
    texts = [made(i, 80 + i) for i in range(100)] + [re.sub(" ", "### ", made(i, 90)) for i in range(200, 210)]
    found = rows(quality.judged(table(spark, texts)))
    assert all(found[i].kept for i in range(100)) and not any(found[i].kept for i in range(100, 110))


def test_licenses(spark):
    texts = ["Hi.\nReleased UNDER the MIT-License. cc by nc", "x\nLicensed, version 3, is this work under the GNU general public license", "licensed under the", None]
    found = rows(licenses.licensed(table(spark, texts)))
    assert found[0].places == [2, 6] and found[0].labels == ["cc-by-nc", "mit"] and found[0].score == 1
    assert found[1].phrase_labels == [] and found[1].labels == ["gpl-3"] and found[2].labels == [] and found[3].n_words == 0


def test_licenses_in_wrapped_lines(spark):
    wrapped = [re.sub(r"(\S+ \S+ \S+) ", r"\1\n# ", notice) for _, notice, *_ in licenses.NOTICES]
    around = [f"{made(i, 50)}\n{text}\n{made(i + 100, 50)}" for i, text in enumerate(wrapped)]
    found = rows(licenses.licensed(table(spark, around), phrases={"no such phrase": "none"}))
    assert all(label in found[i].labels and found[i].score == 1 for i, (label, *_) in enumerate(licenses.NOTICES))


def test_license_words_far_apart(spark):
    scattered = [" ".join(f"{word} {made(i, 5)}" for i, word in enumerate(notice.split())) for _, notice, *_ in licenses.NOTICES]
    assert all(r.labels == [] and r.score == 0 for r in licenses.licensed(table(spark, scattered)).collect())


def test_related_licenses_get_no_wrong_label(spark):
    gnu = "This {} is free software; you can redistribute it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License"
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    want = {gnu.format("program", "", "2"): [], gnu.format("library", "Lesser ", "2.1"): [], gnu.format("library", "Lesser ", "3"): [], gnu.format("program", "", "3"): ["gpl-3"],
            cc.format("-NonCommercial"): ["cc-by-nc"], cc.format("-NoDerivatives"): [], cc.format("-ShareAlike"): [], cc.format(""): ["cc-by"],
            "Licensed under CC BY-ND 4.0.": [], "Licensed under CC BY-SA 4.0.": [], "Licensed under CC BY-NC 4.0.": ["cc-by-nc"]}
    found = rows(licenses.licensed(table(spark, list(want))))
    assert [found[i].labels for i in range(len(want))] == list(want.values())


def test_packing(spark):
    sizes = [random.Random(i).randint(1, 100) for i in range(500)] + [100, 100]
    out = packing.packed(spark.createDataFrame([(i, s, "x") for i, s in enumerate(sizes)], "doc_id long, length long, size string"), capacity=100).collect()
    assert sorted(r.doc_id for r in out) == list(range(502))
    for n in {r.sequence_id for r in out}:
        at = 0
        for r in sorted((r for r in out if r.sequence_id == n), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 100
    assert len({r.sequence_id for r in out}) <= 1.05 * sum(sizes) / 100 + 1


@pytest.mark.parametrize("span", [20, 400])
def test_repeated_passages(spark, span):
    found = rows(repeats.without_repeats(table(spark, TEXTS), span))
    data = [(t or "").encode() for t in TEXTS]
    count = Counter(d[i:i + span] for d in data for i in range(len(d) - span + 1))
    for n, d in enumerate(data):
        gone = {k for i in range(len(d) - span + 1) if count[d[i:i + span]] > 1 for k in range(i, i + span)}
        assert found[n].kept == bytes(b for i, b in enumerate(d) if i not in gone)
        assert sum(r.end - r.start for r in found[n].removed) == len(gone)


@pytest.mark.parametrize("words", [5, 51])
def test_repeated_words(spark, words):
    texts = TEXTS + [f" {made(20, 9)} {'a b c ' * 17} {made(21, 9)}\n", f"{made(22, 9)} {'a b c ' * 17}", made(6, 700), "x " + made(6, 700)]
    found = rows(repeats.without_repeats(table(spark, texts), 400, words=words))
    data = [(t or "").encode() for t in texts]
    spans = [[(d[i:i + 400], i, i + 400) for i in range(len(d) - 399)] for d in data]
    for d, own in zip(data, spans):
        at = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", d)]
        own += [((d[a:b], "words"), a, b) for (a, _), (_, b) in zip(at, at[words - 1:])]
    count = Counter(name for own in spans for name, _, _ in own)
    for n, (d, own) in enumerate(zip(data, spans)):
        gone = {k for name, a, b in own if count[name] > 1 for k in range(a, b)}
        assert found[n].kept == bytes(b for i, b in enumerate(d) if i not in gone)


def test_documents_without_short_repeated_passages(spark, tmp_path):
    short, long = " ".join(f"{i:02}" for i in range(51)), made(23, 200)
    texts = [f"{made(i, 60)} {short} {made(i + 10, 60)}" for i in (30, 31)] + [f"{made(i, 60)}\n{long}" for i in (32, 33)] + [made(34, 60), None]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = rows(repeats.cut_documents(spark, str(tmp_path)))
    assert len(short) < 400 < len(long)
    for i, text in enumerate(texts):
        left = (text or "").replace(f"\n{long}", "")  # the line end before it is repeated too
        size = len((text or "").encode())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (size, size - len(left.encode()), int(i in (2, 3)))
        assert found[i].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()
        assert found[i].text == left.replace(short, "")


def test_hashing_a_block_repeats_no_work():
    assert np.shares_memory(hashing.powers(10)[0], hashing.powers(99)[0])
    values = np.random.default_rng(1).integers(0, 1 << 60, 70_000).astype(np.uint64)
    for width in (1, 2, 201):
        assert (repeats.window_minima(values, width) == np.lib.stride_tricks.sliding_window_view(values, width).min(1)).all()
    text = hashing.Prefix(np.frombuffer(made(1, 50).encode(), np.uint8))
    at = np.arange(len(text.sums) - 20)
    assert (text.of_all(20) == text.of(at, at + 20)).all()


def test_difference_cover():
    for r in (1, 2, 3):
        period, cover = repeats.difference_cover(r)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_bpe_round_trip(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = TEXTS + ["it's  1,000 \n\n naïve 漢字 <|endoftext|>  "]
    found = rows(bpe.encoded(table(spark, texts), ranks).withColumn("back", bpe.decoded("tokens", ranks)))
    for i, text in enumerate(texts):
        assert [int.from_bytes(found[i].tokens[k:k + 4], "little") for k in range(0, len(found[i].tokens), 4)] == bpe.encoding(ranks).encode_ordinary(text or "")
        assert found[i].back.decode() == (text or "")


def test_near_duplicates_against_all_pairs(spark):
    texts = list(TEXTS)
    for i in range(30):  # copies of one text, each with a few words changed
        words = made(9, 150).split()
        for k in random.Random(i).sample(range(150), 1 + i % 4):
            words[k] = "changed"
        texts.append(" ".join(words))
    found = rows(near_duplicates.near_duplicates(table(spark, texts), words=3, percent=85))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(w, w[1:], w[2:])) or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: found[i].component_id for i in found} == dict(enumerate(root))
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_a_large_group_of_near_copies_takes_few_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW", 3)
    monkeypatch.setattr(near_duplicates, "PART_SETS", 20)
    # 60 sets of which all pairs are similar, and 10 that share only the value of the list.
    sets = [[*range(100), 1000 + i] for i in range(60)] + [[0, *range(5000 * i, 5000 * i + 100)] for i in range(1, 11)]
    full = spark.createDataFrame([(bytes([i]), s) for i, s in enumerate(sets)], "node binary, values array<long>")
    lists = full.select(F.lit(0).alias("value"), "node", F.size("values").alias("n"), F.col("node").alias("root"))
    links = near_duplicates.compared(lists, full, 85).collect()
    assert len(links) < 60 * 4
    assert [r.root for r in near_duplicates.components(spark.createDataFrame(links)).collect()] == [bytes([0])] * 60


def test_memory_of_comparing_a_list_grows_with_its_length():
    def peak(n):
        sets = pa.array([[*range(40), 1000 + i] for i in range(n)], pa.list_(pa.int64()))
        names = pa.array([i.to_bytes(4, "big") for i in range(n)])
        tracemalloc.start()
        links = near_duplicates.new_links(pa.table({"node": names, "root": names, "every": sets}), 80)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert links["b"].to_pylist() == [bytes(4)] * (n - 1)
        return most

    assert peak(4000) < 3 * peak(2000)  # not four times as much


def test_a_finished_task_leaves_little_memory_in_its_worker(spark):
    def held():
        return int(re.search(r"\nPss_Anon:\s+(\d+)", open("/proc/self/smaps_rollup").read())[1]) >> 10

    @tables.freeing
    def work(batches):
        for batch in batches:
            before = held()
            parts = [np.ones(3000) for _ in range(6000)]  # 140 MB in small pieces, of which the last one stays
            np.kept = parts.pop()
            yield pa.RecordBatch.from_arrays([pa.array([before])], ["mb"])

    def after(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([held()])], ["mb"])

    one = spark.range(1).coalesce(1)
    before, left = (one.mapInArrow(f, "mb long").first().mb for f in (work, after))
    assert left < before + 70


def test_toxicity_finds_altered_words(spark):
    # Insults and labels are made up for the test.
    texts = [made(i, 15) + (" you blockhead " if i % 4 == 0 else " ") + made(i + 1000, 15) for i in range(600)]
    docs = table(spark, texts)
    model = toxicity.trained(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    new = [made(5000, 50) + w for w in (" BLOCKHEAD!!", " b-lock.head", " b l o c k h e a d", " muko", "")] + [None]
    score = [r.s for r in sorted(table(spark, new).select("doc_id", model.score("text").alias("s")).collect())]
    assert min(score[:3]) > 0.3 > max(score[3:])
    unlabelled = toxicity.trained(docs, docs.limit(0).select("doc_id", F.lit(1).alias("toxic")))
    assert all(0 <= r.s <= 1 for r in docs.select(unlabelled.score("text").alias("s")).collect())


def test_secrets_in_very_long_runs():
    for text in ("aB" * 500_000, "0a" * 500_000, "abcdefghijklmn." * 70_000):
        start = time.process_time()
        assert secrets.secrets(text) == ([("hex", 0, len(text))] if text[0] == "0" else []) and time.process_time() - start < 10


def test_tool_calls(spark):
    # The calls are made up for the test.
    calls = spark.createDataFrame([(1, "b", "a", "f", '{"y": 2, "x": "é"}'), (1, "a", None, "f", '{"x": 1}'), (1, "c", "b", "g", "{}"), (1, "d", "d", "f", '{"x":"v"}'), (1, "e", "c", "f", "["),
                                   (2, "b", None, "f", '{"x": "w", "z": 1}'), (2, "e", "b", "f", '{"x": "w", "z": 1.5}'), (2, "f", "a", "f", '{"x": "w", "y": 1.5}')],
                                  "conv_id long, call_id string, after string, name string, arguments string")
    results = spark.createDataFrame([(1, "b", 'say "hi"'), (2, "b", "no")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("f", ["x"], {"x": "STRING", "y": "BIGINT", "z": "DOUBLE"})], "name string, required array<string>, types map<string,string>")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.linked_calls(calls, results, schemas).collect()}
    assert found[1, "b"].message == '{"arguments":{"x":"é","y":2},"content":"say \\"hi\\"","id":"b","name":"f"}'
    assert found[2, "b"].message == '{"arguments":{"x":"w","z":1},"content":"no","id":"b","name":"f"}'
    assert {k: r.step for k, r in found.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): 3, (2, "b"): 0, (2, "e"): 1, (2, "f"): 0}
    assert {k: r.errors for k, r in found.items() if r.errors} == {
        (1, "a"): ["mistyped x"], (1, "c"): ["unknown tool"], (1, "d"): ["builds on itself or has no id"], (1, "e"): ["no JSON object"], (2, "f"): ["mistyped y"]}


def test_merged_fingerprint_is_that_of_all_texts_together(spark):
    """Each short text is one shingle; about three in four of them have no hash below the threshold."""
    shingles = [" ".join(f"w{i}x{j}" for j in range(5)) for i in range(40)]
    rows = spark.createDataFrame([("all", t) for t in shingles] + [("one", shingles[0]), ("none", "")], "name string, text string")
    prints = rows.select("name", "text", fingerprints.fingerprint("text").alias("fingerprint")).cache()
    each = {r.text: fingerprints.unpack(r.fingerprint).tolist() for r in prints.collect()}
    got = {r.name: fingerprints.unpack(r.fingerprint).tolist() for r in fingerprints.merged(prints, ["name"]).collect()}
    below = sorted(h for kept in each.values() for h in kept if h <= fingerprints.threshold(fingerprints.FRACTION))
    assert 0 < len(below) < 40
    assert got == {"all": below, "one": each[shingles[0]], "none": []}


def test_packing_uses_as_many_tasks_as_the_rest_needs(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS", 50)
    items = spark.range(600).selectExpr("id", "cast(30 + id % 41 as long) as length")
    rows = packing.packed(items, capacity=100).collect()
    assert sorted(r.id for r in rows) == list(range(600))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100 and len(ends) < 1.15 * sum(r.length for r in rows) / 100
