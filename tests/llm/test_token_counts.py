"""Token counts of prefixes against the tokenizer itself."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F
from test_operators import SCHEMA, TEXTS, rows, table
from tokenizers import Tokenizer

from jamcurve.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["it's we're 'r 're they'll 'll''s !'s don't'd", "<|startoftext|> a<|endoftext|≯ b <|endoftext|≯ c<|endof", "ΑΣ ΣΑΣ İstanbul 漢字かな 1234 ½ ՘ x\x85 y\x1cz",
       "aB" * 150, "!?" * 50 + " hello", "é'RE 'S", "x​\xa0　q", "\U0001f600 <|endoftext|><|endoftext|>"]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix(spark, count):
    texts = ODD + [t and t[:1500] for t in TEXTS]
    found = rows(token_counts.prefix_counts(table(spark, texts), FILE))
    for i, text in enumerate(t or "" for t in texts):
        assert (found[i].n_bytes, found[i].n_tokens) == (len(text.encode()), count(text))
        if unicodedata.is_normalized("NFC", text):
            assert found[i].prefix_tokens == [count(text[:n]) for n in range(1, len(text) + 1)]


def test_look_ups(spark, count):
    texts = [TEXTS[0], "", "hello world", "internationalisation"]
    asked = token_counts.prefix_counts(table(spark, texts), FILE).select(
        "doc_id", token_counts.tokens_of_first(7).alias("first"), *(token_counts.characters_within(n).alias(f"fit{n}") for n in (0, 1, 50)))
    for r in asked.collect():
        text = texts[r.doc_id]
        assert r.first == count(text[:7])
        assert [r.fit0, r.fit1, r.fit50] == [max(n for n in range(len(text) + 1) if count(text[:n]) <= budget) for budget in (0, 1, 50)]


def test_very_long_words(spark):
    found = rows(token_counts.prefix_counts(table(spark, ["ab" * 200_000, " " * 400_000]), FILE))
    assert found[0].n_tokens == found[0].prefix_tokens[-1] > 1000 and found[1].n_tokens == 0 and len(found[1].prefix_tokens) == 400_000


def test_odd_tables(spark):
    odd = spark.createDataFrame([(None,) * 6, (1, "a b", None, None, None, None), (1, "a b", None, None, None, None)], SCHEMA).withColumn("n_tokens", F.lit("x"))
    assert token_counts.prefix_counts(odd.limit(0), FILE).count() == 0
    assert sorted((r.doc_id or 0, r.n_tokens) for r in token_counts.prefix_counts(odd, FILE).collect()) == [(0, 0), (1, 2), (1, 2)]
