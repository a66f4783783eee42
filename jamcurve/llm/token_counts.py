"""Exact token counts of every prefix of a text.

A word's prefixes are counted in one pass: the encoding of a prefix ends with
the one token that fits behind the encoding of what comes before it, so each
count is an earlier one plus one.  Counts of whole texts add up those of their
words.  With them at hand, "how many tokens are the first n characters" and
"how much of this text fits into a budget" are look-ups, not encodings.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from jamcurve.llm.hashing import portions
from jamcurve.llm.tables import id_and_text, read_documents

#: Tokens that the reported documents may have at most.
LIMIT = 2048
#: Distinct words whose counts a Python worker remembers.
REMEMBERED = 600_000
#: Bytes up to which words share what is known of their beginnings.
SHARED = 20
SPACE = regex.compile(r"\s*")


class Words(dict):
    """For each word with the white space before it: how each character changes the token count, one signed byte each."""

    def __init__(self, model: dict, words: regex.Pattern):
        self.pattern = words
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Encodings of parts of words that go on, and of whole words; and which tokens fitted behind which so far.
        self.inner = BPE(vocabulary, merges), {t for t in vocabulary if not end or not t.endswith(end)}, {}
        self.final = (BPE(vocabulary, merges, end_of_word_suffix=end), {t.removesuffix(end) for t in vocabulary if t.endswith(end)}, {}) if end else self.inner
        self.longest = max(map(len, self.inner[1] | self.final[1]))
        self.beginnings: dict[str, tuple[str, int, int]] = {}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
        self.letters = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(plain)))}

    def last_token(self, data: str, end: int, states: list[tuple[str, int, int]], coder: tuple) -> tuple[str, int]:
        """The token that ends the encoding of the first ``end`` bytes, and how many tokens these are."""
        model, tokens, fitting = coder
        for at in range(end - 1, max(0, end - self.longest) - 1, -1):
            token = data[at:end]
            if token in tokens:
                before, count, _ = states[at]
                fits = fitting.get((before, token))
                if fits is None:  # whether the two are the encoding of their joined text
                    found = model.tokenize(before + token)
                    fits = len(found) == 1 + (before != "") and found[-1].offsets[0] == len(before.encode())
                    if len(fitting) > REMEMBERED:
                        fitting.clear()
                    fitting[before, token] = fits
                if fits:
                    return token, count + 1
        raise ValueError(f"the vocabulary cannot encode {data[:end]!r}")

    def prefixes(self, word: str) -> list[int]:
        """Token counts of the first 1, 2, ... characters of ``word``, each taken as a whole word."""
        data = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self.letters)
        # The state behind each byte: the last token and the count if the word goes on, the count if it ends.
        known, states, end = self.beginnings, [("", 0, 0)], 0
        while end < min(len(data), SHARED) and (state := known.get(data[:end + 1])):
            states.append(state)
            end += 1
        for end in range(end + 1, len(data) + 1):
            state = *self.last_token(data, end, states, self.inner), self.last_token(data, end, states, self.final)[1]
            states.append(state)
            if end <= SHARED:
                known[data[:end]] = state
        if len(known) > 3 * REMEMBERED:
            known.clear()
        if len(data) == len(word):
            return [count for _, _, count in states[1:]]
        return [states[end][2] for end in accumulate(len(c.encode()) for c in word)]

    def __missing__(self, item: str) -> bytes:
        word = item[SPACE.match(item).end():]
        if word[:1] == "'" and len(word) == 3 and len(self.pattern.findall(word[:2])) > 1:  # 're is one word, but 'r is two
            counts = [sum(self.prefixes(part)[-1] for part in self.pattern.findall(word[:n])) for n in (1, 2, 3)]
        else:
            counts = self.prefixes(word)
        changes = array("b", [0] * (len(item) - len(word)) + [*map(sub, counts, [0, *counts])]).tobytes()
        if len(item) < 50:
            if len(self) >= REMEMBERED:
                self.clear()
            self[item] = changes
        return changes


class PrefixCounter:
    """Token counts of all prefixes of a text, as the tokenizer file at ``path`` gives them.

    The file describes byte-level BPE over words of NFC text in lower case.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        words = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(rf"\s*(?:{words})|\s+")
        self.words = Words(settings["model"], regex.compile(words))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")
        self.usual: dict[str, bool] = {}

    def is_usual(self, c: str) -> bool:
        """Whether Python and the tokenizer, which follow different versions of Unicode, agree about a character."""
        known = self.usual.get(c)
        if known is None:
            shown = lambda s: [s[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(s)]
            same = self.tokenizer.normalizer.normalize_str(c) == (" " if SPACE.fullmatch(c) else self.lower(c))
            known = self.usual[c] = same and all(shown(s) == self.words.pattern.findall(s) for s in (f"a{c}", f".{c}", f"1{c}", c))
        return known

    @staticmethod
    def lower(text: str) -> str:
        return text.replace("Σ", "σ").lower()  # one letter at a time, whatever stands around it

    def split(self, text: str) -> tuple[str, list[str]]:
        """The NFC text in lower case, and its words, each with the white space before it."""
        characters = set(text)
        if all(map(self.usual.get, characters)) or all(map(self.is_usual, characters)):
            lower = self.lower(text)
            return lower, self.pattern.findall(lower)
        lower = "".join(self.lower(c) if self.is_usual(c) else self.tokenizer.normalizer.normalize_str(c) for c in text)
        ends = [b for _, (_, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(lower)]
        return lower, [lower[a:b] for a, b in zip([0, *ends], [*ends, len(lower)]) if a < b]

    def ordinary(self, text: str) -> np.ndarray:
        """Counts of all prefixes of a text without special tokens."""
        lower, items = self.split(text)
        if not items:
            return np.zeros(0, np.int32)
        changes = b"".join(map(self.words.__getitem__, items))
        counts = np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int32)
        if len(lower) != len(text):  # a letter whose lower case is two
            counts = counts[np.cumsum([len(self.lower(c)) for c in text]) - 1]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Counts of all prefixes of ``text`` (of its NFC form, where that differs)."""
        out, start, before = [], 0, 0
        for match in self.special.finditer(text):
            # Up to its last character a special token is ordinary text.
            part = self.ordinary(unicodedata.normalize("NFC", text[start:match.end()])) + before
            whole = self.ordinary(unicodedata.normalize("NFC", text[start:match.start()]))
            before += (int(whole[-1]) if len(whole) else 0) + 1
            part[-1] = before
            out.append(part)
            start = match.end()
        out.append(self.ordinary(unicodedata.normalize("NFC", text[start:])) + before)
        return np.concatenate(out) if len(out) > 1 else out[0]


@cache
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, prefix_tokens) for every row of ``docs``.

    ``tokenizer`` is a file of the tokenizers library; special tokens in a text
    count as such, none are added.  prefix_tokens holds the exact token count
    of the first 1, 2, ... characters of the text's NFC form.  A null or empty
    text has none; repeated rows stay; other columns are not read.
    """
    docs = id_and_text(docs, id_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = counter(tokenizer).counts
        for batch in batches:
            done = 0
            for portion in portions(batch.column(1), 1 << 20):
                found = [of(text) for text in portion.to_pylist()]
                ends = np.cumsum([0, *map(len, found)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
                tokens = pa.array([int(c[-1]) if len(c) else 0 for c in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(portion)), pc.binary_length(portion).cast(pa.int64()), tokens, lists],
                                                 ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"])
                done += len(portion)

    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, prefix_tokens array<int>")


def tokens_of_first(characters: Column | int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """How many tokens the first ``characters`` of a text are, or all of a shorter one."""
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    at = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(counts))
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0)


def characters_within(budget: Column | int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """The length of the longest prefix that has at most ``budget`` tokens.

    One more character can lower the count, so the last fitting prefix is
    looked for, not the first that does not fit.
    """
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    fitting = F.array_position(F.reverse(F.transform(counts, lambda c: c <= budget)), True)
    return F.when(fitting > 0, F.size(counts) - fitting + 1).otherwise(0).cast("int")


def count_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, which exceed 2048 tokens, and how many characters fit into that.

    ``tokenizers`` is the folder of the vocabulary, by default the one that
    TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = prefix_counts(read_documents(spark, data_dir), path)
    over = F.col("n_tokens") > LIMIT
    fitting = F.when(over, characters_within(LIMIT)).otherwise(F.size("prefix_tokens"))
    return counts.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"), fitting.alias("fitting_chars"))
