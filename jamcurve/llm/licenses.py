"""License scans: exact phrases, and stretches of text that contain a known notice.

A text meets a notice if some stretch of it, a little longer than the notice,
has at least a given share of the notice's distinct words, in whatever order,
the words that tell the license from its relatives among them.
Line ends count as any other gap between words, so it makes no difference how
a notice is wrapped.  The search is an exact set-similarity join: words are
ordered by how rare they are in the whole corpus, only the surroundings of a
notice's rarest words are looked up, and a pair is dropped as soon as the
number of words rules the share out.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.llm.tables import id_and_text, read_documents, stored

#: Characters that separate words; words are runs of digits, a-z and all non-ASCII characters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases whose words stand next to each other, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Usual license notices, one sentence each: label, text, words that tell it from other licenses, and words of these.
NOTICES = (
    ("mit", "Released under the MIT License.", "mit", ""),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "", ""),
    ("apache-2", "Licensed under the Apache License, Version 2.0", "apache 2", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "", ""),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3.", "gnu 3", "lesser library affero"),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gnu 3", "lesser library affero"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2", ""),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", "by nc", "nd sa"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "attribution noncommercial",
     "noderivatives noderivs sharealike"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "attribution", "noncommercial noderivatives noderivs sharealike"),
)
#: Share of a notice's distinct words that a stretch must have.
SHARE = 0.9
#: Length of a stretch, in lengths of the notice: room for words put in between.
ROOM = 1.25


def words_of(text: Column) -> Column:
    """Words of a text in order, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN), "")


def places(words: str, phrase: str) -> Column:
    """Where the phrase's words stand in a row, counted from 0."""
    first, *rest = phrase.split()
    starts = F.transform(words, lambda w, i: F.when(w == first, i))
    follow = lambda i: [F.get(words, i + k) == w for k, w in enumerate(rest, 1)]
    return F.filter(F.array_compact(starts), lambda i: F.forall(F.array(*(F.coalesce(x, F.lit(False)) for x in follow(i))), lambda x: x))


def notice_words(notices: tuple[tuple[str, str, str, str], ...]) -> list[tuple[str, set[str], int, list[str], list[str]]]:
    """Of each notice: label, distinct words, how many words a stretch has that may hold it, words it must and may not have."""
    split = [(label, "".join(c if c.isalnum() else " " for c in text.lower()).split(), must.split(), never.split()) for label, text, must, never in notices]
    return [(label, set(words), ceil(ROOM * len(words)), must, never) for label, words, must, never in split]


def matched_notices(texts: DataFrame, frequency: DataFrame, notices: list[tuple[str, set[str], int, list[str], list[str]]], share: float) -> DataFrame:
    """(all columns but ``seen`` of ``texts``, label, contained) for stretches that hold the share of a notice.

    ``texts`` has in ``seen`` place and word of all words that notices use, in
    order, ``frequency`` how many documents have each word.
    """
    spark = texts.sparkSession
    # As many rows as notices have words, whatever the corpus holds.
    order = [r.word for r in frequency.orderBy("documents", "word").collect()]
    order = sorted(set().union(*(w for _, w, *_ in notices)) - set(order)) + order
    rank = {w: i for i, w in enumerate(order)}
    entries, rarest = [], set()
    for label, words, length, must, never in notices:
        need = ceil(share * len(words))
        for word in sorted(words, key=rank.get)[:len(words) - need + 1]:
            rarest.add(word)
            entries.append(F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(length).alias("length"), F.lit(len(words)).alias("size"),
                                    F.lit(need).alias("need"), F.array(*map(F.lit, sorted(words))).alias("notice_words"),
                                    F.array(*map(F.lit, must)).cast("array<string>").alias("must"), F.array(*map(F.lit, never)).cast("array<string>").alias("never")))
    index = spark.range(1).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    keys = [c for c in texts.columns if c != "seen"]
    reach = max(length for _, _, length, *_ in notices)
    around = lambda x, i: F.when(x.word.isin(*sorted(rarest)), F.struct(x.at.alias("at"), x.word.alias("word"), F.slice("seen", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near")))
    looked_up = texts.select(*keys, F.explode(F.array_compact(F.transform("seen", around))).alias("x")).select(*keys, "x.*")
    close = lambda words: F.filter("near", lambda x: (F.abs(x.at - F.col("at")) < F.col("length")) & F.array_contains(words, x.word))
    pairs = looked_up.join(F.broadcast(index), "word").select(*keys, "label", "length", "size", "need", "must", close("notice_words").alias("own"), close("never").alias("others"))
    distinct = lambda hits: F.size(F.array_distinct(F.transform(hits, lambda x: x.word)))
    # The best stretch can be moved until it starts with one of the notice's words.
    within = lambda hits, s: F.filter(hits, lambda x: (x.at >= s.at) & (x.at < s.at + F.col("length")))
    telling = lambda hits: F.size(F.array_except("must", F.transform(hits, lambda x: x.word))) == 0
    best = F.array_max(F.transform("own", lambda s: F.when(telling(within("own", s)) & (F.size(within("others", s)) == 0), distinct(within("own", s))).otherwise(0)))
    return pairs.where(distinct("own") >= F.col("need")).select(*keys, "label", "size", "need", best.alias("best")).where(F.col("best") >= F.col("need")).select(
        *keys, "label", (F.col("best") / F.col("size")).alias("contained"))


def licensed(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[tuple[str, str, str, str], ...] = NOTICES, share: float = SHARE,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every row of ``docs``.

    Returns doc_id, n_words, places (start of each phrase found, in words from
    0), phrase_labels, labels (also those of notices, sorted) and score: the
    largest share of a notice found, 1 for a phrase, 0 for none.  Null and
    empty texts have no words and no labels.
    """
    known = notice_words(notices)
    vocabulary = sorted(set().union(*(w.union(never) for _, w, _, _, never in known)))
    inner = BETWEEN[1:-2]
    likely = "(?i)" + "|".join(f"[{inner}]+".join(p.split()) for p in phrases)
    texts = id_and_text(docs, id_col, text_col)
    split = texts.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"), F.col("text").rlike(likely).alias("some"))
    split = split.select("*", F.array_intersect("words", F.array(*map(F.lit, vocabulary))).alias("used"))
    # Only texts that have enough of a notice's words anywhere can have them close together.
    enough = reduce(or_, (F.size(F.array_intersect("used", F.array(*map(F.lit, sorted(w))))) >= ceil(share * len(w)) for _, w, *_ in known))
    seen = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(*vocabulary), F.struct(i.alias("at"), w.alias("word")))))
    found = split.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "used", F.when(enough, seen).alias("seen"),
                         *(F.when(F.col("some"), places("words", p)).otherwise(F.array().cast("array<int>")).alias(f"p{i}") for i, p in enumerate(phrases)))
    found = stored(found, "licenses")

    frequency = found.select(F.explode("used").alias("word")).groupBy("word").agg(F.count("*").alias("documents"))
    matched = matched_notices(found.where(F.col("seen").isNotNull()).select("doc_id", "text_key", "seen"), frequency, known, share).groupBy("doc_id", "text_key").agg(
        F.collect_set("label").alias("more"), F.max("contained").alias("contained"))
    rows, more = found.alias("x"), matched.alias("y")
    of_phrases = F.array_distinct(F.array_compact(F.array(*(F.when(F.size(f"p{i}") > 0, label) for i, label in enumerate(phrases.values())))))
    none = F.array().cast("array<string>")
    joined = rows.join(more, F.col("x.doc_id").eqNullSafe(F.col("y.doc_id")) & (F.col("x.text_key") == F.col("y.text_key")), "left")
    return joined.select(
        "x.doc_id", "n_words", F.concat(*(f"p{i}" for i in range(len(phrases)))).alias("places"), F.sort_array(of_phrases).alias("phrase_labels"),
        F.sort_array(F.array_union(of_phrases, F.coalesce("more", none))).alias("labels"),
        F.when(F.size(of_phrases) > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the number and range of phrase places."""
    return licensed(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
