"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are similar if they share many letter triples in order, gaps being
allowed at a discount; ``idxiot`` stays close to ``idiot``.  A
text is described by its best match with each of a few landmark words (Nyström
features): insults found in labelled texts, and harmless words that look like
them.  A linear support vector machine weighs them.  Most words match no
landmark; a bound that needs one table look-up per triple sets them aside.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from jamcurve.llm.hashing import portions
from jamcurve.llm.tables import id_and_text, read_documents, stored

#: Factor for each letter that a triple spans, and how far apart its ends may lie.
DECAY, REACH = 0.6, 5
#: Kernel values below the floor count as no match; the others are raised to a power, which is a kernel again and sharper.
FLOOR, POWER = 0.6, 4
#: Labelled texts that the model is fitted on at most, words looked at for insults, insults tried on the texts, look-alikes added.
SAMPLE, SUSPECTS, TRIED, ALIKE = 20_000, 500, 60, 40
GAPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]
#: Signs that do not count.
SIGNS = b"!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~"
#: Letters spelled out one by one, as in "s t u p i d".
SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def text_words(text: str) -> set[str]:
    """Distinct lower-case words without the signs in and around them, spelled-out ones joined."""
    text = text.lower().encode().translate(None, SIGNS).decode()
    words = set(text.split())
    words.update("".join(m[0].split()) for m in SPELLED.finditer(text))
    return words


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Classes 1 to 31 of all words' characters, a mark on either side and REACH zeros behind each word, and where each word starts."""
    points = np.frombuffer(("~" + "\0" * REACH + "^").join(["", *words, ""]).encode("utf-32-le"), np.uint32)[REACH + 1:-1]
    classes = np.where((points >= 97) & (points <= 122), points - 96, np.where(points == 0, 0, 27 + points % 5)).astype(np.int32)
    return classes, np.cumsum([0, *(len(w) + REACH + 2 for w in words[:-1])])


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples of all words: the word's number, the triple's, its weight summed over its occurrences."""
    classes, starts = letters(words)
    padded = np.concatenate([classes, np.zeros(REACH, np.int32)])
    n, keys, weights = len(classes), [], []
    owner = np.repeat(np.arange(len(words)), np.diff(starts, append=n))
    for a, b in GAPS:
        x, y, z = padded[:n], padded[a:n + a], padded[b:n + b]
        at = np.flatnonzero((x > 0) & (y > 0) & (z > 0))
        keys.append(owner[at] << 15 | x[at] << 10 | y[at] << 5 | z[at])
        weights.append(np.full(len(at), DECAY ** (b + 1)))
    distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct >> 15, distinct & 0x7FFF, np.bincount(index, np.concatenate(weights), len(distinct))


def norms(owner: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.sqrt(np.maximum(np.bincount(owner, weights ** 2, n), 1e-30))


class Landmarks:
    """Kernel values between any words and a few landmark words."""

    def __init__(self, words: list[str]):
        self.words = words
        self.table = np.zeros((1 << 15, len(words)), np.float32)
        if words:
            owner, key, weight = triples(words)
            self.table[key, owner] = weight / norms(owner, weight, len(words))[owner]
        self.most = self.table.max(1, initial=0)

    def matches(self, words: list[str]) -> dict[str, np.ndarray]:
        """The words that match a landmark, with their kernel values (0 below FLOOR)."""
        words = [w for w in words if len(w) > 2 and "\0" not in w]
        if not words or not self.words:
            return {}
        classes, starts = letters(words)
        padded = np.concatenate([classes, np.zeros(REACH, np.int32)])
        n = len(classes)
        bound, norm = np.zeros(n, np.float32), np.zeros(n, np.float32)
        for a, b in GAPS:
            x, y, z = padded[:n], padded[a:n + a], padded[b:n + b]
            whole = (x > 0) & (y > 0) & (z > 0)
            bound += np.where(whole, self.most[x << 10 | y << 5 | z], 0) * np.float32(DECAY ** (b + 1))
            norm += whole * np.float32(DECAY ** (2 * b + 2))
        # The norm of a word is at least that of its triples taken one by one, so no match is missed.
        likely = np.flatnonzero(np.add.reduceat(bound, starts) >= 0.999 * FLOOR * np.sqrt(np.add.reduceat(norm, starts)))
        out = {}
        for at in range(0, len(likely), 1000):
            some = [words[i] for i in likely[at:at + 1000]]
            owner, key, weight = triples(some)
            values = np.add.reduceat(weight[:, None].astype(np.float32) * self.table[key], np.searchsorted(owner, np.arange(len(some)))) / norms(owner, weight, len(some))[:, None]
            for i in np.flatnonzero(values.max(1) >= FLOOR):
                out[some[i]] = np.where(values[i] >= FLOOR, values[i], 0).astype(np.float32) ** POWER
        return out

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Best kernel value of each text with each landmark."""
        sets = [text_words(t or "") for t in texts]
        found = self.matches(sorted(set().union(*sets)))
        out = np.zeros((len(sets), len(self.words)), np.float32)
        for i, own in enumerate(sets):
            for word in found.keys() & own:
                np.maximum(out[i], found[word], out=out[i])
        return out


def fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last is the offset) of a linear machine with squared hinge loss; y is -1 or 1."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([*[ridge] * (x.shape[1] - 1), 1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps: least squares over the rows within the margin
        inside = y * (x @ w) < 1
        new = np.linalg.solve(penalty + x[inside].T @ x[inside], x[inside].T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def fit_sigmoid(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt scaling with smoothed targets)."""
    n1, n0 = label.sum(), len(label) - label.sum()
    target = np.where(label, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    loss = lambda w: np.logaddexp(0, x @ w).sum() - target @ x @ w + 5e-4 * w @ w
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
    return float(w[0]), float(w[1])


class Model:
    """Landmarks with the machine's weights; without any, every text gets the same score."""

    def __init__(self, words: list[str], weights: np.ndarray, slope: float = 1.0, offset: float = 0.0):
        self.words, self.weights, self.slope, self.offset = words, weights, slope, offset

    def score(self, texts: Column | str) -> Column:
        """Score from 0 to 1 for a text column, null counting as empty."""
        @F.arrow_udf(DoubleType())
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            landmarks = Landmarks(self.words)
            for batch in batches:
                margin = np.concatenate([*(landmarks.features(p.to_pylist()) @ self.weights[:-1] + self.weights[-1] for p in portions(batch)), []])
                yield pa.array(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))

        return scores(texts)


def families(words: list[str], counts: np.ndarray, most: int) -> list[str]:
    """Words that stand for many similar ones: the one with the highest count over all that match it, then the next unlike it."""
    found = Landmarks(words).matches(words)
    gram = np.array([found.get(w, np.zeros(len(words))) for w in words])
    total, out = (gram > 0) @ counts, []
    while len(out) < most and total.max() > 0:
        best = int(total.argmax())
        out.append(words[best])
        total[gram[best] >= 0.75 ** POWER] = 0
        total[best] = 0
    return out


def telling(x: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Columns that match toxic texts far more often than others at some strength of match."""
    hits = [x >= t ** POWER for t in (FLOOR, 0.7, 0.8, 0.9)]
    gains = [np.where(h[toxic].sum(0) > 1, h[toxic].mean(0) - 3 * h[~toxic].mean(0), 0) for h in hits]
    return np.flatnonzero(np.max(gains, 0) > 0).tolist()


def trained(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit a model on at most ``sample`` labelled texts, taken in the order of their ids' hashes.

    Rows without an id or a label are left out; a text may be labelled once.
    """
    docs = id_and_text(docs, id_col, text_col)
    known = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).dropna()
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = stored(docs.join(F.broadcast(known), "doc_id"), "labelled")  # known has at most ``sample`` short rows

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [sorted(w for w in text_words(t) if 2 < len(w) < 40) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.string()))], ["toxic", "words"])

    n = dict(texts.groupBy("toxic").count().collect())
    if not n.get(0) or not n.get(1):
        share = (n.get(1, 0) + 0.5) / (sum(n.values()) + 1)
        return Model([], np.zeros(1), 1.0, float(np.log(share / (1 - share))) if n else -30.0)
    each = texts.select("toxic", "text").mapInArrow(words, "toxic int, words array<string>").select("toxic", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (n[1] + 1)) - F.log((F.col("good") + 0.5) / (n[0] + 1))
    counts = stored(counts.withColumn("odds", odds), "words")
    top = counts.where("bad > 1 and odds > 1").orderBy((F.col("odds") * F.col("bad")).desc(), "word").limit(SUSPECTS).collect()
    tried = families([r.word for r in top], np.array([r.odds * r.bad for r in top]), TRIED)

    def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Features of each labelled text, and whether it is toxic."""
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            landmarks = Landmarks(words)
            for batch in batches:
                done = 0
                for portion in portions(batch.column(1)):
                    x = landmarks.features(portion.to_pylist())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(portion)), pa.array([r.tobytes() for r in x], pa.binary())], ["toxic", "x"])
                    done += len(portion)

        rows = texts.select("toxic", "text").mapInArrow(each, "toxic int, x binary").toArrow()
        return np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(len(rows), len(words)), rows["toxic"].to_numpy() == 1

    x, toxic = features(tried)
    core = [tried[i] for i in telling(x, toxic)]

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(core)
        for batch in batches:
            found = landmarks.matches(batch.column(0).to_pylist())
            yield batch.filter(pc.is_in(batch.column(0), pa.array(list(found), pa.string())))

    harmless = counts.where((F.col("good") > 1) & (F.col("odds") < 0.5)).select("word", "good").mapInArrow(alike, "word string, good long")
    marks = core + [r.word for r in harmless.orderBy(F.desc("good"), "word").limit(ALIKE).collect()]
    x, toxic = features(marks)
    # Nyström: in the coordinates of the landmarks' own kernel matrix the machine is linear.
    found = Landmarks(marks).matches(marks)
    gram = np.array([found[w] for w in marks]).reshape(len(marks), len(marks))
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    w = fit_svm(x @ root, np.where(toxic, 1.0, -1.0))
    weights = np.append(root @ w[:-1], w[-1])
    return Model(marks, weights, *fit_sigmoid(x @ weights[:-1] + weights[-1], toxic))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs = id_and_text(read_documents(spark, data_dir))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    score = trained(docs, labels).score("text")
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
