"""Quality rules: text statistics, fixed limits, and robust outliers per language and source.

Documents within the fixed limits are compared with the others of their
language and source.  Mean and covariance of each group's transformed
statistics come from the half of its documents that lies closest together
(minimum covariance determinant), so junk does not shift the standard it is
measured by; a document too far from the centre by Mahalanobis distance is
rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.llm.tables import read_documents, stored

SPACE = r"[\x20\x09-\x0D]+"
#: Transformed statistics, and the least standard deviation that each is credited with.
VECTOR = {"word_length": 0.08, "symbols": 0.06, "capitals": 0.15, "repeats": 0.2}
#: Half of the squared distances of four normal variables lie below this.
MEDIAN = 3.357
#: Standard deviations from the centre at which a document is rejected, the least size of a group, concentration steps.
LIMIT, GROUP, STEPS = 5.0, 50, 4


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``stats`` of counts over the whole text; a null text has no words.

    Words are runs of characters other than space and U+0009 to U+000D.
    n_repeat_words counts the words within three-word windows that occur twice
    or more; windows are told apart by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    own = docs.columns
    first = docs.select(F.struct(*own).alias("row"), words.alias("words"), lines.alias("lines"),
                        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("symbols"), F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"))
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    second = first.withColumns({"n": F.size("words"), "windows": F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0)))})
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    third = second.withColumn("ordered", ordered)
    again = F.filter("ordered", lambda x, k: (F.get("ordered", k + 1).h == x.h) | ((k > 0) & (F.get("ordered", k - 1).h == x.h)))
    covered = F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x.i, x.i + 1, x.i + 2)))))
    count = lambda c, name: c.cast("long").alias(name)
    return third.select("row.*", F.struct(
        count(F.col("n"), "n_words"), count(F.length(F.array_join("words", "")), "word_chars"), count(F.col("symbols"), "n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        count(F.when(F.col("ordered").isNull(), 0).otherwise(covered), "n_repeat_words"), count(F.col("capitals"), "n_capitals")).alias("stats"))


def vector(stats: str = "stats") -> dict[str, Column]:
    """The statistics as shares, transformed so that ordinary texts spread about evenly."""
    s = F.col(stats)
    chars = F.greatest(s.word_chars, F.lit(1))
    angle = lambda share: F.asin(F.sqrt(F.least(share, F.lit(1.0))))
    return {"word_length": F.log(chars / F.greatest(s.n_words, F.lit(1))), "symbols": angle(s.n_symbols / chars),
            "capitals": angle(s.n_capitals / chars), "repeats": angle(s.n_repeat_words / F.greatest(s.n_words, F.lit(1)))}


def base_failed(stats: str = "stats") -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    s = F.col(stats)
    return (s.n_words < 50) | (100 * s.n_repeat_words > 50 * s.n_words)


def distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution with the factor columns l_i_j."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = reduce(lambda a, b: a - b, (F.col(f"l_{i}_{j}") * solved[j] for j in range(i)), F.col(name) - F.col(f"m_{i}"))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(lambda a, b: a + b, (y * y for y in solved))


def factored(groups: DataFrame, names: list[str]) -> DataFrame:
    """Cholesky factor l_i_j of each group's covariance c_i_j, its diagonal raised by the least variances."""
    for j, name in enumerate(names):
        for i in range(j, len(names)):
            value = F.col(f"c_{i}_{j}") + (VECTOR[name] ** 2 if i == j else 0.0)
            value = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), value)
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    return groups.drop(*(f"c_{i}_{j}" for i in range(len(names)) for j in range(i + 1)))


def centres(vectors: DataFrame, by: list[str], names: list[str]) -> DataFrame:
    """Centre m_i, factor l_i_j and squared scale of each group's closest half.

    Starts from medians and absolute deviations, then repeats: take the half
    with the smallest distances, estimate mean and covariance from it.
    """
    median = lambda c: F.percentile_approx(c, 0.5, 1000)
    start = vectors.groupBy(*by).agg(*(median(n).alias(f"m_{i}") for i, n in enumerate(names)))
    spread = vectors.join(start, by).groupBy(*by).agg(*(F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(names))),
                                                     *(median(F.abs(F.col(n) - F.col(f"m_{i}"))).alias(f"d_{i}") for i, n in enumerate(names)))
    now = factored(spread.select(*by, *(f"m_{i}" for i in range(len(names))), *(
        (F.pow(1.4826 * F.col(f"d_{i}"), 2) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1))), names)
    for step in range(STEPS + 1):
        now = stored(now, "centres", files=4)
        half = vectors.join(now, by).groupBy(*by).agg(median(distance(names)).alias("half"))
        if step == STEPS:
            return stored(now.join(half, by).withColumn("scale", F.greatest(F.col("half") / MEDIAN, F.lit(1.0))).drop("half"), "centres", files=4)
        close = vectors.join(now.join(half, by), by).where(distance(names) <= F.col("half"))
        now = factored(close.groupBy(*by).agg(*(F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)), *(
            F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1))), names)


def judged(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` with ``stats``, ``base_failed``, ``distance`` and ``kept``, and without its text.

    Null languages and sources are groups of their own.  Sources with fewer
    than GROUP different vectors in a language are taken together; if those
    are too few as well, only the fixed limits apply and distance is null.
    Repeated documents count once in the estimates.  Columns with the names of
    results are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, "stats", "base_failed", "distance", "kept")]
    measured = with_statistics(docs, text_col).select(
        F.struct(*others).alias("row"), "stats", base_failed().alias("base_failed"), F.struct(*(c.alias(n) for n, c in vector().items())).alias("v"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("g_lang"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("g_source"))
    measured = stored(measured, "statistics")
    names, by = list(VECTOR), ["g_lang", "g_group"]
    distinct = measured.where("not base_failed").select("g_lang", "g_source", "v.*").distinct()
    sizes = stored(distinct.groupBy("g_lang", "g_source").count().select("g_lang", "g_source", F.when(F.col("count") >= GROUP, F.concat(F.lit("="), "g_source")).otherwise("").alias("g_group")), "groups", files=4)
    vectors = stored(distinct.join(sizes, ["g_lang", "g_source"]), "vectors")
    enough = vectors.groupBy(*by).count().where(F.col("count") >= GROUP).drop("count")
    found = centres(vectors.join(enough, by, "left_semi"), by, names)
    rows = measured.join(sizes, ["g_lang", "g_source"], "left").join(found, by, "left")
    far = F.sqrt(distance(names) / F.col("scale"))
    placed = rows.select("row", "stats", "base_failed", "v.*", *found.columns[2:]).select("row", "stats", "base_failed", far.alias("distance"))
    return placed.select("row.*", "stats", "base_failed", "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)).alias("kept"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    return judged(docs).select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words", "base_failed", "kept", "distance")
