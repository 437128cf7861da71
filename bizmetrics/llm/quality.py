"""Quality rules: fixed limits, then robust multivariate outliers within each language and source.

Every document gets a vector of four shares. For each group of documents in one
language and source, the minimum-covariance-determinant estimate describes where
the bulk lies: the mean and covariance of the three quarters of the documents that
lie closest together, found by repeated concentration steps from the medians.
Junk cannot pull this estimate towards itself. A document far from the bulk, by
Mahalanobis distance, is rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import WHITE, has_word, let, unused_name, words_of
from .tables import written

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20          # percent of words in repeated windows
SMALL_GROUP = 200          # sources with fewer documents are judged together, by language
STEPS = 4
BULK = 0.75
#: Chi-square values with four degrees of freedom, and the factor that makes the covariance of
#: the inner BULK of a normal distribution that of all of it.
CHI2_MEDIAN, CHI2_975, CONSISTENCY = 3.357, 11.143, 1.49
#: Squared distance from which a document is rejected. Shares of clean text have longer tails
#: than a normal distribution, so this lies well beyond its quantiles.
MAX_DISTANCE = 60.0
#: Words of ordinary text that are added to each document, so that short texts do not stand out
#: by chance, and the smallest deviation that counts for each share.
PRIOR_WORDS = 50
FEATURES = {"word_length": 0.25, "symbols": 0.02, "capitals": 0.02, "repeats": 0.15}


def _repeated(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    def cover(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def twice(pairs: Column) -> Column:
        def place(pair: Column, k: Column) -> Column:
            same = [F.coalesce(F.get(pairs, k + i)["h"] == pair["h"], F.lit(False)) for i in (-1, 1)]
            return F.when(same[0] | same[1], pair["i"])
        return let(F.array_sort(F.array_compact(F.transform(pairs, place))), cover)

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(pairs, twice))


def _windows(words: Column) -> Column:
    def chained(hashes: Column) -> Column:
        following = [lambda i, k=k: F.get(hashes, i + k) for k in range(1, WINDOW)]
        return F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, *[f(i) for f in following])),
                       F.lit(1), F.size(hashes) - WINDOW + 1)
    return F.when(F.size(words) >= WINDOW, let(F.transform(words, lambda word: F.xxhash64(word)), chained))


def measures(docs: DataFrame) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    counted = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.coalesce(let(_windows(words), _repeated), F.lit(0)).cast("bigint").alias("n_repeat_words")))
    lines = let(F.filter(F.split(text, "\n"), has_word),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return (docs.withColumn("_counted", counted)
            .withColumn("n_words", F.col("_counted.n_words"))
            .withColumn("word_chars", (F.length(text) - F.regexp_count(text, F.lit(WHITE))).cast("bigint"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"))
            .withColumn("n_dup_lines", lines.cast("bigint"))
            .withColumn("n_repeat_words", F.col("_counted.n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
            .drop("_counted"))


def _shares(df: DataFrame) -> DataFrame:
    words = F.col("n_words") + PRIOR_WORDS
    capitals = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[A-Z]"))
    return df.withColumns({
        "word_length": F.log((F.col("word_chars") + 6 * PRIOR_WORDS) / words) * 4,
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "capitals": F.sqrt(capitals / (F.col("word_chars") + 6 * PRIOR_WORDS)),
        "repeats": F.sqrt(F.col("n_repeat_words") / words)})


def _distance(mean: list[Column], cov: dict[tuple[int, int], Column], df: DataFrame) -> DataFrame:
    """df with the squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    names = list(FEATURES)
    factor = {}
    for i in range(len(names)):
        for j in range(i + 1):
            left = cov[i, j]
            for k in range(j):
                left = left - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            factor[i, j] = f"_l{i}{j}"
            df = df.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(left, F.lit(FEATURES[names[i]] ** 2))) if i == j
                               else left / F.col(f"_l{j}{j}"))
    for i, name in enumerate(names):
        left = F.col(name) - mean[i]
        for k in range(i):
            left = left - F.col(f"_l{i}{k}") * F.col(f"_z{k}")
        df = df.withColumn(f"_z{i}", left / F.col(f"_l{i}{i}"))
    total = sum((F.col(f"_z{i}") ** 2 for i in range(1, len(names))), F.col("_z0") ** 2)
    return df.withColumn("distance", total).drop(*factor.values(), *[f"_z{i}" for i in range(len(names))])


def _moments(df: DataFrame, scale: float) -> DataFrame:
    names = list(FEATURES)
    aggregates = [F.avg(n).alias(f"_m{i}") for i, n in enumerate(names)]
    aggregates += [(F.covar_pop(names[i], names[j]) * scale).alias(f"_c{i}{j}") for i in range(len(names)) for j in range(i + 1)]
    return df.groupBy("_group").agg(*aggregates)


def _measured(shares: DataFrame, estimate: DataFrame) -> DataFrame:
    n = len(FEATURES)
    cov = {(i, j): F.col(f"_c{i}{j}") + (FEATURES[list(FEATURES)[i]] ** 2 if i == j else 0) for i in range(n) for j in range(i + 1)}
    joined = _distance([F.col(f"_m{i}") for i in range(n)], cov, shares.join(estimate, "_group", "left"))
    return joined.drop(*estimate.columns[1:])


def _estimates(shares: DataFrame) -> DataFrame:
    """Mean and covariance of each group's bulk."""
    names = list(FEATURES)
    middle = shares.groupBy("_group").agg(*[F.percentile_approx(n, 0.5).alias(f"_m{i}") for i, n in enumerate(names)])
    spread = (shares.join(middle, "_group").groupBy("_group")
              .agg(*[F.first(f"_m{i}").alias(f"_m{i}") for i in range(len(names))],
                   *[F.percentile_approx(F.abs(F.col(n) - F.col(f"_m{i}")), 0.5).alias(f"_s{i}") for i, n in enumerate(names)]))
    estimate = spread.select("_group", *[f"_m{i}" for i in range(len(names))], *[
        ((F.col(f"_s{i}") * 1.4826) ** 2 if i == j else F.lit(0.0)).alias(f"_c{i}{j}") for i in range(len(names)) for j in range(i + 1)])
    for _ in range(STEPS):
        estimate = written(estimate, "estimate")
        placed = _measured(shares, estimate)
        bulk = placed.groupBy("_group").agg(F.percentile_approx("distance", BULK, 10_000).alias("edge"))
        estimate = _moments(placed.join(bulk, "_group").where("distance <= edge"), CONSISTENCY)
    estimate = written(estimate, "estimate")
    return written(_moments(_measured(shares, estimate).where(F.col("distance") <= CHI2_975), 1.0), "estimate")


def judged(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text, lang, source, ...) with the measures, distance and kept.

    kept is false where a fixed limit fails (base_failed) or the distance from the bulk
    of the group exceeds MAX_DISTANCE. Documents of small sources are judged with the
    others of their language, and those of small languages all together; a null
    language or source is a group like any other. Where even that leaves fewer than
    SMALL_GROUP documents, they are judged by the bulk of all documents. Rows that
    repeat are judged alike. Clashing column names are replaced by these measures.
    """
    own = [c for c in docs.columns if c != "text"]
    measured = written(_shares(measures(docs)).drop("text"), "measures")
    passed = measured.where("not base_failed")
    sources = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    languages = sources.where(F.col("n") < SMALL_GROUP).groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("n_lang"))
    group = (F.when(F.col("n") >= SMALL_GROUP, F.xxhash64("lang", "source", F.lit(1)))
             .when(F.col("n_lang") >= SMALL_GROUP, F.xxhash64("lang", F.lit(2))).otherwise(F.lit(0)))
    groups = (sources.join(languages, F.col("lang").eqNullSafe(F.col("_lang")), "left")
              .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "n", group.alias("_group")))
    grouped = measured.join(groups.select("_lang", "_source", "_group"), F.col("lang").eqNullSafe(F.col("_lang"))
                            & F.col("source").eqNullSafe(F.col("_source")), "left").drop("_lang", "_source")
    grouped = written(grouped.withColumn("_group", F.coalesce("_group", F.lit(0).cast("bigint"))), "grouped")
    inside = grouped.where("not base_failed")
    if 0 < inside.where("_group = 0").count() < SMALL_GROUP:
        inside = inside.where("_group != 0").unionByName(inside.withColumn("_group", F.lit(0).cast("bigint")))
    result = _measured(grouped, _estimates(inside)).drop("_group")
    return result.select(*own, *[c for c in result.columns if c not in own]).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True)))


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of docs that judged() keeps, with their columns as they are."""
    rejected_id, text_key = unused_name(docs, "rejected_id"), unused_name(docs, "text_key")
    verdicts = judged(docs.select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("text_key")))
    rejected = verdicts.where("not kept").select("doc_id", "text_key").distinct().toDF(rejected_id, text_key)
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col(rejected_id)) & (F.xxhash64("text") == F.col(text_key)), "left_anti")
