"""Quality rules: text statistics, then robust outliers by language and source.

Each document gets base counts and a vector of transformed statistics.  For
every language and source the minimum covariance determinant (MCD) gives a
centre and a scatter that outliers cannot pull: starting from medians, the
share of documents nearest to the centre is used again and again to estimate
both until the determinants stop falling.  Documents far away by Mahalanobis
distance are rejected.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparetrace.llm.common import SPACE_CHARS, SPACE_CLASS, whole_text, written

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Transformed statistics, with the least deviation that each is taken to have.
#: Floors keep a statistic that is constant in clean text from rejecting a trace of it.
FEATURES = {"symbols": 0.03, "dup_lines": 0.15, "repeats": 0.15, "word_length": 0.08, "capitals": 0.05, "variety": 0.03}
NAMES = list(FEATURES)
#: Each group's rows are dealt to so many parts, as one source may hold much of the table.
PARTS = 32


def _in_place(condition: Column) -> Column:
    """The same condition, which Spark works out where it stands.

    Moved into a filter further down, it would repeat all the statistics that
    it rests on, many times over.
    """
    return condition & (F.monotonically_increasing_id() >= 0)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The input as column ``doc`` (a struct) beside ``s``, its base counts, and ``x``, its statistics.

    Null and empty texts have no words; all their counts are 0.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(f"`{text}`").alias("text"))
    rows = rows.select("doc", whole_text().alias("text"), F.btrim(whole_text(), F.lit(SPACE_CHARS)).alias("body"))
    rows = rows.select("doc", "text", F.when(F.col("body") == "", F.array().cast("array<string>"))
                       .otherwise(F.split("body", SPACE_CLASS)).alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
                       .alias("lines"))
    rows = rows.withColumn("n", F.size("words").cast("long")).withColumn("hashes", F.expr(
        f"if(n < {WINDOW}, cast(array() as array<bigint>),"
        f" transform(sequence(1, cast(n as int) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))))"))
    rows = rows.withColumn("ranked", F.expr(
        "if(size(array_distinct(hashes)) = size(hashes), null,"
        " array_sort(transform(hashes, (h, i) -> struct(h, i))))"))
    # Starts of windows that occur again, in text order; each covers the words up to the next one.
    rows = rows.withColumn("starts", F.expr(
        "if(ranked is null, null, array_sort(transform(filter(sequence(0, size(ranked) - 1), k ->"
        " (k > 0 and ranked[k].h = ranked[k - 1].h) or (k + 1 < size(ranked) and ranked[k].h = ranked[k + 1].h)),"
        " k -> ranked[k].i)))"))
    rows = rows.withColumn("n_repeat_words", F.expr(
        f"if(starts is null, 0L, aggregate(starts, struct(0L as covered, -{WINDOW} as last),"
        f" (a, p) -> struct(a.covered + least({WINDOW}, p - a.last) as covered, p as last), a -> a.covered))"))
    chars = F.length("text")
    base = rows.select(
        "doc", F.col("n").alias("n_words"),
        F.length(F.translate("text", SPACE_CHARS, "")).cast("long").alias("word_chars"),
        (chars - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        (chars - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_capitals"))
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return base.select(
        "doc", F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (
            _in_place((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        ).alias("base_failed")).alias("s"),
        F.struct(F.sqrt(F.col("n_symbols") / letters).alias("symbols"),
                 F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_lines"),
                 F.sqrt(F.col("n_repeat_words") / words).alias("repeats"),
                 F.log(letters / words).alias("word_length"),
                 F.sqrt(F.col("n_capitals") / letters).alias("capitals"),
                 (F.log1p("n_distinct") / F.log1p(words)).alias("variety")).alias("x"))


def _chi_square(p: int, share: float) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    return p * (1 - 2 / (9 * p) + NormalDist().inv_cdf(share) * math.sqrt(2 / (9 * p))) ** 3


def _groups(rows: DataFrame, min_rows: int) -> DataFrame:
    """The estimate that each language and source uses: its own, else its language's, else the common one."""
    counts = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.when(F.col("n") < min_rows, F.col("n"))
    langs = counts.groupBy("lang").agg(F.sum(small).alias("n_rest"))
    return (counts.alias("c").join(langs.alias("l"), F.expr("c.lang <=> l.lang"))
            .select("c.lang", "c.source", F.when(F.col("n") >= min_rows, F.to_json(F.struct("c.lang", "c.source")))
                    .when(F.col("n_rest") >= min_rows, F.to_json(F.struct("c.lang"))).otherwise("").alias("grp")))


def _cholesky(scatter: DataFrame) -> DataFrame:
    """Add the lower triangular root l_i_j of the scatter c_i_j."""
    p = len(NAMES)
    for j in range(p):
        own = F.col(f"c_{j}_{j}") - sum((F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        scatter = scatter.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(own, F.lit(1e-9))))
        scatter = scatter.withColumns({f"l_{i}_{j}": (F.col(f"c_{i}_{j}") - sum(
            (F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))) / F.col(f"l_{j}_{j}")
            for i in range(j + 1, p)})
    return scatter


def _with_distance(rows: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance, by forward substitution in the triangular root."""
    for j, name in enumerate(NAMES):
        rest = F.col(f"x.{name}") - F.col(f"m_{j}") - sum(
            (F.col(f"l_{j}_{k}") * F.col(f"z_{k}") for k in range(j)), F.lit(0.0))
        rows = rows.withColumn(f"z_{j}", rest / F.col(f"l_{j}_{j}"))
    return rows.withColumn("d2", sum((F.col(f"z_{j}") ** 2 for j in range(len(NAMES))), F.lit(0.0)))


def _with_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows joined with their group's single row, which every part of the group gets."""
    return rows.join(groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["grp", "part"])


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and floored covariance of each group, with the covariance's root and log determinant."""
    p = range(len(NAMES))
    cells = [F.avg(f"x.{n}").alias(f"m_{j}") for j, n in enumerate(NAMES)]
    for i in p:
        for j in range(i + 1):
            cov = F.covar_pop(f"x.{NAMES[i]}", f"x.{NAMES[j]}")
            cells.append((cov + FEATURES[NAMES[i]] ** 2 if i == j else cov).alias(f"c_{i}_{j}"))
    root = _cholesky(rows.groupBy("grp").agg(*cells))
    return root.withColumn("logdet", 2 * sum((F.log(f"l_{j}_{j}") for j in p), F.lit(0.0)))


def fit_outlier_model(statistics: DataFrame, share: float = 0.75, min_rows: int = 200) -> tuple[DataFrame, DataFrame]:
    """MCD estimates from rows (lang, source, x): (groups by language and source, estimate of each group).

    ``share`` of each group's rows, those nearest to its centre, determine the
    estimate.  Languages and sources with under ``min_rows`` rows pool them by
    language, and then over all languages.
    """
    groups = written(_groups(statistics, min_rows), "quality-groups")
    rows = written(statistics.alias("s").join(groups.alias("g"), F.expr(
        "s.lang <=> g.lang and s.source <=> g.source")).select(
            "g.grp", F.pmod(F.xxhash64("s.x", F.monotonically_increasing_id()), F.lit(PARTS)).cast("int").alias("part"),
            "s.x"), "quality-vectors")
    medians = rows.groupBy("grp").agg(*[F.percentile_approx(f"x.{n}", 0.5, 1000).alias(f"m_{j}")
                                        for j, n in enumerate(NAMES)])
    start = medians.select("*", *[F.lit(FEATURES[NAMES[i]] if i == j else 0.0).alias(f"l_{i}_{j}")
                                  for i in range(len(NAMES)) for j in range(i + 1)])
    model, before = written(start, "quality-model"), None
    while True:
        near = _with_distance(_with_each(rows, model)).select("grp", "part", "x", "d2")
        limits = near.groupBy("grp").agg(F.percentile_approx("d2", share, 1000).alias("limit"))
        nearest = _with_each(near, limits).where(F.col("d2") <= F.col("limit"))
        model = written(_estimate(nearest), "quality-model")
        now = model.agg(F.sum("logdet")).first()[0]
        if now is None or before is not None and now > before - 1e-3 * max(1.0, abs(before)):
            break
        before = now
    middle = _with_distance(_with_each(rows, model)).groupBy("grp").agg(
        F.percentile_approx("d2", 0.5, 1000).alias("middle"))
    # The half of the rows nearest to the centre fixes the scale; floors alone may already exceed it.
    scale = F.greatest(F.lit(1.0), F.col("middle") / _chi_square(len(NAMES), 0.5)).alias("scale")
    return groups, written(model.join(middle.select("grp", scale), "grp"), "quality-model")


def judged(docs: DataFrame, text: str = "text", confidence: float = 1 - 1e-7,
           statistics: DataFrame | None = None, share: float = 0.75, min_rows: int = 200) -> DataFrame:
    """Documents as column ``doc`` with base counts ``s``, squared distance ``d2`` and boolean ``kept``.

    ``docs`` needs a text, ``lang`` and ``source``; null languages and sources
    form groups of their own.  Documents that fail the base rules are not kept
    and take no part in the estimates.  ``confidence`` is the share of a normal
    population that the distance keeps.  Repeated rows are judged alike; an
    empty table gives an empty result.
    """
    rows = statistics if statistics is not None else with_statistics(docs, text)
    sound = written(rows.where(~F.col("s.base_failed")).select("doc.lang", "doc.source", "x"), "quality-sound")
    groups, model = fit_outlier_model(sound, share, min_rows)
    known = groups.join(model, "grp").withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    out = _with_distance(rows.join(known, F.expr("doc.lang <=> g_lang and doc.source <=> g_source"), "left"))
    limit = _chi_square(len(NAMES), confidence)
    fits = F.coalesce(F.col("d2") <= limit * F.col("scale"), F.lit(True))
    return out.select("doc", "s", "x", "d2", (~F.col("s.base_failed") & fits).alias("kept"))


def quality_report(docs: DataFrame, **options) -> DataFrame:
    """Base counts and verdict of every document; texts are read once."""
    narrow = docs.select("doc_id", "text", "lang", "source")
    rows = with_statistics(narrow).withColumn("doc", F.struct("doc.doc_id", "doc.lang", "doc.source"))
    return judged(docs, statistics=written(rows, "quality-statistics"), **options).select("doc.doc_id", "s.*", "kept")


def without_poor_quality(docs: DataFrame, **options) -> DataFrame:
    """Documents that pass the base rules and the outlier test, with all their columns."""
    return judged(docs, **options).select("doc", _in_place(F.col("kept")).alias("kept")).where("kept").select("doc.*")
