"""Documents that look unlike the others of their language and source.

Fixed rules reject texts that are too short or repeat themselves. The others
are described by a vector of transformed statistics. For each language and
source, the mean and covariance of the half of its documents that lie closest
together are found by concentration steps, which never raise the determinant:
a robust estimate that outliers can't pull towards them. Documents too far from
it in Mahalanobis distance are rejected. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from freedocks.llm.stored import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!?;:()[]{}=/\\_~^@\"'"
#: Words in a window that may repeat; the fewest words of a document, and the largest percentage of them in repeated windows.
WINDOW, LEAST_WORDS, REPEATED_PERCENT = 5, 10, 20

#: Transformed statistics, and the spread that each is taken to have at least.
FEATURES = {
    "ln(n_words)": 0.3,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_marks / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_words)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.1,
}
SIZE = range(len(FEATURES))
PAIRS = [(i, j) for i in SIZE for j in SIZE if i <= j]
#: Concentration steps, documents that the common estimate counts as in each group, and the largest squared distance of a good document.
STEPS, PRIOR, FARTHEST = 3, 50, 45.0
#: Median of the squared length of as many standard normal numbers as there are features.
MEDIAN = 6.346


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many of a text's words lie in windows of WINDOW words that the text holds twice or more."""

    def of(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        windows = F.transform(starts, lambda h, i: F.struct(F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))).alias("h"), i.alias("i")))
        return let(F.sort_array(windows), repeated)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i + 1)["h"]) | (w["h"] == F.get(ordered, i - 1)["h"]))
        return let(F.sort_array(twice["i"]), covered)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.get(starts, i + 1) - at, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def text_statistics(text: Column) -> dict[str, Column]:
    """The counts that the rules and the transformed statistics read, by name; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def found(chars: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")

    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return {
        "_words": let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": found(SYMBOLS),
        "n_marks": found(MARKS),
        "n_capitals": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def factored(fits: DataFrame) -> DataFrame:
    """The inverse ``b`` of the lower factor of each row's covariance ``a``, by elimination."""
    table = fits.selectExpr("*", *(f"{float(i == j)}D b{i}{j}" for i in SIZE for j in range(i + 1)))
    for j in SIZE:
        new = {f"a{i}{k}": f"a{i}{k} - a{j}{i} * a{j}{k} / a{j}{j}" for i in SIZE if i > j for k in SIZE if k >= i}
        new |= {f"b{i}{k}": f"b{i}{k} - a{j}{i} * b{j}{k} / a{j}{j}" for i in SIZE if i > j for k in range(j + 1)}
        new |= {f"b{j}{k}": f"b{j}{k} / sqrt(a{j}{j})" for k in range(j + 1)}
        table = table.selectExpr(*(f"{new.get(c, c)} {c}" for c in table.columns))
    return table.selectExpr("_lang", "_source", *(f"m{i}" for i in SIZE), *(f"b{i}{j}" for i in SIZE for j in range(i + 1)))


def first_fit(rows: DataFrame) -> DataFrame:
    """Medians and quartile ranges of each group's features, as a mean and a covariance without correlations."""
    quartiles = rows.groupBy("_lang", "_source").agg(*(F.expr(f"percentile_approx(f{i}, array(0.25, 0.5, 0.75), 1000) q{i}") for i in SIZE))
    inverse = [f"1 / greatest((q{i}[2] - q{i}[0]) / 1.349, {least}) b{i}{i}" for i, least in enumerate(FEATURES.values())]
    return quartiles.selectExpr("_lang", "_source", *(f"q{i}[1] m{i}" for i in SIZE), *inverse, *(f"0D b{i}{j}" for i in SIZE for j in range(i)))


def with_distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group's fit and ``distance``, the squared Mahalanobis distance from it."""
    fits = fits.withColumnsRenamed({"_lang": "_l", "_source": "_s"})
    joined = rows.join(fits, F.expr("_lang <=> _l and _source <=> _s")).drop("_l", "_s")
    apart = ("pow(" + " + ".join(f"b{i}{j} * (f{j} - m{j})" for j in range(i + 1)) + ", 2)" for i in SIZE)
    return joined.withColumn("distance", F.expr(" + ".join(apart)))


def nearer_half(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Count, sums and sums of products of the features over the half of each group nearest to its fit.

    Distances fall into bins a few percent wide, so one aggregation gives the sums
    of every possible half; the last bin taken, ``_last``, is taken whole.
    """
    near = with_distance(rows, fits).withColumn("_bin", F.expr("int(floor(ln(distance + 1e-9) * 16))"))
    sums = {"n": "count(*)", **{f"s{i}": f"sum(f{i})" for i in SIZE}, **{f"p{i}{j}": f"sum(f{i} * f{j})" for i, j in PAIRS}}
    bins = near.groupBy("_lang", "_source", "_bin").agg(*(F.expr(f"{total} {name}") for name, total in sums.items()))
    group = W.partitionBy("_lang", "_source")
    before = F.coalesce(F.sum("n").over(group.orderBy("_bin").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    bins = bins.withColumns({"_before": before, "_all": F.sum("n").over(group)}).where("2 * _before < _all")
    return bins.groupBy("_lang", "_source").agg(*(F.expr(f"sum({name}) {name}") for name in sums), F.expr("max(_bin) _last"))


def concentrated(halves: DataFrame) -> DataFrame:
    """The fit of each group to its half, to which the corpus as a whole adds as much as PRIOR documents."""
    whole = halves.selectExpr("sum(n) n", *(f"sum(s{i}) s{i}" for i in SIZE), *(f"sum(p{i}{j}) p{i}{j}" for i, j in PAIRS)).first()
    mean = {name: (whole[name] or 0.0) / (whole["n"] or 1) * PRIOR for name in whole.asDict()}
    means = halves.selectExpr("*", *(f"(s{i} + {mean[f's{i}']!r}D) / (n + {PRIOR}) m{i}" for i in SIZE))
    least = {(i, i): spread**2 for i, spread in enumerate(FEATURES.values())}
    return factored(means.selectExpr("*", *(f"(p{i}{j} + {mean[f'p{i}{j}']!r}D) / (n + {PRIOR}) - m{i} * m{j} + {least.get((i, j), 0.0)!r}D a{i}{j}" for i, j in PAIRS)))


def judge_documents(docs: DataFrame, id_column: str = "doc_id", lang_column: str = "lang", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per document: its id, counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than LEAST_WORDS words or with over
    REPEATED_PERCENT percent of them in repeated windows. ``kept`` is false for
    those and for documents farther than FARTHEST from the others of their language
    and source. Null, empty and blank texts have no words and no distance. A null
    language or source is a group of its own; repeated rows count each time; other
    columns play no part.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.col(lang_column).alias("_lang"), F.col(source_column).alias("_source"), *[c.alias(name) for name, c in text_statistics(F.col(text_column)).items()])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    rows = stored(rows.select("*", "_words.*").drop("_words").withColumn("base_failed", failed), "text-statistics")
    worded = rows.where("n_words > 0").selectExpr("*", *(f"{f} f{i}" for i, f in enumerate(FEATURES)))
    fits = stored(first_fit(worded), "fits")
    for _ in range(STEPS):
        fits = stored(concentrated(stored(nearer_half(worded, fits), "nearer-halves")), "fits")
    # The nearer half spreads less than its group: its farthest distance tells by how much.
    scales = nearer_half(worded, fits).selectExpr("_lang _l", "_source _s", f"greatest(exp((_last + 1) / 16) / {MEDIAN}, 1) scale")
    fits = stored(fits.join(scales, F.expr("_lang <=> _l and _source <=> _s")).drop("_l", "_s"), "fits")
    counts = [f"_id `{id_column}`", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = with_distance(worded, fits).selectExpr(*counts, "distance / scale distance")
    judged = judged.unionByName(rows.where("n_words = 0").selectExpr(*counts, "double(null) distance"))
    return judged.withColumn("kept", F.expr(f"not base_failed and distance <= {FARTHEST}"))
