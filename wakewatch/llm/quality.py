"""Quality rules whose thresholds adapt to each language and source.

Every document gets a few measures of its whole text.  Quantile sketches of the measures are built for each
language and source and merged for each language.  A document is rejected where a measure lies far outside of what most
documents of its group show; the fewer documents a source has, the more its language counts.  Everything is built-in
Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# What is held against its group, with the width that the group's middle four fifths are given at least: where nearly all
# documents agree, tiny differences mean nothing.  Those of the last two let a range end below the base rule's half,
# but above the third that one repeated line makes of a short text.
MEASURES = {"mean_word": 1.0, "symbol_share": 0.016, "repeat_share": 0.12, "dup_line_share": 0.14}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, wherever the optimiser moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once."""

    def places(windows: Column) -> Column:
        """Where the windows lie that equal a neighbour after sorting, in ascending order."""
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        repeated = lambda s: F.filter(s, lambda w, k: same(w, F.get(s, k - 1)) | same(w, F.get(s, k + 1)))
        return F.sort_array(F.transform(_let(placed, repeated), lambda w: w["i"]))

    def covered(at: Column) -> Column:
        """Each window adds its three words, less those that the next one covers too."""
        added = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    repeats = _let(windows, lambda h: F.when(F.size(h) > F.size(F.array_distinct(h)), _let(places(h), covered)).otherwise(0))
    return F.when(F.size(words) > 3, repeats).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over the whole text: `n_words`, `word_chars`, `n_symbols`, `n_lines`, `n_dup_lines`, `n_repeat_words`.

    Words are runs of anything but ASCII white space.  Lines count if they hold a word; a duplicate equals an
    earlier line.  Repeat words lie in three-word windows that the text holds more than once.  A null text has
    none of all these.  Columns with these names are replaced.  The counts take most of the work: write the result
    before using it more than once.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(content, "[ \\t-\\r]+"), "")
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = docs.withColumns({
        "__words": _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeated"))),
        "__lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))),
        "word_chars": F.length(F.translate(content, SPACES, "")).cast("bigint"),
        "n_symbols": (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("bigint"),
    })
    counts = {"n_words": "__words.n", "n_repeat_words": "__words.repeated", "n_lines": "__lines.n", "n_dup_lines": "__lines.repeated"}
    return counted.withColumns({name: F.col(at).cast("bigint") for name, at in counts.items()}).drop("__words", "__lines")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def shares() -> dict[str, Column]:
    """The measures of a document as ratios of its counts."""
    parts = {"mean_word": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"), "repeat_share": ("n_repeat_words", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines")}
    return {name: F.col(part) / F.greatest(F.col(whole), F.lit(1)) for name, (part, whole) in parts.items()}


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source", even_rows: int = 50, fence: float = 3.0) -> DataFrame:
    """Accepted range of each measure for each language and source, as a struct `bounds` of `low` and `high`.

    A range reaches `fence` widths of the group's middle four fifths beyond their ends.  It is a mean of the source's own
    range and that of its whole language: both weigh the same where `even_rows` of the source's documents pass the base
    rule, and the source's weight grows with the square of their number.  A null language or source is a group of its own.
    """
    sound = measured.where(~base_failed()).select(F.col(lang).alias("lang"), F.col(source).alias("source"), *[m.alias(name) for name, m in shares().items()])
    groups = sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES])
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(name) for name in MEASURES])

    def bounds(name: str, least_width: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.1, 0.9))
        reach = fence * F.greatest(high - low, F.lit(least_width))
        return F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(name)

    ranges = F.struct(*[bounds(*m) for m in MEASURES.items()])
    own = groups.select("lang", "source", "n", ranges.alias("own"))
    whole = languages.select(F.col("lang").alias("whole_lang"), ranges.alias("whole"))
    weight = F.col("n") * F.col("n") / (F.col("n") * F.col("n") + even_rows**2)
    mean = lambda name, end: (weight * F.col("own")[name][end] + (1 - weight) * F.col("whole")[name][end]).alias(end)
    chosen = F.struct(*[F.struct(mean(name, "low"), mean(name, "high")).alias(name) for name in MEASURES])
    return own.join(whole, F.col("lang").eqNullSafe(F.col("whole_lang"))).select("lang", "source", chosen.alias("bounds"))


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add `base_failed` and `kept` to measured documents, given the `thresholds` of their groups.

    `kept` is false if the base rule fails or a measure lies outside its range.
    """
    limits = limits.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), F.col("bounds").alias("__bounds"))
    same_group = F.col(lang).eqNullSafe(F.col("__lang")) & F.col(source).eqNullSafe(F.col("__source"))
    within = F.lit(True)
    for name, value in shares().items():
        within &= value.between(F.col("__bounds")[name]["low"], F.col("__bounds")[name]["high"])
    judged = measured.join(limits, same_group, "left").withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).drop("__lang", "__source", "__bounds")
