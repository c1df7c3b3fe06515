"""Quality measures of texts, and a filter whose limits follow each language and source.

Every text is measured once.  Quantile sketches of the measures are built for each language and
source and merge into those of the language and of the whole corpus.  A text is an outlier when
a measure lies beyond the tails of its group by more than chance explains in a text of its length.
So no limit is fixed in advance, and a source with, say, many symbols is held to its own habits.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Measures: what is counted, and per what.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}
#: Standard errors by which the count of a single text may pass a limit.
CHANCE = 3.0


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 5-word windows that occur twice or more in the text."""
    size = F.size("__words")
    windows = F.when(
        size >= WINDOW,
        F.transform(F.sequence(F.lit(1), size - WINDOW + 1), lambda k: F.xxhash64(F.slice("__words", k, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("__windows", windows)
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.transform("__windows", lambda h, k: F.struct(h.alias("h"), k.alias("k")))
    df = df.withColumn("__sorted", F.when(repeats, F.sort_array(placed)))
    twice = F.filter(
        "__sorted",
        lambda x, k: F.get("__sorted", k - 1)["h"].eqNullSafe(x["h"]) | F.get("__sorted", k + 1)["h"].eqNullSafe(x["h"]),
    )
    df = df.withColumn("__starts", F.sort_array(F.transform(twice, lambda x: x["k"])))
    covered = F.aggregate(
        F.transform("__starts", lambda x, k: F.least(F.coalesce(F.get("__starts", k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("bigint"),
        lambda total, x: total + x,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint")))


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every text; a null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", "lang", "source", text.alias("__text"))
    lines = F.filter(F.split("__text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumn("__words", F.array_remove(F.split("__text", SPACE, -1), "")).withColumn("__lines", lines)

    def without(chars: str) -> Column:
        return F.length(F.translate("__text", chars, ""))

    return _repeated_words(df).select(
        "doc_id", "lang", "source",
        F.size("__words").cast("bigint").alias("n_words"),
        without(" \t\n\x0b\x0c\r").cast("bigint").alias("word_chars"),
        (F.length("__text") - without(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size("__lines").cast("bigint").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
    )


def adaptive_limits(measured: DataFrame, least_texts: int = 100, tail: float = 0.15, reach: float = 2.0) -> DataFrame:
    """Lowest and highest accepted value of each measure per language and source.

    A limit lies beyond the ``tail`` quantile of its side by ``reach`` times that quantile's
    distance from the median.  A group of fewer than ``least_texts`` texts takes the limits of its
    language, and a small language those of all.
    """
    sketches = stored(
        measured.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
        ),
        "quality-sketches",
    )

    def merged(suffix: str) -> list[Column]:
        return [F.sum("n").alias(f"n_{suffix}"), *[F.kll_merge_agg_double(m).alias(f"{m}_{suffix}") for m in MEASURES]]

    by_language = sketches.groupBy(F.col("lang").alias("l")).agg(*merged("lang"))
    limits = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("l")))
    limits = limits.withColumn("__all", sketches.agg(*merged("all")).select(F.struct("*")).scalar())
    out = []
    for m in MEASURES:
        sketch = F.when(F.col("n") >= least_texts, F.col(m)).when(F.col("n_lang") >= least_texts, F.col(f"{m}_lang")).otherwise(F.col("__all")[f"{m}_all"])
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (tail, 0.5, 1 - tail))
        out += [(low - reach * (middle - low)).alias(f"{m}_from"), (high + reach * (high - middle)).alias(f"{m}_to")]
    return limits.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), *out)


def _inside(measure: str) -> Column:
    """Whether a text's count fits the limits of its group, give or take chance."""
    count, base = map(F.col, MEASURES[measure])
    low, high = (F.col(f"{measure}_{side}") * base for side in ("from", "to"))

    def chance(expected: Column) -> Column:
        return CHANCE * F.sqrt(F.greatest(expected, F.lit(1.0)))

    return F.coalesce(count.between(low - chance(low), high + chance(high)), F.lit(True))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of every document, ``base_failed`` for texts that are too short or repeat
    themselves, and ``kept`` for those that pass and are no outliers in their language and source.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = stored(measure_texts(docs).withColumn("base_failed", failed), "text-measures")
    measured = counts.withColumns({m: F.when(F.col("n_words") > 0, F.col(x) / F.col(y)) for m, (x, y) in MEASURES.items()})
    limits = adaptive_limits(measured.filter(~F.col("base_failed")))
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    kept = ~F.col("base_failed")
    for m in MEASURES:
        kept = kept & _inside(m)
    return measured.join(limits, same, "left").select(*counts.columns, kept.alias("kept"))
