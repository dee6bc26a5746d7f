"""Quality rules whose thresholds follow each language and source.

Every text gets a few counts. Quantile sketches of the derived rates are built
per language and source: counts of texts in bins whose bounds grow by a fixed
factor. They merge by adding up, in any order, so every run gives the same
thresholds. The fewer texts a source has, the more its quantiles lean on those
of its language. A text is kept when each rate lies within fences around the
middle half of its group, whose distance follows the group's own outer
quantiles. All of it is SQL.
"""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Texts with fewer words fail, and so do those with more than half of their words in repeated runs of three.
LEAST_WORDS = 50

#: A source's quantiles are averaged with its language's, which weigh as much as this many texts. The outermost ones
#: rest on one text in fifty, so few texts say little about them.
LANGUAGE_TEXTS = 1000

#: Fences stand this many times as far outside a quartile as the outer quantile on its side.
FENCE_RANGES = 3

#: Each rate, and the rank of its upper outer quantile. Good texts repeat themselves now and then, so those ranks are higher.
RATES = {"word_length": 0.95, "symbol_rate": 0.9, "dup_line_rate": 0.98, "repeat_rate": 0.98}

#: A text without symbols may still come from a source that has up to this many in as many words (the rule of three), so
#: sketches count them in. Otherwise a group of mostly symbol-free texts would allow none.
UNSEEN_SYMBOLS = 3

#: Upper bound of a sketch's bin divided by its lower one, and so the precision of a quantile.
BIN_FACTOR = 1.01

# Windows of three words are packed as (hash, place) into one number and sorted, so that equal windows are neighbours; a window's
# hash keeps all bits but those of the place. Each repeated window then covers three words, less what the next one covers.
_REPEAT_WORDS = """
transform(array(named_struct('w', words, 'b', cast(ceil(log2(size(words) + 1)) as int))), s ->
  transform(array(sort_array(transform(slice(s.w, 1, greatest(size(s.w) - 2, 0)), (x, i) ->
      shiftleft(xxhash64(x, s.w[i + 1], s.w[i + 2]), s.b) | cast(i as bigint)))), p ->
    transform(array(sort_array(transform(filter(p, (x, k) ->
        (k > 0 AND shiftright(x, s.b) = shiftright(p[greatest(k - 1, 0)], s.b)) OR
        (k + 1 < size(p) AND shiftright(x, s.b) = shiftright(p[least(k + 1, size(p) - 1)], s.b))),
      x -> x & (shiftleft(1L, s.b) - 1)))), q ->
      aggregate(transform(q, (x, k) -> if(k + 1 < size(q), least(q[least(k + 1, size(q) - 1)] - x, 3L), 3L)),
        0L, (n, x) -> n + x))[0])[0])[0]
"""


def text_counts(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of every row with n_lines, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space. A null text has no words. Only
    the named columns and the text are read, so other columns cannot clash.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"))
    split = docs.select(*columns, text.alias("body"), lines.alias("lines"), words.alias("words"))
    return split.select(
        *columns,
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(_REPEAT_WORDS).alias("n_repeat_words"),
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    words = F.when(F.col("n_words") >= LEAST_WORDS, F.col("n_words"))
    return counts.withColumns(
        {
            "word_length": F.col("word_chars") / words,
            "symbol_rate": F.col("n_symbols") / words,
            "dup_line_rate": F.when(words.isNotNull(), F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
            "repeat_rate": F.col("n_repeat_words") / words,
        }
    )


def _quantiles(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, rate, texts, q) for sketches with n texts in each bin; q holds both outer quantiles around the quartiles."""
    of_rate = Window.partitionBy(*groups, "rate")
    summed = sketches.groupBy(*groups, "rate", "bin").agg(F.sum("n").alias("n"))
    ranked = summed.withColumns({"upto": F.sum("n").over(of_rate.orderBy("bin")), "texts": F.sum("n").over(of_rate)})
    outer = F.create_map(*(F.lit(x) for pair in RATES.items() for x in pair))[F.col("rate")]
    upper = F.when(F.col("bin").isNull(), 0.0).otherwise(F.pow(F.lit(BIN_FACTOR), "bin"))
    at = lambda rank: F.min(F.when(F.col("upto") >= rank * F.col("texts"), upper))
    return ranked.groupBy(*groups, "rate", "texts").agg(F.array(at(1 - outer), at(0.25), at(0.75), at(outer)).alias("q"))


def thresholds(rated: DataFrame) -> DataFrame:
    """(lang, source, low_word_length, high_<rate>) for each language and source with usable texts, nulls being values too."""
    sketched = {r: F.col(r) for r in RATES} | {"symbol_rate": F.col("symbol_rate") + UNSEEN_SYMBOLS / F.col("n_words")}
    # A rate of zero has no logarithm, and its bin is null, which sorts first.
    bins = [
        F.struct(F.lit(r).alias("rate"), F.ceil(F.log(F.when(v > 0, v)) / math.log(BIN_FACTOR)).alias("bin"))
        for r, v in sketched.items()
    ]
    usable = rated.where(F.col("n_words") >= LEAST_WORDS).select("lang", "source", F.inline(F.array(*bins)))
    sketches = usable.groupBy("lang", "source", "rate", "bin").agg(F.count("*").alias("n"))
    own, shared = _quantiles(sketches, ["lang", "source"]).alias("s"), _quantiles(sketches, ["lang"]).alias("l")
    weight = F.col("s.texts") / (F.col("s.texts") + LANGUAGE_TEXTS)
    blended = own.join(
        shared, F.col("s.lang").eqNullSafe(F.col("l.lang")) & (F.col("s.rate") == F.col("l.rate"))
    ).select("s.lang", "s.source", "s.rate", F.zip_with("s.q", "l.q", lambda a, b: weight * a + (1 - weight) * b).alias("q"))
    # Quantiles are upper bounds of bins. A fence takes the bounds that leave the widest range, as the values may lie anywhere between.
    q = F.col("q")
    low = (q[1] - FENCE_RANGES * (q[1] - q[0] / BIN_FACTOR)) / BIN_FACTOR
    high = q[2] + FENCE_RANGES * (q[3] - q[2] / BIN_FACTOR)
    of = lambda rate, value: F.max(F.when(F.col("rate") == rate, value))
    return blended.groupBy("lang", "source").agg(
        of("word_length", low).alias("low_word_length"),
        *(of(r, high).alias(f"high_{r}") for r in RATES),
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """The counts of every document, whether it fails the base rules, and whether it is kept.

    The counts are stored in the checkpoint folder once, so that the texts are
    read a single time for both the sketches and the verdicts. Repeated rows
    are judged alike; a text without words fails.
    """
    rated = _with_rates(text_counts(docs, ["doc_id", "lang", "source"])).checkpoint()
    limits = thresholds(rated)
    within: Column = reduce(
        Column.__and__, [F.col(r) <= F.col(f"high_{r}") for r in RATES], F.col("word_length") >= F.col("low_word_length")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    same_group = F.col("d.lang").eqNullSafe(F.col("t.lang")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    return (
        rated.alias("d")
        .join(limits.alias("t"), same_group, "left")
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & F.coalesce(within, F.lit(True))).alias("kept"),
        )
    )


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rules' verdict on the whole documents table."""
    return apply_rules(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
