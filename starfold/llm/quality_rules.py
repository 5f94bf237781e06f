"""Quality rules whose cutoffs are proven on labelled documents.

Each document gets one score, its poorest measure (such as symbols per word), and a
document that scores above its stratum's cutoff is rejected. Cutoffs are not set by
hand: for each stratum, cutoffs are tested on the documents labelled good, from the
highest down to the first that fails. A cutoff passes if so few good ones lie above
it that, were the true rate of false rejection over its limit, so few would turn up
with a chance of at most ``1 - confidence``. The chance is the exact binomial tail.
As the order is fixed and the first failure ends it, only the strata share the chance
out (Bonferroni), not the cutoffs. So with the given confidence no stratum loses more
than ``false_rejection`` of its good documents that pass the base rules.

With the usual limits and four strata, 217 good labels prove a cutoff. A stratum with
too few labels to prove anything keeps all its documents that pass the base rules.

Measures are computed row by row with array functions, so no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.operators.broadcast import sized_broadcast
from starfold.session import scratch_path

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CUTOFFS = tuple(i / 50 for i in range(50))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words in windows of three that occur more than once in ``words``.

    Windows are compared by 64-bit hashes: sorted, equal ones are neighbours.
    """
    def covered(windows: Column) -> Column:
        def hash_at(i: Column) -> Column:
            return F.get(windows, i)["hash"]

        repeats = F.filter(windows, lambda w, i: (w["hash"] == hash_at(i - 1))
                           | (w["hash"] == hash_at(i + 1)))
        starts = F.sort_array(F.transform(repeats, lambda w: w["at"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at,
                                                                      F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.struct(
                             F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                             i.alias("at")))
    return _let(F.sort_array(hashes), covered)


def with_base_measures(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed.

    Words are runs of anything but ASCII white space. A null text has none. A
    document fails the base rules with under 50 words, or if more than half of
    its words lie in repeated windows of three. Earlier columns of these names
    are replaced; all rows stay.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    measured = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    # Later filters on a generator's columns don't measure the texts again.
    return df.select(*kept, F.inline(F.array(measured))).withColumn(
        "base_failed", (F.col("n_words") < 50) | (
            100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def rule_measures(text_col: str = "text") -> dict[str, Column]:
    """The measures that make up the score: shares from 0 to 1, high for poor documents."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    words, size = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.char_length(text), F.lit(1))
    lower = F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "symbols": F.least(F.lit(1.0), F.col("n_symbols") / words),
        "repeats": F.col("n_repeat_words") / words,
        "capitals": 1 - lower / size,
        "shouts": F.least(F.lit(1.0), (F.char_length(text)
                                       - F.char_length(F.translate(text, "!", ""))) / words),
        "lines": F.least(F.lit(1.0), F.col("n_dup_lines") * 10 / words),
    }


def _binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` tries that hit with chance ``rate``."""
    odds = math.log(rate / (1 - rate))
    start = F.struct((n * math.log(1 - rate)).alias("term"), F.lit(0.0).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = F.when(i == 0, state["term"]).otherwise(
            state["term"] + F.log((n - i + 1) / i) + odds)
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, add, lambda s: s["sum"])


def proven_cutoffs(good: DataFrame, false_rejection: float = 0.02,
                   confidence: float = 0.95) -> DataFrame:
    """The lowest proven cutoff for each ``stratum``.

    ``good`` has one row per document labelled good: its stratum and score.
    """
    # Documents above each cutoff, from one count per step of the grid.
    step = F.ceil(F.col("score") * len(CUTOFFS)).cast("int")
    counts = (good.groupBy("stratum", step.alias("step")).count()
              .groupBy("stratum")
              .agg(F.collect_list(F.struct("step", "count")).alias("steps"),
                   F.sum("count").alias("n")))
    rejected = F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + F.when(
        s["step"] > F.col("cutoff"), s["count"]).otherwise(0))
    chance = (1 - confidence) / max(1, good.select("stratum").distinct().count())
    tested = (counts.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS) - 1))))
              .select("stratum", "n", "cutoff", rejected.alias("k"))
              # More hits than expected never prove a rate below the limit.
              .where(F.col("k") <= F.col("n") * false_rejection))
    # Lower cutoffs reject no fewer, so below the first failure all others fail too.
    return (tested.where(_binomial_tail(F.col("k"), F.col("n"), false_rejection) <= chance)
            .groupBy("stratum").agg((F.min("cutoff") / len(CUTOFFS)).alias("cutoff")))


def with_quality_verdict(df: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", stratum_col: str = "lang",
                         false_rejection: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """``df`` with its base measures and ``kept``: neither a base rule nor the proven cutoff rejects it.

    ``labels`` has the id column and ``quality`` (1: good). A null stratum is a
    stratum of its own. Without labels only the base rules reject. Strata are
    few (languages, kinds of source): their cutoffs are collected, at most one
    per stratum.
    """
    stratum = F.coalesce(F.col(f"`{stratum_col}`").cast("string"), F.lit(""))
    score = F.greatest(*rule_measures(text_col).values())
    rows = with_base_measures(df, text_col)
    good = labels.where("quality = 1").select(F.col(f"`{id_col}`")).distinct()
    labelled = with_base_measures(df.join(sized_broadcast(good), id_col, "left_semi"), text_col)
    # Written once: the texts are measured again only for the verdicts.
    folder = scratch_path(df.sparkSession, "labelled-scores")
    (labelled.where(~F.col("base_failed"))
     .select(stratum.alias("stratum"), score.alias("score")).write.parquet(folder))
    cutoffs = proven_cutoffs(df.sparkSession.read.parquet(folder), false_rejection,
                             confidence).collect()
    broken = F.lit(False)
    for r in cutoffs:
        broken |= (stratum == r["stratum"]) & (score > r["cutoff"])
    return rows.withColumn("kept", ~F.col("base_failed") & ~broken)
