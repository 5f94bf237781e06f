"""URL filter: listed rules first, character language models for the rest.

Rules allow or block a host, with its subdomains, under a path; the longest rule
that fits a URL decides. URLs that rules allow and URLs that they block then
train two variable-order Markov models over characters, and a URL without a rule
is blocked when the blocked URLs' model explains it clearly better.

Every gram of the training URLs counts, however many there are. A gram's log-ratio
of the two models is stored as the difference to that of the gram without its first
character. The sum over all known grams that end at a character is then the ratio at
the longest of them, so scoring is one join and one sum. Models too large to
broadcast are split: common grams, each at least ``COMMON_SHARE`` of all training
characters and so of bounded number, are still broadcast, and only the others are
joined by a shuffle. Scores are divided by the URL's length.

The cutoff is calibrated on every fifth distinct training URL, which the counts
leave out: a share of ``false_block_rate`` of the allowed ones scores above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.operators.broadcast import MAX_BROADCAST_ROWS
from starfold.session import scratch_path

LONGEST_GRAM = 5
COMMON_SHARE = 1 / 20_000
_SCALE = 1_000_000  # scores are summed as whole millionths, so sums are exact


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_text(url: Column) -> Column:
    """What the models read: the host, and all that follows it, query and fragment too."""
    return F.concat(url_host(url), F.coalesce(
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit("")))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits = (host == rule_host) | host.endswith(f".{rule_host}")
        found.append(F.when(fits & path.startswith(slash + rest), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(text: str, longest: int) -> Column:
    """Every gram of up to ``longest`` characters, once for each place where it ends."""
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    return F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.char_length(text) + 1),
        lambda end: F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), end + 1)),
                                lambda n: F.substring(padded, end - n + 2, n)))))


def train_ratios(urls: DataFrame, longest: int = LONGEST_GRAM) -> DataFrame:
    """``gram``, ``weight`` and ``common`` from distinct training URLs (``text``, ``blocked``).

    A model's chance of a character after a context mixes its relative frequency
    there with one even guess over 100 characters, so no chance is zero.
    """
    grams = urls.select("blocked", _grams("text", longest).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count_if("blocked").alias("bad"),
                                       F.count_if(~F.col("blocked")).alias("good"))
    size = F.char_length("gram")
    # The mark before a text ends no gram: it is counted by what follows it.
    single, opening = size == 1, (size == 2) & F.col("gram").startswith("^")
    all_bad, all_good, first_bad, first_good = (int(x or 0) for x in counts.agg(*[
        F.sum(F.when(kind, F.col(c))) for kind in (single, opening) for c in ("bad", "good")
    ]).first())
    counts = counts.withColumn("common", F.col("bad") + F.col("good")
                               >= (all_bad + all_good) * COMMON_SHARE)
    context = counts.select(F.col("gram").alias("context"), F.col("bad").alias("context_bad"),
                            F.col("good").alias("context_good"))
    known = counts.withColumn("context", F.expr("substring(gram, 1, char_length(gram) - 1)")) \
        .join(context, "context", "left")

    def chance(kind: str, everything: int, first: int) -> Column:
        seen = F.when(size == 1, F.lit(everything)).when(
            F.col("context") == "^", F.lit(first)).otherwise(
            F.coalesce(F.col(f"context_{kind}"), F.lit(0)))
        return (F.col(kind) + 0.01) / (seen + 1)

    ratio = (F.log(chance("bad", all_bad, first_bad))
             - F.log(chance("good", all_good, first_good)))
    ratios = known.select("gram", "common", ratio.alias("ratio"))
    shorter = ratios.select(F.col("gram").alias("tail"), F.col("ratio").alias("tail_ratio"))
    return (ratios.withColumn("tail", F.expr("substring(gram, 2)")).join(shorter, "tail", "left")
            .select("gram", "common", F.round((F.col("ratio") - F.coalesce("tail_ratio", F.lit(0.0)))
                                              * _SCALE).cast("long").alias("weight")))


def text_id(text: Column) -> Column:
    """A short key for a text, so that long URLs aren't shuffled once per gram."""
    return F.unhex(F.md5(text))


def score_urls(urls: DataFrame, ratios: DataFrame, longest: int = LONGEST_GRAM,
               max_broadcast: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``score`` for each distinct ``text`` by its ``id``: above zero it looks like a blocked URL."""
    grams = urls.select("text").distinct().select(
        text_id(F.col("text")).alias("id"), F.char_length("text").alias("size"),
        _grams("text", longest).alias("gram"))
    if ratios.limit(max_broadcast + 1).count() <= max_broadcast:
        weighed = grams.join(F.broadcast(ratios), "gram").select("id", "size", "weight")
    else:
        common = F.broadcast(ratios.where("common"))
        others = grams.join(common, "gram", "left_anti").join(ratios.where("not common"), "gram")
        weighed = (grams.join(common, "gram").select("id", "size", "weight")
                   .union(others.select("id", "size", "weight")))
    return (weighed.groupBy("id", "size").agg(F.sum("weight").alias("weight"))
            .select("id", (F.col("weight") / _SCALE / (F.col("size") + 1)).alias("score")))


def with_verdicts(df: DataFrame, rules: dict[str, str], url_col: str = "url",
                  false_block_rate: float = 0.01) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Every row stays;
    earlier columns of the five names are replaced. A null URL, or one without
    ``://``, has an empty host and path. Where rules allow or block no URL at
    all there is nothing to learn from, and URLs without a rule are allowed.
    """
    spark = df.sparkSession
    names = ("host", "path", "rule", "score", "verdict")
    url = F.col(f"`{url_col}`")
    rows = df.withColumns({"__host": url_host(url), "__path": url_path(url)})
    rows = rows.withColumn("__rule", fitting_rule(F.col("__host"), F.col("__path"), rules))
    action = F.coalesce(*[F.when(F.col("__rule") == r, a) for r, a in rules.items()],
                        F.lit(None).cast("string"))
    rows = rows.withColumns({"__ruled": action, "__text": url_text(url)})

    texts = rows.select(F.col("__text").alias("text"),
                        (F.col("__ruled") == "block").alias("blocked")).distinct()
    # URLs are short, but each yields hundreds of grams: keep them spread over all cores.
    texts = texts.repartition(2 * spark.sparkContext.defaultParallelism, "text")
    labelled = texts.where("blocked is not null")
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    folder = scratch_path(spark, "url-grams")
    train_ratios(labelled.where(~held_out)).write.parquet(folder)
    ratios = spark.read.parquet(folder)

    # Rounded scores have few distinct values, so the exact percentile stays small.
    allowed = score_urls(labelled.where(held_out & ~F.col("blocked")), ratios)
    cutoff = allowed.agg(F.percentile(F.round("score", 3), 1 - false_block_rate)).first()[0]

    scores = score_urls(texts.where("blocked is null"), ratios)
    blocked = F.coalesce(F.col("__score") > max(0.0, cutoff or 0.0), F.lit(False))
    judged = (rows.withColumn("__id", text_id(F.col("__text")))
              .join(scores.select(F.col("id").alias("__id"), F.col("score").alias("__score")),
                    "__id", "left")
              .withColumn("__verdict", F.coalesce(
                  "__ruled", F.when(blocked, "block").otherwise("allow"))))
    kept = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return judged.select(*kept, *[F.col(f"__{c}").alias(c) for c in names])
