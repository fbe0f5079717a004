"""URL filter: explicit host and path rules, and a character model for the rest.

URLs that a rule decides are the training examples. Two variable-order Markov
models, one of allowed and one of blocked URLs, predict each character from the
longest context that was seen often enough; a URL is allowed if the mean
log-likelihood ratio of its characters is above a threshold set on rule-decided
URLs that the models have not seen.

Both models are one table of character n-grams whose weights telescope: an
n-gram's weight is its log ratio less that of its suffix, so the weights of all
n-grams that end at a character add up to the log ratio under the longest
context. Scoring is then one join and one sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tables import fresh_name, settled
from logpulse.session import small_side

ORDER = 5          # longest n-gram: a character and up to four before it
MIN_COUNT = 5      # rarer n-grams leave the prediction to a shorter context
SMOOTHING = 1.0    # weight of the uniform guess
ALPHABET = 64      # characters among which that guess divides
HELD_OUT = 5       # one in so many rule-decided URLs calibrates the threshold

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _grams(text: Column) -> Column:
    """All n-grams of ``text`` up to :data:`ORDER` characters."""
    at = lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(ORDER), F.length(text) - i + 1)), lambda k: F.substring(text, i, k))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), at))


def fit(examples: DataFrame) -> DataFrame:
    """N-gram weights ``(gram, weight)`` from ``examples (modelled string, allowed boolean)``."""
    counted = (
        examples.select("allowed", F.explode(_grams(F.col("modelled"))).alias("gram"))
        .groupBy("gram")
        .agg(F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad"))
        .where(F.col("good") + F.col("bad") >= MIN_COUNT)
    )
    counted = settled(counted)
    good, bad = counted.where(F.length("gram") == 1).agg(F.sum("good"), F.sum("bad")).first()
    context = counted.select(F.col("gram").alias("context"), F.col("good").alias("of_good"), F.col("bad").alias("of_bad"))
    chance = lambda n, of: F.log((F.col(n) + SMOOTHING / ALPHABET) / (of + SMOOTHING))
    ratios = counted.join(context, F.expr("left(gram, length(gram) - 1) = context"), "left").select(
        "gram",
        (chance("good", F.coalesce("of_good", F.lit(good or 0))) - chance("bad", F.coalesce("of_bad", F.lit(bad or 0)))).alias("ratio"),
    )
    shorter = ratios.select(F.col("gram").alias("suffix"), F.col("ratio").alias("less"))
    return ratios.join(shorter, F.expr("substring(gram, 2) = suffix"), "left").select(
        "gram", (F.col("ratio") - F.coalesce("less", F.lit(0.0))).alias("weight")
    )


def score(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """``(modelled, score)`` for each distinct string: its mean log ratio per character."""
    urls = urls.select("modelled").distinct()
    return (
        urls.select("modelled", F.explode(_grams(F.col("modelled"))).alias("gram"))
        .join(small_side(weights), "gram", "left")
        .groupBy("modelled")
        .agg((F.coalesce(F.sum("weight"), F.lit(0.0)) / F.length("modelled")).alias("score"))
    )


def _threshold(scored: DataFrame) -> float:
    """Where allowed and blocked scores are equally many deviations from their means; 0 without both kinds."""
    by = {r["allowed"]: r for r in scored.groupBy("allowed").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd")).collect()}
    if len(by) < 2:
        return 0.0
    good, bad = by[True], by[False]
    spread = good["sd"] + bad["sd"]
    return (good["mean"] * bad["sd"] + bad["mean"] * good["sd"]) / spread if spread else (good["mean"] + bad["mean"]) / 2


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every row.

    ``host`` is what stands between the first ``://`` and the next ``/``, ``?``
    or ``#``, A-Z in lower case; ``path`` goes on to ``?`` or ``#``. Both are
    empty for null and for text without ``://``. The longest fitting rule
    decides (``rule`` names it); elsewhere ``rule`` is null, the model decides
    and ``score`` holds its value. Input columns named like an added one are
    replaced; repeated rows are judged each.
    """
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    m, s = fresh_name(pages, "modelled"), fresh_name(pages, "model_score")
    judged = pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})
    host, path = F.col("host"), F.col("path")
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    pick = lambda value: F.coalesce(*[F.when(r.fits(host, path), F.lit(value(r))) for r in longest], F.lit(None).cast("string"))
    # The marks stand for the ends of the URL; white space cannot be part of it.
    judged = judged.withColumns({"rule": pick(lambda r: r.host + r.path), "verdict": pick(lambda r: r.verdict), m: F.concat(F.lit(" "), host, path, F.lit("\n"))})

    strings = judged.select(F.col(m).alias("modelled"), (F.col("verdict") == "allow").alias("allowed"))
    decided = strings.where("allowed is not null").distinct()
    held_out = F.pmod(F.xxhash64("modelled"), F.lit(HELD_OUT)) == 0
    weights = settled(fit(decided.where(~held_out)))
    threshold = _threshold(score(decided.where(held_out), weights).join(decided, "modelled"))
    scores = score(strings.where("allowed is null"), weights).select(F.col("modelled").alias(m), F.col("score").alias(s))

    judged = judged.join(scores, m, "left")
    verdict = F.coalesce("verdict", F.when(F.col(s) >= threshold, "allow").otherwise("block"))
    return judged.withColumns({"verdict": verdict, "score": F.when(F.col("rule").isNull(), F.col(s))}).drop(m, s)
