"""A quality classifier trained without labels.

Simple heuristics each vote *good* or *bad* on a text, or abstain. None is
reliable, but how often they agree over the whole corpus tells how accurate each
is: expectation-maximisation estimates the accuracies and the share of good
texts from the counts of vote patterns alone. The resulting label probabilities
train a linear scorer on hashed character trigrams and text measures, which also
judges texts on which the heuristics abstain or disagree.

Toxicity is judged in the same way by heuristics, a label model and a scorer of
its own: well-written texts can be abusive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.insults import INSULTS
from logpulse.llm.tables import fresh_name
from logpulse.llm.textcodes import Hasher, Texts, lower_table, mix, slices, word_ranges

TRIGRAM_FEATURES = 2048
MEASURE_BINS = 12
SAMPLE_TEXTS = 4000     # texts that train the scorer, chosen by hash; the label model counts all
KEEP_ABOVE = 0.5
MAX_TOXICITY = 0.5      # more toxic texts are not kept
MAX_MISFIRE = 0.005     # no heuristic calls more good texts bad than this
EM_STEPS = 100
TRAINING_STEPS = 300

_WORDS = lower_table(lower=False)
_bytes = np.arange(256)
_SYMBOL = np.isin(_bytes, np.frombuffer(b"#*$%&|<>=_~^{}[]\\@", np.uint8))
_UPPER = (_bytes >= 65) & (_bytes <= 90)
_LOWER = (_bytes >= 97) & (_bytes <= 122)
_LOUD = np.isin(_bytes, np.frombuffer(b"!?", np.uint8))
_STOP = np.isin(_bytes, np.frombuffer(b".,;:", np.uint8))

# Name of each measure, from which value on a text looks bad, and from which on it looks good (either side).
# In between the heuristic abstains.
HEURISTICS = (
    ("symbols_per_word", 0.2, 0.02),
    ("upper_share", 0.5, 0.15),
    ("loud_per_word", 0.2, 0.02),
    ("repeated_share", 0.8, 0.6),
    ("stops_per_word", 0.01, 0.04),
    ("word_bytes", 14.0, 9.0),
    # Insults per word, by kind and in all.
    *((kind, 0.005, 0.001) for kind in INSULTS),
    ("insults", 0.01, 0.002),
)
_TOXIC = len(HEURISTICS) - len(INSULTS) - 1  # from here on the heuristics judge toxicity, before it quality

_LETTERS = lower_table(separators=[b for b in range(128) if not chr(b).isalpha()])


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words without punctuation, and each text's first word."""
    coded = _LETTERS[texts.data]
    starts, ends, first = word_ranges(texts, coded)
    return Hasher(coded).ranges(starts, ends), first


def _insult_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all insults, and the kind of each."""
    words = [w.encode() for kind in INSULTS.values() for w in kind.split()]
    offsets = np.append(0, np.cumsum([len(w) for w in words]))
    hashes, _ = _word_hashes(Texts(np.frombuffer(b"".join(words), np.uint8), offsets))
    order = np.argsort(hashes)
    return hashes[order], np.repeat(np.arange(len(INSULTS)), [len(kind.split()) for kind in INSULTS.values()])[order]


_INSULT, _KIND = _insult_hashes()


def _insults(texts: Texts) -> np.ndarray:
    """Insults per word of each text: one column per kind, and their sum."""
    hashes, first = _word_hashes(texts)
    found = np.flatnonzero(np.isin(hashes, _INSULT))
    of_text = np.searchsorted(first, found, side="right") - 1
    kind = _KIND[np.searchsorted(_INSULT, hashes[found])]
    counts = np.bincount(of_text * len(INSULTS) + kind, minlength=len(texts) * len(INSULTS)).reshape(len(texts), -1)
    return np.column_stack([counts, counts.sum(axis=1)]) / np.maximum(np.diff(first), 1)[:, None]


def measures(texts: Texts) -> np.ndarray:
    """One row per text, one column per heuristic. A text without words is all zeros."""
    data, n = texts.data, len(texts)
    starts, ends, first = word_ranges(texts, _WORDS[data])
    words = np.diff(first)
    per_word = np.maximum(words, 1)
    of_text = np.repeat(np.arange(n), words)
    _, distinct = np.unique(Hasher(data).ranges(starts, ends) ^ mix(of_text.astype(np.uint64)), return_index=True)
    upper, lower = texts.counts(_UPPER[data]), texts.counts(_LOWER[data])
    return np.stack(
        [
            texts.counts(_SYMBOL[data]) / per_word,
            upper / np.maximum(upper + lower, 1),
            texts.counts(_LOUD[data]) / per_word,
            (words - np.bincount(of_text[distinct], minlength=n)) / per_word,
            texts.counts(_STOP[data]) / per_word,
            np.bincount(of_text, weights=ends - starts, minlength=n) / per_word,
            *_insults(texts).T,
        ],
        axis=1,
    )


def votes(measured: np.ndarray) -> np.ndarray:
    """0 bad, 1 good, 2 abstains: one column per heuristic."""
    columns = []
    for k, (_, bad, good) in enumerate(HEURISTICS):
        x = measured[:, k]
        is_bad, is_good = (x >= bad, x <= good) if bad > good else (x <= bad, x >= good)
        columns.append(np.where(is_bad, 0, np.where(is_good, 1, 2)))
    return np.stack(columns, axis=1)


@F.arrow_udf(T.IntegerType())
def _pattern(text: pa.Array) -> pa.Array:
    scale = 3 ** np.arange(len(HEURISTICS))
    return pa.array(np.concatenate([votes(measures(t)) @ scale for _, t in slices(text)] or [np.zeros(0)]).astype(np.int32))


@dataclass(frozen=True)
class LabelModel:
    """``share[c]`` of class ``c`` (0 bad, 1 good) and ``chance[k, c, v]`` of heuristic ``k`` voting ``v`` on it.

    Abstaining says nothing, so it has chance 1 on both.
    """

    share: np.ndarray
    chance: np.ndarray

    def good(self, cast: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes are good."""
        log = np.log(self.share) + sum(np.log(self.chance[k][:, cast[:, k]]).T for k in range(cast.shape[1]))
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))


def fit_labels(cast: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Expectation-maximisation over vote patterns ``cast`` that occur ``counts`` times.

    Each heuristic sees one kind of fault and finds all other texts good, so bad
    votes are rare but telling. Two things say so: a text with a bad vote starts
    as probably bad, and a heuristic's share of bad votes on good texts is bounded.
    """
    good = np.clip(1 - 0.8 * (cast == 0).sum(axis=1), 0.05, 0.95)
    for _ in range(EM_STEPS):
        weight = np.stack([(1 - good) * counts, good * counts])
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        cast_by = [[np.bincount(cast[:, k], weights=w, minlength=3)[:2] + 0.1 for w in weight] for k in range(cast.shape[1])]
        bad = np.array([[c[0] / c.sum() for c in both] for both in cast_by])
        bad[:, 1] = np.minimum(bad[:, 1], MAX_MISFIRE)
        chance = np.stack([bad, 1 - bad, np.ones_like(bad)], axis=2)
        model = LabelModel(share, chance)
        good = model.good(cast)
    return model


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Feature of the trigram at each byte but the last two."""
    x = data.astype(np.uint32)
    code = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64) if len(data) > 2 else np.zeros(0, np.int64)


def _bins(measured: np.ndarray) -> np.ndarray:
    """Feature of each measure's size class, finer towards zero."""
    steps = np.clip(np.floor(np.sqrt(measured / np.array([max(b, g) for _, b, g in HEURISTICS])) * MEASURE_BINS / 2), 0, MEASURE_BINS - 1)
    return (TRIGRAM_FEATURES + np.arange(len(HEURISTICS)) * MEASURE_BINS + steps).astype(np.int64)


_FEATURES = TRIGRAM_FEATURES + MEASURE_BINS * len(HEURISTICS)


@F.arrow_udf(T.BinaryType())
def _features(text: pa.Array) -> pa.Array:
    """Votes and features of a text: the frequencies of its trigrams, and its size classes."""
    rows = []
    for _, texts in slices(text):
        measured = measures(texts)
        cast, bins = votes(measured), _bins(measured)
        for k, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
            x = np.bincount(_trigrams(texts.data[a:b]), minlength=_FEATURES).astype(np.float32) / max(1, b - a - 2)
            x[bins[k]] = 1
            rows.append(np.append(cast[k].astype(np.float32), x).tobytes())
    return pa.array(rows, pa.binary())


def fit_scorer(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    use = spread > 1e-7
    z = ((x[:, use] - mean[use]) / spread[use]).astype(np.float32)
    w, bias, momentum = np.zeros(z.shape[1], np.float32), 0.0, 0.0
    for _ in range(TRAINING_STEPS):
        error = 1 / (1 + np.exp(-np.clip(z @ w + bias, -30, 30))) - good
        momentum = 0.9 * momentum + (z.T @ error.astype(np.float32) / len(z) + 1e-3 * w)
        w = w - 0.02 * momentum
        bias -= 0.2 * float(error.mean())
    weights = np.zeros(x.shape[1])
    weights[use] = w / spread[use]
    return weights, bias - float(mean @ weights)


def training_texts(filled: DataFrame, distinct: int) -> DataFrame:
    """About :data:`SAMPLE_TEXTS` of the ``distinct`` different texts, each once: those with the smallest hashes."""
    part = min(1.0, SAMPLE_TEXTS / max(1, distinct))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000_000))
    drawn = filled.select("text", place.alias("place")).where(F.col("place") < max(1, round(part * 1_000_000_000))).distinct()
    return drawn.orderBy("place", "text").limit(2 * SAMPLE_TEXTS).select("text")


def classify(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``quality`` and ``toxicity`` (0 to 1) and ``keep`` to every row.

    Null and empty texts have no quality and no toxicity: 0 and not kept. An input column of an
    added name is replaced; repeated rows get equal scores; an empty table gives
    an empty result.
    """
    filled = docs.select(F.col(text).alias("text")).where("length(text) > 0")
    patterns = (  # one row per pattern that occurs
        filled.groupBy(_pattern("text").alias("pattern"))
        .agg(F.count("*").alias("count"), F.approx_count_distinct("text").alias("distinct"))
        .collect()
    )
    if not patterns:
        return docs.withColumns({"quality": F.lit(0.0), "toxicity": F.lit(0.0), "keep": F.lit(False)})
    codes, counts = np.array([p["pattern"] for p in patterns]), np.array([p["count"] for p in patterns], float)
    cast = codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    judged = slice(0, _TOXIC), slice(_TOXIC, None)
    labels = [fit_labels(cast[:, part], counts) for part in judged]

    chosen = training_texts(filled, sum(p["distinct"] for p in patterns))
    sample = chosen.select(_features("text").alias("x")).toArrow()["x"]
    x = np.frombuffer(b"".join(sample.to_pylist()), np.float32).reshape(len(sample), -1)
    if len(x):
        cast = x[:, : len(HEURISTICS)].astype(int)
        scorers = [fit_scorer(x[:, len(HEURISTICS) :], model.good(cast[:, part])) for model, part in zip(labels, judged)]
    else:
        scorers = [(np.zeros(_FEATURES), 0.0)] * 2

    @F.arrow_udf("quality double, toxicity double")
    def score(column: pa.Array) -> pa.Array:
        found = [np.zeros((2, 0))]
        for _, texts in slices(column):
            trigrams, bins, good = _trigrams(texts.data), _bins(measures(texts)), []
            a, b = texts.offsets[:-1], np.maximum(texts.offsets[1:] - 2, texts.offsets[:-1])
            for weights, bias in scorers:
                gain = np.zeros(len(texts.data) + 1)
                np.cumsum(weights[trigrams], out=gain[1 : max(1, len(texts.data) - 1)])
                z = (gain[b] - gain[a]) / np.maximum(b - a, 1) + weights[bins].sum(axis=1) + bias
                good.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
            found.append(np.where(np.diff(texts.offsets) > 0, [good[0], 1 - good[1]], 0.0))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["quality", "toxicity"])

    q = fresh_name(docs, "scored")
    scored = docs.withColumn(q, score(F.col(text)))
    quality, toxicity = F.col(q)["quality"], F.col(q)["toxicity"]
    keep = (quality > KEEP_ABOVE) & (toxicity <= MAX_TOXICITY)
    return scored.withColumns({"quality": quality, "toxicity": toxicity, "keep": keep}).drop(q)
