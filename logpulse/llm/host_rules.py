"""Quality rules judged per host.

Single documents break crude rules by accident; a host most of whose documents
break them is a bad source. The rules are measured on every document, failures
are summed per host, and each host's failure rate is shrunk towards the
corpus by a beta prior fitted to the hosts themselves, so that a host with few
documents is not condemned by one or two of them. A document that breaks a rule
is rejected on any host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.tables import fresh_name, settled
from logpulse.llm.textcodes import Hasher, lower_table, mix, sequence_hashes, slices, within_text, word_ranges
from logpulse.session import small_side

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50           # shorter documents fail
MAX_REPEAT_PCT = 50      # more words than this in repeated 3-word windows fail
MAX_SYMBOL_PCT = 10      # documents with more symbols per 100 words are not kept
MAX_HOST_FAILURES = 0.5  # hosts whose shrunk failure rate is above are rejected

_WORDS = lower_table(lower=False)
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which elements of ``keys`` occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _measure(texts) -> list[np.ndarray]:
    data, n = texts.data, len(texts)
    coded = _WORDS[data]
    starts, ends, first_word = word_ranges(texts, coded)
    n_words = np.diff(first_word)
    hasher = Hasher(data)

    # Words in 3-word windows that occur at least twice in their text.
    windows = sequence_hashes(hasher.ranges(starts, ends), 3)
    inside = np.flatnonzero(within_text(first_word, 3, len(windows)))
    of_text = np.repeat(np.arange(n), n_words)
    twice = inside[_repeats(windows[inside] ^ mix(of_text[inside].astype(np.uint64)))]
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[twice + k] = True

    # Lines with a word, less the distinct ones of each text.
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, texts.offsets[:-1])
    breaks = breaks[breaks < len(data)]
    stops = np.append(breaks[1:], len(data))
    stops = stops - (data[stops - 1] == 10) if len(stops) else stops
    spoken = np.searchsorted(starts, stops) > np.searchsorted(starts, breaks)
    breaks, stops = breaks[spoken], stops[spoken]
    line_text = texts.text_of(breaks)
    lines = hasher.ranges(breaks, stops) ^ mix(line_text.astype(np.uint64))
    _, one_of_each = np.unique(lines, return_index=True)
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[one_of_each], minlength=n)

    return [
        n_words,
        texts.counts((coded != 0) & ((data & 0xC0) != 0x80)),
        texts.counts(_SYMBOL[data]),
        dup_lines,
        np.bincount(of_text[covered], minlength=n),
    ]


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measure_text(text: pa.Array) -> pa.Array:
    """Rule measures of each text, over all of it (null: of the empty text).

    ``n_words`` words between ASCII white space, ``word_chars`` code points in
    them, ``n_symbols`` of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that
    equal an earlier line, ``n_repeat_words`` words in 3-word windows that occur
    at least twice in the text.
    """
    parts = [_measure(texts) for _, texts in slices(text)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))


def fails_rules(m: Column) -> Column:
    """Whether a document is rejected by itself: too short, or mostly repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PCT * m["n_words"])


def breaks_rules(m: Column) -> Column:
    """Whether a document is not worth keeping and counts against its host: it fails by itself or is full of symbols."""
    return fails_rules(m) | (100 * m["n_symbols"] > MAX_SYMBOL_PCT * m["n_words"])


def host_failure_rates(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Per host: ``n_docs``, ``n_failed`` and ``failure_rate``, shrunk by the fitted beta prior.

    Documents without a host are left out. The result is stored, one small row
    per host.
    """
    m = measure_text(F.col(text))
    hosts = settled(
        docs.where(F.col(host).isNotNull())
        .select(F.col(host).alias("host"), m.alias("m"))
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.sum(breaks_rules(F.col("m")).cast("long")).alias("n_failed"))
    )
    # Method of moments: what the hosts' rates differ beyond chance gives the prior's strength.
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.sum("n_docs").alias("docs"),
        F.sum("n_failed").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
    ).first()
    if not total["docs"]:
        return hosts.withColumn("failure_rate", F.lit(None).cast("double"))
    mean = total["failed"] / total["docs"]
    chance = mean * (1 - mean)
    beyond = total["squares"] / total["docs"] - mean * mean - chance * total["hosts"] / total["docs"]
    strength = min(max(chance / beyond - 1, 1.0), 1e4) if beyond > 0 and chance > 0 else 1e4 if chance > 0 else 1.0
    return hosts.withColumn(
        "failure_rate", (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength))
    )


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Add the rule measures, ``base_failed`` and ``kept`` to every document.

    A document is kept unless it breaks a rule itself or its host is rejected;
    ``base_failed`` leaves out the rule on symbols.
    Null text counts as empty and fails; without a host only the document's own
    rules count. Repeated rows are judged and returned each. Input columns named
    like an added one are replaced. An empty table gives an empty result.
    """
    hosts = host_failure_rates(docs, text, host).select(
        F.col("host").alias(h := fresh_name(docs, "judged_host")),
        F.col("failure_rate").alias(r := fresh_name(docs, "host_failure_rate")),
    )
    m = fresh_name(docs, "measures")
    judged = docs.withColumn(m, measure_text(F.col(text))).join(small_side(hosts), F.col(host) == F.col(h), "left")
    good_host = F.coalesce(F.col(r), F.lit(0.0)) <= MAX_HOST_FAILURES
    return judged.withColumns(
        {k: F.col(m)[k] for k in MEASURES}
        | {"base_failed": fails_rules(F.col(m)), "kept": ~breaks_rules(F.col(m)) & good_host}
    ).drop(m, h, r)
