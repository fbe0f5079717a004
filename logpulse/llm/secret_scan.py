"""Secrets in texts, found through a trigram index.

A regular expression can only match a text that holds certain trigrams. The
Boolean trigram query of each rule is derived from its expression, the inverted
index (trigram to documents) answers it, and only the documents left are
matched. Rules without mandatory trigrams scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as rx
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.tables import fresh_name, settled
from logpulse.session import small_side

_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"
_MOST_STRINGS = 64  # alternatives that a query keeps apart; beyond, a part of the expression counts as unknown


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates from left to right; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    # A run shorter than 24 never counts, and a run is matched whole.
    SecretRule("hex", r"[0-9a-f]{24,}", least=24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    SecretRule("hub_token", r"gh[oprsu]_[A-Za-z0-9]{36}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def _strings(item) -> list[str] | None:
    """The few strings that one element of a parsed expression can stand for, or None."""
    kind, value = item
    if kind is rx.LITERAL:
        return [chr(value)]
    if kind is rx.IN and all(k is rx.LITERAL for k, _ in value) and len(value) <= 8:
        return [chr(v) for _, v in value]
    if kind is rx.SUBPATTERN:
        return _joined(value[-1])
    if kind is rx.BRANCH:
        options = [_joined(x) for x in value[1]]
        return None if None in options else [s for x in options for s in x]
    if kind is rx.MAX_REPEAT and value[0] == 0 and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else ["", *inner]
    return None


def _joined(items) -> list[str] | None:
    found = [""]
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = [a + b for a in found for b in more]
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Lower-case trigrams that any match holds: all clauses, in each any option, in it all trigrams.

    An empty list means that the expression has no mandatory trigram.
    """
    clauses, run = [], [""]
    for item in [*_parser.parse(pattern), None]:
        more = _strings(item) if item else None
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = [a + b for a in run for b in more]
            continue
        options = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in map(str.lower, run)}
        if frozenset() not in options:
            clauses.append([set(o) for o in sorted(options, key=sorted) if not any(p < o for p in options)])
        run = more or [""]
    return clauses


def _query_terms(spark: SparkSession, rules) -> DataFrame:
    rows = [
        (r.kind, len(query), c, o, len(option), t)
        for r in rules
        for query in [trigram_query(r.pattern)]
        for c, clause in enumerate(query)
        for o, option in enumerate(clause)
        for t in sorted(option)
    ]
    return spark.createDataFrame(rows, "kind string, clauses int, clause int, option int, trigrams int, trigram string")


def candidates(docs: DataFrame, id: str, text: str, rules=RULES) -> DataFrame:
    """Documents (``doc``) with the ``kinds`` whose trigram query the index answers with them."""
    terms = _query_terms(docs.sparkSession, rules)
    wanted = sorted({t for r in rules for clause in trigram_query(r.pattern) for option in clause for t in option})
    # The postings of the trigrams that some query asks for. The text is lowered once, outside the inner function.
    held = F.transform(F.array(F.lower(F.col(text))), lambda low: F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(low, t)))[0]
    postings = docs.select(F.col(id).alias("doc"), F.explode(held).alias("trigram")).distinct()
    # Terms are as many as the rules have, whatever the documents.
    options = postings.join(F.broadcast(terms), "trigram").groupBy("doc", "kind", "clauses", "clause", "option", "trigrams").count()
    clauses = options.where("count = trigrams").groupBy("doc", "kind", "clauses").agg(F.count_distinct("clause").alias("met"))
    return clauses.where("met = clauses").groupBy("doc").agg(F.collect_set("kind").alias("kinds"))


def _stretches(items: Column) -> Column:
    """``items`` cut into stretches as long as there are stretches; the last ones may be empty."""
    # In an array of its own, ``items`` is computed once and not again for each stretch.
    held = F.array(F.struct(items.alias("all"), F.ceil(F.sqrt(F.size(items))).cast("int").alias("width")))
    cut = lambda x: F.transform(F.sequence(F.lit(0), x["width"]), lambda k: F.slice(x["all"], k * x["width"] + 1, x["width"]))
    return F.transform(held, cut)[0]


def _folded(items: Column, at: Column, none: Column, step) -> Column:
    """Fold ``items`` with ``step`` over ``(at, found)``; ``found`` of the result is an array with one part per stretch.

    Every step copies what it has found so far. Stretches as long as there are
    stretches keep those copies short when a text has very many matches.
    """

    def stretch(seen, part):
        inner = F.array(F.aggregate(part, F.struct(seen["at"].alias("at"), none.alias("found")), step))
        # The inner fold stands in an array of its own, so that it runs once although both its fields are read.
        return F.transform(inner, lambda x: F.struct(x["at"].alias("at"), F.concat(seen["found"], F.array(x["found"])).alias("found")))[0]

    return F.aggregate(_stretches(items), F.struct(at.alias("at"), F.slice(F.array(none), 1, 0).alias("found")), stretch)


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Matches of one rule as ``(start, order, end, kind)``; offsets are code points, the end is exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def step(seen, x):
        start = seen["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.length(x["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.concat(seen["found"], F.array(span))).otherwise(seen["found"]).alias("found"))

    return F.flatten(_folded(found, F.lit(0), F.array().cast(_SPANS), step)["found"])


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", rules=RULES) -> DataFrame:
    """Add ``secrets`` to every row: its spans ``(start, order, end, kind)`` by start, then rule order.

    Offsets count code points, the end is exclusive. Spans of one rule do not
    overlap; those of different rules may. Null text has none. An input column
    ``secrets`` is replaced; repeated rows are searched each, and so are rows
    without an id.
    """
    d, k = fresh_name(docs, "doc"), fresh_name(docs, "kinds")
    found = settled(candidates(docs, id, text, rules)).select(F.col("doc").alias(d), F.col("kinds").alias(k))
    content = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(_SPANS)
    spans = [
        F.when(F.array_contains(k, r.kind), _spans(content, r, n)).otherwise(none) if trigram_query(r.pattern)
        else F.when(content.rlike(r.pattern), _spans(content, r, n)).otherwise(none)
        for n, r in enumerate(rules)
    ]
    return docs.join(small_side(found), F.col(id).eqNullSafe(F.col(d)), "left").withColumn("secrets", F.array_sort(F.concat(*spans))).drop(d, k)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``.

    Finding a place in a string takes as long as the way to it, so the part of the
    text that a stretch of spans covers is cut out first.
    """

    def cover(seen, s, part):
        fresh = F.concat(seen["text"], F.substring(part["text"], seen["at"] - part["from"] + 1, s["start"] - seen["at"]), F.lit(mark))
        return F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"), F.when(s["start"] >= seen["at"], fresh).otherwise(seen["text"]).alias("text")
        )

    def stretch(seen, some):
        to = F.greatest(seen["at"], F.array_max(F.transform(some, lambda s: s["end"])))
        part = F.array(F.struct(seen["at"].alias("from"), F.substring(text, seen["at"] + 1, to - seen["at"]).alias("text")))
        covered = F.transform(
            part, lambda p: F.aggregate(some, F.struct(p["from"].alias("at"), F.lit("").alias("text")), lambda inner, s: cover(inner, s, p))
        )
        return F.transform(covered, lambda c: F.struct(c["at"].alias("at"), F.concat(seen["texts"], F.array(c["text"])).alias("texts")))[0]

    rest = lambda seen: F.concat(F.array_join(seen["texts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("texts"))
    return F.when(F.size(spans) > 0, F.aggregate(_stretches(spans), start, stretch, rest)).otherwise(text)
