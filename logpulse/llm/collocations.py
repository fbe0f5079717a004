"""Phrase collocations: word sequences that occur together far more often than their parts suggest.

Everything is read from *stripes*: each phrase keys a counter of the words that
follow it. A stripe's entries are the counts of the phrases one word longer, the
stripes of a language's single words add up to its number of words, and a phrase
is part of a longer one with the same count if an entry of its own stripe, or of
the stripe that starts a word earlier, reaches its count.

Tasks count stripes in memory and hand them on in shares, cut by the hash of the
longer phrase; equal shares are merged entry by entry. So the stripe of a very
common word is spread over all tasks. A phrase can only be frequent if its
beginning and its ending are, so stripes grow by one word at a time and keep only
such entries. Most pairs of frequent words are still rare. So pairs are first
counted in cells, each for all pairs with like hashes, which takes about a byte a
pair; only pairs of full cells are then counted one by one. What is frequent
reaches the tasks as bit tables of bounded size: when they fill up, more entries
are counted for nothing, but none is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tables import settled
from logpulse.llm.textcodes import Hasher, lower_table, mix, slices, word_ranges
from logpulse.operators.ranking import first_rows

MAX_WORDS = 5
MIN_COUNT = 100
UNKNOWN_LANGUAGE = "und"
MAX_TABLE_BITS = 28          # of the bit table of frequent phrases: 32 MB
ENTRIES_PER_TASK = 1 << 20   # stripe entries that a task holds before it hands them on
WORDS_PER_TASK = 1 << 19     # and single words
WORDS_PER_SHARE = 4_000_000

_BREAKS = b".,;:!?\n\v\f\r"
_LOWER = lower_table(separators=tuple(_BREAKS + b" \t"))
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(_BREAKS, np.uint8))
_STRIPES = "share int, start binary, next binary, n binary"
_WORDS = "share int, lang string, words binary, n binary"
_CELLS = "share int, steps binary, n binary"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _longer(start: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Codes of the phrases ``start``, each with one more word."""
    return mix(start * _STEP + following)


def _packed(codes: np.ndarray) -> bytes:
    """The codes byte by byte, first all lowest bytes: like bytes stand together, which shrinks the shuffle."""
    return codes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0]


def _shares_of(codes: np.ndarray, shares: int) -> Iterator[tuple[int, slice]]:
    """Which part of the sorted ``codes`` belongs to each share that gets any."""
    cuts = np.searchsorted(codes, np.array([(k << 64) // shares for k in range(1, shares)], np.uint64))
    cuts = [0, *cuts.tolist(), len(codes)]
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a)


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names.split(", "))
    kinds = {"int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[f for f, _ in fields])


class _Pieces:
    """The words of some texts as 64-bit codes (different for each language), with the piece each stands in."""

    def __init__(self, texts, languages: np.ndarray):
        coded = _LOWER[texts.data]
        self.starts, self.ends, first = word_ranges(texts, coded)
        of_text = np.repeat(np.arange(len(texts)), np.diff(first))
        breaks = np.cumsum(_IS_BREAK[texts.data])
        self.piece = breaks[self.starts] + of_text
        self.words = mix(Hasher(coded).ranges(self.starts, self.ends) ^ languages[of_text])
        self.text = of_text
        self.lower = coded


def _language_code(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Pieces, np.ndarray]]:
    """Slices of the batches ``(lang, text)``, each with its texts' languages."""
    for batch in batches:
        names = pc.fill_null(batch.column(0), UNKNOWN_LANGUAGE).dictionary_encode()
        codes = np.array([_language_code(name) for name in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]
        names = np.array(batch.column(0).fill_null(UNKNOWN_LANGUAGE).to_pylist(), object)
        for at, texts in slices(batch.column(1)):
            yield _Pieces(texts, codes[at : at + len(texts)]), names[at : at + len(texts)]


def _single_words(shares: int):
    """The distinct words of a task with their counts, cut into shares."""
    none = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object), np.zeros(0, object))

    def handed_on(code, total, language, spelling):
        rows = []
        for share, own in _shares_of(code, shares):
            for name in set(language[own]):
                of = own.start + np.flatnonzero(language[own] == name)
                of = of[np.argsort(spelling[of])]  # words with like beginnings take less room side by side
                rows.append((share, name, b" ".join(spelling[of]), _packed(total[of])))
        return _batch(rows, _WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = none
        for p, names in _pieces(batches):
            code, at, n = np.unique(mix(p.words), return_index=True, return_counts=True)
            place = np.searchsorted(held[0], code)
            old = np.append(held[0], np.uint64(0))[place] == code if len(held[0]) else np.zeros(len(code), bool)
            held[1][place[old]] += n[old]
            code, at, n, place = code[~old], at[~old], n[~old], place[~old]
            raw = p.lower.tobytes()
            spelled = np.empty(len(at), object)
            spelled[:] = [raw[a:b] for a, b in zip(p.starts[at].tolist(), p.ends[at].tolist())]
            held = tuple(np.insert(x, place, new) for x, new in zip(held, (code, n, names[p.text[at]], spelled)))
            if len(held[0]) > WORDS_PER_TASK:
                yield handed_on(*held)
                held = none
        yield handed_on(*held)

    return run


def _counted_words(table: pa.Table) -> pa.Table:
    """Add up a share's words."""
    words = [row.as_py().split(b" ") for row in table["words"]]
    codes = []
    for name, row, own in zip(table["lang"].to_pylist(), table["words"], words):
        ends = np.cumsum([len(w) + 1 for w in own]) - 1
        starts = np.append(0, ends[:-1] + 1)
        codes.append(mix(mix(Hasher(np.frombuffer(row.as_py(), np.uint8)).ranges(starts, ends) ^ np.uint64(_language_code(name)))))
    language = np.repeat(np.array(table["lang"].to_pylist(), object), [len(w) for w in words])
    code, at, of = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
    total = np.zeros(len(code), np.int64)
    np.add.at(total, of, np.concatenate([_unpacked(x.as_py()) for x in table["n"]]).astype(np.int64))
    words = [w for own in words for w in own]
    spelled = [words[k].replace(b"\xff", b"\0").decode("utf-8", "replace") for k in at.tolist()]
    return pa.table({"id": code.view(np.int64), "lang": pa.array(language[at], pa.string()), "phrase": pa.array(spelled, pa.string()), "n": total})


def _in_table(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the bits for the leading digits of the codes are set."""
    place = codes >> np.uint64(64 - (64 * len(table) - 1).bit_length())
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _entries(batches: Iterator[pa.RecordBatch], words: int, frequent, likely=None) -> Iterator[np.ndarray]:
    """Stripe entries (start, next word, count) of phrases of ``words`` words, some million at a time.

    ``frequent`` is a broadcast bit table of the frequent phrases of that length,
    ``likely`` one of those that may be frequent with one more word.
    """

    def added_up(held: list[np.ndarray]) -> np.ndarray:
        start, following, n = np.concatenate(held, axis=1)
        phrase, at, of = np.unique(_longer(start, following), return_index=True, return_inverse=True)
        total = np.zeros(len(phrase), np.uint64)
        np.add.at(total, of, n)
        return np.stack([phrase, start[at], following[at], total])

    held, size = [], 0
    for p, _ in _pieces(batches):
        count = len(p.words) - words
        if count <= 0:
            continue
        start = single = mix(p.words)
        for k in range(1, words):
            start = _longer(start[:-1], single[k:])
        known = _in_table(frequent.value, start)
        at = np.flatnonzero(known[:count] & known[1:] & (p.piece[:count] == p.piece[words:]))
        phrase = _longer(start[at], single[at + words])
        if likely is not None:
            kept = _in_table(likely.value, phrase)
            at, phrase = at[kept], phrase[kept]
        _, first, n = np.unique(phrase, return_index=True, return_counts=True)
        at = at[first]
        held.append(np.stack([start[at], single[at + words], n.astype(np.uint64)]))
        size += len(at)
        if size > ENTRIES_PER_TASK:
            yield added_up(held)
            held, size = [], 0
    if size:
        yield added_up(held)


def _longer_phrases(words: int, frequent, likely, shares: int):
    """Stripes of phrases of ``words`` words, cut into shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrase, start, following, total in _entries(batches, words, frequent, likely):
            rows = []
            for share, own in _shares_of(phrase, shares):
                order = np.argsort(start[own])
                rows.append((share, *(_packed(x[own][order]) for x in (start, following, total))))
            yield _batch(rows, _STRIPES)

    return run


def _pair_cells(frequent, bits: int, share_bits: int):
    """How often pairs of frequent words fall into each of ``2 ** bits`` cells; filled cells by their distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrase, _, _, total in _entries(batches, 1, frequent):
            cell, at = np.unique(phrase >> np.uint64(64 - bits), return_index=True)
            n = np.add.reduceat(total, at)
            rows = []
            for share, own in _shares_of(cell << np.uint64(64 - bits), 1 << share_bits):
                steps = np.diff(cell[own], prepend=np.uint64(share << (bits - share_bits)))
                rows.append((share, _packed(steps), _packed(n[own])))
            yield _batch(rows, _CELLS)

    return run


def _full_cells(bits: int, share_bits: int, min_count: int):
    """The cells of a share that hold enough pairs, as words of a bit table."""

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(max(64, 1 << (bits - share_bits)), np.int64)
        for steps, n in zip(table["steps"], table["n"]):
            total[np.cumsum(_unpacked(steps.as_py()))] += _unpacked(n.as_py()).astype(np.int64)
        words = np.packbits(total >= min_count, bitorder="little").view(np.int64)
        at = np.flatnonzero(words)
        return pa.table({"at": at + (table["share"][0].as_py() << (bits - share_bits) >> 6), "bits": words[at]})

    return merge


def _merged(min_count: int):
    """Add up equal entries of a share's stripes and keep the frequent ones."""

    def merge(table: pa.Table) -> pa.Table:
        start, following, n = (np.concatenate([_unpacked(x.as_py()) for x in table[c]]) for c in ("start", "next", "n"))
        phrase, at, of = np.unique(_longer(start, following), return_index=True, return_inverse=True)
        total = np.zeros(len(phrase), np.int64)
        np.add.at(total, of, n.astype(np.int64))
        kept = total >= min_count
        at = at[kept]
        columns = {"id": phrase[kept], "start": start[at], "next": following[at]}
        return pa.table({name: x.view(np.int64) for name, x in columns.items()} | {"n": total[kept]})

    return merge


def _bit_table(parts: DataFrame, bits: int) -> np.ndarray:
    """The table of ``2 ** bits`` bits whose words other than 0 are ``parts (at long, bits long)``."""
    parts = parts.toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[parts["at"].to_numpy()] = parts["bits"].to_numpy().view(np.uint64)
    return table


def _table_bits(entries: int) -> int:
    return min(MAX_TABLE_BITS, max(12, entries.bit_length()))


def _table_of(phrases: DataFrame) -> np.ndarray:
    """A bit table of the codes ``id``."""
    bits = _table_bits(16 * phrases.count())
    place = F.shiftrightunsigned("id", 64 - bits)
    word = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - bits}) & 63 as int))")
    return _bit_table(phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(word).alias("bits")), bits)


def _likely_pairs(docs: DataFrame, frequent, words: int, shares: int, min_count: int) -> np.ndarray:
    """A bit table of the pairs of frequent words that may be frequent, for ``words`` words of text."""
    bits = _table_bits(words)
    share_bits = min((shares - 1).bit_length(), bits - 6)
    cells = docs.mapInArrow(_pair_cells(frequent, bits, share_bits), _CELLS)
    return _bit_table(cells.groupBy("share").applyInArrow(_full_cells(bits, share_bits, min_count), "at long, bits long"), bits)


def frequent_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to five words with at least ``min_count`` occurrences, and each language's number of words.

    A-Z are lower-cased; words stand between spaces and tabs, and phrases do not
    cross punctuation or line ends. Overlapping occurrences all count. The
    phrases have ``lang, phrase, words, n``, the words joined by spaces; the
    totals have ``lang, total``. Null languages count as ``und``, null texts as empty.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    words = docs.mapInArrow(_single_words(docs.rdd.getNumPartitions() or 1), _WORDS)
    words = settled(words.groupBy("share").applyInArrow(_counted_words, "id long, lang string, phrase string, n long"))
    totals = settled(words.groupBy("lang").agg(F.sum("n").alias("total")))
    total = totals.agg(F.sum("total")).first()[0] or 0
    shares = 1 + total // WORDS_PER_SHARE
    single = level = settled(words.where(F.col("n") >= min_count))
    levels = [level.select("lang", "phrase", F.lit(1).alias("words"), "n")]
    for length in range(1, MAX_WORDS):
        frequent = sc.broadcast(_table_of(level))
        likely = sc.broadcast(_likely_pairs(docs, frequent, total, shares, min_count)) if length == 1 else None
        stripes = docs.mapInArrow(_longer_phrases(length, frequent, likely, shares), _STRIPES)
        stripes = stripes.groupBy("share").applyInArrow(_merged(min_count), "id long, start long, next long, n long")
        starts = level.select(F.col("id").alias("start"), "lang", F.col("phrase").alias("begin"))
        ends = single.select(F.col("id").alias("next"), F.col("phrase").alias("end"))
        named = stripes.join(starts, "start").join(ends, "next")
        level = settled(named.select("id", "lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "n"))
        for table in filter(None, (frequent, likely)):
            table.destroy()
        levels.append(level.select("lang", "phrase", F.lit(length + 1).alias("words"), "n"))
    phrases = levels[0]
    for longer in levels[1:]:
        phrases = phrases.unionByName(longer)
    return phrases, totals


def collocations(docs: DataFrame, top: int = 2000, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Each language's ``top`` phrases of two to five words by how much they are more than their parts.

    A phrase of count ``a`` is cut into two parts of counts ``l`` and ``r`` where
    ``score = floor(1000 * a * n / (l * r))`` is least (of equal cuts at the
    first), with ``n`` the language's number of words. Phrases that never occur
    outside a longer one are left out. Order: score, then count, then phrase.
    Columns: ``lang, rank, phrase, a, l, r, n, score``.
    """
    phrases, totals = frequent_phrases(docs, lang, text, min_count)
    several = phrases.where("words > 1")
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longest = several.select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    free = several.join(longest, ["lang", "phrase"], "left").where("within is null or within < n")

    cut = free.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    cut = cut.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cut = cut.join(totals.withColumnRenamed("total", "n"), "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")  # products of counts may pass 64 bits
    cut = cut.withColumn("above", F.lit(1000).cast("decimal(4,0)") * wide("a")).withColumn("above", F.col("above").cast("decimal(19,0)") * wide("n"))
    cut = cut.withColumn("score", F.call_function("div", F.col("above"), wide("l") * wide("r")))
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = first_rows(scored, ["lang"], [F.desc("cut.score"), F.desc("a"), "phrase"], top, "rank")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
