"""Long passages that occur more than once in a corpus, byte for byte.

A suffix array of the texts brings equal passages next to each other: in a run
of suffixes that share the least length, every one but the smallest position
has an earlier match (its previous smaller position in suffix order). One array
of a whole corpus would fit no machine, so texts are first divided where equal
passages are divided alike, and most of the work is done on hashes:

1. Every window of ``least`` bytes is named by the smallest hash of the short
   strings in it. Equal windows have equal names, and neighbouring windows
   mostly share one, so a text becomes a few *blocks* of windows with one name.
2. Blocks meet by name. Blocks of equal content are repeated as a whole; a name
   that no other block has is unique. Only names with different contents, as at
   the ends of a copied passage or at an edit, stay open.
3. The text of one block for each open content goes into suffix arrays, one for
   each group of names, and these decide the open windows exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.tables import fresh_name, settled
from logpulse.llm.textcodes import Hasher, Texts, slices
from logpulse.session import small_side

LEAST_BYTES = 200
ANCHOR_BYTES = 64                # the short strings whose smallest hash names a window
BLOCKS_PER_TASK = 1_000_000
INDEXED_BYTES = 2_000_000        # text of one suffix array

_BLOCK = np.dtype([("name", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("end", "<i4"), ("loops", "?")])
_SPANS = "doc long, name long, start int, end int, repeated boolean, open boolean"


def _window_names(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive hashes, by doubling."""
    least, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    return least


def blocks(texts: Texts, docs: np.ndarray) -> np.ndarray:
    """The blocks of each text: runs of windows with one name, as rows of ``_BLOCK``.

    ``start`` to ``end`` is what the windows cover. ``loops`` marks blocks whose
    name occurs in them twice, as in periodic text, which may repeat themselves.
    """
    width = LEAST_BYTES - ANCHOR_BYTES + 1
    if len(texts.data) < LEAST_BYTES:
        return np.zeros(0, _BLOCK)
    hasher = Hasher(texts.data)
    hashes = hasher.windows(ANCHOR_BYTES)
    names = _window_names(hashes, width)
    inside = np.zeros(len(names) + 1, np.int8)
    first, last = texts.offsets[:-1], texts.offsets[1:] - LEAST_BYTES + 1
    np.add.at(inside, first[last > first], 1)
    np.add.at(inside, last[last > first], -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    change = np.append(True, names[1:] != names[:-1]) | np.append(True, ~inside[:-1])
    starts = np.flatnonzero(change & inside)
    stops = np.flatnonzero(np.append(change[1:] | ~inside[1:], True) & inside)
    found = np.zeros(len(starts), _BLOCK)
    of_text = texts.text_of(starts)
    found["name"], found["content"] = names[starts], hasher.ranges(starts, stops + LEAST_BYTES)
    found["doc"] = docs[of_text]
    found["start"], found["end"] = starts - texts.offsets[of_text], stops + LEAST_BYTES - texts.offsets[of_text]
    reach = np.arange(width)
    for at in range(0, len(starts), 20_000):
        a, b, name = starts[at : at + 20_000], stops[at : at + 20_000], found["name"][at : at + 20_000, None]
        earliest = a + np.argmax(hashes[a[:, None] + reach] == name, axis=1)
        latest = b + width - 1 - np.argmax(hashes[b[:, None] + reach[::-1]] == name, axis=1)
        found["loops"][at : at + 20_000] = earliest != latest
    return found


def _deal_blocks(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            found = np.concatenate([blocks(t, docs[at : at + len(t)]) for at, t in slices(batch.column(1))])
            # Names are smallest hashes, so their high bits are not spread; the low ones are.
            bucket = (found["name"] & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            some = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array([found[order[cuts[b] : cuts[b + 1]]].tobytes() for b in some], pa.binary())],
                names=["bucket", "blocks"],
            )

    return run


def _compare_blocks(keep_first: bool):
    def run(table: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(b, _BLOCK) for b in table["blocks"].to_pylist()])
        order = np.argsort(found["name"])
        name = found["name"][order]
        same = name[1:] == name[:-1]
        found = found[order[np.append(same, False) | np.append(False, same) | found["loops"][order]]]
        found = found[np.lexsort((found["start"], found["doc"], found["content"], found["name"]))]
        n = len(found)
        new_name = np.append(True, found["name"][1:] != found["name"][:-1])[:n]
        new_content = (new_name | np.append(True, found["content"][1:] != found["content"][:-1])[:n])
        contents = np.add.reduceat(new_content, np.flatnonzero(new_name)) if n else np.zeros(0, int)
        alone = np.append(new_content[1:], True)[:n] & new_content
        several = contents[np.cumsum(new_name) - 1] > 1
        repeated = ~new_content if keep_first else ~alone
        opened = new_content & (several | found["loops"])
        use = repeated | opened
        return pa.table(
            {"doc": found["doc"][use], "name": found["name"][use].view(np.int64), "start": found["start"][use], "end": found["end"][use],
             "repeated": repeated[use], "open": opened[use]}
        )

    return run


def _deal_texts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt: dict[int, list] = {}
            for doc, text, wanted in zip(*(batch.column(k) for k in range(3))):
                text = (text.as_py() or "").encode()
                for w in wanted.as_py():
                    bucket = (w["name"] & 0xFFFFFFFF) * buckets >> 32
                    dealt.setdefault(bucket, []).append((doc.as_py(), w["start"], text[w["start"] : w["end"]]))
            rows = [(b, *(np.array(x, np.int64).tobytes() for x in (d, s, [len(t) for t in parts])), b"".join(parts))
                    for b, found in dealt.items() for d, s, parts in [tuple(zip(*found))]]
            if rows:
                kinds = [pa.int32()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "docs", "starts", "sizes", "texts"])

    return run


def suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Rank of the ``width`` bytes from each position among all such strings: equal strings, equal ranks.

    Ranks of short prefixes are combined to those of twice the length, as far as
    ``width``; bytes beyond the end rank first.
    """
    rank, have = data.astype(np.uint64) + np.uint64(1), 1
    while have < 4:  # four bytes and their presence fit one number
        rank, have = (rank << np.uint64(9 * have)) | np.append(rank[have:], np.zeros(min(have, len(rank)), np.uint64)), 2 * have
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        rank = np.zeros(len(data), np.uint64)
        rank[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
        if have == width:
            return rank
        step = min(have, width - have)
        rank, have = (rank << np.uint64(32)) | np.append(rank[step:], np.zeros(min(step, len(rank)), np.uint64)), have + step


def _compare_texts(keep_first: bool):
    def run(table: pa.Table) -> pa.Table:
        joined = lambda c: np.concatenate([np.frombuffer(x, np.int64) for x in table[c].to_pylist()])
        docs, starts, sizes = joined("docs"), joined("starts"), joined("sizes")
        data = np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint8)
        offsets = np.append(0, np.cumsum(sizes))
        ranks = suffix_ranks(data, LEAST_BYTES)
        # Suffixes that have the least length within their own text, by document and position.
        part = np.repeat(np.arange(len(sizes)), np.maximum(sizes - LEAST_BYTES + 1, 0))
        begun = np.append(0, np.cumsum(np.maximum(sizes - LEAST_BYTES + 1, 0)))
        local = np.arange(len(part)) - begun[part]
        at, doc, place = offsets[part] + local, docs[part], starts[part] + local
        order = np.lexsort((place, doc, ranks[at]))
        ranked = ranks[at[order]]
        earlier = np.append(False, ranked[1:] == ranked[:-1])[: len(order)]
        matched = np.zeros(len(order), bool)
        matched[order] = earlier if keep_first else earlier | np.append(earlier[1:], False)[: len(order)]
        hit = np.flatnonzero(matched)
        new = np.append(True, (np.diff(hit) != 1) | (np.diff(part[hit]) != 0))[: len(hit)]
        first, last = hit[new], hit[np.append(new[1:], True)[: len(hit)]]
        return pa.table({"doc": doc[first], "start": place[first].astype(np.int32), "end": (place[last] + LEAST_BYTES).astype(np.int32)})

    return run


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", keep_first: bool = False) -> DataFrame:
    """Rows ``(doc, spans)``: the byte ranges covered by strings of :data:`LEAST_BYTES` that also start elsewhere.

    With ``keep_first`` the first occurrence (by document, then position) is
    left out. Matches may overlap and may lie in one text; they never cross
    texts. ``spans`` are pieces of the ranges, in no order, which may overlap.
    Documents without repeats have no row. ``id`` must be a whole number that
    identifies the text: rows with one id count as copies and share their
    spans, and all null ids are one id.
    """
    docs = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.col(text).alias("text"))
    docs = docs.where(F.octet_length("text") >= LEAST_BYTES)
    (size,) = docs.agg(F.sum(F.octet_length("text"))).first()
    buckets = 1 + (size or 0) * 2 // (LEAST_BYTES - ANCHOR_BYTES) // BLOCKS_PER_TASK
    dealt = docs.mapInArrow(_deal_blocks(buckets), "bucket int, blocks binary")
    compared = settled(dealt.groupBy("bucket").applyInArrow(_compare_blocks(keep_first), _SPANS))

    opened = compared.where("open")
    (size,) = opened.agg(F.sum(F.col("end") - F.col("start"))).first()
    wanted = settled(opened.groupBy("doc").agg(F.collect_list(F.struct("name", "start", "end")).alias("wanted")))
    texts = docs.join(small_side(wanted), "doc").select("doc", "text", "wanted")
    parts = texts.mapInArrow(_deal_texts(1 + (size or 0) // INDEXED_BYTES), "bucket int, docs binary, starts binary, sizes binary, texts binary")
    found = parts.groupBy("bucket").applyInArrow(_compare_texts(keep_first), "doc long, start int, end int")

    spans = compared.where("repeated").select("doc", "start", "end").unionByName(found)
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())])


@F.arrow_udf(_CUT)
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept, counts = [], []
    for t, s in zip(text.cast(pa.large_binary()), spans):
        t, runs = t.as_py() or b"", []
        if s.is_valid:
            for part in sorted((x["start"], x["end"]) for x in s.as_py()):
                if runs and part[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], part[1])
                else:
                    runs.append([*part])
        edges = [0, *(x for run in runs for x in run), len(t)]
        kept.append(b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2])))
        counts.append(len(runs))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], names=["kept", "n_spans"])


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", keep_first: bool = True) -> DataFrame:
    """Add ``kept``, the bytes of each text outside :func:`repeated_spans`, and ``n_spans``, the number of gaps.

    Bytes are cut without regard to characters. Null text counts as empty. Input
    columns named like an added one are replaced; an empty table gives an empty
    result.
    """
    d, s, c = (fresh_name(docs, n) for n in ("of_doc", "spans", "cut"))
    spans = settled(repeated_spans(docs, id, text, keep_first)).select(F.col("doc").alias(d), F.col("spans").alias(s))
    key = F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63)))
    cut = docs.join(small_side(spans), key == F.col(d), "left").withColumn(c, _cut(F.col(text), F.col(s)))
    return cut.withColumns({"kept": F.col(c)["kept"], "n_spans": F.col(c)["n_spans"]}).drop(d, s, c)
