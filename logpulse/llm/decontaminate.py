"""Training documents that hold passages of test items, also edited ones.

The seeds of a test item are its rare word n-grams, those that few other items
hold, and in each stretch of it the rarest, so that an edited copy keeps some.
How frequent they are in the documents doesn't count: an item that leaked into very
many has frequent n-grams only. Around each seed in a document, a Smith-Waterman
alignment scores how much of the item stands there.

In scripts written without spaces every character is a word, and two of them weigh
as much as one word of other scripts.

Items are compared in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.textcodes import Hasher, Texts, lower_table, sequence_hashes, slices, within_text, word_ranges

SEED_WORDS = 3
MIN_SCORE = 0.5          # alignment score as a share of a whole, unchanged copy's
MIN_SCORE_UNSPACED = 0.7 # the same for scripts without spaces, whose endings and particles fill much of a sentence
MIN_EDITED_WORDS = 8     # texts share parts of shorter items by chance, so these must stand there whole
MIN_ITEM_WORDS = 5       # texts share still shorter items whole
RARE_ITEMS = 10          # an n-gram in at most so many items is rare
SEED_STRETCH = 4         # of so many n-grams in a row, the rarest is always a seed
ITEMS_PER_BLOCK = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
_ALIGNED_CELLS = 1 << 20  # word pairs compared at a time
_SEED_PAIRS = 1 << 20     # seeds in texts, once for each item that has them, held at a time

# ASCII letters and digits (in lower case) and all other characters' bytes make words.
_PLAIN = lower_table(separators=[b for b in range(128) if not chr(b).isalnum()])


def _unspaced(data: np.ndarray) -> np.ndarray:
    """First bytes of kana, ideographs, Thai and Lao letters, which take three bytes each."""
    first = (data >= 0xE3) & (data <= 0xE9)
    first[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    return first


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and each text's first word."""
    coded = _PLAIN[texts.data]
    starts, ends, first = word_ranges(texts, coded)
    single = np.flatnonzero(_unspaced(texts.data))
    if len(single):
        after = single + 3
        after = after[after < len(coded)]
        cut = np.unique(np.concatenate([starts, single, after[coded[after] != 0]]))
        ends = np.minimum(ends[np.searchsorted(starts, cut, side="right") - 1], np.append(cut[1:], len(coded)))
        starts, first = cut, np.searchsorted(cut, texts.offsets)
    return Hasher(coded).ranges(starts, ends), first


class _Lookup:
    """Finds which of many hashes are among a few."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = np.unique(wanted)
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self.wanted >> np.uint64(44)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` of wanted ones."""
        maybe = np.flatnonzero(self.bits[hashes >> np.uint64(44)])
        return maybe[np.isin(hashes[maybe], self.wanted)]


def _seed_hits(text: pa.Array, lookup: _Lookup):
    """Per slice of texts: first row, word hashes, each text's first word, and position, text and hash of each hit."""
    for at, texts in slices(text):
        words, first = _words(texts)
        grams = sequence_hashes(words, SEED_WORDS)
        hits = lookup.hits(grams)
        hits = hits[within_text(first, SEED_WORDS, len(grams))[hits]]
        yield at, words, first, hits, np.searchsorted(first, hits, side="right") - 1, grams[hits]


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item with its passage (rows of word hashes, 0 where there is none)."""
    best = np.zeros(len(items), np.int32)
    steps = np.arange(passages.shape[1] + 1, dtype=np.int32) * -GAP
    above = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    for word in items.T:
        same = (word[:, None] == passages) & (word[:, None] != 0)
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(same, MATCH, MISMATCH), above[:, 1:] + GAP)
        np.maximum(row, 0, out=row)
        # A gap in the item: the best score further left, less its distance.
        above = np.maximum.accumulate(row + steps, axis=1) - steps
        np.maximum(best, above.max(axis=1), out=best)
    return best


class _Items:
    """A block of test items as word hashes, with their n-grams."""

    def __init__(self, texts: list[str]):
        data = [t.encode() for t in texts]
        offsets = np.append(0, np.cumsum([len(d) for d in data])).astype(np.int64)
        texts = Texts(np.frombuffer(b"".join(data), np.uint8), offsets)
        self.words, self.first = _words(texts)
        characters, size = texts.counts(_unspaced(texts.data)), np.diff(self.first)
        weight = size - characters / 2
        self.least = np.where(2 * characters > size, MIN_SCORE_UNSPACED, MIN_SCORE)
        self.least[weight < MIN_EDITED_WORDS] = 1.0
        grams = sequence_hashes(self.words, SEED_WORDS)
        self.at = np.flatnonzero(within_text(self.first, SEED_WORDS, len(grams)))
        self.item = np.searchsorted(self.first, self.at, side="right") - 1
        self._take(np.flatnonzero(weight[self.item] >= MIN_ITEM_WORDS), grams[self.at])
        self._take(self._rare(), self.grams)
        self._take(np.argsort(self.grams, kind="stable"), self.grams)

    def _rare(self) -> np.ndarray:
        """The n-grams that few items hold, and the rarest of each stretch."""
        _, gram, holders = np.unique(self.grams, return_inverse=True, return_counts=True)
        stretch = (self.at - self.first[self.item]) // SEED_STRETCH
        order = np.lexsort((holders[gram], stretch, self.item))
        new = np.append(True, (np.diff(stretch[order]) != 0) | (np.diff(self.item[order]) != 0))[: len(order)]
        chosen = holders[gram] <= RARE_ITEMS
        chosen[order[new]] = True
        return np.flatnonzero(chosen)

    def _take(self, rows: np.ndarray, grams: np.ndarray) -> None:
        self.at, self.item, self.grams = self.at[rows], self.item[rows], grams[rows]

    def halves(self) -> Iterator[_Items]:
        """The n-grams of the first and of the other items."""
        middle = (int(self.item.min()) + int(self.item.max()) + 1) // 2
        for part in (self.item < middle, self.item >= middle):
            half = copy(self)
            half._take(np.flatnonzero(part), self.grams)
            yield half


def _passages(items: _Items, first: np.ndarray, hits: np.ndarray, text: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Rows ``(text, item, first word, end word)`` around seeds of an item that lie close to one diagonal."""
    low = np.searchsorted(items.grams, grams, side="left")
    n = np.searchsorted(items.grams, grams, side="right") - low
    if n.sum() > _SEED_PAIRS and items.item.min() < items.item.max():
        return np.concatenate([_passages(half, first, hits, text, grams) for half in items.halves()])
    which = np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
    text, item = np.repeat(text, n), items.item[which]
    start = np.repeat(hits, n) - (items.at[which] - items.first[item])
    order = np.lexsort((start, item, text))
    text, item, start = text[order], item[order], start[order]
    size = np.diff(items.first)[item]
    new = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start) > size[1:] // 2))[: len(text)]
    cuts = np.flatnonzero(new)
    a, b = cuts, np.append(cuts, len(text))[1:] - 1
    text, item, size = text[a], item[a], size[a]
    return np.stack([text, item, np.maximum(start[a] - size // 4, first[text]), np.minimum(start[b] + size + size // 4, first[text + 1])], axis=1)


def _match(items: _Items, names: list, id_type: pa.DataType, item_type: pa.DataType):
    lookup = _Lookup(items.grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, words, first, hits, text, grams in _seed_hits(batch.column(1), lookup):
                passages = _passages(items, first, hits, text, grams)
                length = np.stack([np.diff(items.first)[passages[:, 1]], passages[:, 3] - passages[:, 2]], axis=1)
                passages = passages[order := np.lexsort(length.T)]
                length = length[order]
                a = 0
                while a < len(passages):  # passages of like length together
                    b = min(len(passages), a + 256)
                    while b > a + 1 and (b - a) * int(length[a:b, 1].max()) > _ALIGNED_CELLS:
                        b = (a + b + 1) // 2
                    left, right = (np.zeros((b - a, int(length[a:b, k].max())), np.uint64) for k in (0, 1))
                    for k, (_, i, start, end) in enumerate(passages[a:b].tolist()):
                        left[k, : length[a + k, 0]] = items.words[items.first[i] : items.first[i + 1]]
                        right[k, : end - start] = words[start:end]
                    score = align(left, right) / (MATCH * length[a:b, 0])
                    for k in np.flatnonzero(score >= items.least[passages[a:b, 1]]).tolist():
                        t, i, start, end = passages[a + k].tolist()
                        found.append((at + t, i, float(score[k]), start - int(first[t]), end - int(first[t])))
                    a = b
            if found:
                rows, item, score, start, end = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)).cast(id_type), pa.array([names[i] for i in item], item_type), pa.array(score),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                    names=["doc", "item", "score", "first_word", "end_word"],
                )

    return run


def find_test_items(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Rows ``(id, item_id, score, first_word, end_word)``: each item found in each document, at its best place.

    ``score`` is the alignment's share of a whole, unchanged copy's score; the
    words from ``first_word`` up to ``end_word`` of the document hold the
    passage. Null and empty texts match nothing. Items of fewer than
    :data:`MIN_EDITED_WORDS` words are found where they stand whole, those of fewer
    than :data:`MIN_ITEM_WORDS` not at all. Repeated documents or items
    give one result for each pair of ids. Empty tables give an empty result.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    docs = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    items = items.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).distinct()
    kinds = [docs.schema["doc"].dataType, items.schema["item"].dataType]
    schema = T.StructType(
        [T.StructField("doc", kinds[0]), T.StructField("item", kinds[1]), T.StructField("score", T.DoubleType()),
         T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType())]
    )
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        # At most about ITEMS_PER_BLOCK test items at a time pass through the driver.
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        known = _Items([r["text"] for r in rows])
        if not len(known.grams):
            continue
        match = _match(known, [r["item"] for r in rows], *map(to_arrow_type, kinds))
        found = found.unionByName(docs.mapInArrow(match, schema))
    best = found.groupBy("doc", "item").agg(F.max(F.struct("score", (-F.col("first_word")).alias("earliest"), "end_word")).alias("best"))
    return best.select(
        F.col("doc").alias(id), F.col("item").alias(item_id), "best.score", (-F.col("best.earliest")).alias("first_word"), "best.end_word"
    )
