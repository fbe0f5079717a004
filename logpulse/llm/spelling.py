"""Spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent word.

Two words are one edit apart when the lengths of their common beginning and common
ending together reach the longer word's length minus one. Both lengths come from
comparing padded matrices of code points, block against block.

Comparing every block with every other would take the square of the vocabulary. But
of a pair with a longer word of ``m`` letters whose beginnings agree up to letter
``p``, the last ``m - 1 - p`` letters agree too. So words are laid out by their first
``3 t`` and last ``m - 3 - 3 t`` letters for every ``t``: a near pair stands side by
side under ``t = p // 3``, and only neighbouring blocks are compared. At most three
letters are open among the words of one place, which bounds their number by the
alphabet, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tables import settled

OPEN_LETTERS = 3        # letters that words of one place may differ in
PLACES_PER_TASK = 200_000
_BLOCK = 32             # words of a block
_TILES = 256            # pairs of blocks compared at once
_PAIRS = "word string, near string, near_n long"


def count_words(words: DataFrame, word: str = "word", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words long and frequent enough. Null is no word."""
    counted = words.where(F.length(word) >= min_letters).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _places(counts: DataFrame) -> DataFrame:
    """Each word once for every place where a near word may stand next to it.

    ``longer`` is the length of the longer word of the pairs sought there.
    """
    length = F.length("word")
    parts = counts.withColumn("longer", F.explode(F.array(length, length + 1)))
    parts = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("longer") - 1) / OPEN_LETTERS).cast("int"))))
    start = F.col("part") * OPEN_LETTERS
    ending = F.greatest(F.col("longer") - OPEN_LETTERS - start, F.lit(0))
    place = F.xxhash64("longer", "part", F.left("word", start), F.right("word", ending))
    return parts.select("word", "n", "longer", "part", place.alias("place"))


def _common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``a`` with every row of ``b``, tile by tile."""
    same = a[:, :, None, :] == b[:, None, :, :]
    first_difference = same.argmin(axis=3)
    return np.where(same.all(axis=3), a.shape[2], first_difference)


def _tiles(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of blocks that share a place; ``place`` is sorted."""
    ends = np.searchsorted(place, place[_BLOCK - 1 :: _BLOCK], side="right") - 1
    blocks = -(-len(place) // _BLOCK)
    last = np.full(blocks, blocks - 1)
    last[: len(ends)] = ends // _BLOCK
    each = last - np.arange(blocks) + 1
    a = np.repeat(np.arange(blocks), each)
    return a, a + np.arange(len(a)) - np.repeat(np.cumsum(each) - each, each)


def near_pairs(words: np.ndarray, longer: int, part: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs one edit apart that belong to these places.

    ``words`` are of ``longer`` letters or one fewer, and sorted by ``place``.
    """
    pad = -len(words) % _BLOCK
    left = np.zeros((len(words) + pad, longer), np.uint32)
    left[: len(words)] = words.astype(f"U{longer}").view(np.uint32).reshape(-1, longer)
    short = left[:, -1] == 0
    right = np.where(short[:, None], np.roll(left, 1, axis=1), left)[:, ::-1]
    left, right = left.reshape(-1, _BLOCK, longer), right.reshape(-1, _BLOCK, longer)
    tiles_a, tiles_b = _tiles(place)
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(tiles_a), _TILES):
        a, b = tiles_a[at : at + _TILES], tiles_b[at : at + _TILES]
        start = _common_start(left[a], left[b])
        near = start + _common_start(right[a], right[b]) >= longer - 1
        tile, i, j = np.nonzero(near)
        start, i, j = start[tile, i, j], a[tile] * _BLOCK + i, b[tile] * _BLOCK + j
        real = (i < j) & (j < len(words))
        start, i, j = start[real], i[real], j[real]
        here = (place[i] == place[j]) & (start // OPEN_LETTERS == part[i]) & ~(short[i] & short[j])
        found.append(np.stack([i[here], j[here]]))
    return tuple(np.concatenate(found, axis=1))


def _compare(table: pa.Table) -> pa.Table:
    table = table.sort_by([("longer", "ascending"), ("place", "ascending")])
    longer, part, place, n = (table[c].to_numpy() for c in ("longer", "part", "place", "n"))
    words = np.array(table["word"].to_pylist(), dtype=object)
    rows = [np.zeros((2, 0), np.int64)]
    cuts = np.append(np.flatnonzero(np.append(True, longer[1:] != longer[:-1])), len(longer))
    for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        same = place[first + 1 : end] == place[first : end - 1]
        kept = first + np.flatnonzero(np.append(same, False) | np.append(False, same))  # places with one word hold no pair
        if len(kept):
            a, b = near_pairs(words[kept], int(longer[first]), part[kept], place[kept])
            rows.append(np.stack([kept[a], kept[b]]))
    a, b = np.concatenate(rows, axis=1)
    word, near = np.append(a, b), np.append(b, a)
    return pa.table({"word": pa.array(words[word], pa.string()), "near": pa.array(words[near], pa.string()), "near_n": n[near]})


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word with a form: the last word on the way from form to form.

    Each step doubles the way, and each form is at least twice as frequent as
    its word, so a few steps reach the end.
    """
    ways = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = settled(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return ways


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Each word of ``counts (word string, n long)`` with its more frequent spelling.

    ``form`` is the near word with the largest count (of equal ones the first in
    code-point order) if that is at least ``times`` the word's own, else null;
    ``root`` is the end of the way from form to form, or the word itself.
    ``n_near`` counts the near words, ``form_n`` is the form's count. Words must
    not be repeated; an empty table gives an empty result.
    """
    counts = settled(counts.select("word", "n"))
    places = _places(counts)
    tasks = 1 + places.count() // PLACES_PER_TASK
    pairs = places.groupBy(F.pmod("place", F.lit(tasks)).alias("task")).applyInArrow(_compare, _PAIRS)
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= times * F.col("n")
    judged = settled(
        counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
