"""Token counts of texts under a unigram piece model.

A text's words are divided into the pieces with the highest total log
probability. Corpora repeat words, and different words share beginnings, so
each batch's distinct words form a trie: the forward scores of a prefix are
computed once and serve all words below it. Each word's end keeps its number of
pieces, and a text's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse.llm.vocabulary import Vocabulary

WORDS_KEPT = 200_000  # words whose counts a task remembers before it starts anew


def piece_trie(scores: dict[str, float]) -> dict:
    """Nested dictionaries by character; the key ``""`` holds the score of the piece that ends there."""
    root: dict = {}
    for piece, score in scores.items():
        node = root
        for character in piece:
            node = node.setdefault(character, {})
        node[""] = score
    return root


def count_pieces(words: Iterable[str], pieces: dict, unknown: float) -> dict[str, int]:
    """Pieces in the best division of each distinct word; ``pieces`` comes from :func:`piece_trie`.

    The words are visited in sorted order, which walks their trie depth first.
    The path to the current node is a stack of forward states (best score,
    number of pieces, pieces begun but not ended), so what words share is
    computed once and only the part below the branching point is new. A
    character without a piece costs ``unknown`` and counts as its UTF-8 bytes.
    Equal scores prefer the longest last piece.
    """
    path: list[tuple[float, int, list]] = [(0.0, 0, [])]
    counts: dict[str, int] = {}
    last = ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, last):
            if a != b:
                break
            shared += 1
        del path[shared + 1 :]
        score, count, begun = path[-1]
        for character in word[shared:]:
            top, least, still = score + unknown, count + len(character.encode()), []
            for node, at_start, before in (*begun, (pieces, score, count)):
                node = node.get(character)
                if node is not None:
                    still.append((node, at_start, before))
                    gain = node.get("")
                    if gain is not None and at_start + gain > top:
                        top, least = at_start + gain, before + 1
            score, count, begun = top, least, still
            path.append((score, count, begun))
        counts[word] = count
        last = word
    return counts


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of each whole text (null and empty: 0).

    Words start with their space, as the first one does without having one.
    """
    scores = {piece.decode(): p for piece, p in vocabulary.log_probabilities().items()}
    unknown = min(scores.values()) - 10.0
    pieces = piece_trie(scores)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts: dict[str, int] = {}
        for column in columns:
            if len(counts) > WORDS_KEPT:
                counts = {}
            new: set[str] = set()
            for text in column:
                new.update(w for w in (text.as_py() or "").split(" ") if w not in counts)
            counts |= {w[1:]: n for w, n in count_pieces((" " + w for w in new), pieces, unknown).items()}
            yield pa.array([sum(map(counts.__getitem__, t.split(" "))) if (t := text.as_py()) else 0 for text in column], pa.int64())

    return count(text)
