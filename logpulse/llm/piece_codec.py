"""SentencePiece encoding and decoding of whole columns.

The distinct words of many texts are joined into one byte string and indexed by
a suffix array; every piece of the vocabulary finds its occurrences there by
binary search. The occurrences are the edges of a graph over byte positions.
Sorted by position, they are relaxed from left to right, for all words at once.

A merge vocabulary does not choose the cheapest path but the one its merges
lead to. That path has a local property: each piece and the next must be what
merging their text alone would give. Every prefix of a word has exactly one last
piece that is compatible with the path before it, so relaxing an edge means
testing that, and the ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse.llm.vocabulary import Vocabulary

INDEX_BYTES = 1 << 18   # words indexed at a time
WORDS_KEPT = 200_000    # words whose ids a task remembers before it starts anew
LONGEST_WORD = 200      # bytes; longer words (and those with runs of spaces) are merged one by one

# Stand-ins, never found in UTF-8: a NUL, which separates words in the index, and
# the character that marks word starts in piece names and would decode as a space.
_NUL, _MARK = b"\xff", b"\xfe"
_STANDS_FOR = {_NUL: b"\x00", _MARK: "▁".encode()}
_CHARACTERS = re.compile(rb"[\x00-\x7f\xfe\xff]|[\xc0-\xf7][\x80-\xbf]+")
_NEVER = 1 << 30


class Merges:
    """What merging gives: word by word, and as tables that test neighbouring pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, ids = vocabulary, vocabulary.ids
        size = len(vocabulary.pieces)
        self.order = np.zeros(size, np.int64)  # 0 for single characters
        several = {p: i for p, i in ids.items() if len(_CHARACTERS.findall(p)) > 1}
        ranks = {s: k + 1 for k, s in enumerate(sorted({-vocabulary.scores[i] for i in several.values()}))}
        for i in several.values():
            self.order[i] = ranks[-vocabulary.scores[i]]
        self.left, self.right = np.arange(size), np.arange(size)
        pairs, self.usable = {}, {p: i for p, i in ids.items() if p not in several}
        for piece, i in several.items():
            for cut in range(1, len(piece)):
                if piece[:cut] in ids and piece[cut:] in ids:
                    pairs[ids[piece[:cut]] * size + ids[piece[cut:]]] = self.order[i]
            steps = self.merge(piece, upto=2)
            if len(steps) == 2 and self.merge(piece) == [i]:
                self.left[i], self.right[i] = steps
                self.usable[piece] = i
        self.pair = np.array(sorted(pairs), np.int64)
        self.pair_order = np.array([pairs[p] for p in self.pair.tolist()], np.int64)
        # Characters below 128 without a piece stay alone, so they divide words.
        alone = b"".join(re.escape(bytes([b])) for b in range(128) if bytes([b]) not in ids and b) + _NUL + _MARK
        self.words = re.compile(rb" *[^ " + alone + rb"]+| +|[" + alone + rb"]")

    def merge(self, word: bytes, upto: int = 1) -> list[int]:
        """Merge the best-scored neighbours, the leftmost first among equals, until none or ``upto`` pieces are left."""
        ids, scores = self.vocabulary.ids, self.vocabulary.scores
        part = _CHARACTERS.findall(word)
        left, right = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        queue: list[tuple[float, int, bytes]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(part) and (i := ids.get(part[a] + part[b])) is not None:
                heapq.heappush(queue, (-scores[i], a, part[a] + part[b]))

        for k in range(len(part) - 1):
            offer(k, k + 1)
        n = len(part)
        while queue and n > upto:
            _, a, joined = heapq.heappop(queue)
            b = right[a]
            if not part[a] or b >= len(part) or part[a] + part[b] != joined:
                continue
            part[a], part[b], right[a] = joined, b"", right[b]
            if right[b] < len(part):
                left[right[b]] = a
            n -= 1
            offer(left[a], a)
            offer(a, right[a])
        found = []
        for p in filter(None, part):
            found += [ids[p]] if p in ids else self.vocabulary.byte_ids[list(_STANDS_FOR.get(p, p))].tolist()
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces ``a`` and ``b`` leaves just these two.

        The latest merge on either side is undone step by step; if the pieces
        then facing each other would have merged before it, they would not have
        stayed apart.
        """
        good = np.ones(len(a), bool)
        live, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(live):
            key = a * len(self.order) + b
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            joined = np.where(self.pair[at] == key, self.pair_order[at], _NEVER)
            of_a, of_b = self.order[a], self.order[b]
            broken = joined < limit
            good[live[broken]] = False
            on = ~broken & ((of_a > 0) | (of_b > 0))
            undo_a = of_a > of_b
            limit = np.where(undo_a, of_a, of_b + 1)[on]
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            live = live[on]
        return good


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number (zeros beyond the end)."""
    x = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        x = (x[:-width] << np.uint64(8 * width)) | x[width:]
    return x[: len(data)]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for each ``i``."""
    if not len(counts):
        return np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) + np.repeat(starts - ends + counts, counts)


class SuffixArray:
    """Positions of ``data`` in the order of the texts that start there, as far as the longest piece reaches."""

    def __init__(self, data: np.ndarray, reach: int):
        self.words = np.append(_eights(data), np.zeros(reach, np.uint64))
        key, width = self.words[: len(data)], 8
        while True:
            self.order = np.argsort(key)
            if width >= reach:
                break
            ranked = key[self.order]
            rank = np.zeros(len(data) + width, np.uint64)
            rank[self.order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
            key, width = (rank[: len(data)] << np.uint64(32)) | rank[width:], 2 * width

    def occurrences(self, pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one rank of the suffixes that start with each piece (rows of eight-byte numbers)."""
        bounds = []
        for beyond in (False, True):
            low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(self.order))
            while (open_ := low < high).any():
                mid = (low + high) // 2
                start = self.order[np.minimum(mid, len(self.order) - 1)]
                before, equal = np.zeros(len(pieces), bool), np.ones(len(pieces), bool)
                for k in range(pieces.shape[1]):
                    unused = np.clip(8 * (k + 1) - lengths, 0, 8).astype(np.uint64) * np.uint64(8)
                    word = self.words[start + 8 * k]
                    word = np.where(unused < 64, (word >> np.minimum(unused, np.uint64(63))) << np.minimum(unused, np.uint64(63)), np.uint64(0))
                    before |= equal & (word < pieces[:, k])
                    equal &= word == pieces[:, k]
                up = before | (equal & beyond)
                low, high = np.where(open_ & up, mid + 1, low), np.where(open_ & ~up, mid, high)
            bounds.append(low)
        return bounds[0], bounds[1]


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n


class Encoder:
    """Encodes columns of text; remembers the ids of the words it has met."""

    def __init__(self, merges: Merges):
        self.merges = merges
        listed = [(p, i) for p, i in merges.usable.items() if not p.startswith(b"  ") and len(p) < 64]
        self.piece_ids = np.array([i for _, i in listed])
        self.lengths = np.array([len(p) for p, _ in listed])
        self.reach = -(-int(self.lengths.max()) // 8) * 8
        padded = np.frombuffer(b"".join(p.ljust(self.reach, b"\0") for p, _ in listed), ">u8")
        self.pieces = padded.reshape(len(listed), -1).astype(np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.known, self.done = _Numbered(), 0
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and where each word's end: through the index, or by merging what it does not hold."""
        indexed = np.array([len(w) <= LONGEST_WORD and not w.startswith(b"  ") for w in words], bool)
        counts, parts = np.zeros(len(words), np.int64), []
        at, held = [], 0
        for k in np.flatnonzero(indexed).tolist():
            at.append(k)
            held += len(words[k]) + 1
            if held > INDEX_BYTES:
                parts.append((np.array(at), *self._index([words[k] for k in at])))
                at, held = [], 0
        if at:
            parts.append((np.array(at), *self._index([words[k] for k in at])))
        for which, _, n in parts:
            counts[which] = n
        left = np.flatnonzero(counts == 0).tolist()
        merged = [self.merges.merge(words[k]) for k in left]
        counts[left] = [len(m) for m in merged]
        parts.append((np.array(left, np.int64), np.array([i for m in merged for i in m], np.int32), counts[left]))
        ends = np.append(0, np.cumsum(counts))
        ids = np.zeros(ends[-1], np.int32)
        for which, values, n in parts:
            ids[_ranges(ends[which[n > 0]], n[n > 0])] = values
        return ids, ends

    def _index(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row and their number for each (0: it has a character that no piece covers)."""
        data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.flatnonzero(data == 0)
        starts = np.append(0, ends[:-1] + 1)
        index = SuffixArray(data, self.reach)
        low, high = index.occurrences(self.pieces, self.lengths)
        found = high - low
        piece = np.repeat(np.arange(len(found), dtype=np.int32), found)
        begin = index.order[_ranges(low, found)]
        del index
        length = self.lengths[piece]
        end, piece = begin + length, self.piece_ids[piece]
        depth = end - np.repeat(starts, ends + 1 - starts)[begin]

        # By position in the word, the longest edges first: all words take a step together.
        step = ((depth << 6) | (63 - length)).astype(np.uint16)
        order = np.argsort(step, kind="stable")
        step = step[order]
        cuts = np.append(np.flatnonzero(np.append(True, step[1:] != step[:-1])), len(step))

        token, back = np.full(len(data), -1), np.zeros(len(data), np.int64)
        first = np.zeros(len(data), bool)
        first[starts] = True
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            e = order[a:b]
            e = e[token[end[e]] < 0]
            s = begin[e]
            e = e[first[s] | (token[s] >= 0)]
            s = begin[e]
            inner = np.flatnonzero(~first[s])
            good = np.ones(len(e), bool)
            good[inner] = self.merges.compatible(token[s[inner]], piece[e[inner]])
            e = e[good]
            token[end[e]], back[end[e]] = piece[e], begin[e]

        at, counts = ends.copy(), np.zeros(len(words), np.int64)
        rows, tokens = [], []
        live = np.flatnonzero(token[ends] >= 0)
        while len(live):
            rows.append(live)
            tokens.append(token[at[live]])
            counts[live] += 1
            at[live] = back[at[live]]
            live = live[at[live] > starts[live]]
        ids, fill = np.zeros(int(counts.sum()), np.int32), np.cumsum(counts)
        for k, (row, values) in enumerate(zip(rows, tokens)):
            ids[fill[row] - 1 - k] = values
        return ids, counts

    def encode(self, column: pa.Array) -> pa.Array:
        """Ids of each text; null stays null, the empty text has none."""
        split = self.merges.words.findall
        coded = lambda t: b" " + t.replace(b"\0", _NUL).replace("▁".encode(), _MARK) if t else b""
        if len(self.known) > WORDS_KEPT:
            self._forget()
        number = self.known.__getitem__
        rows = [np.fromiter(map(number, split(coded(t.as_py()))), np.int32) for t in column.cast(pa.large_binary())]
        ids, ends = self.encode_words(list(islice(self.known, self.done, None)))
        self.done = len(self.known)
        self.ends = ends = np.append(self.ends, ends[1:] + len(self.ids))
        self.ids = ids = np.append(self.ids, ids)
        out = []
        for row in rows:
            start = ends[row]
            out.append(ids[_ranges(start, ends[row + 1] - start)])
        offsets = np.append(0, np.cumsum([len(x) for x in out])).astype(np.int32)
        values = np.concatenate(out) if out else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=column.is_null())


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of each whole text, ``array<int>`` (null for null).

    A character that marks word starts in piece names is spelled in bytes, so
    that decoding gives it back. All else is encoded as the library does.
    """
    merges = Merges(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(merges).encode, columns)

    return encode(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that piece ids stand for (null for null); control pieces are silent.

    Bytes that form no UTF-8, as a cut sequence may have, become U+FFFD.
    """
    pieces = vocabulary.pieces

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        found = []
        for row in column:
            if not row.is_valid:
                found.append(None)
                continue
            text = b"".join(map(pieces.__getitem__, row.values.to_pylist()))
            found.append(text.removeprefix(b" ").decode("utf-8", "replace"))
        return pa.array(found, pa.string())

    return decode(ids)
