"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least the threshold, that is, when the sets' symmetric difference has at
most ``D = (1 - t) / (1 + t) * (|A| + |B|)`` members. A *parity sketch* divides
the hash space into parts and keeps the XOR of the members' hashes in each: the
number of parts that differ is a lower bound of the symmetric difference. With
more than ``D`` parts, linked documents agree in at least one, so joining on
single parts (within a band of similar sizes) finds every link. Documents with
equal sets are one vertex from the start.

Parts hold few members, so texts that share a common phrase may agree in one by
chance. Each set therefore also has a *bit sketch* of its members' parities, with at
least two bits a member, whose Hamming distance is such a bound too; only pairs that
it allows are compared in full. Of a group that agrees in a part, first only the pairs
with its least vertex are looked at; most groups are then one component and need no
more. In the others, the bit sketches of members in different components are compared
inside the tasks, a large group in tiles over many of them. So a large group of copies
never becomes all its pairs, yet no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.components import connected_components
from logpulse.llm.tables import settled
from logpulse.llm.textcodes import Hasher, lower_table, mix, sequence_hashes, slices, word_ranges
from logpulse.session import small_side

SHINGLE_WORDS = 5
SIMILARITY_PCT = 80
KEYS_PER_TASK = 500_000     # part keys that one task sorts
SKETCH_WORDS = 16           # 64-bit words of the shortest bit sketch
TILE_WORDS = 1 << 17        # of the sketches in one side of a tile: 1 MB
WORDS_PER_TASK = 1 << 21    # of the sketches that one task compares
_LEVELS = 12                # hash functions tried before empty parts count as agreement

_LOWER = lower_table()
_KEYS = "bucket int, keys binary, owners binary, vertices binary"


def shingle_sets(text: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs between ASCII white space, A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; without words (or null) it has none.
    """
    for _, texts in slices(text):
        coded = _LOWER[texts.data]
        starts, ends, first = word_ranges(texts, coded)
        words = Hasher(coded).ranges(starts, ends)
        shingles = sequence_hashes(words, SHINGLE_WORDS)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield mix(sequence_hashes(words[a:b], b - a) + np.uint64(b - a)) if b > a else words[:0]


def _vertex(members: np.ndarray) -> int:
    """A 64-bit name of a set: the same for equal sets."""
    return int(mix(np.bitwise_xor.reduce(mix(members + np.uint64(1)), keepdims=True) + np.uint64(len(members)))[0].view(np.int64))


def bit_sketch(members: np.ndarray, words: int) -> np.ndarray:
    """Parities of the members in ``64 * words`` cells; two sketches differ in no more bits than the sets do."""
    cells = np.bincount(((members >> np.uint64(5)) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits((cells & 1).astype(np.uint8), bitorder="little").view(np.int64)


def sketch_words(n: int) -> int:
    """Words of a sketch with at least two bits for each of ``n`` members: a power of two times the shortest."""
    return SKETCH_WORDS << max(0, (max(1, 2 * n) - 1).bit_length() - (64 * SKETCH_WORDS - 1).bit_length())


_DIGEST = {"n_shingles": T.LongType(), "vertex": T.LongType(), "sketch": T.ArrayType(T.LongType())}


@F.arrow_udf(T.StructType([T.StructField(name, kind) for name, kind in _DIGEST.items()]))
def _digest(text: pa.Array) -> pa.Array:
    rows = [(len(s), _vertex(s), bit_sketch(s, sketch_words(len(s)))) if len(s) else (0, None, None) for s in shingle_sets(text)]
    columns = zip(*rows) if rows else ([], [], [])
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(_DIGEST))


@F.arrow_udf(T.StructType([T.StructField("vertex", T.LongType()), T.StructField("members", T.ArrayType(T.LongType()))]))
def _members(text: pa.Array) -> pa.Array:
    sets = list(shingle_sets(text))
    offsets = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
    values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
    vertices = pa.array([_vertex(s) if len(s) else None for s in sets], pa.int64())
    return pa.StructArray.from_arrays([vertices, pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], names=["vertex", "members"])


def most_apart(total_size: int) -> int:
    """The largest symmetric difference of two linked sets with ``total_size`` members together."""
    return (100 - SIMILARITY_PCT) * total_size // (100 + SIMILARITY_PCT)


def size_bands(limit: int) -> list[int]:
    """Lower bounds of the size bands up to ``limit``; linked sizes lie in one band or two neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= limit:
        bounds.append(max(bounds[-1] + 1, -(-100 * bounds[-1] // SIMILARITY_PCT)))
    return bounds


def part_keys(members: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Keys under which a set meets every set that may link to it.

    A pair meets in the band of its larger set. Each band has ``D + 1 + spare``
    parts, so linked sets agree in more than ``spare`` of them. Only if a set has
    more empty parts than that could the agreement be all in empty parts (then
    the other set has as many); such sets are divided again by another hash.
    """
    n = len(members)
    band = int(np.searchsorted(bounds, n, side="right")) - 1
    bands = [band] + [band + 1] * (100 * n >= SIMILARITY_PCT * bounds[band + 1])
    found = []
    for t in bands:
        apart = most_apart(2 * (bounds[t + 1] - 1))
        spare = -(-12 * (apart + 1) // 100) if apart else 0
        parts = apart + 1 + spare
        for level in range(_LEVELS):
            h = np.sort(mix(members ^ np.uint64(level))) if level else members
            of_part = ((h >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            ends = np.searchsorted(of_part, np.arange(parts + 1, dtype=np.uint64))
            folded = np.zeros(n + 1, dtype=np.uint64)
            np.bitwise_xor.accumulate(mix(h + np.uint64(3)), out=folded[1:])
            parity = folded[ends[1:]] ^ folded[ends[:-1]]
            place = mix(np.arange(parts, dtype=np.uint64) + np.uint64((t << 40) + (level << 32) + (1 << 60)))
            filled = ends[1:] > ends[:-1]
            enough = parts - int(filled.sum()) <= spare
            found.append(mix(parity ^ place)[filled if enough or level < _LEVELS - 1 else slice(None)])
            if enough:
                break
    return np.concatenate(found)


def _deal_keys(buckets: int, bounds: list[int]):
    """Part keys of whole batches, one row for each bucket that gets some.

    A bucket has about as many keys whatever the corpus, so 32 bits tell them
    apart well enough within it.
    """

    def dealt(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys = [part_keys(s, bounds) for s in sets.values()]
        owners = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(k) for k in keys])
        keys = np.concatenate(keys)
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        vertices, rows = np.array(list(sets), np.int64), []
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[b] : cuts[b + 1]]
            present, local = np.unique(owners[own], return_inverse=True)
            rows.append((b, keys[own].astype(np.uint32).tobytes(), local.astype(np.uint32).tobytes(), vertices[present].tobytes()))
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "keys", "owners", "vertices"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            for s in shingle_sets(batch.column(0)):
                if len(s) and (v := _vertex(s)) not in sets:
                    sets[v] = s
                    held += len(s)
                if held > KEYS_PER_TASK:
                    yield dealt(sets)
                    sets, held = {}, 0
        if sets:
            yield dealt(sets)

    return run


def _groups(table: pa.Table) -> pa.Table:
    """The distinct groups of vertices that share a key, each in ascending order."""
    rows = table.to_pylist()
    key = np.concatenate([np.frombuffer(r["keys"], np.uint32) for r in rows])
    vertex = np.concatenate([np.frombuffer(r["vertices"], np.int64)[np.frombuffer(r["owners"], np.uint32)] for r in rows])
    del rows
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    key, vertex = key[order], vertex[order]
    order = np.lexsort((vertex, key))
    key, vertex = key[order], vertex[order]
    new = np.append(True, (key[1:] != key[:-1]) | (vertex[1:] != vertex[:-1]))[: len(key)]  # a set may come from several tasks
    key, vertex = key[new], vertex[new]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    found = {g.tobytes(): g for g in np.split(vertex, starts[1:]) if len(g) > 1}
    return pa.table({"members": pa.array(list(found.values()), pa.list_(pa.int64()))})


def _allowed(apart, total_size):
    """Whether sets that differ in at least ``apart`` members may link (numbers, arrays or columns)."""
    return apart * (100 + SIMILARITY_PCT) <= (100 - SIMILARITY_PCT) * total_size


_TILE = ("group", "row", "column")
_PAIR = ("a", "b", "of_a", "of_b", "apart")


def _open_pairs(likeliest: bool):
    """Pairs of a tile that lie in different components and whose sizes and sketches allow a link.

    With ``likeliest``, of any two components only the pair that differs least.
    """

    def thinned(pairs: np.ndarray) -> np.ndarray:
        if likeliest and len(pairs):
            one, other = np.minimum(pairs[:, 2], pairs[:, 3]), np.maximum(pairs[:, 2], pairs[:, 3])
            pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0], pairs[:, 4], other, one))]
            one, other = np.minimum(pairs[:, 2], pairs[:, 3]), np.maximum(pairs[:, 2], pairs[:, 3])
            pairs = pairs[np.append(True, (one[1:] != one[:-1]) | (other[1:] != other[:-1]))]
        return pairs

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in (*_TILE, "vertex")]).combine_chunks()
        group, row, column, block, vertices, labels, sizes = (
            table[name].to_numpy() for name in (*_TILE, "block", "vertex", "component", "n_shingles")
        )
        sketch = table["sketch"].chunk(0)
        words, at = sketch.flatten().to_numpy().view(np.uint64), sketch.offsets.to_numpy() - sketch.offsets[0].as_py()
        new = (group[1:] != group[:-1]) | (row[1:] != row[:-1]) | (column[1:] != column[:-1])
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(group)]
        found = np.zeros((0, len(_PAIR)), np.int64)
        for first, end in zip(cuts[:-1], cuts[1:]):
            own = np.arange(first, end)
            width = int(np.diff(at[first : end + 1]).min())  # a longer sketch folds onto a shorter one
            bits = np.stack([np.bitwise_xor.reduce(words[at[k] : at[k + 1]].reshape(-1, width)) for k in own.tolist()])
            left, right = np.flatnonzero(block[own] == row[first]), np.flatnonzero(block[own] == column[first])
            vertex, label, size = vertices[own], labels[own], sizes[own]
            step = max(1, (1 << 20) // max(1, len(right) * width))
            for k in range(0, len(left), step):
                i = left[k : k + step]
                near = (label[i, None] != label[right]) & ((vertex[i, None] < vertex[right]) | (row[first] != column[first]))
                if near.any():
                    apart = np.bitwise_count(bits[i, None] ^ bits[None, right]).sum(axis=2, dtype=np.int64)
                    x, y = np.nonzero(near & _allowed(apart, size[i, None] + size[right]))
                    pairs = np.stack([vertex[i[x]], vertex[right[y]], label[i[x]], label[right[y]], apart[x, y]], axis=1)
                    found = thinned(np.concatenate([found, pairs]))
        found = np.unique(found, axis=0)
        return pa.table({name: found[:, k] for k, name in enumerate(_PAIR)})

    return compare


def _tiles(members: DataFrame, vertices: DataFrame, parts: DataFrame) -> DataFrame:
    """The members of groups with several components, once for every tile they are compared in."""
    known = vertices.select("vertex", F.size("sketch").alias("words")).join(parts, "vertex", "left")
    labelled = members.join(known, "vertex").withColumn("component", F.coalesce("component", "vertex"))
    several = labelled.groupBy("group").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.sum("words").alias("words"))
    several = settled(several.where("one < other").select("group", F.ceil(F.col("words") / TILE_WORDS).cast("int").alias("blocks")))
    placed = labelled.drop("words").join(small_side(several), "group").withColumn("block", F.pmod(F.xxhash64("vertex"), "blocks").cast("int"))
    tiled = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiled = tiled.select("group", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "block", "vertex", "component")
    return tiled.join(vertices.select("vertex", "n_shingles", "sketch"), "vertex")


def _possible(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """The ``pairs`` whose sizes and sketches allow a link.

    Sizes that do have sketches of one length, or of which one is twice as long
    and folds onto the other.
    """
    side = lambda s: vertices.select(F.col("vertex").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"of_{s}"))
    length = F.least(F.size("of_a"), F.size("of_b"))
    halves = lambda x: F.zip_with(F.slice(x, F.lit(1), length), F.slice(x, length + 1, length), lambda p, q: p.bitwiseXOR(q))
    folded = lambda x: F.when(F.size(x) > length, halves(x)).otherwise(F.col(x))
    apart = F.aggregate(F.zip_with(folded("of_a"), folded("of_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    apart = F.greatest(apart, F.abs(F.col("n_a") - F.col("n_b")))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_allowed(apart, F.col("n_a") + F.col("n_b"))).select("a", "b")


# Spark would run a deterministic function twice, once for the filter on its result.
_members_once = _members.asNondeterministic()


def _links(pairs: DataFrame, docs: DataFrame, vertices: DataFrame) -> DataFrame:
    """The ``pairs`` whose whole sets are similar enough. ``docs`` has ``id`` and ``text``."""
    pairs = settled(pairs)
    if pairs.isEmpty():
        return pairs
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    holders = settled(vertices.join(wanted, "vertex").select("vertex", "holder"))
    sets = (
        docs.join(small_side(holders), F.col("id").eqNullSafe(F.col("holder.id")) & (F.xxhash64("text") == F.col("holder.content")))
        .select(F.col("vertex").alias("wanted"), _members_once(F.col("text")).alias("m"))
        .where("m.vertex = wanted")
        .select("m.*")
    )
    sets = settled(sets.dropDuplicates(["vertex"]))
    a = sets.select(F.col("vertex").alias("a"), F.col("members").alias("of_a"))
    b = sets.select(F.col("vertex").alias("b"), F.col("members").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return settled(pairs.join(a, "a").join(b, "b").where(100 * common >= SIMILARITY_PCT * union).select("a", "b"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the least id among the documents reachable by links,
    itself included. Documents without words (or text) link with nothing. A
    repeated row is a copy like any other; null ids are never a component's
    name unless all of its ids are null. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    digest = settled(docs.select("id", F.xxhash64("text").alias("content"), _digest("text").alias("d")).select("id", "content", "d.*"))
    total, longest = digest.agg(F.sum("n_shingles"), F.max("n_shingles")).first()
    vertices = digest.where("vertex is not null").groupBy("vertex")
    vertices = settled(vertices.agg(F.max(F.struct("id", "content")).alias("holder"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))

    keys = docs.select("text").mapInArrow(_deal_keys(-(-(total or 1) // KEYS_PER_TASK), size_bands(2 * (longest or 1))), _KEYS)
    groups = settled(keys.groupBy("bucket").applyInArrow(_groups, "members array<long>"))
    first = groups.select(F.col("members")[0].alias("a"), F.explode(F.slice("members", 2, F.size("members"))).alias("b")).distinct()
    parts = settled(connected_components(_links(_possible(first, vertices), docs, vertices)))

    # In groups of three and more, members other than the least may link to each other. The
    # likeliest pair of any two components goes first: what it joins needs no more comparison.
    members = groups.where("size(members) > 2").select(F.xxhash64("members").alias("group"), F.explode("members").alias("vertex"))
    for likeliest in (True, False):
        tiles = _tiles(members, vertices, parts)
        tasks = 1 + (tiles.agg(F.sum(F.size("sketch"))).first()[0] or 0) // WORDS_PER_TASK
        task = F.pmod(F.xxhash64(*_TILE), F.lit(tasks)).alias("task")
        pairs = tiles.groupBy(task).applyInArrow(_open_pairs(likeliest), "a long, b long, of_a long, of_b long, apart long")
        if likeliest:
            two = (F.least("of_a", "of_b").alias("one"), F.greatest("of_a", "of_b").alias("other"))
            pairs = pairs.groupBy(*two).agg(F.min(F.struct("apart", "a", "b")).alias("pair")).select("pair.*")
        more = _links(pairs.select("a", "b").distinct(), docs, vertices)
        if more.isEmpty() and not likeliest:
            break
        known = parts.select(F.col("vertex").alias("a"), F.col("component").alias("b"))
        parts = settled(connected_components(known.unionByName(more)))

    whole = digest.drop("content", "sketch").join(parts, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    whole = settled(whole)
    names = whole.where("component is not null").groupBy("component").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    names = names.where("n > 1").select("component", "least")
    return whole.join(names, "component", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )
