"""Large groups of texts that share a long part: compared in tiles, without output for pairs that cannot link."""

import random

import pyarrow as pa
import pytest

from logpulse.llm import shingle_join


def text(rng, words):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def exact_components(texts):
    sets = {}
    for k, t in texts.items():
        words = t.lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    name = {k: k for k in texts}
    find = lambda k: k if name[k] == k else find(name[k])
    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, other = sorted((find(a), find(b)))
                name[other] = one
    return {k: find(k) for k in texts}


@pytest.mark.parametrize("tile_words", [1 << 17, 100])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, tile_words):
    monkeypatch.setattr(shingle_join, "TILE_WORDS", tile_words)
    monkeypatch.setattr(shingle_join, "WORDS_PER_TASK", 20 * tile_words)
    rng = random.Random(8)
    common = text(rng, 150)
    texts = {k: f"{common} {text(rng, rng.choice([12, 16, 20, 24, 90]))}" for k in range(60)}
    for k in range(60, 120):  # chains: each differs a little from the one before
        words = texts[k - 1 if k % 6 else k - 60].split()
        words[rng.randrange(len(words))] = "edited"
        texts[k] = " ".join(words[: len(words) - rng.randrange(3)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()}
    assert got == exact_components(texts)


def test_no_pairs_for_long_texts_that_only_share_a_part():
    rng = random.Random(9)
    common = text(rng, 1000)
    sets = list(shingle_join.shingle_sets(pa.array([f"{common} {text(rng, 700)}" for _ in range(1500)])))
    words = shingle_join.sketch_words(len(sets[0]))
    zeros = [0] * len(sets)
    tile = {name: pa.array(zeros, pa.int64()) for name in ("group", "row", "column", "block")} | {
        "vertex": range(len(sets)), "component": range(len(sets)), "n_shingles": [len(s) for s in sets],
        "sketch": pa.array([shingle_join.bit_sketch(s, words) for s in sets], pa.list_(pa.int64())),
    }
    assert shingle_join._open_pairs(False)(pa.table(tile)).num_rows == 0
