"""Short, unspaced and common test items, and the alignment against a plain one. All texts are made up for the tests."""

import random

import numpy as np

from logpulse.llm import decontaminate


def found(spark, docs, items):
    rows = decontaminate.find_test_items(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    )
    return {(r.doc_id, r.item_id) for r in rows.collect()}


def test_short_items_must_stand_whole_and_unspaced_scripts_are_split(spark):
    items = {
        1: "What is the capital of France?", 2: "フランスの首都はどこですか。", 3: "in the end",
        4: "水は標準気圧のもとで摂氏百度になると沸騰して水蒸気へ変わります", 5: "ประเทศไทยมีเมืองหลวงชื่อกรุงเทพ",
    }
    docs = {
        1: "Quiz: what is the capital of france - Paris", 2: "what is the capital of Spain, in the end", 3: "問題：フランスの首都はどこですか。答えはパリ",
        4: "駅はどこですか。", 5: "実験では水は標準気圧のもとで摂氏百度になれば沸騰して水蒸気へ変わりますと書く", 6: "油は高温になると煙を出して黒く変わります",
        7: "คำถาม ประเทศไทยมีเมืองหลวงชื่อกรุงเทพ ใช่ไหม", 8: None, 9: "",
    }
    assert found(spark, docs, items) == {(1, 1), (3, 2), (5, 4), (7, 5)}


def test_items_with_a_common_beginning_keep_rare_seeds(spark):
    rng = random.Random(5)
    opening = "choose the one best answer to the question that follows here".split()
    own = {k: [f"w{rng.randrange(10**6)}" for _ in range(20)] for k in range(60)}
    items = {k: " ".join(opening + words) for k, words in own.items()}
    known = decontaminate._Items(list(items.values()))
    # Of the nine n-grams in the opening at most one in each stretch stays; all of an item's own do.
    assert len(known.grams) <= 60 * (3 + 20)
    docs = {k: " ".join(words) for k, words in own.items()} | {100: " ".join(opening)}
    assert found(spark, docs, items) == {(k, k) for k in own}


def plain_alignment(a, b):
    score = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            pair = decontaminate.MATCH if a[i - 1] == b[j - 1] else decontaminate.MISMATCH
            score[i, j] = max(0, score[i - 1, j - 1] + pair, score[i - 1, j] + decontaminate.GAP, score[i, j - 1] + decontaminate.GAP)
    return score.max()


def test_alignment_equals_the_plain_one():
    rng = np.random.default_rng(9)
    items, passages = rng.integers(1, 5, (200, 12)).astype(np.uint64), rng.integers(1, 5, (200, 17)).astype(np.uint64)
    assert decontaminate.align(items, passages).tolist() == [plain_alignment(a, b) for a, b in zip(items, passages)]
