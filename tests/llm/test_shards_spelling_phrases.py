"""Balanced shards, spelling variants and phrase collocations against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import pytest

from logpulse.llm import balanced_shards, queries
from logpulse.llm.collocations import collocations
from logpulse.llm.spelling import count_words, spelling_variants


# ------------------------------------------------------------------ shards
def placed(spark, rows, shards, **options):
    df = spark.createDataFrame(rows, "id long, size long, text string, shard_ string")
    return balanced_shards.into_shards(df, shards, size="size", group="text", **options).collect()


def check_slots(rows):
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_shards_are_equal_up_to_one_row_even_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(1, 90), "the same notice" if i % 3 == 0 else f"text {i}", None) for i in range(4000)]
    rows += [(None, 8, None, "x")] * 50 + [(7, 3000, "a long one", None)]  # repeated rows, nulls, one very long text
    out = placed(spark, rows, 7)
    sizes = Counter()
    for r in out:
        sizes[r["shard"]] += r["size"]
    ideal = sum(r[1] for r in rows) / 7
    assert sorted(map(str, (tuple(r)[:4] for r in out))) == sorted(map(str, rows))
    assert len(sizes) == 7 and all(abs(n - ideal) <= 3000 for n in sizes.values())
    assert sorted(abs(n - ideal) for n in sizes.values())[4] <= 91
    check_slots(out)


def test_copies_stand_together(spark):
    rows = [(i, 10, f"text {i % 100}", None) for i in range(1000)]
    out = sorted(placed(spark, rows, 4), key=lambda r: (r["shard"], r["slot"]))
    texts = [r["text"] for r in out]
    assert sum(a != b for a, b in zip(texts, texts[1:])) == 99


def test_few_rows_and_none(spark):
    assert placed(spark, [], 4) == []
    out = placed(spark, [(1, 5, "a", None), (2, 5, "b", None)], 4)
    assert len(out) == 2 and all(0 <= r["shard"] < 4 for r in out)
    check_slots(out)


def test_written_shards_are_read_back_whole(spark, tmp_path):
    df = spark.range(500).selectExpr("id", "id % 7 + 1 AS size", "cast(id % 50 AS string) AS text")
    balanced_shards.write_shards(balanced_shards.into_shards(df, 3, "size", "text"), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.groupBy("shard").count().count() == 3 and back.select("id").distinct().count() == 500


def test_document_shards(spark, data_root):
    rows = queries.training_shards(spark, str(data_root / "sf0.001")).collect()
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len(t.encode()) + 8 for k, t in docs.items()}
    assert {r["law"] for r in rows} == {"bytes"} and {r["shard"] for r in rows} <= set(range(24))
    check_slots(rows)


# ------------------------------------------------------------------ spelling
def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = [b[:i] + b[i + 1 :] for i in range(len(b))]
    if len(a) < len(b):
        return a in cut
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def expected_variants(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(3, 9))) for _ in range(700)}
    words |= {"x" * k for k in range(3, 40)} | {"𝔘nicode", "𝔘nicodes", "unicode"}
    counts = {w: rng.choice([3, 3, 4, 6, 12, 25, 99]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(df).collect()} == expected_variants(counts)


def test_ways_lead_to_the_last_form(spark):
    rows = [("colour", 3), ("colours", 6), ("colors", 12), ("colorse", 24), ("colorset", 48)]
    out = {r["word"]: r for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert {r["root"] for r in out.values()} == {"colorset"}
    assert out["colorset"]["form"] is None and out["colour"]["form"] == "colours"


def test_only_long_and_frequent_words_count(spark):
    words = [("house",)] * 3 + [("tree",)] * 9 + [("horse",)] * 2 + [(None,)] * 5
    assert [tuple(r) for r in count_words(spark.createDataFrame(words, "word string")).collect()] == [("house", 3)]
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


# ------------------------------------------------------------------ phrases
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_phrases(docs, top, least):
    count, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = set()
    for lang, n in count.items():
        frequent = {p: a for p, a in n.items() if a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= n[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return rows


def test_phrases_equal_counting_all(spark):
    rng = random.Random(3)
    words = ["the", "The", "new", "york", "times", "of", "a\x00b", "größe", " x", "z"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(n))
    docs = [(rng.choice(["en", "de", None, "und"]), text(rng.randint(0, 60))) for _ in range(300)]
    docs += [("en", "in spite of all that " * 400), ("fr", None), ("fr", ""), ("en", " , .")] + [("fr", "tout à coup")] * 12
    df = spark.createDataFrame([(t, 1, lang) for lang, t in docs], "text string, phrase int, lang string")
    out = {tuple(r) for r in collocations(df, top=40, min_count=10).collect()}
    assert out == expected_phrases(docs, 40, 10) and len(out) > 80


def test_phrases_of_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
