"""Token counts and piece encoding against brute force and the SentencePiece library."""

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from logpulse.llm.piece_codec import decoded, encoded
from logpulse.llm.token_counts import count_pieces, piece_trie, token_count
from logpulse.llm.vocabulary import Vocabulary

TEXTS = [
    "", " ", "a  ", "Hello  world\nfoo\tbar 日本🦄  日本\n\n   x", "a\x00b", "aaaaaaaaaaaaaaaa " * 3, "x" * 500, "   " * 20 + "y", None, "été çà ü",
    "The quick brown fox jumps over the lazy dog. " * 30, "the  the   the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_ids_equal_the_library_and_decode_to_the_text(spark, data_root, vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string").unionByName(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("text")
    )
    ids = docs.select("text", encoded(F.col("text"), vocabulary).alias("ids"))
    for r in ids.select("text", "ids", decoded(F.col("ids"), vocabulary).alias("back")).collect():
        assert r.back == r.text
        assert r.ids == (None if r.text is None else library.encode(r.text))


def test_word_start_mark_in_a_text_survives(spark, vocabulary):
    docs = spark.createDataFrame([("a ▁b▁",)], "text string")
    (row,) = docs.select(decoded(encoded(F.col("text"), vocabulary), vocabulary).alias("back")).collect()
    assert row.back == "a ▁b▁"


def test_counts_are_those_of_the_best_division(spark, vocabulary):
    scores = {"a": -3.0, "b": -3.0, "ab": -4.0, "abc": -9.0, "c": -2.5, "bc": -4.5, " ": -1.0, " a": -2.0}

    def best(word):  # every division
        found = [(-50.0 + s, n + len(word[0].encode())) for s, n in [best(word[1:])]] if word and word[0] not in scores else []
        found += [(scores[word[:k]] + s, n + 1) for k in range(1, len(word) + 1) if word[:k] in scores for s, n in [best(word[k:])]]
        return max(found) if word else (0.0, 0)

    words = [" abc", " ab", "abcabc", "", "é", " aéb", "ccc", "abcab"]
    assert count_pieces(words, piece_trie(scores), -50.0) == {w: best(w)[1] for w in words}
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string").select("text", token_count(F.col("text"), vocabulary).alias("n")).collect()
    assert all((r.n == 0) == (not r.text) for r in rows)
