"""Corpus language model against a dictionary version.  All texts are made up for the test."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import language_model
from tidewater.llm.language_model import GROWTH, STRENGTH


def plain(rows, order):
    """Score and base score of each text, word by word, from counts in dictionaries."""
    tokens = {i: ["<s>", *(text or "").lower().split(), "</s>"] for i, text, _ in rows}
    counts = Counter(tuple(tokens[i][k - n + 1:k + 1]) for i, _, held_out in rows if not held_out
                     for n in range(1, order + 1) for k in range(n - 1, len(tokens[i])))
    words = {g: c for g, c in counts.items() if len(g) == 1 and g != ("<s>",)}
    total = sum(words.values())

    def chance(history, word):
        if not history:
            return (counts[word,] + 1) / (total + len(words) + 1)
        h = counts[history]
        novel = STRENGTH * max(h, 1) ** GROWTH
        return (counts[(*history, word)] + novel * chance(history[1:], word)) / (h + novel)

    return {i: (sum(math.log10(chance(tuple(t[max(0, k - order + 1):k]), t[k])) for k in range(1, len(t))),
                sum(math.log10(chance((), w)) for w in t[1:]), total) for i, t in tokens.items()}


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_dictionary_model(spark, order):
    draw = random.Random(order)
    rows = [(i, " ".join(draw.choices("the a Cat dog sat ran on mat and then".split(), range(10, 0, -1), k=draw.randrange(30))), i % 7 == 2) for i in range(300)]
    rows += [(1000, None, False), (1001, "", True), (1002, "never seen words", True), (1003, "cat " * 4000, False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5, "doc_id")
    got = {r["id"]: r for r in language_model.score_texts(frame, F.col("held_out"), order).collect()}
    for i, (score, base, total) in plain(rows, order).items():
        assert got[i]["score"] == pytest.approx(score) and got[i]["base_score"] == pytest.approx(base) and got[i]["train_tokens"] == total


def test_empty_table_has_no_scores(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
