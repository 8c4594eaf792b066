"""Repeated lines against all pairs of lines.  All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from tidewater.llm import line_duplicates


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _near(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < line_duplicates.MIN_CHARACTERS:
        return False
    words = a.split(" "), b.split(" ")
    return _edits(a, b) <= 1 or _edits(*words) <= min(map(len, words)) // line_duplicates.WORDS_PER_EDIT


def test_lines_kept_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    lines = []
    for size in (3, 9, 20, 35, 50):
        base = draw.choices(words, k=size)
        # A passage that many lines hold, with one word exchanged in each, beside lines that only share its beginning.
        for _ in range(22):
            near = list(base)
            near[draw.randrange(size)] = draw.choice(words)
            lines += [" ".join(near), " ".join(base[:size // 2] + draw.choices(words, k=size - size // 2))]
        text = " ".join(base)
        lines += [text, text[:7] + text[8:], text[:5] + "x" + text[5:]]
    draw.shuffle(lines)
    root = list(range(len(lines)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(lines)):
        for j in range(i):
            if _near(lines[i], lines[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_duplicates.drop_repeated_lines(documents).collect()}
    assert got == {i: line if find(i) == i else "" for i, line in enumerate(lines)}


def test_lines_that_only_share_common_phrases_never_meet(spark):
    draw = random.Random(5)
    phrases = ["one of the", "at the end", "in order to", "as well as"]
    lines = [" ".join(draw.choice(phrases) if i % 2 else f"{draw.randrange(10**9):09}" for i in range(24)) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    assert line_duplicates._buckets(frame, 1).groupBy("bucket").agg(F.count_distinct("node").alias("n")).where("n > 1").count() == 0


def test_words_are_split_as_in_the_comparison(spark):
    lines = ["plain words of a line", " two  spaces\tand a tab ", "\u4e2d\u6587 text\u3002", "caf\u00e9 \u0e44\u0e17\u0e22 \U0001f600 x", "\u4e2d", " x"]
    frame = spark.createDataFrame(list(enumerate(lines)), "at long, line string")
    got = [r[0] for r in frame.orderBy("at").select(line_duplicates._words("line")).collect()]
    assert got == [["plain", "words", "of", "a", "line"], ["", "two", "", "spaces", "and", "a", "tab", ""], ["\u4e2d", "\u6587", "text\u3002", ""],
                   ["caf\u00e9", "\u0e44", "\u0e17", "\u0e22", "\U0001f600", "x"], ["\u4e2d", ""], ["", "x"]]


def test_lines_meet_in_spark_operations_alone(spark):
    frame = spark.createDataFrame([(1, "a line that is long enough to be compared")], "node long, line string")
    plan = line_duplicates._buckets(frame, 1)._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan
