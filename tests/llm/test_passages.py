"""Repeated passages against a plain version.  All texts are made up for the test."""

import random

from tidewater.llm import passages


def plain(rows, n):
    """Kept words by row: a word goes if a window that holds it starts in a row with a smaller id."""
    words = [(i, (text or "").split()) for i, text in rows]
    least = {}
    for i, w in words:
        for k in range(len(w) - n + 1):
            key = tuple(w[k:k + n])
            least[key] = min(least.get(key, i), i)
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - n + 1) if least[tuple(w[k:k + n])] < i for j in range(k, k + n)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def test_passages_go_where_a_smaller_document_has_them(spark):
    draw = random.Random(5)
    prose = lambda n: [draw.choice("ab cd ef gh ij kl mn op Qr ST".split()) + str(draw.randrange(40)) for _ in range(n)]
    shared, longer = prose(50), prose(130)
    rows = [(9, shared), (4, prose(7) + shared + prose(3)), (5, prose(30) + shared[:49]), (6, longer), (7, prose(11) + longer[20:101] + prose(20)),
            (8, longer[60:] + longer[:70]), (3, longer[:90] + ["other"] + longer[91:]), (2, prose(3000) + longer), (10, shared), (11, shared[:49]), (12, shared[:49]),
            (13, shared + shared)]
    rows += [(20 + i, shared[draw.randrange(9):] + prose(draw.randrange(9)) + longer[draw.randrange(80):]) for i in range(40)]
    rows = [(i, " \n".join(w)) for i, w in rows] + [(14, None), (15, ""), (16, " \t ")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, text_key string, starts int")
    got = sorted(tuple(r) for r in passages.drop_repeated_passages(frame).collect())
    assert got == plain(rows, 50)
    got = sorted(tuple(r) for r in passages.drop_repeated_passages(frame, 7).collect())
    assert got == plain(rows, 7)


def test_unknown_ids_come_last_and_rows_do_not_remove_themselves(spark):
    text = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(None, text), (3, text), (3, text), (None, text + " end")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 99, r["n_removed"]) for r in passages.drop_repeated_passages(frame).collect())
    assert got == [(3, 0), (3, 0), (99, 60), (99, 60)]
    assert passages.drop_repeated_passages(frame.limit(0)).count() == 0
