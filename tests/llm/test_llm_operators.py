"""Corpus operators against plain versions over small rows, odd ones included.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from tidewater.llm import (chat, contamination, language_model, line_duplicates, near_duplicates, page_text, quality_rules, recurrent,
                           secrets, tokens, toxicity)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ra", "tu", "ves") for b in ("n", "rt", "sel", "dor", "ph", "qui", "zem", "bol")]
BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
DOCS = "doc_id long, text string, lang string, id long, node string"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    rows = [(1, base), (2, base), (3, base.replace(base.split()[60], "changed", 1)), (4, prose(2, 120)), (5, ""), (6, None),
            (7, "two words"), (8, "Two  words"), (None, base), (4, prose(2, 120)), (9, prose(3, 4000))]
    return spark.createDataFrame([(i, t, "en", 0, "x") for i, t in rows], DOCS)


def test_near_duplicates_share_the_smallest_id(docs):
    found = {(r["id"], r["n_shingles"]): r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[k] for k in ((1, 116), (2, 116), (None, 116), (4, 116), (5, 0), (6, 0), (7, 1), (8, 1))] == [1, 1, 1, 4, 5, 6, 7, 7]
    kept = [r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == [1, 4, 5, 6, 7, 9]


def test_likely_similarity_is_close_to_the_truth():
    draw = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = draw[:2000], draw[500:2500]
    got = near_duplicates.likely_similarity(near_duplicates.registers(a)[None], near_duplicates.registers(b)[None], np.array([2000.0]), np.array([2000.0]))
    assert abs(got[0] - 0.6) < 0.12


def test_lines_stay_where_they_first_occur(spark):
    line, other = "this line is repeated on page 1", "this line is about something else"
    rows = [(1, f"{line}\nshort\n{other}"), (2, f"{line[:-1]}2\nshort"), (3, f"own words of this document here\n{other}"), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = dict(line_duplicates.drop_repeated_lines(frame).collect())
    assert got == {1: rows[0][1], 2: "", 3: "own words of this document here", 4: None, 5: ""}


def test_only_near_copies_of_one_text_are_spared(spark):
    passage, lines = prose(41, 60), [prose(i, 12) for i in range(50, 70)]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines, "one line of its own"])), (3, f"{prose(42, 80)}\n{passage}"), (4, f"{passage}\nshort end")]
    got = dict(line_duplicates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), spared_similarity=0.9).collect())
    assert got == dict(rows) | {4: "short end"}


def test_short_lines_repeat_only_if_equal(spark):
    frame = spark.createDataFrame([(1, "Read more\n\nPage 1"), (2, "Read more\n\nPage 2")], "doc_id long, text string")
    assert dict(line_duplicates.drop_repeated_lines(frame).collect()) == {1: "Read more\n\nPage 1", 2: "\nPage 2"}


def test_allowed_edits_grow_with_the_line(spark):
    words = prose(31, 100).replace("\n", " ").split()
    edited = list(words)
    for at in (3, 40, 77):
        edited[at] = "exchanged"
    third = words[:50] + ["different"] * 50
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate((words, edited, third))], "doc_id long, text string")
    got = dict(line_duplicates.drop_repeated_lines(frame).collect())
    assert got == {0: " ".join(words), 1: "", 2: " ".join(third)}


def test_encoding_equals_the_library_and_decodes_back(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", None, "a  b\n\nc ", "é　x  y", "end<|endoftext|> of", "it's 12 o'clock\x1c\x85!", "😀 " * 50, prose(4, 3000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in tokens.decode(tokens.encode(frame)).collect():
        text = texts[row["id"]] or ""
        assert (row["token_ids"], row["text"]) == (library.encode(text, add_special_tokens=False).ids, text)


def test_language_model_base_scores_and_unseen_texts(spark):
    from pyspark.sql import functions as F
    frame = spark.createDataFrame([(1, "a b a"), (2, "A c"), (3, None), (9, "b zz")], "doc_id long, text string")
    got = {r["id"]: r for r in language_model.score_texts(frame, F.col("doc_id") == 9).collect()}
    # Training tokens: a three times, b, c, and three ends.
    assert (got[9]["n_tokens"], got[9]["n_known"], got[9]["train_tokens"]) == (3, 2, 8)
    assert got[9]["base_score"] == pytest.approx(np.log10(2 / 13) + np.log10(1 / 13) + np.log10(4 / 13))
    assert got[3]["n_tokens"] == 1 and got[1]["score"] > got[1]["base_score"]


def test_language_model_uses_two_words_of_context(spark):
    from pyspark.sql import functions as F
    rows = [(i, "one then here" if i % 2 else "two then there") for i in range(20)] + [(20, "one then here"), (21, "one then there")]
    scores = {r["id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 20).collect()}
    assert scores[20] > scores[21] + 0.2


def test_leaks_survive_exchanged_words(spark):
    item = prose(5, 30).split()
    changed = [*item[:12], "other", *item[13:]]
    rows = [(1, " ".join([*prose(6, 40).split(), *changed])), (2, prose(7, 90)), (3, None), (4, ""), (5, "few words")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (None, "short")], "item_id long, text string")
    got = contamination.find_leaks(frame, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["equal_words"]) for r in got] == [(1, 7, 40, 29)]
    assert sorted(r["doc_id"] for r in contamination.drop_leaked(frame, benchmark).collect()) == [2, 3, 4, 5]


def test_quality_counts_and_verdicts(docs, spark):
    assert quality_rules.repeated_lines(b"a\n \na\n\nb") == 1
    assert quality_rules.repeated_words(np.array([1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 5], np.uint64)) == 10
    kept = [r["doc_id"] for r in quality_rules.keep_good_documents(docs).collect()]
    assert not {5, 6, 7, 8} & set(kept) and {1, 4, 9} <= set(kept)


def test_page_text_is_the_article():
    page = """<body><div class="cookie-notice"><p>We use cookies</p></div><nav><a href=x>Home</a></nav><div id=content><h1>A &amp; B</h1>
        <p>Some <b>bold</b>ly&nbsp; written<br>text.<p>More text.</div><div class=comments><p>First!</p></div><script>"</p>"</script></body>"""
    assert page_text.main_text(page) == "A & B\n\nSome boldly written text.\n\nMore text."
    assert [page_text.main_text(x) for x in (None, "", "<p>", "plain", "<b")] == ["", "", "", "plain", "<b"]


def test_labels_count_as_whole_names_and_never_hide_most_of_a_page():
    text = f"<p>{prose(5, 40)}</p><p>{prose(6, 40)}</p>"
    for label in ("content has-sidebar", "layout no-sidebar", "widget"):
        assert page_text.main_text(f'<div class="{label}">{text}</div><div class="site-footer">Imprint</div>') == f"{prose(5, 40)}\n\n{prose(6, 40)}"


def test_short_keys_and_keys_of_letters_are_random(spark):
    # The keys are drawn for this test.
    draw = random.Random(8)
    keys = ["".join(draw.choice(letters) for _ in range(n)) for letters, n in
            ((BASE62, 16), (BASE62, 19), (BASE62[:52], 20), (BASE62[:52], 32))]
    rows = [(i, f"{prose(i, 300)} {key} {prose(i, 9)}") for i, key in enumerate(keys)]
    rows += [(i, prose(i, 3000)) for i in range(4, 30)]
    got = [r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r["spans"]]
    assert {r["id"]: [rows[r["id"]][1][s["start"]:s["end"]] for s in r["spans"]] for r in got} == {i: [key] for i, key in enumerate(keys)}


def test_secrets_by_form_and_by_model(spark):
    # Invented keys, drawn with fixed seeds.
    drawn = lambda seed, letters: "".join(random.Random(seed).choices(letters, k=40))
    made_up = drawn(3, "abcdefghijkmnpqrstuvwxyz23456789")
    known = [f"token = {drawn(i, '0123456789abcdef')}" for i in range(200)]
    rows = [*enumerate(known), (900, f"see {made_up} here"), (901, prose(8, 40000) + " 15 2024 7 1999" * 500), (902, None), (903, "password: abc")]
    got = {r["id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in
           secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == [("assign", 0, 48), ("hex", 8, 48)] and got[900] == [("random", 4, 44)]
    assert not (got[901] or got[902] or got[903])


def test_only_whole_conversations_are_rendered(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
            (3, 1, "assistant", "yes"), (4, 0, "user", None), (None, 0, None, "lost")]
    got = {r["conv_id"]: r["text"] for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {2: "<|user|>\nhi\n<|assistant|>\nyes\n", 4: "<|user|>\n\n", None: "<||>\nlost\n"}


def test_network_gradients():
    net = recurrent.GatedPooling(2, hidden=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    draw = np.random.default_rng(2)
    x, y = draw.normal(size=(5, 6, 2)), np.array([0, 1, 1, 0, 1.0])
    loss = lambda: -np.mean(y * np.log(p := net._forward(x)[3]) + (1 - y) * np.log(1 - p))
    for name, gradient in net._gradients(x, y).items():
        at = (0,) * gradient.ndim
        net.weights[name][at] += 1e-3
        above = loss()
        net.weights[name][at] -= 2e-3
        assert (above - loss()) / 2e-3 == pytest.approx(gradient[at], abs=1e-4), name
        net.weights[name][at] += 1e-3


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, f"{prose(i, 80)} {'insultword' + str(i % 7) if i % 2 else 'fine'} {prose(-i, 40)}", i % 2) for i in range(300)]
    frame = spark.createDataFrame([*rows, (500, "", 0), (501, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame.where("doc_id < 200").select("doc_id", "text"), frame.where("doc_id < 200").select("doc_id", "toxic"))
    scores = {r["id"]: r["score"] for r in toxicity.score_toxicity(frame, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == i % 2 for i in range(200, 300)]) > 0.95 and scores[500] == scores[501] < 0.7
    assert toxicity.train(frame.where("toxic = 0"), frame.where("toxic = 0").select("doc_id", "toxic")) is None


def test_empty_tables(spark):
    from pyspark.sql import functions as F
    none = spark.createDataFrame([], DOCS)
    for found in (near_duplicates.near_duplicates(none), line_duplicates.drop_repeated_lines(none), tokens.decode(tokens.encode(none)),
                  language_model.score_texts(none, F.lit(False)), quality_rules.keep_good_documents(none), secrets.find_secrets(none)):
        assert found.count() == 0


def test_columns_with_any_name_survive_the_filters(spark):
    rows = [(1, f"{prose(61, 30)}\n{prose(62, 30)}", "a"), (2, f"{prose(61, 30)}\n{prose(63, 30)}", "b"), (3, f"{prose(61, 30)}\n{prose(62, 30)}", "c")]
    for name in ("_repeated", "repeated", "_text_key", "text_key", "row", "node"):
        frame = spark.createDataFrame(rows, f"doc_id long, text string, {name} string")
        lines = line_duplicates.drop_repeated_lines(frame, spared_similarity=0.9)
        assert lines.columns == frame.columns and sorted(r[2] for r in lines.collect()) == ["a", "b", "c"]
        near = near_duplicates.drop_near_duplicates(frame)
        assert near.columns == frame.columns and sorted(r[2] for r in near.collect()) == ["a", "b"]
        if name in ("_text_key", "_repeated"):
            known = frame.selectExpr("*", "'en' as lang")
            assert quality_rules.keep_good_documents(known).columns == known.columns


def test_short_items_are_found_with_every_allowed_exchange(spark):
    words = prose(70, 12).split()
    rows, items = [], []
    for n in range(1, 13):
        item = [f"{w}{n}" for w in words[:n]]
        items.append((n, " ".join(item)))
        for k in range(n):
            rows.append((100 * n + k, " ".join([*prose(n, 5).split(), *item[:k], "exchanged", *item[k + 1:], "end"])))
        rows.append((100 * n + 99, " ".join(item)))
    leaks = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]) for r in leaks.collect()}
    assert got == {(i, i // 100) for i, _ in rows if i % 100 == 99 or i // 100 >= 5}


def test_an_articles_own_header_is_kept():
    page = "<header><p>Site name</p></header><article><header><h1>Title</h1></header><p>Some text of the article.</p></article>"
    assert page_text.main_text(page) == "Title\n\nSome text of the article."


def test_turns_that_differ_only_in_where_a_null_is_stay_apart(spark):
    # The turns are made up for this test.
    frame = spark.createDataFrame([(1, 0, None, "hi"), (2, 0, "hi", None), (3, 0, "", "hi")], "conv_id long, turn long, role string, text string")
    assert sorted(r["conv_id"] for r in chat.format_conversations(frame).collect()) == [1, 2]
