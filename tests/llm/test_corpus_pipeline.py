"""All stages over a small corpus.  All texts are made up for the test."""

import os
import random
import tempfile

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_every_stage_takes_effect_and_clean_documents_stay(spark):
    draw = random.Random(2)
    words = "the of and to in is that it for was on are as with they at be this from have or by one had not but what all were when".split()
    words += [f"{a}{b}" for a in ("ka", "lo", "mi", "ra", "tu") for b in ("n", "rt", "sel", "dor", "quist")]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    clean = {i: f"{prose(60)}\n{prose(50)}" for i in range(40)}
    item, notice = prose(30), prose(25)
    near = clean[7].split(" ")
    near[20] = "changed"
    rows = [*clean.items(), (50, clean[3]), (51, " ".join(near)), (52, f"{prose(60)} {item} {prose(20)}"), (53, f"{prose(80)}\n{notice}"),
            (54, f"{prose(80)}\n{notice}"), (55, "too short"), (56, None), (57, "again and again " * 60)]
    folder = tempfile.mkdtemp()
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, folder).collect()}
    # Every line of the near copy is one of its original, so nothing of it is left.
    assert left.pop(51) == ""
    assert sorted(left) == [*range(40), 53, 54]
    assert all(left[i] == text for i, text in clean.items())
    assert notice in left[53] and notice not in left[54]
