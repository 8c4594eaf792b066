"""Long passages that repeat across documents, removed wherever an earlier document has them too.

Each text is cut into blocks of fixed length, one after the other: these are the
anchors.  The blocks are so short that every passage holds a whole one, wherever
it begins.  All windows of a block's length, at every place of every text, are
looked up among the anchors.  Around the hits, passages are compared at every
place, and those that follow one another make up the maximal repeats.

A block is indexed and looked up by the least hash of the short word runs in it.
Neighbouring windows mostly have the same, so a text sends one row for some
seven of its windows, and equal blocks still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.words import run_hashes, texts_as_words
from tidewater.session import read_table, written

PASSAGE_WORDS = 50
_LAST = 2**63 - 1


def _least_in_span(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return values if size == span else np.minimum(values[:size - span], values[span - size:])


def _marks(words: np.ndarray, at: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word, text and mark of each window of half a passage that lies in one text of at least a passage."""
    block = (passage + 1) // 2
    run = (block + 1) // 2
    if len(words) < block:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    marks = _least_in_span(run_hashes(words, run), block - run + 1)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(marks)]
    first = np.arange(len(marks))
    whole = (first + block <= at[text + 1]) & (np.diff(at)[text] >= passage)
    return first[whole], text[whole], marks[whole]


def _find_marks(passage: int):
    """Rows ``text_key``, ``mark``, ``anchor`` of each text; a mark that neighbouring windows share comes once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for row, _, words, at in texts_as_words(batch.column("text"), lower=False):
                first, text, marks = _marks(words, at, passage)
                if not len(marks):
                    continue
                new = np.flatnonzero(np.diff(marks, prepend=~marks[:1]).astype(bool) | np.diff(text, prepend=-1).astype(bool))
                anchor = (first - at[text]) % ((passage + 1) // 2) == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row + text[new]]), pa.array(marks[new].view(np.int64)), pa.array(np.logical_or.reduceat(anchor, new))],
                    ["text_key", "mark", "anchor"])
    return run


def _passages_at_hits(passage: int):
    """Rows ``passage``, ``doc``, ``text_key``, ``at`` for each passage that holds a window with one of the text's ``hits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs, hits = batch.column("text_key").to_numpy(), batch.column("doc").to_numpy(), batch.column("hits")
            for row, upto, words, at in texts_as_words(batch.column("text"), lower=False):
                first, text, marks = _marks(words, at, passage)
                found = hits.slice(row, upto - row)
                owner = np.repeat(np.arange(upto - row), np.diff(found.offsets.to_numpy()))
                # A text's number in the upper half of a product keeps equal marks of different texts apart.
                apart = lambda mark, number: mark ^ (number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                hit = np.isin(apart(marks, text), apart(found.flatten().to_numpy().view(np.uint64), owner))
                near = np.zeros(len(words) + 1, int)
                np.add.at(near, np.maximum(first[hit] - passage + (passage + 1) // 2, at[text[hit]]), 1)
                np.add.at(near, first[hit] + 1, -1)
                begins = np.flatnonzero(np.cumsum(near) > 0)
                of = np.searchsorted(at, begins, "right") - 1
                whole = begins + passage <= at[of + 1]
                begins, of = begins[whole], of[whole]
                if len(begins):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(run_hashes(words, passage)[begins].view(np.int64)), pa.array(docs[row + of]), pa.array(keys[row + of]),
                         pa.array((begins - at[of]).astype(np.int32))], ["passage", "doc", "text_key", "at"])
    return run


def repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``text_key``, ``first_doc``, ``starts``: where the passages of a text begin that a smaller ``doc_id`` has too.

    There is one row for each text with such passages and for each text that
    several rows have.  ``starts`` (from 0, by word) holds for the text's smallest
    ``doc_id``, ``first_doc``; every passage of the others repeats.  A null
    ``doc_id`` counts as larger than all others.  Null and empty texts and those
    shorter than a passage have none.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    marks = written(texts.select("text_key", "text").mapInArrow(_find_marks(passage_words), "text_key long, mark long, anchor boolean"), "marks")
    shared = (marks.groupBy("mark").agg(F.min("text_key").alias("least"), F.max("text_key").alias("most"), F.max("anchor").alias("anchor"))
              .where("least < most and anchor").select("mark"))
    # As many marks as the text has windows at most.
    hits = marks.join(shared, "mark").groupBy("text_key").agg(F.collect_set("mark").alias("hits"))
    firsts = texts.groupBy("text_key").agg(F.min("doc").alias("doc"), F.max("doc").alias("last"))
    candidates = texts.join(hits.join(firsts, "text_key").select("text_key", "doc", "hits"), ["text_key", "doc"])
    passages = written(candidates.mapInArrow(_passages_at_hits(passage_words), "passage long, doc long, text_key long, at int"), "passages")
    earliest = (passages.groupBy("passage").agg(F.min("doc").alias("earliest"), F.max("doc").alias("last"))
                .where("earliest < last").select("passage", "earliest"))
    starts = (passages.join(earliest, "passage").where("doc > earliest").groupBy("text_key").agg(F.collect_set("at").alias("starts")))
    return (firsts.join(starts, "text_key", "left").where("doc < last or starts is not null")
            .select("text_key", F.col("doc").alias("first_doc"), "starts"))


def _without(passage: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for text, starts, copied in zip(texts, batch.column("starts"), batch.column("copied").to_pylist()):
                words = (text or b"").split()
                n_words.append(len(words))
                if copied and len(words) >= passage:
                    words = []
                elif starts.is_valid:
                    change = np.zeros(len(words) + 1, int)
                    starts = starts.values.to_numpy()
                    change[starts] += 1
                    change[starts + passage] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])
    return run


def drop_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``text`` of every row, without the words of passages that a smaller ``doc_id`` has too.

    A passage is ``passage_words`` consecutive words, compared exactly; all are
    judged on the given texts, not on what is left of them.  The kept words are
    joined by one space.  Rows that repeat with their ``doc_id`` don't remove each
    other; null and empty texts give an empty text.  Other columns are ignored.
    """
    found = repeated_passages(documents, passage_words)
    rows = (documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(found, "text_key", "left")
            .select("doc_id", "text", "starts", (F.coalesce("doc_id", F.lit(_LAST)) > F.col("first_doc")).alias("copied")))
    return rows.mapInArrow(_without(passage_words), "doc_id long, n_words long, n_removed long, text string")


def passage_report(spark, sf_dir: str) -> DataFrame:
    """Every document with its words, how many of them repeat an earlier document's passage, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
