"""Toxicity of whole texts by a recurrent network over overlapping windows of words.

Each word enters as two numbers learned from labelled texts: how much more often
the word itself occurs in toxic texts, and the most telling of its character
sequences.  The second finds inflected and disguised forms never seen in
training.  A bidirectional gated network with attention pooling reads every
window of words; a text scores as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.recurrent import GatedPooling
from tidewater.llm.words import PIECE_BYTES, mix, text_bytes, word_bounds, word_hashes
from tidewater.session import read_table, written

#: At most so many labelled texts of either label are learned from, chosen by a hash of their id.
TRAINING_TEXTS = 4000
WINDOW, STRIDE = 32, 16
#: Bytes of a character sequence; the space before a word is its first character.
SEQUENCE = 5
#: Words and sequences are counted in so many slots each.
SLOTS = 1 << 19
#: Standard errors taken off each log odds ratio, so that chance isn't evidence.
DOUBT = 2.5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] = _FOLD[97:123]
_FOLD[[9, 10, 11, 12, 13]] = 32


def _trimmed(part: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds without one leading and up to three trailing ASCII marks, so that quotes and stops don't matter."""
    mark = np.zeros(256, bool)
    mark[33:48] = mark[58:65] = mark[91:97] = mark[123:127] = True
    begins = begins + (mark[part[begins]] & (ends - begins > 1))
    for _ in range(3):
        ends = ends - (mark[part[ends - 1]] & (ends - begins > 1))
    return begins, ends


def _slots(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts: word offsets by text, sequence offsets by word, slots of the words and of their character sequences."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        cuts = offsets[row:upto] - offsets[row]
        part = np.insert(data[offsets[row]:offsets[upto]], cuts, 32)
        begins, ends = word_bounds(part, np.array([0, len(part)]))
        words = word_hashes(part, *_trimmed(part, begins, ends)) % np.uint64(SLOTS)
        folded = _FOLD[part]
        rolled = np.zeros(max(0, len(part) - SEQUENCE + 1), np.uint64)
        for i in range(SEQUENCE):
            rolled = rolled * _STEP + folded[i:i + len(rolled)]
        sizes = np.maximum(ends - begins + 2 - SEQUENCE, 0)
        at = np.append(0, np.cumsum(sizes))
        sequences = mix(rolled[np.arange(at[-1]) + np.repeat(begins - 1 - at[:-1], sizes)]) % np.uint64(SLOTS)
        texts = np.append(cuts + np.arange(len(cuts)), len(part))
        yield np.searchsorted(begins, texts), at, words.astype(np.int64), sequences.astype(np.int64) + SLOTS
        row = upto


def _inputs(evidence: np.ndarray, column: pa.Array) -> Iterator[np.ndarray]:
    """Both inputs of every word, text by text."""
    for texts, at, words, sequences in _slots(column):
        told = np.append(evidence[sequences], np.float32(0))
        most = np.maximum.reduceat(told, at)[:-1] if len(words) else told[:0]
        both = np.stack([evidence[words], np.where(np.diff(at) > 0, most, 0)], 1)
        for i in range(len(texts) - 1):
            yield both[texts[i]:texts[i + 1]]


def _windows(inputs: np.ndarray) -> np.ndarray:
    """All windows of a text, half overlapping; the last is filled up with zeros."""
    count = 1 + max(0, -(-(len(inputs) - WINDOW) // STRIDE))
    padded = np.zeros(((count - 1) * STRIDE + WINDOW, 2), np.float32)
    padded[:len(inputs)] = inputs
    return padded[np.arange(count)[:, None] * STRIDE + np.arange(WINDOW)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each slot occurs."""
    counts = np.zeros((2, 2 * SLOTS), np.int64)
    for batch in batches:
        labels = iter(batch.column("toxic").to_pylist())
        for texts, at, words, sequences in _slots(batch.column("text")):
            for i in range(len(texts) - 1):
                first, last = texts[i], texts[i + 1]
                counts[next(labels), np.unique(np.concatenate([words[first:last], sequences[at[first]:at[last]]]))] += 1
    slot = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[0, slot]), pa.array(counts[1, slot])], ["slot", "clean", "toxic"])


def _evidence(training: DataFrame) -> np.ndarray | None:
    """For each slot the log odds ratio of toxic texts, less DOUBT standard errors and at least zero; None without both labels."""
    sizes = dict(training.groupBy("toxic").count().collect())
    if not (sizes.get(0) and sizes.get(1)):
        return None
    found = (training.select("text", "toxic").mapInArrow(_count, "slot long, clean long, toxic long")
             .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 0").toPandas())
    toxic, clean = found["toxic"].to_numpy() + 0.5, found["clean"].to_numpy() + 0.5
    ratio = np.log(toxic / (sizes[1] + 1)) - np.log(clean / (sizes[0] + 1))
    evidence = np.zeros(2 * SLOTS, np.float32)
    evidence[found["slot"].to_numpy()] = np.maximum(0, ratio - DOUBT * np.sqrt(1 / toxic + 1 / clean) / 2)
    return evidence


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, GatedPooling] | None:
    """Word evidence and network from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``, 0 or 1).

    None if either label is missing.

    From every text the network sees the window with most evidence, and one
    other, so that a label given to a long text meets the words it is about.
    """
    documents, labels = documents.select("doc_id", "text"), labels.select("doc_id", "toxic")
    ids = documents.select("doc_id").join(labels, "doc_id").select("doc_id", "toxic").distinct()
    chosen = [ids.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS) for label in (0, 1)]
    # At most 2 * TRAINING_TEXTS ids are broadcast, so that no text is shuffled.
    chosen = F.broadcast(written(chosen[0].union(chosen[1]), "toxicity-ids"))
    training = written(documents.join(chosen, "doc_id").select("text", "toxic"), "toxicity-training")
    evidence = _evidence(training)
    if evidence is None:
        return None

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, labels = [], []
            for label, inputs in zip(batch.column("toxic").to_pylist(), _inputs(evidence, batch.column("text"))):
                seen = _windows(inputs)
                best = int(seen.sum((1, 2)).argmax())
                windows.append(seen[best].tobytes())
                labels.append(label)
                if not label:
                    windows.append(seen[len(seen) // 2].tobytes())
                    labels.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(labels, pa.int32())], ["window", "toxic"])

    # At most three windows of 256 bytes for each of the bounded training texts.
    seen = training.select("text", "toxic").mapInArrow(pick, "window binary, toxic int").orderBy(F.xxhash64("window", "toxic")).toPandas()
    x = np.frombuffer(b"".join(seen["window"]), np.float32).reshape(-1, WINDOW, 2)
    return evidence, GatedPooling(2).fit(x, seen["toxic"].to_numpy(np.float32))


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, GatedPooling] | None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id``, ``score`` of every row, from 0 to 1; a null or empty text scores as a window without words.

    Without a model all scores are 0.  Other columns are ignored.
    """
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    if model is None:
        return rows.select("id", F.lit(0.0).alias("score"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence, network = shared.value
        # All windows without evidence are equal, so they are scored once.
        plain = float(network.score(np.zeros((1, WINDOW, 2), np.float32))[0])
        for batch in batches:
            scores = np.full(batch.num_rows, plain)
            telling, row_of = [], []
            for row, inputs in enumerate(_inputs(evidence, batch.column("text"))):
                windows = _windows(inputs)
                some = windows.any((1, 2))
                if some.all():
                    scores[row] = 0
                if some.any():
                    telling.append(windows[some])
                    row_of.append(np.full(int(some.sum()), row))
            if telling:
                np.maximum.at(scores, np.concatenate(row_of), network.score(np.concatenate(telling)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def toxicity_report(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents outside the held-out third."""
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return score_toxicity(documents, train(documents.where(~held_out), labels)).select(
        F.col("id").alias("doc_id"), F.coalesce(F.crc32(F.col("id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
