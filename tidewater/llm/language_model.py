"""Log-probabilities of whole texts under a smoothed n-gram model of the corpus.

The model is a weighted backoff automaton.  Its states are the histories seen in
training.  An arc leads from a state by a word that was seen after it; a failure
arc leads, at a price, to the state of the shorter history.  A text is read once
from left to right: from the state its last words have led to, each word takes the
first arc found on the way down the failure arcs.

With h the times a history occurs in training, the arc of a word seen c times after
it weighs (c + m p) / (h + m) and the failure arc m / (h + m): p is the word's
probability in the shorter history, and m = STRENGTH * h ** GROWTH estimates how
many different words follow, as vocabularies grow with a power of the text.  From
the empty history every word has an arc, with (c + 1) / (N + V + 1).

The model is as large as the corpus, so it is never in one place.  Texts are read
in blocks of bounded size.  A block sends its distinct n-grams to be counted,
packed by hash range, and gets back their counts in all blocks: the part of the
automaton that its texts can reach.  It sends no more rows than it has n-grams,
and no text is sent, only the numbers of its words in the block's vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.words import mix, portions, texts_as_words
from tidewater.session import read_table, written

ORDER = 3
STRENGTH, GROWTH = 3.0, 0.8
BLOCK_BYTES = 6 << 20
#: Hash ranges of small corpora, and bytes of text for each range of large ones.
RANGES, RANGE_BYTES = 128, 16 << 20
#: Hashes have so many bits more than it takes to number the corpus's bytes: two n-grams share one in about a million cases.
SPARE_BITS = 18
_BEGIN, _END, _STEP = np.uint64(1), np.uint64(2), np.uint64(0x9E3779B97F4A7C15)


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers with their highest bytes first: those are mostly zero, so they compress."""
    size = values.dtype.itemsize
    return values.astype(values.dtype.newbyteorder(">")).view(np.uint8).reshape(len(values), size).T.tobytes()


def _from_planes(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(packed, np.uint8).reshape(size, len(packed) // size)
    return np.ascontiguousarray(planes.T).view(f">{kind}").ravel().astype(kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Number, rows, word hashes and words of each text for every block, the same whenever the same rows are read."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows in portions(batch, "text", BLOCK_BYTES):
            words, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for _, _, found, at in texts_as_words(rows.column("text")):
                words.append(found)
                lengths.append(np.diff(at))
            yield number, rows, np.concatenate(words), np.concatenate(lengths)
            number += 1


def _grams(words: np.ndarray, lengths: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Row and place of every token, and for n = 1.. the hash of the last n tokens (0 where fewer precede).

    Each text is a start mark, its words and an end.
    """
    begins = np.cumsum(lengths + 2) - lengths - 2
    row = np.repeat(np.arange(len(lengths)), lengths + 2)
    place = np.arange(len(row)) - begins[row]
    tokens = np.full(len(row), _END)
    tokens[begins] = _BEGIN
    tokens[(place > 0) & (place <= lengths[row])] = words
    grams, last = [], tokens
    for n in range(1, order + 1):
        if n > 1:
            longer = np.zeros_like(tokens)
            longer[1:] = mix(last[:-1] * _STEP + tokens[1:])
            last = longer
        short = mix(last) >> np.uint64(64 - bits)
        short[place < n - 1] = 0
        grams.append(short)
    return row, place, grams


def _count(order: int, bits: int, ranges: int):
    """The distinct n-grams of each block with their counts in its training texts, packed by hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, words, lengths in _blocks(batches):
            row, _, grams = _grams(words, lengths, order, bits)
            train = ~rows.column("held_out").to_numpy(zero_copy_only=False)[row]
            for n, gram in enumerate(grams, 1):
                found, at = np.unique(gram, return_inverse=True)
                counts = np.bincount(at, train, len(found)).astype(np.uint32)
                part = ((found >> np.uint64(bits - 32)) * np.uint64(ranges)) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(part)) + 1
                spans = list(zip([0, *cuts], [*cuts, len(found)])) if len(found) else []
                yield pa.RecordBatch.from_pydict({
                    "n": [n] * len(spans), "range": [int(part[a]) for a, _ in spans], "block": [block] * len(spans),
                    "grams": [_planes(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in spans], "counts": [_planes(counts[a:b]) for a, b in spans]}, _COUNTS)
    return run


_COUNTS = pa.schema([("n", pa.int32()), ("range", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])


def _total(mark: int):
    """For each block that named n-grams of this hash range, their counts in all blocks, in the order it named them."""
    def run(sent: pa.Table) -> pa.Table:
        grams = [np.cumsum(_from_planes(x, "u8"), dtype=np.uint64) for x in sent["grams"].to_pylist()]
        counts = np.concatenate([_from_planes(x, "u4") for x in sent["counts"].to_pylist()])
        found, at = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, at, counts)
        back = np.split(total[at], np.cumsum([len(x) for x in grams])[:-1])
        # Start marks are histories, but never read as a word.
        words = total[found != mark] if sent["n"][0].as_py() == 1 else total[:0]
        once = np.arange(len(grams)) == 0
        return pa.table({"n": sent["n"], "range": sent["range"], "block": sent["block"], "totals": [_planes(x) for x in back],
                         "tokens": once * words.sum(), "known": once * (words > 0).sum()})
    return run


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the numbers of its words in its block's vocabulary; the vocabulary is a row without ``held_out``."""
    for block, rows, words, lengths in _blocks(batches):
        vocabulary, numbers = np.unique(words, return_inverse=True)
        ends = np.cumsum(lengths)
        kind = rows.schema.field("id").type
        texts = [_planes(numbers[b - n:b].astype(np.uint32)) for b, n in zip(ends, lengths)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * (len(texts) + 1)), pa.concat_arrays([pa.nulls(1, kind), rows.column("id")]),
             pa.concat_arrays([pa.nulls(1, pa.bool_()), rows.column("held_out")]), pa.array([_planes(vocabulary), *texts], pa.binary())],
            ["block", "id", "held_out", "words"])


def _score(order: int, bits: int, tokens: int, known: int):
    def run(texts: pa.Table, counted: pa.Table) -> pa.Table:
        marks = texts["held_out"].is_null()
        vocabulary = _from_planes(texts.filter(marks)["words"][0].as_py(), "u8")
        texts = texts.filter(texts["held_out"].is_valid())
        numbers = [_from_planes(x, "u4") for x in texts["words"].to_pylist()]
        lengths = np.array([len(x) for x in numbers])
        row, place, grams = _grams(vocabulary[np.concatenate(numbers)], lengths, order, bits)
        counted = counted.sort_by([("n", "ascending"), ("range", "ascending")])
        n_of, totals = counted["n"].to_numpy(), counted["totals"].to_pylist()

        # The automaton, from the empty history up: for each token the weight of its arc from the state of n - 1 words,
        # whether there is one, and the weight of that state's failure arc.
        arcs = []
        for n, gram in enumerate(grams, 1):
            own = np.concatenate([_from_planes(x, "i8") for x, k in zip(totals, n_of) if k == n])
            distinct, at = np.unique(gram, return_inverse=True)
            if len(own) != len(distinct):
                raise ValueError("the documents were read in another order the second time; write them to a table first")
            seen = own[at].astype(float)
            if n == 1:
                base = chance = (seen + 1) / (tokens + known + 1)
                n_known = seen > 0
                arcs.append((base, np.ones(len(seen), bool), np.ones(len(seen))))
            else:
                novel = STRENGTH * np.maximum(history, 1) ** GROWTH
                # A text's first words have no longer history: going on to the shorter one is free.
                inside = place >= n - 1
                arc, there, failure = (seen + novel * chance) / (history + novel), inside & (seen > 0), np.where(inside, novel / (history + novel), 1)
                chance = np.where(there, arc, failure * chance)
                arcs.append((arc, there, failure))
            history = np.concatenate([[0], seen[:-1]])

        # Every token leaves its state by the first arc on the way down.
        score, going = np.zeros(len(row)), place > 0
        for arc, there, failure in reversed(arcs):
            score[going] += np.log10(np.where(there, arc, failure)[going])
            going &= ~there
        token, rows = place > 0, texts.num_rows
        add = lambda x: np.bincount(row[token], x[token], rows)
        return pa.table({"id": texts["id"], "held_out": texts["held_out"], "n_tokens": np.bincount(row[token], minlength=rows),
                         "n_known": add(n_known).astype(np.int64), "train_tokens": np.full(rows, tokens), "base_score": add(np.log10(base)), "score": add(score)})
    return run


def score_texts(documents: DataFrame, held_out: Column, order: int = ORDER, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` of every row.

    The model learns from rows where ``held_out`` is not true.  Tokens are the
    words, A-Z lowered, and one end; a null or empty text is its end alone.
    ``score`` is the text's log10 probability, ``base_score`` that by single
    tokens.  Repeated rows count as often as they occur; a null ``held_out`` is false.
    Other columns are ignored.

    ``documents`` is read twice and must give the same rows in the same order, as a
    stored table does.
    """
    text = F.col(f"`{text_column}`")
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = min(60, SPARE_BITS + max(24, int(size).bit_length()))
    ranges = max(RANGES, size // RANGE_BYTES)
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = texts.schema["id"].dataType.simpleString()
    mark = int(mix(np.array([_BEGIN]))[0] >> np.uint64(64 - bits))
    counts = texts.mapInArrow(_count(order, bits, ranges), "n int, range long, block long, grams binary, counts binary")
    totals = written(counts.groupBy("n", "range").applyInArrow(
        _total(mark), "n int, range long, block long, totals binary, tokens long, known long"), "ngram-counts")
    tokens, known = totals.agg(F.sum("tokens"), F.sum("known")).first()
    numbered = texts.mapInArrow(_numbered, f"block long, id {kind}, held_out boolean, words binary")
    return numbered.groupBy("block").cogroup(totals.select("block", "n", "range", "totals").groupBy("block")).applyInArrow(
        _score(order, bits, tokens or 0, known or 0),
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, sf_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")
