"""Near-duplicate documents by SetSketch registers over five-word shingles.

Each text's distinct shingles are summarised by registers: the smallest of many
hashes, on an exponential scale and truncated to 16 bits.  Registers of a union
are the larger of both, and two sets agree in a register about as often as
their Jaccard similarity.  Bands of register values find candidates, a joint
likelihood of both sketches discards the unlikely ones, and the full shingle
sets decide.

Texts of a large loose group share many bands, though each differs from all
others.  What bands leave unsettled there is dealt by rare shingles: if the
shingles of two near texts are put in one order, the rarest first, they share
one of the first few.  A text with that many shingles of its own meets none.

Work follows distinct shingle sets, not rows: copies share one node.  Only the
texts of likely pairs are read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.components import linked_in_buckets
from tidewater.llm.membership import likely_partners
from tidewater.llm.words import PIECE_BYTES, mix, portions, shingle_hashes, texts_as_words
from tidewater.session import read_table, written

SHINGLE_WORDS = 5
BAND_ROWS, BANDS = 7, 36
REGISTERS = BAND_ROWS * BANDS
#: Base and rate of the exponential scale.
SCALE, RATE = 1.02, 20.0
#: How far the estimated similarity may fall short of the threshold: five standard errors of the estimate.
SLACK = 0.12
#: Texts of bands up to this size are compared without dealing them by rare shingles.
SMALL_BAND = 8
#: Texts are told apart by size in steps of this ratio, since near ones of known sizes share a known number of shingles.
SIZE_STEP = 1.05

_seeds = np.random.default_rng(11)
_FACTORS = (_seeds.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _seeds.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]
_BAND_FACTORS = _seeds.integers(0, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit shingle hashes; the register-wise maximum is the sketch of a union."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(least, (low[i:i + 512] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 65535).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity for rows of register pairs and known set sizes, on a grid of 0.01."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.minimum(np.arange(101)[None] / 100, np.minimum(u / v, v / u))

    def exceeds(x):
        return -np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    more, less = exceeds(u - v * j), exceeds(v - u * j)
    fit = (above * np.log(np.maximum(more, 1e-12)) + below * np.log(np.maximum(less, 1e-12))
           + equal * np.log(np.maximum(1 - more - less, 1e-12)))
    return j[np.arange(len(j)), fit.argmax(1)]


def sketch(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text_key``, ``n_shingles``, ``node``, ``registers``, ``bands`` of every row.

    ``node`` is a hash of the whole shingle set, equal for equal sets; a text
    without words has no node, registers or bands.
    """
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(F.col(f"`{text_column}`")).alias("text_key"),
                            F.col(f"`{text_column}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, packed, bands = [], [], [], []
            for _, _, words, at in texts_as_words(batch.column("text")):
                for i in range(len(at) - 1):
                    found = np.unique(shingle_hashes(words[at[i]:at[i + 1]], SHINGLE_WORDS))
                    sizes.append(len(found))
                    if not len(found):
                        nodes.append(None), packed.append(None), bands.append(None)
                        continue
                    values = registers(found)
                    nodes.append(_set_hash(found))
                    packed.append(values.tobytes())
                    grouped = values.reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
                    bands.append(mix((grouped * _BAND_FACTORS).sum(1)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "text_key", "n_shingles", "node", "registers", "bands"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text_key long, n_shingles long, node long, registers binary, bands array<long>")


def _set_hash(found: np.ndarray) -> int:
    places = np.arange(1, 2 * len(found), 2, dtype=np.uint64)
    return int(mix(np.array([(mix(found) * places).sum()], np.uint64)).view(np.int64)[0])


def near_duplicates(documents: DataFrame, threshold_percent: int = 85, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``id``, ``text_key``, ``n_shingles``, ``group``, ``component_id`` for every row of ``documents``.

    Two texts are linked if 100 * common shingles >= ``threshold_percent`` *
    all their shingles.  ``component_id`` is the smallest id reachable by links,
    ``group`` a number shared by exactly the linked rows.  A null or empty text
    has no shingles, is linked with nothing, keeps its own id and has no group.
    Rows with a null id take part; they get the smallest known id of their group,
    or null.  Rows that repeat an id are linked by their texts like any others.
    Other columns are ignored.
    """
    sketches = written(sketch(documents, id_column, text_column), "sketches")
    nodes = written(
        sketches.where("node is not null").groupBy("node").agg(
            F.min("id").alias("least_id"), F.min("text_key").alias("text_key"), F.max("n_shingles").alias("n"),
            F.max("registers").alias("registers"), F.max("bands").alias("bands")), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    roots = linked_in_buckets(members, lambda pairs: _verified(pairs, nodes, documents, text_column, threshold_percent),
                              lambda unsettled: _by_rare_shingles(_texts(unsettled, nodes, documents, text_column), threshold_percent),
                              every_hub=True, small=SMALL_BAND)

    known = nodes.select("node", "least_id").join(roots, "node", "left").select("node", "least_id", F.coalesce("root", "node").alias("group"))
    smallest = known.groupBy("group").agg(F.min("least_id").alias("component_id"))
    groups = known.join(smallest, "group").select("node", "group", "component_id")
    return sketches.select("id", "text_key", "n_shingles", "node").join(groups, "node", "left").select(
        "id", "text_key", "n_shingles", "group",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _texts(wanted: DataFrame, nodes: DataFrame, documents: DataFrame, text_column: str) -> DataFrame:
    """``node``, ``text`` for each of the ``wanted`` nodes."""
    needed = written(nodes.join(wanted, "node").select("node", "text_key"), "needed-texts")
    texts = documents.select(F.xxhash64(F.col(f"`{text_column}`")).alias("text_key"), F.col(f"`{text_column}`").alias("text"))
    texts = likely_partners(texts, needed, "text_key")
    return written(texts.join(needed, "text_key").groupBy("node").agg(F.first("text").alias("text")), "texts")


def _by_rare_shingles(texts: DataFrame, threshold_percent: int) -> DataFrame:
    """``bucket``, ``side``, ``node``: texts (``node``, ``text``) whose shingle sets reach the threshold face each other in a bucket.

    Sets of n and m shingles that reach it have at least ``common`` of them in
    common, so they share one of the first n - common + 1 and m - common + 1 in
    any order.
    """
    sets = written(texts.mapInArrow(_shingles, "node long, shingles array<long>"), "shingles")
    keys = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    # Shingles of one text only come first in the order and bring nothing together, so they are counted but not sent on.
    times = keys.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    # A text's group is no larger than the text.
    rarest = keys.join(times, "key").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("times", "key")))["key"].alias("keys"))
    step, least = f"ln({SIZE_STEP})", f"({threshold_percent} / 100D)"
    rarest = rarest.select("*", F.expr(f"int(ln(n) / {step})").alias("own"),
                           F.expr(f"explode(sequence(int(ln(greatest(1, floor(n * {least}))) / {step}), int(ln(ceil(n / {least})) / {step})))").alias("other"))
    common = f"ceil({threshold_percent} * (n + greatest(floor(pow({SIZE_STEP}, other)), floor(n * {least}))) / {100 + threshold_percent}D)"
    first = F.expr(f"slice(keys, 1, int(greatest(0, size(keys) - {common} + 1)))")
    return (rarest.select("node", "own", "other", first.alias("keys")).select("node", "own", "other", F.explode("keys").alias("key"))
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                    F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "node"))


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, text_column: str, threshold_percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the threshold."""
    facts = nodes.select("node", "n", "registers")
    likely = written(
        pairs.join(facts.toDF("a", "n_a", "registers_a"), "a").join(facts.toDF("b", "n_b", "registers_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= threshold_percent * F.greatest("n_a", "n_b"))
        .mapInArrow(_likely(threshold_percent / 100 - SLACK), "a long, b long"), "likely-pairs")
    texts = _texts(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, documents, text_column)
    both = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(_confirmed(threshold_percent), "a long, b long")


def _likely(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            sizes = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(likely_similarity(a, b, *sizes) >= least))
    return run


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, words, at in texts_as_words(column):
        for i in range(len(at) - 1):
            yield np.unique(shingle_hashes(words[at[i]:at[i + 1]], SHINGLE_WORDS))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch, "text", PIECE_BYTES):
            found = [s.view(np.int64) for s in _sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])


def _confirmed(threshold_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(_sets(batch.column("text_a")), _sets(batch.column("text_b"))):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= threshold_percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def duplicate_report(spark, sf_dir: str) -> DataFrame:
    """Every document with its shingle count, its group's smallest id, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, threshold_percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id; texts without words all stay."""
    found = near_duplicates(documents, threshold_percent)
    grouped = found.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_key")).alias("one")).select("one.id", "one.text_key")
    row = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), "text")
    same = (row["text_key"] == grouped["text_key"]) & row["doc_id"].eqNullSafe(grouped["id"])
    kept = row.join(grouped, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    wordless = row.where(~F.coalesce("text", F.lit("")).rlike("[^\\x20\\x09-\\x0D]"))
    return kept.union(wordless).select("row.*")
