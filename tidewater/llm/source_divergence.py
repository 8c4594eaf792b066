"""How much sources of a language differ in their use of terms, and which terms stand out in each.

Of every term, a source has a smoothed share.  Two sources differ by the sum of
the differences of their shares over all terms.  Most terms are missing in most
sources, so the sum starts as if all were missing in both, and is corrected where
they are not.

Corrections come from a frequent-pattern tree.  A term is the row of its
sources, in order, with its share in each.  Rows that begin alike share a path,
and a node knows how many terms go through it.  So a pair of sources is corrected
once for each node and ancestor, not for each term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidewater.llm.preorder import add_up, new_nodes, parents
from tidewater.llm.words import mix, portions, text_bytes, word_bounds, word_hashes
from tidewater.session import read_table, written

MIN_DOCUMENTS, TOP_TERMS = 30, 50
#: Added to each count, and the unit of shares.
SMOOTHING, UNIT = 5, 1_000_000_000
PORTION_BYTES = 4 << 20
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``source``, ``term``, ``count``, ``docs`` of each portion of texts."""
    for batch in batches:
        for rows in portions(batch, "text", PORTION_BYTES):
            data, offsets = text_bytes(rows.column("text"))
            begins, ends = word_bounds(data, offsets, _BETWEEN)
            if not len(begins):
                continue
            terms = word_hashes(data, begins, ends)
            text = np.searchsorted(offsets, begins, "right") - 1
            groups = pa.StructArray.from_arrays([rows.column("lang"), rows.column("source")], ["lang", "source"])
            names = {}
            group = np.array([names.setdefault(tuple(g.values()), len(names)) for g in groups.to_pylist()])
            _, first, count = np.unique(mix(terms + text.astype(np.uint64)), return_index=True, return_counts=True)
            _, one, at = np.unique(mix(terms[first] + group[text[first]].astype(np.uint64)), return_index=True, return_inverse=True)
            sums, docs = np.zeros(len(one), np.int64), np.bincount(at)
            np.add.at(sums, at, count)
            word, raw = first[one], data.tobytes()
            names = list(names)
            lang, source = zip(*(names[g] for g in group[text[word]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang), pa.array(source), pa.array([raw[b:e].lower() for b, e in zip(begins[word], ends[word])], pa.binary()).cast(pa.string()),
                 pa.array(sums), pa.array(docs)], ["lang", "source", "term", "count", "docs"])


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count``, ``docs``: how often, and in how many texts, each source has each term."""
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = texts.mapInArrow(_count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``a``, ``b``, ``value``: what all terms that both sources have add to the pair's difference, beyond what each adds alone.

    The rows of one task are sorted, so they become one tree; tasks add up.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    lists = rows["path"].combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    items = lists.flatten()
    source = items.field("source").dictionary_encode()
    names, source = source.dictionary, source.indices.to_numpy()
    share, without = items.field("share").to_numpy(), items.field("without").to_numpy()
    lang = rows["lang"].combine_chunks().dictionary_encode()
    langs, lang = lang.dictionary, np.repeat(lang.indices.to_numpy(), np.diff(offsets))
    _, steps = np.unique(np.stack([lang, source, share], 1), axis=0, return_inverse=True)
    new = new_nodes(steps.ravel(), offsets)
    depth = (np.arange(len(new)) - np.repeat(offsets[:-1], np.diff(offsets)))[new]
    terms = np.zeros(len(depth), np.int64)
    terms[np.cumsum(new)[offsets[1:] - 1] - 1] = rows["terms"].to_numpy()
    parent = parents(depth)
    add_up(depth, parent, terms)
    source, share, without, lang = source[new], share[new], without[new], lang[new]

    keys, values = [], []
    node, ancestor = np.arange(len(depth)), parent
    while len(node := node[(up := ancestor) >= 0]):
        ancestor = up[up >= 0]
        p, q, p0, q0 = share[node], share[ancestor], without[node], without[ancestor]
        value = terms[node] * (abs(p - q) - abs(p - q0) - abs(p0 - q) + abs(p0 - q0))
        pair, at = np.unique((lang[node].astype(np.int64) * len(names) + source[ancestor]) * len(names) + source[node], return_inverse=True)
        total = np.zeros(len(pair), np.int64)
        np.add.at(total, at, value)
        keys.append(pair), values.append(total)
        ancestor = parent[ancestor]
    if keys:
        keys = np.concatenate(keys)
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(keys // len(names) ** 2)), names.take(pa.array(keys // len(names) % len(names))), names.take(pa.array(keys % len(names))),
             pa.array(np.concatenate(values))], ["lang", "a", "b", "value"])


def _share(count: str, total: str) -> F.Column:
    """A smoothed share in whole units; decimals keep it exact for counts of any size."""
    return F.expr(f"1 + cast({UNIT} as decimal(10,0)) * (cast({count} as decimal(18,0)) + {SMOOTHING}) div (cast({total} as decimal(18,0)) + {SMOOTHING} * terms)")


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` for each source of each language.

    Part ``pair`` ranks the language's other sources by how much their term shares
    differ; part ``term`` ranks the ``top_terms`` terms whose share is farthest
    above the whole language's.  Terms are runs of letters, A-Z lowered, in at
    least ``min_documents`` texts of the language.  Shares are in billionths.
    Equal values rank in the order of their items' bytes.

    A null text, language or source counts as an empty one.  Sources without
    terms take part; repeated rows count as often as they occur.
    """
    counts = written(term_counts(documents), "term-counts")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")).where(F.col("docs") >= min_documents)
    kept = written(counts.drop("docs").join(vocabulary.drop("docs"), ["lang", "term"]), "kept-terms")
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = (kept.groupBy("lang", "term").agg(F.first("lang_count").alias("lang_count"))
             .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total")))
    groups = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    groups = (groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
              .withColumn("without", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0)))
    groups = written(groups, "term-groups")
    shares = written(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "without", _share("count", "total").alias("share"), _share("lang_count", "lang_total").alias("lang_share")), "term-shares")

    rows = (shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "without"))).alias("path"))
            .groupBy("lang", "path").agg(F.count("*").alias("terms")))
    both = rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(
        _corrections, "lang string, a string, b string, value long")
    a, b = groups.select("lang", F.col("source").alias("a"), F.col("without").alias("a0"), "terms"), groups.select("lang", F.col("source").alias("b"), F.col("without").alias("b0"))
    pairs = a.join(b, "lang").where("a < b")
    neither = pairs.select("lang", "a", "b", F.expr("terms * abs(a0 - b0)").alias("value"))
    # Terms with the same share count together.
    alone = shares.groupBy("lang", "source", "share", "without").agg(F.count("*").alias("n")).join(groups.select("lang", F.col("source").alias("other"), F.col("without").alias("other0")), "lang")
    alone = alone.where("source != other").select("lang", F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b"),
                                                  F.expr("n * (abs(share - other0) - abs(without - other0))").alias("value"))
    total = neither.union(alone).union(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pair = total.select("lang", ways.alias("way"), "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")
    term = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("share - lang_share").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pair.select("*", rank).union(term.select("*", rank).where(F.col("rank") <= top_terms))


def divergence_report(spark, sf_dir: str) -> DataFrame:
    """The sources of all documents, compared within each language."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
