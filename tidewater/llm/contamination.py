"""Benchmark passages in training texts, also with some words exchanged.

Spaced seeds hash a few words of each short run and ignore the words between
them, so an exchanged word is missed by some seed of its surroundings.  Equal
hashes align a text with a benchmark item; the aligned words are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.membership import bit_cells, bit_is_set, may_contain
from tidewater.session import read_table, written

#: Places of the hashed words.  Any 13 words with at most two exchanged hold one of these patterns intact.
SEEDS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN = 8
#: A leak is a run of so many aligned words of which at least this share is equal; shorter items count as a whole.
LEAK_WORDS, LEAK_PERCENT = 13, 80


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[\\x20\\x09-\\x0D]+")


def _seeds(texts: DataFrame, words: str, bits: Column | None = None) -> DataFrame:
    """``texts`` without ``words``, once for each seed's hash ``seed`` at each place ``at``; with ``bits`` only hashes that may be set there."""
    others = [c for c in texts.columns if c != words]
    hashed = texts.select(*others, F.transform(words, lambda w: F.xxhash64(w)).alias("h"))
    places = hashed.select("*", F.explode(F.expr(f"if(size(h) < {SPAN}, array(), sequence(0, size(h) - {SPAN}))")).alias("at"))
    hashes = [F.xxhash64(F.lit(n), *(F.get("h", F.col("at") + k) for k in seed)) for n, seed in enumerate(SEEDS)]
    found = places.select(*others, "at", F.explode(F.array(*hashes)).alias("seed"))
    return found if bits is None else found.where(bit_is_set(bits, F.col("seed")))


def _short_hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``text_key``, ``item_id``, ``first_word`` where a text may hold an item of fewer than LEAK_WORDS words.

    Such an item is cut into one part more than words may be exchanged, so one part is intact.
    """
    exchanged = f"size(item) * {100 - LEAK_PERCENT} div 100"
    short = items.where(f"size(item) < {LEAK_WORDS} and item[0] != ''").select("item_id", "item", F.expr(f"size(item) div ({exchanged} + 1)").cast("int").alias("k"),
                                                                             F.explode(F.expr(f"sequence(0L, {exchanged})")).alias("part"))
    parts = written(short.select("item_id", "k", (F.col("part") * F.col("k")).cast("int").alias("item_at"),
                                 F.expr("xxhash64(k, slice(item, cast(part * k as int) + 1, k))").alias("seed")), "short-items")
    lengths = [r[0] for r in parts.select("k").distinct().collect()]  # one to four words
    if not lengths:
        return parts.select(F.lit(0).cast("long").alias("text_key"), "item_id", F.col("item_at").alias("first_word"))
    runs = F.flatten(F.array(*(F.expr(
        f"transform(if(size(words) < {k}, array(), sequence(0, size(words) - {k})), i -> struct(i as at, xxhash64({k}, slice(words, i + 1, {k})) as seed))") for k in lengths)))
    hits = texts.select("text_key", F.explode(runs).alias("run")).select("text_key", "run.*").where(bit_is_set(bit_cells(parts, "seed"), F.col("seed")))
    return hits.join(parts, "seed").select("text_key", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_id``, ``first_word``, ``equal_words``, ``item_words`` of every leak.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  There is one row for each text, item and alignment; repeated rows
    of ``documents`` repeat their leaks, repeated items count once.  Null and
    empty texts leak nothing, and neither do items without words.  Items of fewer than
    five words count only where they occur whole.
    """
    items = (benchmark.select("item_id", F.trim(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " ")).alias("text")).distinct()
             .select("item_id", _words("text").alias("item")))
    seeds = _seeds(items, "item").withColumnRenamed("at", "item_at").distinct()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    worded = texts.select("text_key", _words("text").alias("words"))
    hits = _seeds(worded, "words", bit_cells(seeds, "seed")).join(seeds, "seed").select(
        "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))
    aligned = written(hits.union(_short_hits(worded, items)).distinct(), "alignments")
    both = (texts.where(may_contain(aligned, "text_key")).join(aligned, "text_key").join(items, "item_id")
            .withColumn("words", _words("text")))
    equal = both.withColumn("equal", F.expr(
        "transform(item, (w, i) -> if(first_word + i >= 0 and get(words, first_word + i) = w, 1, 0))"))
    run = f"least({LEAK_WORDS}, size(item))"
    leaks = equal.where(F.expr(f"exists(sequence(0, size(item) - {run}), i -> "
                               f"100 * aggregate(slice(equal, i + 1, {run}), 0, (s, x) -> s + x) >= {LEAK_PERCENT} * {run})"))
    return leaks.select("doc_id", "text_key", "item_id", "first_word", F.expr("aggregate(equal, 0, (s, x) -> s + x)").alias("equal_words"),
                        F.size("item").alias("item_words"))


def leaked_documents(spark, sf_dir: str) -> DataFrame:
    """Every document and benchmark item that share a passage, with its place and size."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).drop("text_key")


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    leaked = find_leaks(documents, benchmark).select("text_key").distinct()
    return documents.join(leaked, F.xxhash64(documents["text"]) == leaked["text_key"], "left_anti")
