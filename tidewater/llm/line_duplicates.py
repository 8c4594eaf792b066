"""Lines that repeat across a corpus, also with small edits, kept once.

Lines are near if they differ by one character, or by one word for every
WORDS_PER_EDIT they have: the allowed edits grow with the line, and an exchanged
word is one edit however long it is.

Near lines meet in buckets.  A short line is cut into one segment more than the
allowed characters, so it shares a whole segment with any line that near: the
buckets are each line's own segments, and the substrings of it that may be a
segment of a shorter line.  A longer line is cut into phrases, behind every word
with one of a few last letters.  An edited word or character changes at most two
phrases, so if all phrases are put in one order, whatever it is, near lines share
one of their first 2 * edits + 1.  The longest phrases come first, since they are
rare: lines that only share common ones don't meet.  A line with too few phrases
for that is cut into pairs of neighbouring words as well.  Buckets that are still
large are dealt into finer ones by the phrases that the fewest lines hold.  The
distance of those that meet is computed in a band as wide as the allowed edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.llm.components import linked_in_buckets
from tidewater.llm.membership import likely_partners
from tidewater.session import read_table, written

#: Edited characters allowed in any line.
MAX_EDITS = 1
#: One word may be exchanged, added or left out for each so many of the shorter line.
WORDS_PER_EDIT = 16
#: Lines of buckets up to this size are compared without dealing them into finer ones.
SMALL_BUCKET = 16
#: In scripts written without spaces, each character is a word.
_CHARACTER_WORDS = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF]"
_BETWEEN = rf"[ \t]|(?<={_CHARACTER_WORDS})"
#: A phrase ends behind a word with one of these last letters: about every third word in European languages.
_PHRASE_END = " (?<=[ntalygf.] )"
#: Shorter lines are repeated only if they are equal: one edit can make another line of them.
MIN_CHARACTERS = 20
#: Lines that share a segment but differ otherwise are compared only if they agree outside one of so many pieces.
PIECES = 16


def _segments_sql(line: str, max_edits: int) -> Column:
    """Hashes of a line's segments and of its substrings that may be segments of a line shorter by up to ``max_edits``."""
    count = max_edits + 1
    found = set()
    for shorter in range(count):
        length = f"(length({line}) - {shorter})"
        for i in range(count):
            # The last segments are one longer where the length doesn't divide evenly.
            longer = f"greatest(0, {i} - ({count} - {length} % {count}))"
            begin, size = f"{i} * ({length} div {count}) + {longer}", f"{length} div {count} + if({i} >= {count} - {length} % {count}, 1, 0)"
            # An edit before the segment moves it by one, and so does each edit behind it.
            for shift in range(max(-i, shorter - (max_edits - i)), min(i, shorter + max_edits - i) + 1):
                found.add(f"xxhash64({i}, {length}, substring({line}, cast({begin} + {shift} + 1 as int), cast({size} as int)))")
    return F.expr(f"array({', '.join(sorted(found))})")


def _all_but_one_piece(line: str) -> Column:
    """Hashes of a line without one of its pieces: two lines one edit apart are equal outside some piece."""
    found = []
    for shorter in (0, 1):
        length = f"(length({line}) - {shorter})"
        for i in range(PIECES):
            before, behind = f"{i} * {length} div {PIECES}", f"{length} - {i + 1} * {length} div {PIECES}"
            found.append(f"xxhash64({i}, {length}, left({line}, cast({before} as int)), right({line}, cast({behind} as int)))")
    return F.expr(f"array({', '.join(found)})")


def _single_spaces(line: str) -> Column:
    """Whether only single spaces part the words, which is much faster to split at than a pattern."""
    return ~F.contains(F.col(line), F.lit("\t")) & ((F.octet_length(line) == F.length(line)) | ~F.col(line).rlike(_CHARACTER_WORDS))


def _words(line: str) -> Column:
    return F.when(_single_spaces(line), F.split(line, " ")).otherwise(F.split(line, _BETWEEN))


def _keys(parts: str) -> Column:
    """Different parts of a line as numbers, the longest first in their order."""
    return F.expr(f"array_distinct(transform({parts}, p -> shiftleft(63L - least(octet_length(p), 63), 56) | shiftrightunsigned(xxhash64(p), 8)))")


def _parts(lines: DataFrame, max_edits: int) -> DataFrame:
    """``node``, ``line``, ``size`` in words, allowed ``edits``, ``short``, and the keys of ``phrases`` and ``pairs``.

    Near lines that aren't both short share one of their first ``of_phrases``
    phrases or ``of_pairs`` pairs, in any order.
    """
    spaced = F.when(_single_spaces("line"), F.col("line")).otherwise(F.array_join(F.split("line", _BETWEEN), " "))
    lines = lines.select("node", "line", spaced.alias("spaced"))
    lines = lines.select("node", "line", "spaced", F.expr("octet_length(spaced) - octet_length(replace(spaced, ' ', '')) + 1").alias("size"))
    lines = lines.select("*", F.expr(f"greatest(size div {WORDS_PER_EDIT}, {max_edits})").cast("int").alias("edits"),
                         F.when(F.col("size") >= WORDS_PER_EDIT, F.split("spaced", _PHRASE_END)).alias("phrases"))
    words = F.when(F.expr("size(phrases) <= 2 * edits"), F.split("spaced", " "))
    lines = lines.select("node", "line", "size", "edits", _keys("phrases").alias("phrases"), words.alias("words"))
    # An edited character may join or part two words, and so change three pairs.
    return lines.select("node", "line", "size", "edits", (F.col("size") < max(WORDS_PER_EDIT, 3 * max_edits + 2) + max_edits).alias("short"),
                        "phrases", F.expr("2 * edits + 1").alias("of_phrases"), F.expr(f"greatest(2 * edits, {3 * max_edits}) + 1").alias("of_pairs"),
                        F.when(F.col("words").isNotNull(), _keys("transform(sequence(1, size(words) - 1), i -> concat(words[i - 1], ' ', words[i]))")).alias("pairs"))


def _by_size(rows: DataFrame) -> DataFrame:
    """``bucket``, ``node`` for all ``keys``, apart for lines of other sizes: near ones share a class, or the shorter one's next class is the longer one's."""
    own, next_ = (F.floor(F.log(1.3, size)) for size in (F.col("size"), F.expr("size + edits")))
    # An inner explode would first filter by its array, and compute all that leads to it again for each use.
    return (rows.select("node", "keys", F.explode_outer(F.array_distinct(F.array(own, next_))).alias("class"))
            .select("node", "class", F.explode_outer("keys").alias("key")).where("key is not null").select(F.xxhash64("key", "class").alias("bucket"), "node"))


def _buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """``bucket``, ``node``: lines within the allowed edits share a bucket."""
    none = F.expr("array()").cast("array<bigint>")
    first = [F.coalesce(F.expr(f"slice(sort_array({part}), 1, of_{part})"), none) for part in ("phrases", "pairs")]
    segments = F.when(F.col("short"), _segments_sql("line", max_edits)).otherwise(none)
    return _by_size(_parts(lines, max_edits).select("node", "size", "edits", F.concat(*first, segments).alias("keys")))


def _finer_buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """As ``_buckets``, with the rarest parts first: a passage that many lines hold brings together only those with little else."""
    lines = written(_parts(lines, max_edits), "line-parts")
    pieces = _all_but_one_piece("line") if max_edits == 1 else _segments_sql("line", max_edits)
    kinds = [lines.select("node", "size", "edits", F.lit(part).alias("kind"), F.expr(f"size({part}) - of_{part}").alias("spare"), F.explode(part).alias("key"))
             for part in ("phrases", "pairs")]
    keys = kinds[0].union(kinds[1])
    # Parts of one line only come first in the order and bring nothing together, so they are counted but not sent on.
    times = keys.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    # A line's parts are no more than its words, so its group is no larger than the line.
    rarest = (keys.join(times, "key").groupBy("node", "size", "edits", "kind", "spare").agg(F.sort_array(F.collect_list(F.struct("times", "key"))).alias("keys"))
              .select("node", "size", "edits", F.expr("slice(keys, 1, greatest(0, size(keys) - greatest(0, spare))).key").alias("keys")))
    return _by_size(rarest.union(lines.where("short").select("node", "size", "edits", F.array_distinct(pieces))))


def _as_characters(line: str) -> Column:
    """A line with each word as one of a million characters, chosen by its hash."""
    return F.decode(F.unhex(F.array_join(F.transform(
        _words(line), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(1 << 20)) + (1 << 16)), 8, "0")), "")), "UTF-32")


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that isn't blank, with its place."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode_outer(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64("line"))


def _texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``node``, ``line`` for each of ``nodes``."""
    return likely_partners(_lines(documents), nodes, "node").join(nodes, "node").groupBy("node").agg(F.first("line").alias("line"))


def _near(pairs: DataFrame, documents: DataFrame, max_edits: int) -> DataFrame:
    """The pairs of lines (``a``, ``b``) within the allowed edits."""
    pairs = written(pairs, "line-pairs")
    needed = written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "needed-lines")
    lines = _texts(needed, documents)
    lines = lines.withColumn("words", _as_characters("line"))
    # An edited character changes two words at most, so of longer lines the words alone decide.
    lines = lines.withColumn("line", F.when(F.length("words") <= (2 * WORDS_PER_EDIT + 1) * max_edits, F.col("line")))
    both = pairs.join(lines.toDF("a", "line_a", "words_a"), "a").join(lines.toDF("b", "line_b", "words_b"), "b")
    words = F.expr(f"levenshtein(words_a, words_b, cast(least(length(words_a), length(words_b)) div {WORDS_PER_EDIT} as int))")
    return both.where((words >= 0) | (F.levenshtein("line_a", "line_b", max_edits) >= 0)).select("a", "b")


def repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``doc_id``, ``text_key``, ``repeated``: which lines of a text occur in an earlier place, by number from 0.

    ``source`` is the other text that most of its characters come from in equal
    lines, and ``shared`` how many, line ends included.

    Places are ordered by ``doc_id``, text and line.  Texts without such lines
    are left out.  Rows that repeat as a whole count as one text; null and empty
    texts have no lines.
    """
    lines = _lines(documents)

    def refine(nodes: DataFrame) -> DataFrame:
        return _finer_buckets(_texts(written(nodes, "unsettled-lines"), documents), max_edits)

    # Most buckets hold one line only; they are left out before anything else is done with them.
    bucket = Window.partitionBy("bucket")
    shared = (_buckets(lines.where(F.length("line") >= MIN_CHARACTERS), max_edits)
              .select("bucket", "node", F.min("node").over(bucket).alias("least"), F.max("node").over(bucket).alias("most")).where("least < most"))
    members = written(shared.select("bucket", "node").distinct(), "shared-buckets")
    roots = linked_in_buckets(members, lambda pairs: _near(pairs, documents, max_edits), refine, small=SMALL_BUCKET)

    lines = written(lines.select("doc_id", "text_key", "at", "node", (F.length("line") + 1).alias("size")), "lines")
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), "text_key", "at")
    firsts = (lines.groupBy("node").agg(F.min(place).alias("first"), F.max(place).alias("last")).join(roots, "node", "left"))
    linked = firsts.where("root is not null").groupBy("root").agg(F.min("first").alias("of_root"))
    firsts = (firsts.where("first != last or root is not null").join(linked, "root", "left")
              .select("node", F.coalesce("of_root", "first").alias("first"), F.struct("first.doc", "first.text_key").alias("source")))
    repeated = (lines.select("doc_id", "text_key", "at", "node", place.alias("place"), "size")
                .join(firsts, "node").where("place != first")
                .groupBy("doc_id", "text_key", "source").agg(F.collect_set(F.struct("at", "size")).alias("lines")))
    other = F.expr("source != struct(coalesce(doc_id, 9223372036854775807L) as doc, text_key)")
    shared = F.when(other, F.expr("aggregate(lines.size, 0L, (sum, size) -> sum + size)")).otherwise(0)
    return (repeated.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("lines.at")).alias("repeated"), F.max(F.struct(shared.alias("shared"), "source")).alias("most"))
            .select("doc_id", "text_key", "repeated", "most.source", "most.shared"))


def drop_repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, spared_similarity: float | None = None) -> DataFrame:
    """``documents`` with every repeated line removed from ``text``, except where it first occurs.

    With ``spared_similarity``, a text keeps all its lines if it is a near copy of
    one other text: the characters in lines they share are at least that part of
    the characters in either.  Deleting copies is for document deduplication.
    Other columns stay as they are; no row is dropped.
    """
    found = repeated_lines(documents, max_edits).toDF("doc", "key", "repeated", "source", "shared")
    # The given columns stay in a struct of their own, so no name can clash.
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    if spared_similarity is not None:
        source = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), "text_key")
        lengths = rows.select(source.alias("source"), F.length("text").alias("source_length")).distinct()
        found = found.join(lengths, "source", "left")
    rows = rows.join(found, rows["doc_id"].eqNullSafe(found["doc"]) & (rows["text_key"] == found["key"]), "left")
    kept = F.expr("array_join(filter(split(text, '\n'), (line, i) -> not array_contains(repeated, i)), '\n')")
    copied = F.lit(False) if spared_similarity is None else (
        F.col("shared") >= spared_similarity * (F.length("text") + F.col("source_length") + 2 - F.col("shared")))
    text = F.when(F.col("repeated").isNull() | copied, F.col("text")).otherwise(kept)
    return rows.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))


def deduplicated_lines(spark, sf_dir: str) -> DataFrame:
    """Every document with its text after line deduplication."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
