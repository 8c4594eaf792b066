"""Quality rules for documents: repetition counts and distance from the language's usual distributions.

Two histograms describe a text: its bytes by character class, and its words by
common word.  A text whose histogram is far from the average of its language,
by Jensen-Shannon distance, isn't ordinary prose.  Short texts have histograms
of chance, so each distance counts only from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.words import shingle_hashes, text_bytes, texts_as_words, word_hashes
from tidewater.session import read_table, written

#: Most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are with as be at this from by",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}
SYMBOLS = b"#*$%&|<>"
#: Bytes by class; all others (letters beyond ASCII) share the last class.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:'\"()-?", b"!",
           SYMBOLS, b"/\\_=+@~^`[]{}")
#: Characters alone reject a text beyond this distance.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.3, 100
#: Words reject it beyond this distance if both distances together are also beyond the sum.
MAX_WORD_DISTANCE, MAX_SUM, MIN_WORDS = 0.3, 0.44, 50
_STATISTICS = ("id {}, text_key long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, characters array<long>, words array<long>")


def _common_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words, as written and capitalised, and each one's place in the histogram."""
    words = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    forms = [(form.encode(), i) for i, w in enumerate(words) for form in {w, w.capitalize()}]
    data = np.frombuffer(b"".join(f for f, _ in forms), np.uint8)
    ends = np.cumsum([len(f) for f, _ in forms])
    hashes = word_hashes(data, ends - [len(f) for f, _ in forms], ends, lower=False)
    order = np.argsort(hashes)
    return hashes[order], np.array([i for _, i in forms])[order]


def repeated_words(words: np.ndarray, width: int = 5) -> int:
    """Words inside runs of ``width`` words that occur twice or more, the first occurrence included."""
    if len(words) <= width:
        return 0
    _, at, counts = np.unique(shingle_hashes(words, width), return_inverse=True, return_counts=True)
    begins = np.flatnonzero(counts[at] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[begins] += 1
    change[begins + width] -= 1
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Counts and histograms of every row; all are zero for a null or empty text."""
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(F.col(f"`{text_column}`")).alias("text_key"),
                            F.col(f"`{lang_column}`").cast("string").alias("lang"), F.col(f"`{text_column}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, place = _common_words()
        kind = np.full(256, len(CLASSES), np.int64)
        for i, members in enumerate(CLASSES):
            kind[list(members)] = i
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            counts, characters, histograms = [], [], []
            for first, last, words, at in texts_as_words(batch.column("text"), lower=False):
                found = np.minimum(np.searchsorted(common, words), len(common) - 1)
                found = np.where(common[found] == words, place[found], place.max() + 1)
                for row in range(first, last):
                    text = data[offsets[row]:offsets[row + 1]]
                    own = slice(at[row - first], at[row - first + 1])
                    by_class = np.bincount(kind[text], minlength=len(CLASSES) + 1)
                    points = len(text) - int(((text & 0xC0) == 0x80).sum())
                    counts.append((own.stop - own.start, points - by_class[3], by_class[6], repeated_lines(text.tobytes()), repeated_words(words[own])))
                    characters.append(by_class)
                    histograms.append(np.bincount(found[own], minlength=place.max() + 2))
            columns = np.array(counts, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "text_key", "lang")), *map(pa.array, columns),
                 pa.array(characters, pa.list_(pa.int64())), pa.array(histograms, pa.list_(pa.int64()))],
                ["id", "text_key", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "words"])

    return rows.mapInArrow(run, _STATISTICS.format(rows.schema["id"].dataType.simpleString()))


def jensen_shannon(p: str, q: str) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two columns with arrays of counts."""
    return F.expr(f"""sqrt(greatest(0D, aggregate(zip_with(
        transform({p}, x -> x / greatest(1, aggregate({p}, 0D, (s, y) -> s + y))),
        transform({q}, x -> x / greatest(1, aggregate({q}, 0D, (s, y) -> s + y))),
        (a, b) -> if(a > 0, a * log2(2 * a / (a + b)), 0D) + if(b > 0, b * log2(2 * b / (a + b)), 0D)), 0D, (s, x) -> s + x) / 2))""")


def judge(statistics: DataFrame) -> DataFrame:
    """``statistics`` with ``base_failed``, both distances from the language's average, and ``kept``.

    The average is taken over the texts of a language that pass the base rule.
    A null language is one of its own.  ``kept`` is false for texts of under ten
    words, texts made of more than a fifth of repeated runs, and texts too far
    from the average.
    """
    rated = statistics.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    sums = lambda name: F.array(*(F.sum(F.element_at(name, i + 1)) for i in range(_SIZES[name]))).alias(f"usual_{name}")
    usual = rated.where("not base_failed").groupBy(F.col("lang").alias("usual_lang")).agg(sums("characters"), sums("words"))
    rated = rated.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang")), "left").drop("usual_lang")
    rated = rated.withColumns({"character_distance": jensen_shannon("characters", "usual_characters"),
                               "word_distance": jensen_shannon("words", "usual_words")})
    strange = (F.expr(f"word_chars >= {MIN_CHARACTERS} and character_distance > {MAX_CHARACTER_DISTANCE}")
               | F.expr(f"n_words >= {MIN_WORDS} and word_distance > {MAX_WORD_DISTANCE} "
                        f"and word_distance + character_distance > {MAX_SUM}"))
    return rated.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))


_SIZES = {"characters": len(CLASSES) + 1, "words": len({w for line in COMMON_WORDS.values() for w in line.split()}) + 1}


def quality_report(spark, sf_dir: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    rated = judge(written(text_statistics(read_table(spark, sf_dir, "documents")), "text-statistics"))
    return rated.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "character_distance", "word_distance")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns, whatever their names.

    Null and empty texts have no words and don't pass; repeated rows pass or go together.
    """
    good = judge(written(text_statistics(documents), "text-statistics")).where("kept").select("id", "text_key").distinct()
    keyed = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("key"))
    return keyed.join(good, keyed["doc_id"].eqNullSafe(good["id"]) & (keyed["key"] == good["text_key"]), "left_semi").select("row.*")
