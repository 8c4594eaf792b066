"""Secrets in texts: patterns of known forms, and strings that look random.

Two character Markov models are compared: one of random strings and one of
ordinary words and identifiers.  Their labelled samples come from the texts
themselves: what the patterns find is random, every other word is ordinary.  A
long run of key characters is reported where the log-likelihood ratio favours
the random model clearly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.session import read_table, written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that the models judge: they hold a letter, as numbers alone look random everywhere.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
KINDS = ("assign", "access", "hex", "random")
#: Least log-likelihood ratio for each character of a run.
MIN_RATIO = 1.0
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Characters by number; all others share the last.
_CODE = np.full(256, len(_ALPHABET), np.int64)
_CODE[list(_ALPHABET.encode())] = np.arange(len(_ALPHABET))
_SIZE = len(_ALPHABET) + 1


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find, leftmost and without overlap for each kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _pairs(texts: list[bytes]) -> np.ndarray:
    """Counts of neighbouring characters."""
    codes = _CODE[np.frombuffer(b"\n".join(texts), np.uint8)]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE**2)


def learn(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each character after each other, from all texts; zeros if there are none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        secret, every = np.zeros(_SIZE**2, np.int64), np.zeros(_SIZE**2, np.int64)
        for batch in batches:
            for scalar in batch.column(0):
                text = scalar.as_py() or ""
                every += _pairs([text.encode()])
                if found := known_forms(text):
                    secret += _pairs([(text[a:b] if kind != "assign" else ASSIGN.match(text, a)[2]).encode() for kind, a, b in found])
        at = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(secret[at]), pa.array(every[at])], ["pair", "secret", "every"])

    counts = documents.select(F.col(f"`{text_column}`")).mapInArrow(count, "pair long, secret long, every long")
    # At most one row for each pair of characters.
    rows = counts.groupBy("pair").agg(F.sum("secret"), F.sum("every")).collect()
    secret, every = np.zeros((2, _SIZE**2))
    for pair, s, e in rows:
        secret[pair], every[pair] = s, e - s
    secret, ordinary = secret.reshape(_SIZE, _SIZE), _with_identifiers(np.maximum(every, 0).reshape(_SIZE, _SIZE))
    given = lambda c: np.log((c + 0.5) / (c + 0.5).sum(1, keepdims=True))
    # Secrets of other alphabets than the samples' are even: they have half of the random model.
    return np.logaddexp(given(secret), -np.log(62)) - np.log(2) - given(ordinary) if rows else np.zeros((_SIZE, _SIZE))


def _with_identifiers(pairs: np.ndarray) -> np.ndarray:
    """Counts of the words' letter pairs, with a tenth as many in capitals and at joints like those of joinedWords and joined_words."""
    upper, lower, marks = slice(0, 26), slice(26, 52), slice(62, _SIZE - 1)
    inside = pairs[lower, lower] / 10
    ends, begins = inside.sum(1), inside.sum(0)
    out = pairs.copy()
    out[upper, upper] += inside
    out[lower, upper] += np.outer(ends, begins) / max(1, inside.sum()) / 5
    for letters in (upper, lower):
        out[letters, marks] += ends[:, None] / 25
        out[marks, letters] += begins[None] / 25
    return out


def random_runs(text: str, ratios: np.ndarray) -> list[tuple[str, int, int]]:
    """Runs of key characters with a letter whose ratio is at least MIN_RATIO for each character."""
    found = []
    for m in CANDIDATE.finditer(text):
        codes = _CODE[np.frombuffer(m[0].encode(), np.uint8)]
        if ratios[codes[:-1], codes[1:]].mean() >= MIN_RATIO:
            found.append(("random", *m.span()))
    return found


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``spans`` (kind, start, end in code points, end exclusive) of every row, by start, then kind.

    A null or empty text has no spans; repeated rows each get theirs; other columns are ignored.
    """
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    ratios = learn(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = []
            for scalar in batch.column("text"):
                text = scalar.as_py() or ""
                found = known_forms(text)
                covered = [(a, b) for _, a, b in found]
                found += [x for x in random_runs(text, ratios) if not any(a < x[2] and x[1] < b for a, b in covered)]
                spans.append([dict(zip(("kind", "start", "end"), x)) for x in sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "spans"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind string, start long, end long>>")


def secret_report(spark, sf_dir: str) -> DataFrame:
    """Counts of each known form in every document, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    listed = lambda only: f"array_join(transform({only}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = {f"n_{kind}": F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)") for kind in KINDS[:3]}
    return found.withColumns(counts).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(F.expr(listed("filter(spans, s -> s.kind != 'random')")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"))
