"""Byte-pair encoding of whole texts, and decoding of the ids.

A text is cut before each white-space run that follows a word; byte-pair merges
never cross such a cut.  Inside a task each distinct word is
encoded once, and its ids are placed wherever it occurs.  Decoding takes each
id's piece of bytes from a table of the vocabulary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.words import portions
from tidewater.session import read_table

#: Unicode's White_Space characters, which the tokenizer's own pattern splits at.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
#: Bytes of text, or ids, that are worked on at once.
PORTION = 2 << 20
#: A task forgets its encoded words beyond so many and starts anew.
TABLE_WORDS = 200_000
#: The tokenizer keeps a large record for each word of a call.
ENCODED_AT_ONCE = 5_000
_WORDS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


def _vocabulary(path: str | None) -> str:
    """The tokenizer file's content, a few MB at most, so executors need not see the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(documents: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``token_ids`` of every row; a null or empty text has no ids.  Other columns are ignored."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(_vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary.value)
        table, of_word = {}, _WordIds()
        for batch in (part for whole in batches for part in portions(whole, "text", PORTION)):
            if len(table) > TABLE_WORDS:
                table, of_word = {}, _WordIds()
            places, ends = [np.zeros(0, np.int32)], [0]
            for text in batch.column("text"):
                words = _WORDS.findall(text.as_py() or "")
                places.append(np.fromiter((table.setdefault(w, len(table)) for w in words), np.int32, len(words)))
                ends.append(ends[-1] + len(words))
            new = islice(table, len(of_word.sizes), None)
            while some := list(islice(new, ENCODED_AT_ONCE)):
                of_word.add([x.ids for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)])
            ids, at = of_word.at(np.concatenate(places))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(at[ends], pa.int32()), pa.array(ids))],
                                             ["id", "token_ids"])

    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>")


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str):
    """One tokenizer for each Python worker, without threads of its own, which would each keep memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordIds:
    """The ids of all words encoded so far, end to end."""

    def __init__(self):
        self.flat, self.sizes, self.begins = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.begins = np.concatenate([self.begins, len(self.flat) + np.cumsum(sizes) - sizes])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))])
        self.sizes = np.concatenate([self.sizes, sizes])

    def at(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of words, and where each word's begin, with the end."""
        lengths = self.sizes[words]
        at = np.append(0, np.cumsum(lengths))
        return self.flat[np.arange(at[-1]) + np.repeat(self.begins[words] - at[:-1], lengths)], at


@lru_cache(maxsize=1)
def _pieces(vocabulary: str) -> pa.Array:
    """The bytes of every id.  Byte-level vocabularies write each byte as one printable character."""
    from tokenizers import Tokenizer
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    names = Tokenizer.from_str(vocabulary).get_vocab()
    pieces = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        pieces[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
    return pa.array(pieces, pa.binary())


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``id``, ``token_ids`` and the decoded ``text`` of rows with ``id`` and ``token_ids``; bytes that aren't UTF-8 become U+FFFD."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(_vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(vocabulary.value)
        for batch in (part for whole in batches for part in portions(whole, "token_ids", PORTION)):
            ids = batch.column("token_ids")
            ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
            parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids.flatten()))
            texts = [x.as_py().decode("utf-8", "replace") for x in pc.binary_join(parts, b"")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, pa.array(texts, pa.string())], ["id", "token_ids", "text"])

    rows = encoded.select("id", F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, text string")


def encoding_digests(spark, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    back = decode(encode(read_table(spark, sf_dir, "documents")))
    return back.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
