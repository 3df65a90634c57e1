"""Substring removal on bytes by sorted suffixes.

A byte goes if a string of `length` bytes that covers it also starts earlier in the collection. The
texts that can hold such strings meet in partitions (see `repeats`). There the suffixes are ranked by
their first `length` bytes: those of equal rank hold the same string, and all but the first of them
repeat it.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.frames import FIRST_ID, row_key, table, with_columns
from lifelens.llm.hashing import BYTE_HASHES
from lifelens.llm.repeats import Units, covered, covered_runs, repeated_windows

BYTES = Units(lambda text: BYTE_HASHES[np.frombuffer(text, np.uint8)], lambda text: lambda a, b: text[a:b], 1.0)
PIECE = 40


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix by its first `depth` bytes (zeros follow the text), by prefix doubling."""
    size = min(depth, 7)
    padded = np.r_[text, np.zeros(depth, np.uint8)].astype(np.uint64)
    rank = np.zeros(len(text), np.uint64)
    for i in range(size):
        rank = rank << np.uint64(8) | padded[i : i + len(text)]
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        if size == depth:
            return rank
        step = min(size, depth - size)
        behind = np.r_[rank[step:] + np.uint64(1), np.zeros(step, np.uint64)][: len(text)]
        rank, size = rank << np.uint64(32) | behind, size + step


def earlier_strings(length: int):
    """Whether an equal string of `length` bytes came before, for all windows of the packed strings in turn."""

    def find(strings: list[bytes], windows: np.ndarray) -> np.ndarray:
        rank = suffix_ranks(np.frombuffer(b"".join(strings), np.uint8), length)
        starts = np.r_[0, np.cumsum(windows + length - 1)][:-1]
        offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        rank = rank[np.repeat(starts, windows) + offset]
        order = np.argsort(rank, kind="stable")
        again = np.zeros(len(rank), bool)
        again[order[1:]] = rank[order[1:]] == rank[order[:-1]]
        return again

    return find


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """docs plus n_bytes, removed (array of start and end of each maximal removed run of bytes) and kept (binary).

    Strings are judged on the input, not on what is left, and never cross documents. kept is binary
    because a cut may fall inside a character. A null text counts as empty. Documents are ordered by
    doc_id, a null id first; rows that repeat an id are ordered by a hash of their text, and rows that
    repeat both count as one document. Existing columns named n_bytes, removed or kept are replaced.
    """
    base = docs.select(row_key().alias("key"), F.coalesce("doc_id", F.lit(FIRST_ID)).alias("doc"), F.struct(*docs.columns).alias("row"))
    spans = repeated_windows(base, BYTES, length, min(PIECE, length), earlier_strings(length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, span in zip(batch.column("row").field("text"), batch.column("spans")):
                raw, span = (text.as_py() or "").encode(), span.as_py()
                runs = []
                n = len(raw)
                if span:
                    drop = covered(span, length, n)
                    start, size = covered_runs(drop, np.array([0, n]))
                    runs = [{"start": a, "end": a + b} for a, b in zip(start.tolist(), size.tolist())]
                    raw = np.frombuffer(raw, np.uint8)[~drop].tobytes()
                out.append((n, runs, raw))
            n, runs, raw = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n, pa.int64()), pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(raw, pa.binary())], names=["row", "n_bytes", "removed", "kept"])

    rows = base.join(spans, "key", "left").select("doc", "row", "spans")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return with_columns(rows.mapInArrow(cut, schema), docs.columns, ["n_bytes", "removed", "kept"])


def substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes, maximal removed runs and the SHA-256 of the bytes kept."""
    out = remove_repeated_substrings(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
