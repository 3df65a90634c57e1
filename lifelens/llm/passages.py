"""Substring removal on words by super-k-mers.

Every window of `window` consecutive words that also starts earlier (in an earlier document, or
earlier in the same one) is a repeat; the words it covers go, and the first copy stays. Consecutive
windows with the same minimiser travel as one packed string to the minimiser's partition, where
sorting the windows finds every repeated one.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.frames import FIRST_ID, row_key, table, with_columns
from lifelens.llm.hashing import ngram_hashes, word_bounds, word_hashes
from lifelens.llm.repeats import Units, covered, repeated_windows



def word_cutter(text: bytes):
    """Packs words a to b with the white space between them."""
    start, end = word_bounds(text)
    return lambda a, b: text[start[a] : end[b - 1]]


PIECE = 8
WORDS = Units(word_hashes, word_cutter, 6.0)


def earlier_windows(window: int):
    """Whether an equal window came before, for all windows of the packed strings in turn."""

    def find(strings: list[bytes], windows: np.ndarray) -> np.ndarray:
        h = ngram_hashes(word_hashes(b" ".join(strings)), window)
        starts = np.r_[0, np.cumsum(windows + window - 1)][:-1]
        offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        h = h[np.repeat(starts, windows) + offset]
        order = np.argsort(h, kind="stable")
        again = np.zeros(len(h), bool)
        again[order[1:]] = h[order[1:]] == h[order[:-1]]
        return again

    return find


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """docs without the words of repeated passages, plus n_words and n_removed.

    Words are runs of anything but ASCII white space, compared unchanged. Windows are judged on the
    input, not on what is left. White space between kept words stays as it was, and so does the text
    of a document without repeats. A null text has no words and stays null. Documents are ordered by
    doc_id, a null id first; rows that repeat an id are ordered by a hash of their text, and rows that
    repeat both count as one document, so all of them keep or lose the same words. An existing column
    named n_words or n_removed is replaced.
    """
    base = docs.select(row_key().alias("key"), F.coalesce("doc_id", F.lit(FIRST_ID)).alias("doc"), F.struct(*docs.columns).alias("row"))
    spans = repeated_windows(base, WORDS, window, min(PIECE, window), earlier_windows(window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, words, removed = [], [], []
            for text, span in zip(batch.column("row").field("text"), batch.column("spans")):
                text, span = text.as_py(), span.as_py()
                n = gone = 0
                if text is not None and span:
                    raw = text.encode()
                    start, _ = word_bounds(raw)
                    n, drop = len(start), covered(span, window, len(start))
                    gone = int(drop.sum())
                    edge = np.flatnonzero(np.diff(np.r_[False, drop, False]))
                    left, parts = 0, []
                    for a, b in edge.reshape(-1, 2).tolist():  # a removed run goes with the white space behind it
                        parts.append(raw[left : start[a]])
                        left = start[b] if b < n else len(raw)
                    text = b"".join([*parts, raw[left:]]).decode()
                elif text is not None:
                    n = len(word_bounds(text.encode())[0])
                kept.append(text), words.append(n), removed.append(gone)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())], names=["row", "text", "n_words", "n_removed"])

    rows = base.join(spans, "key", "left").select("doc", "row", "spans")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, n_words long, n_removed long"
    return with_columns(rows.mapInArrow(cut, schema), docs.columns, ["text", "n_words", "n_removed"])


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the kept words joined by one space."""
    out = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
