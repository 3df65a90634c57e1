"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter trigram is the product of its three letters'
vectors, each permuted by its place; a text is the sum of its trigrams. A language's profile is the
sum of the texts known to be in it, and a text gets the language whose profile has the largest cosine.
"""
from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.frames import table, with_columns

DIMENSIONS = 1024
SYMBOLS = 1024
UNKNOWN = "und"
#: Texts whose trigrams are bound in one go; it sets the speed and the memory, not the result.
TOGETHER = 128


@lru_cache(1)
def symbols() -> np.ndarray:
    """Symbol of each code point: 0 for all but letters; the few letters that share one are of distant scripts."""
    out = np.zeros(0x110000, np.int16)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    out[letters] = np.where(letters < 0x250, letters, letters * 7 % (SYMBOLS - 0x250) + 0x250)
    return out


@lru_cache(1)
def letter_vectors(dimensions: int) -> tuple[np.ndarray, ...]:
    """The letters' vectors, permuted for the first, second and third place of a trigram."""
    base = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
    return tuple(np.ascontiguousarray(np.roll(base, place, axis=1)) for place in range(3))


def bundles(texts: list[str], group: np.ndarray, groups: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """For each group of texts, the sum of their letter trigrams' vectors, each as often as it occurs.

    Texts are lower-cased, and anything between words counts as one blank. Each distinct trigram is
    bound once for all texts given.
    """
    lowered = [f" {t.lower()} " for t in texts]
    edges = np.cumsum([0, *map(len, lowered)])
    s = symbols()[np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)]
    at = np.flatnonzero(np.r_[True, (s[1:] > 0) | (s[:-1] > 0)][: len(s)])
    s = s[at].astype(np.int64)
    middle = np.flatnonzero(s[1:-1])
    owner = np.repeat(group, np.diff(np.searchsorted(at[1:-1][middle], edges)))
    total = np.zeros((groups, dimensions))
    if not len(owner):
        return total
    # Sorted by trigram, then by group: equal entries are counted, and each trigram's entries stand together.
    entries = (s[middle] << 20 | s[middle + 1] << 10 | s[middle + 2]) * groups + owner
    entries.sort()
    first = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]])
    times = np.diff(np.r_[first, len(entries)])
    codes, owner = np.divmod(entries[first], groups)
    new = np.r_[True, codes[1:] != codes[:-1]]
    column, codes = np.cumsum(new) - 1, codes[new]
    one, two, three = letter_vectors(dimensions)
    for start in range(0, len(codes), 2048):
        c = codes[start : start + 2048]
        part = slice(*np.searchsorted(column, (start, start + len(c))))
        counts = np.zeros((groups, len(c)), np.float32)
        counts[owner[part], column[part] - start] = times[part]
        total += counts @ (one[c >> 20] * two[c >> 10 & 1023] * three[c & 1023]).astype(np.float32)
    return total


def language_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profile of each language from docs (text, lang); rows with a null in either teach nothing.

    Tasks add up their own documents, Spark adds up the tasks, and the result has one short vector per
    language.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * TOGETHER):
                part = batch.slice(at, 4 * TOGETHER)
                langs, of = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                for lang, v in zip(langs.tolist(), bundles(part.column("text").to_pylist(), of, len(langs))):
                    sums[lang] += v
        for lang, v in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(v)], names=["lang", "i", "x"])

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sums = known.mapInArrow(add, "lang string, i int, x double").groupBy("lang", "i").agg(F.sum("x").alias("x")).collect()
    out: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for r in sums:
        out[r.lang][r.i] = r.x
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(out.items()) if v.any()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """docs plus lang_pred and score, the cosine with that language's profile (0 if negative).

    Whole texts count. A null text, one without letters, or no profile at all gives `und` and 0. Of
    equal cosines the first language in alphabetical order wins. Existing columns of these two names
    are replaced.
    """
    names, matrix = list(profiles), np.array(list(profiles.values()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for at in range(0, batch.num_rows, TOGETHER):
                texts = [t or "" for t in batch.column("row").slice(at, TOGETHER).field("text").to_pylist()]
                v = bundles(texts, np.arange(len(texts)), len(texts), matrix.shape[1] if names else DIMENSIONS)
                cosines = v @ matrix.T / np.maximum(np.linalg.norm(v, axis=1), 1e-9)[:, None] if names else np.zeros((len(texts), 1))
                known = v.any(1) & bool(names)
                langs += [names[i] if k else UNKNOWN for i, k in zip(cosines.argmax(1).tolist(), known.tolist())]
                scores.append(np.where(known, np.clip(cosines.max(1), 0, 1), 0.0))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(langs, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())], names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return with_columns(rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"), docs.columns, ["lang_pred", "score"])


def held_out(part: int, of: int):
    """True for the documents whose id falls in the part kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == part, F.lit(True))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a known language."""
    docs = table(spark, folder, "documents")
    profiles = language_profiles(docs.where(~held_out(2, 4)))
    return identify_language(docs.select("doc_id", "text"), profiles).select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
