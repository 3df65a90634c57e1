"""Quality rules with adaptive thresholds.

Fixed cutoffs for repeated lines, symbols or word lengths fit one language and one kind of source.
Here each (language, source) sets its own: a quantile sketch per measure shows how its documents are
spread, and a document far outside that spread goes.

A sketch counts values in bins whose edges grow by a constant factor, so a quantile is right to about
half that factor. Two sketches merge by adding their counts. That has two uses: tasks count their own
rows and Spark adds them up, and a group with few documents takes the merged sketch of its
language. Counts don't depend on how rows are dealt over tasks, so a repeated task or
another cluster gives the same thresholds.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelens.llm.frames import stored, table, with_columns
from lifelens.llm.hashing import WHITE, ngram_hashes, word_bounds, word_hashes
from lifelens.llm.repeats import repeats

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
GROWTH = 1.02  # of the bins of a sketch
FEW = 200  # documents; smaller groups take the sketch of a larger one
SPREADS = 3.0  # distance from the quartiles, in quartile ranges, at which a document is an outlier


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """Words in windows that occur twice or more in the text, the first occurrence included."""
    again = repeats(ngram_hashes(hashes, window))[1]
    if not again.any():
        return 0
    inside = np.zeros(len(hashes), bool)
    for i in range(window):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


def measures(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS; words are runs of anything but ASCII white space."""
    raw = (text or "").encode()
    units, bounds = np.frombuffer(raw, np.uint8), word_bounds(raw)
    n = len(bounds[0])
    if not n:
        return 0, 0, int(SYMBOLS[units].sum()), 0, 0
    characters = np.count_nonzero((units & 0xC0) != 0x80) - np.count_nonzero(WHITE[units])
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return n, int(characters), int(SYMBOLS[units].sum()), len(lines) - len(set(lines)), repeated_words(word_hashes(raw, bounds))


def measure_texts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of docs (all of them by default) plus n_words, word_chars (code points in words),
    n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words.

    Whole texts count, one at a time. A null text measures as an empty one: all zeros. Every row is
    measured on its own, repeated rows too. Columns of docs with these names are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in COUNTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, found.T)], names=["row", *COUNTS])

    rows = docs.select(F.struct(*kept).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return with_columns(rows.mapInArrow(measure, schema), kept, COUNTS)


# What documents of different length are compared by, and how far from the quartiles any document may be.
RATES = {
    "word_length": ("try_divide(word_chars, n_words)", 1.0),
    "symbols": ("try_divide(n_symbols, word_chars)", 0.02),
    "dup_lines": ("try_divide(n_dup_lines, n_words)", 0.05),
    "repeats": ("try_divide(n_repeat_words, n_words)", 0.4),
}


def fails_base() -> Column:
    """Too short to judge, or mostly repetition, in any language."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def sketches(measured: DataFrame) -> DataFrame:
    """(lang, source, rate, bin, n): one quantile sketch per group and rate; bin is null for a rate of 0."""
    bin_of = lambda x: F.ceil(F.log(GROWTH, F.when(x > 0, x))).cast("int")
    bins = [F.struct(F.lit(name).alias("rate"), bin_of(F.expr(x)).alias("bin")) for name, (x, _) in RATES.items()]
    each = measured.where(~fails_base()).select("lang", "source", F.explode(F.array(*bins)).alias("b"))
    return each.groupBy("lang", "source", "b.rate", "b.bin").agg(F.count("*").alias("n"))


def quartiles(sketch: DataFrame, by: list[str]) -> DataFrame:
    """(by..., documents, limits): what the merged sketches of each group allow, as a map from rate to (low, high)."""
    merged = sketch.groupBy(*by, "rate", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by, "rate")
    upto = F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    value = F.coalesce(F.pow(F.lit(GROWTH), F.col("bin") - 0.5), F.lit(0.0))
    placed = merged.select(*by, "rate", value.alias("x"), upto.alias("upto"), F.sum("n").over(group).alias("documents"))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("documents"), F.col("x")))
    ranges = placed.groupBy(*by, "rate").agg(F.first("documents").alias("documents"), at(0.25).alias("q1"), at(0.75).alias("q3"))
    slack = SPREADS * (F.col("q3") - F.col("q1")) + F.element_at(F.create_map(*[F.lit(v) for name, (_, least) in RATES.items() for v in (name, least)]), F.col("rate"))
    limits = F.map_from_entries(F.collect_list(F.struct("rate", F.struct((F.col("q1") - slack).alias("low"), (F.col("q3") + slack).alias("high")))))
    return ranges.groupBy(*by).agg(F.first("documents").alias("documents"), limits.alias("limits"))


def judge(measured: DataFrame) -> DataFrame:
    """measured plus base_failed and kept: whether a document's rates lie within the limits of its language and source.

    measured has lang, source and the columns of `measure_texts`. Rows with a null language or source
    form groups of their own. A group with fewer than FEW documents is judged by its language. Repeated
    rows count each. Existing columns base_failed and kept are replaced.
    """
    sketch = stored(sketches(measured), "sketches")
    lang = quartiles(sketch, ["lang"]).select(F.col("lang").alias("of"), F.col("limits").alias("of_lang"))
    chosen = quartiles(sketch, ["lang", "source"]).join(lang, F.col("lang").eqNullSafe(F.col("of")))
    limits = F.when(F.col("documents") >= FEW, F.col("limits")).otherwise(F.col("of_lang"))
    chosen = chosen.select(F.col("lang").alias("lang2"), F.col("source").alias("source2"), limits.alias("limits"))
    rates = F.struct(*[F.expr(x).alias(name) for name, (x, _) in RATES.items()])
    rows = measured.select(F.struct(*measured.columns).alias("row"), "lang", "source", rates.alias("rates"), fails_base().alias("base_failed"))
    judged = rows.join(chosen, F.col("lang").eqNullSafe(F.col("lang2")) & F.col("source").eqNullSafe(F.col("source2")), "left")
    usual = F.lit(True)
    for name in RATES:
        usual &= F.col("rates")[name].between(F.col("limits")[name]["low"], F.col("limits")[name]["high"])
    return with_columns(judged.withColumn("kept", ~F.col("base_failed") & usual), measured.columns, ["base_failed", "kept"])


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measures, whether it fails in any language, and whether it stays."""
    measured = stored(measure_texts(table(spark, folder, "documents"), ["doc_id", "lang", "source"]), "measures")
    return judge(measured).select("doc_id", *COUNTS, "base_failed", "kept")
