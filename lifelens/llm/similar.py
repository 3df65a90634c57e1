"""Near-duplicate documents: an exact n-gram Jaccard join by vertical partitioning.

All n-grams stand in one global order, the rarest first, and that order is cut into fragments. The
overlap of two documents is counted fragment by fragment and summed per pair, so no task needs a
whole document or a whole pair. Which pairs are counted follows from three facts about documents
that are similar enough:

- most n-grams of either must occur elsewhere too, which rules out nearly all documents after one
  exchange of packed hashes (`repeated_hashes`);
- they share an n-gram among the rarest few of both;
- n-grams that occur nowhere else add to the union only, and the places of the shared ones in the
  order leave only so many behind them; both bound the similarity of a pair before it is counted.

Documents with equal sets are one class, counted once. Each document is first compared with the
member of its group that has the fewest n-grams of its own, which links a large group of copies by a
star. After that only pairs not yet in one component are counted, so groups are never expanded into
all their pairs.
"""
from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lifelens.llm.frames import by_size, stored, table, text_bytes
from lifelens.llm.hashing import distinct, mix, ngram_hashes, word_hashes
from lifelens.llm.repeats import repeated_hashes
from lifelens.operators.graph import connected_components

FRAGMENTS = 4
PARITIES = [f"p{i}" for i in range(16)]


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-word shingles; fewer words are one shingle, no words none."""
    words = word_hashes(text.lower())
    if 0 < len(words) < n:
        return mix(words[:1] + ngram_hashes(words, len(words)) + np.uint64(len(words)))
    return distinct(ngram_hashes(words, n))


def parities(sets: list[np.ndarray]) -> list[pa.Array]:
    """Whether each of 64 * len(PARITIES) groups of n-grams holds an odd number of a set's, as columns of 64 bits.

    Two sets differ in at least as many n-grams as they have unequal bits here, and so share at most
    half of what is left of both.
    """
    bits = 64 * len(PARITIES)
    odd = np.array([np.bincount(s.view(np.uint64) % np.uint64(bits), minlength=bits) & 1 for s in sets], np.uint8).reshape(-1, bits)
    return [pa.array(c) for c in np.ascontiguousarray(np.packbits(odd, 1)).view(np.int64).T]


def needed(size: int, similarity: float) -> int:
    """Least overlap of a set of this size with any set similar enough."""
    return ceil(similarity * size - 1e-9)


def leading(h: np.ndarray, similarity: float) -> np.ndarray:
    """Enough of the smallest hashes that similar sets share at least a fifth of the smaller set there."""
    return h[: len(h) - needed(len(h), similarity) + max(1, len(h) // 5)]


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.75) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked, directly or through others, by Jaccard >= similarity.

    Texts are lower-cased (A-Z) and cut at ASCII white space; a set holds the distinct n-word shingles.
    component_id is the smallest doc_id reachable. A document without words links with nothing. Rows
    with a null doc_id are counted but never linked, and their component_id is null; rows that repeat
    an id are one document with several texts.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            sets = [shingles(t.as_py() or b"", n) for t in batch.column("text")]
            marks = [xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(marks, pa.int64())], names=["doc_id", "n", "mark"])

    sizes = stored(texts.mapInArrow(measure, "doc_id long, n long, mark long"), "sizes")
    keyed = texts.where("doc_id IS NOT NULL").withColumnRenamed("doc_id", "key")
    hits = repeated_hashes(keyed, lambda t: leading(shingles(t, n), similarity), text_bytes(docs) / 6 * 0.45, counts_only=True)
    enough = F.greatest(F.lit(1), F.floor(F.ceil(similarity * F.col("n") - 1e-9) / 5))
    classes = sizes.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "mark").agg(F.min("doc_id").alias("doc"))
    likely = stored(hits.withColumnRenamed("key", "doc").join(classes, "doc").where(F.col("hits") >= enough).select("doc", "n"), "likely")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            sets = [shingles(t.as_py() or b"", n).astype(np.int64) for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets), pa.int64())), *parities(sets)], names=["doc", "grams", *PARITIES])

    grams = texts.join(likely.select(F.col("doc").alias("doc_id")), "doc_id").withColumnRenamed("doc_id", "doc").mapInArrow(spell, "doc long, grams array<long>, " + ", ".join(f"{p} long" for p in PARITIES))
    links = linked_pairs(stored(grams, "grams"), similarity)
    to_class = sizes.join(classes, ["n", "mark"], "left").select("doc_id", F.col("n").alias("n_shingles"), "doc")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc", "doc_id")).otherwise(F.col("doc_id"))
    return to_class.join(links.withColumnRenamed("node", "doc"), "doc", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def linked_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the sets (doc, grams: array of distinct longs) that link with another one."""
    flat = sets.select("doc", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    often = flat.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    ordered = flat.join(often, "gram").groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("shared"))
    ordered = ordered.withColumn("r", F.size("shared")).where(F.col("r") >= F.ceil(similarity * F.col("n") - 1e-9))
    ordered = stored(ordered.select("doc", "n", "r", F.col("shared.gram").alias("shared")), "ordered")

    # The n - r grams of its own come first in a document's order, so that many fewer shared ones can open it.
    opening = F.col("r") - F.ceil(similarity * F.col("n") - 1e-9).cast("int") + 1
    heads = stored(ordered.select(F.posexplode(F.slice("shared", 1, opening)).alias("at", "gram"), "doc", "n", "r"), "heads")
    lead = heads.groupBy("gram").agg(F.min(F.struct(F.expr("n - r").alias("own"), "doc", "n", "r")).alias("b"), F.count("*").alias("docs")).where("docs > 1")
    stars = heads.join(lead, "gram").where("doc <> b.doc").select(F.col("doc").alias("a"), F.col("b.doc").alias("b"), "n", "r", F.col("b.n").alias("n2"), F.col("b.r").alias("r2"))
    first = count_overlaps(stars.where(may_link(similarity)).select("a", "b").distinct(), ordered, similarity)
    groups = stored(connected_components(first), "groups")

    # Pairs of different components that still share an opening gram.
    group = F.coalesce("component", "doc")
    heads = heads.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select("gram", "at", "doc", "n", "r", group.alias("g"))
    mixed = heads.groupBy("gram").agg(F.min("g").alias("g1"), F.max("g").alias("g2")).where("g1 <> g2").select("gram")
    heads = stored(heads.join(mixed, "gram").join(sets.select("doc", *PARITIES), "doc"), "open")
    other = heads.select("gram", *[F.col(p).alias(f"{p}_2") for p in PARITIES], F.col("at").alias("at2"), F.col("doc").alias("b"), F.col("n").alias("n2"), F.col("r").alias("r2"), F.col("g").alias("g2"))
    # Both openings are in the global order. So what a pair can share is what its openings share up to
    # one common gram, plus the shorter rest behind it.
    behind = lambda at, at2: F.least(F.col("r") - at, F.col("r2") - at2) - 1
    wanted = F.ceil(similarity / (1 + similarity) * (F.col("n") + F.col("n2")) - 1e-9)
    within_reach = F.least("at", "at2") + 1 + behind(F.col("at"), F.col("at2")) >= wanted
    unequal = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"{p}_2"))) for p in PARITIES), F.lit(0))
    alike = F.col("n") + F.col("n2") - unequal >= 2 * wanted
    met = heads.withColumnRenamed("doc", "a").join(other, (heads.gram == other.gram) & (F.col("g") < F.col("g2")) & may_link(similarity) & within_reach & alike)
    rest = met.groupBy("a", "b", "n", "n2", "r", "r2").agg(F.count("*").alias("both"), F.max("at").alias("last"), F.max("at2").alias("last2"))
    rest = rest.where(F.col("both") + behind(F.col("last"), F.col("last2")) >= wanted).select("a", "b")
    second = count_overlaps(rest, ordered, similarity)
    return connected_components(second.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def may_link(similarity: float):
    """Whether sets of n and n2 grams, r and r2 of them not their own alone, can be similar enough:
    they share min(r, r2) at most, and every gram of its own adds to the union."""
    most = F.least("r", "r2")
    return most >= similarity * (F.col("n") + F.col("n2") - most) - 1e-9


def count_overlaps(pairs: DataFrame, ordered: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that are similar enough: partial overlaps per fragment of the order, summed per pair."""
    of = lambda i: F.filter("shared", lambda g: F.pmod(g, F.lit(FRAGMENTS)) == i)
    parts = ordered.select("doc", "n", F.posexplode(F.array(*[of(i) for i in range(FRAGMENTS)])).alias("part", "grams"))
    left = parts.select(F.col("doc").alias("a"), F.col("n").alias("na"), "part", F.col("grams").alias("ga"))
    right = parts.select(F.col("doc").alias("b"), F.col("n").alias("nb"), "part", F.col("grams").alias("gb"))
    partial = pairs.join(left, "a").join(right, ["b", "part"]).select("a", "b", "na", "nb", F.size(F.array_intersect("ga", "gb")).alias("both"))
    total = partial.groupBy("a", "b", "na", "nb").agg(F.sum("both").alias("both"))
    return total.where(F.col("both") >= similarity * (F.col("na") + F.col("nb") - F.col("both")) - 1e-9).select("a", "b")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its set of 5-word shingles and the smallest id it is linked with."""
    return similar_documents(table(spark, folder, "documents"))
