"""Language-model scores of whole documents.

Two scores come from the training documents: the sum of smoothed word frequencies, and a gated
recurrent model's probability of the text. Both learn from every training document. The recurrent
model learns in many tasks at once, each on its own share of the documents; the tasks' weights are
averaged after each pass. Texts are split into words once to count them and once to replace them by
the model's ids, which are stored: training and scoring read those.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lifelens.llm.frames import by_size, row_key, stored, table
from lifelens.llm.hashing import word_bounds, word_hashes
from lifelens.llm.recurrent import OUTPUTS, SHAPES, Params, flatten, log_likelihoods, new_params, train, unflatten

#: The commonest words go to every task with their counts (16 bytes each); the others are joined.
COMMON = 1 << 18
END = xxh3_64_intdigest(b"")  # no word is empty
RARE_ID, END_ID, WORD_ID = 0, 1, 2
PASSES = 2
TOGETHER = 1 << 16  # bytes of text


def tokens(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased words of the column text, with one end behind each text, and where each text's tokens end.

    Short texts come several at a time, which takes far fewer array operations than one by one.
    """
    for part in by_size([batch], TOGETHER):
        texts = [(t or b"").lower() for t in part.column("text").to_pylist()]
        if texts:
            joined = b" ".join(texts)
            start, end = word_bounds(joined)
            words = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
            yield np.insert(word_hashes(joined, (start, end)), words, np.uint64(END)), words + np.arange(1, len(texts) + 1)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, c) over all texts; word is the token's hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, c = np.unique(np.concatenate([h for h, _ in tokens(batch)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(c, pa.int64())], names=["word", "c"])

    return texts.select("text").mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Vocabulary:
    """The commonest words: their counts, and the output ids of those that the model tells apart."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        ids = np.full(len(words), RARE_ID, np.int32)
        ids[words == END] = END_ID
        others = np.flatnonzero(words != END)[: OUTPUTS - WORD_ID]
        ids[others] = np.arange(WORD_ID, WORD_ID + len(others))
        order = np.argsort(words)
        self.words, self.counts, self.ids = words[order], counts[order], ids[order]

    def look_up(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token is common, its count (0 if not), and its output id."""
        if not len(self.words):
            return np.zeros(len(h), bool), np.zeros(len(h), np.int64), np.where(h == END, END_ID, RARE_ID).astype(np.int32)
        at = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
        there = self.words[at] == h
        return there, np.where(there, self.counts[at], 0), np.where(there, self.ids[at], np.where(h == END, END_ID, RARE_ID)).astype(np.int32)


def id_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The output ids of each document, from the column ids, which holds two bytes for each."""
    return [np.frombuffer(ids, np.int16) for ids in batch.column("ids").to_pylist()]


def trained_model(texts: DataFrame, vocabulary: Vocabulary, total: int) -> Params:
    """Weights learnt from texts (ids): the average, by tokens, of what the tasks learnt in each pass."""
    counts = np.zeros(OUTPUTS)
    np.add.at(counts, vocabulary.ids, vocabulary.counts)
    counts[RARE_ID] = max(0, total - counts[1:].sum())
    p = new_params(counts)
    for _ in range(PASSES):

        def learn(batches: Iterator[pa.RecordBatch], start: Params = p) -> Iterator[pa.RecordBatch]:
            own = {k: v.copy() for k, v in start.items()}
            memory = {k: np.full(s, 1e-4, np.float32) for k, s in SHAPES.items()}
            seen = 0
            for batch in batches:
                docs = id_arrays(batch)
                if docs:
                    train(own, docs, memory)
                seen += sum(map(len, docs))
            if seen:
                flat = flatten(own).astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(flat)), pa.int32()), pa.array(np.r_[seen, flat])], names=["i", "x"])

        sums = texts.select("ids").mapInArrow(learn, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").toArrow()
        if sums.num_rows:
            x = sums.column("x").to_numpy()
            p = unflatten(x[1:] / x[0])
    return p


def language_model_scores(docs: DataFrame, learns: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    `learns` says which documents of docs (doc_id, text) are learnt from. Tokens are lower-cased words
    (A-Z) between ASCII white space, and one end; a null text has only the end. n_known counts tokens
    that occur in training. base_score adds up log10((c + 0.5) / (N + 0.5 (V + 1))); score is the
    recurrent model's log10 probability of the whole text. A word outside the model's vocabulary is
    the rare token times its smoothed share of all rare words. Without training documents both scores
    use zero counts. A null doc_id is scored like any other.
    """
    texts = docs.select("doc_id", row_key().alias("key"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col("text").cast("binary").alias("text"))
    counts = stored(word_counts(texts.where("learns")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = counts.orderBy(F.desc("c"), "word").limit(COMMON).toArrow()
    vocabulary = Vocabulary(common.column("word").to_numpy().astype(np.int64).view(np.uint64), common.column("c").to_numpy())
    named = vocabulary.ids != RARE_ID
    base_of = np.log10(total + 0.5 * (distinct + 1))
    rare_of = np.log10(total - int(vocabulary.counts[named].sum()) + 0.5 * (distinct - int(named.sum()) + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, ids, rare = [], [], []
            for h, ends in tokens(batch):
                there, c, own = vocabulary.look_up(h)
                log_c, unnamed = np.where(there, np.log10(c + 0.5), 0), own == RARE_ID
                # Sums over each text's tokens.
                n, known, others, log_all, log_others = (np.add.reduceat(x, np.r_[0, ends[:-1]], dtype=x.dtype if x.dtype == float else np.int64) for x in (np.ones_like(there), there, unnamed, log_c, log_c * unnamed))
                rows.append((n, known, log_all - n * base_of, log_others - others * rare_of))
                ids.extend(x.tobytes() for x in np.split(own.astype(np.int16), ends[:-1]))
                rare.append(h[~there].astype(np.int64))
            n, known, base, rest = map(np.concatenate, zip(*rows))
            ends = np.r_[0, np.cumsum(n - known)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), batch.column("learns"), pa.array(n), pa.array(known), pa.array(base), pa.array(rest), pa.array(ids, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare)))], names=["doc_id", "key", "learns", "n_tokens", "known", "base", "rest", "ids", "rare"])

    encoded = stored(texts.mapInArrow(encode, "doc_id long, key long, learns boolean, n_tokens long, known long, base double, rest double, ids binary, rare array<long>"), "encoded")
    model = trained_model(encoded.where("learns"), vocabulary, total)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = log_likelihoods(model, id_arrays(batch)) / np.log(10) + batch.column("rest").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(likely)], names=[*batch.schema.names[:-2], "likely"])

    scored = stored(encoded.drop("rare").mapInArrow(score, "doc_id long, key long, learns boolean, n_tokens long, known long, base double, likely double"), "scored")
    rare = encoded.select("key", F.explode("rare").alias("word")).groupBy("key", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "word", "left").groupBy("key").agg(F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("more"), F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("log_c"))
    # Rows that repeat id and text were added up under one key.
    copies = scored.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    out = scored.join(rare, "key", "left").join(copies, "key", "left")
    share = lambda c: F.coalesce(F.col(c) / F.coalesce("copies", F.lit(1)), F.lit(0))
    return out.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", (F.col("known") + share("more")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + share("log_c")).alias("base_score"), (F.col("likely") + share("log_c")).alias("score"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model_scores(table(spark, folder, "documents"), ~held_out)
