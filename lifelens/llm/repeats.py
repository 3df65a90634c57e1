"""Find every window of a fixed length that already starts earlier in a collection.

A window is `window` consecutive units (bytes or words) of one document. Comparing all windows
would shuffle many times the text, so the search narrows in two steps:

1. `repeated_hashes`: each window is represented by its minimiser, the smallest hash among its
   k-unit pieces. Equal windows have equal minimisers, so a minimiser that occurs once holds no
   repeated window. Only packed hashes travel in this step.
2. `repeated_windows`: consecutive windows that share a repeated minimiser travel as one packed
   string to that minimiser's partition, where a caller's function finds the repeated ones.

A piece of text that a large share of the documents holds is sent once per batch of documents, not
once per document, so no task gathers a hot group.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.llm.frames import by_size, text_of
from lifelens.llm.hashing import distinct, mix, ngram_hashes, sliding_min

LOW48 = np.uint64((1 << 48) - 1)
HASHES_PER_BUCKET = 400_000


def pack48(h: np.ndarray) -> bytes:
    return np.ascontiguousarray(h.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpack48(parts: list[bytes]) -> np.ndarray:
    six = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 6)
    out = np.zeros((len(six), 8), np.uint8)
    out[:, :6] = six
    return out.view("<u8").ravel()


def repeats(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than once, and which items hold one of them."""
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    again = np.zeros(len(h), bool)
    again[order[1:]] = same
    again[order[:-1]] |= same
    return distinct(h[again]), again


def repeated_hashes(docs: DataFrame, hashes_of: Callable[[bytes], np.ndarray], expected: float, counts_only: bool = False) -> DataFrame:
    """(key, hits) of the documents with hashes that occur more than once in the whole collection.

    docs has key (long) and text (binary); `hashes_of` gives a text's hashes; `expected` is about how
    many there are in all and sets the number of buckets, so that each bucket stays small. hits are
    the low 48 bits of the repeated hashes, or their number with `counts_only`. Hashes that collide
    count as repeated, so nothing that repeats is ever missed.
    """
    buckets = max(1, round(expected / HASHES_PER_BUCKET))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 16_000_000):
            keys = batch.column("key").to_numpy()
            own = [hashes_of(t.as_py() or b"") for t in batch.column("text")]
            owner = np.repeat(np.arange(len(keys)), [len(x) for x in own])
            h = np.concatenate(own) if own else np.empty(0, np.uint64)
            if not len(h):
                continue
            values, again = repeats(h)
            rows: list[tuple] = []
            if again.any():  # known here already: the hits pass through, one copy without owner goes to the bucket
                who, low = keys[owner[again]], h[again] & LOW48
                for part in np.array_split(np.arange(len(who)), min(buckets, 1 + len(who) // 50_000)):
                    rows.append((int(who[part[0]]) % buckets, True, who[part].tobytes(), None, pack48(low[part])))
            for mine, of in ((values, None), (h[~again], owner[~again])):
                bucket = ((mine >> np.uint64(24)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(edges)):
                    part = order[edges[b] : edges[b + 1]]
                    who = times_each = None
                    if of is not None:
                        first = np.flatnonzero(np.r_[True, np.diff(of[part]) != 0])
                        who, times_each = keys[of[part][first]].tobytes(), np.diff(np.r_[first, len(part)]).astype(np.int32).tobytes()
                    rows.append((int(b), False, who, times_each, pack48(mine[part])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()))], names=["bucket", "known", "owners", "times", "hashes"])

    def count(bucket: pa.Table) -> pa.Table:
        known, owners, times, hashes = (bucket.column(c).to_pylist() for c in ("known", "owners", "times", "hashes"))
        sent = [i for i, k in enumerate(known) if not k and owners[i] is not None]
        shared = [i for i, k in enumerate(known) if not k and owners[i] is None]
        done = [i for i, k in enumerate(known) if k]
        h = unpack48([hashes[i] for i in sent])
        who = np.repeat(np.frombuffer(b"".join(owners[i] for i in sent), np.int64), np.frombuffer(b"".join(times[i] for i in sent), np.int32))
        more = unpack48([hashes[i] for i in shared])
        hit = repeats(np.concatenate([h, more, more]))[1][: len(h)]
        who = np.concatenate([who[hit], np.frombuffer(b"".join(owners[i] for i in done), np.int64)])
        h = np.concatenate([h[hit], unpack48([hashes[i] for i in done])])
        return pa.Table.from_arrays([pa.array(who, pa.int64()), pa.array(h.astype(np.int64))], names=["key", "hit"])

    sent = docs.select("key", "text").mapInArrow(send, "bucket long, known boolean, owners binary, times binary, hashes binary")
    found = sent.groupBy("bucket").applyInArrow(count, "key long, hit long")
    hits = F.count("hit") if counts_only else F.collect_list("hit")
    return found.groupBy("key").agg(hits.alias("hits"))


@dataclass(frozen=True)
class Units:
    """How texts are cut into units: hashes gives one value per unit, cutter a function that packs units a to b of a text."""

    hashes: Callable[[bytes], np.ndarray]
    cutter: Callable[[bytes], Callable[[int, int], bytes]]
    average_bytes: float


def minimiser_runs(h: np.ndarray, window: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and minimiser of each run of consecutive windows that share a minimiser.

    Last come the minimisers that one run holds twice or more, as periodic text has them: windows of
    such a run may be equal.
    """
    if len(h) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    pieces, m = ngram_hashes(h, piece), window - piece + 1
    least = sliding_min(pieces, m)
    starts = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    lengths = np.diff(np.r_[starts, len(least)])
    values = least[starts]
    # A piece is chosen if it equals the minimum of the run that is the first or the last to hold it.
    at = np.flatnonzero(pieces == np.maximum(least[np.minimum(np.arange(len(pieces)), len(least) - 1)], least[np.maximum(np.arange(len(pieces)) - m + 1, 0)]))
    chosen = pieces[at]
    return starts, lengths, mix(values), mix(chosen[1:][chosen[1:] == chosen[:-1]])


def covered_runs(again: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of true values; no run crosses an edge."""
    breaks = np.zeros(len(again) + 1, bool)
    breaks[edges] = True
    start = np.flatnonzero(again & np.r_[True, ~again[:-1] | breaks[1:-1]])
    end = np.flatnonzero(again & np.r_[~again[1:] | breaks[1:-1], True]) + 1
    return start, end - start


def repeated_windows(docs: DataFrame, units: Units, window: int, piece: int, find: Callable[[list[bytes], np.ndarray], np.ndarray]) -> DataFrame:
    """(key, spans) of documents with windows that also start earlier; spans: array of (start, n), n windows from start.

    docs has key, doc (its place in the order of documents) and row, a struct with the text; rows that
    share a key are one document. A caller that joins docs with the answer by key shares the exchange
    of the texts made here. `find` gets packed
    strings in order of place with their numbers of windows, and says for all windows in turn whether
    an equal one came before.
    """
    pieces = window - piece + 1
    total = docs.agg(F.sum(F.octet_length("row.text"))).first()[0] or 0

    def minimisers(text: bytes) -> np.ndarray:
        return np.concatenate(minimiser_runs(units.hashes(text), window, piece)[2:])

    texts = docs.select("key", F.col("row.text").cast("binary").alias("text"))
    hits = repeated_hashes(texts, minimisers, 2 * total / units.average_bytes / (pieces + 1))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 16_000_000):
            docs_, keys, texts = batch.column("doc").to_numpy(), batch.column("key").to_numpy(), text_of(batch)
            first: set[bytes] = set()
            out: list[tuple] = []
            for i in np.lexsort((keys, docs_)):
                text = (texts[int(i)].as_py() or "").encode()
                cut = units.cutter(text)
                starts, n, h, _ = minimiser_runs(units.hashes(text), window, piece)
                hit = np.isin(h & LOW48, batch.column("hits")[int(i)].values.to_numpy().astype(np.uint64))
                for s, m, x in zip(starts[hit].tolist(), n[hit].tolist(), h[hit].astype(np.int64).tolist()):
                    packed = cut(s, s + m + window - 1)
                    if packed in first:  # its first copy is earlier, so all of its windows repeat
                        out.append((int(keys[i]), int(docs_[i]), int(keys[i]), s, m, None))
                    else:
                        first.add(packed)
                        out.append((x, int(docs_[i]), int(keys[i]), s, m, packed))
            for at in range(0, len(out), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at : at + 20_000]), PACKED.types)], names=PACKED.names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, seen = None, set()
        held: list[tuple[int, int, int]] = []
        strings: list[bytes] = []
        size = 0
        spans: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            if strings:
                keys, starts, n = (np.array(c, np.int64) for c in zip(*held))
                edges = np.r_[0, np.cumsum(n)]
                at, length = covered_runs(find(strings, n), edges)
                row = np.searchsorted(edges, at, side="right") - 1
                spans.append((keys[row], starts[row] + at - edges[row], length))
            out = [np.concatenate(c) if spans else np.empty(0, np.int64) for c in (zip(*spans) if spans else ((), (), ()))]
            held.clear(), strings.clear(), spans.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["key", "start", "n"])

        for batch in batches:
            known: list[tuple[int, int, int]] = []
            for x, key, start, n, packed in zip(*(batch.column(c).to_pylist() for c in ("minimiser", "key", "start", "n", "packed"))):
                if packed is None:
                    known.append((key, start, n))
                    continue
                if x != group:
                    if size > 2_000_000:
                        yield flush()
                        size = 0
                    group, seen = x, set()
                if packed in seen:
                    known.append((key, start, n))
                else:
                    seen.add(packed)
                    held.append((key, start, n))
                    strings.append(packed)
                    size += len(packed)
            if known:
                spans.append(tuple(np.array(c, np.int64) for c in zip(*known)))
        yield flush()

    # A second row of a document would pass for a later copy of it. After a join by key this needs no exchange of its own.
    once = docs.select("key", "doc", "row").join(hits, "key").dropDuplicates(["key"])
    packed = once.mapInArrow(pack, "minimiser long, doc long, key long, start long, n long, packed binary")
    met = packed.repartition("minimiser").sortWithinPartitions("minimiser", "doc", "key", "start").select("minimiser", "key", "start", "n", "packed").mapInArrow(meet, "key long, start long, n long")
    return met.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


PACKED = pa.schema([("minimiser", pa.int64()), ("doc", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("n", pa.int64()), ("packed", pa.binary())])


def covered(spans: list[dict] | None, window: int, length: int) -> np.ndarray:
    """True for each of `length` units that a window of the spans covers."""
    edge = np.zeros(length + 1, np.int64)
    for s in spans or ():
        edge[s["start"]] += 1
        edge[s["start"] + s["n"] + window - 1] -= 1
    return np.cumsum(edge[:-1]) > 0
