"""Benchmark decontamination by template canonicalisation.

Numbers, units and names become typed placeholders, so a benchmark question that was given other
figures or people still has the template of the original. Hashes of short runs of template words find candidate places; the runs
are so short that any passage that agrees well enough shares one. There question and document are
laid side by side in word order: nearly all words must agree, and each slot value must stand for the
same value wherever it recurs.
"""
from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lifelens.llm.frames import row_key, table
from lifelens.llm.hashing import distinct, ngram_hashes

EDGES = b".,;:!?\"'()[]{}<>*#$%&|-"
NUMBER = re.compile(rb"[-+]?[0-9][0-9.,:/-]*[^0-9\s]{0,3}")
#: Units of measure and money that stand as words of their own.
UNITS = frozenset(b"mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec min h hr hrs day days week weeks month months year years mph kph km/h m/s c f k pa bar v w kw kwh j cal kcal hz khz mhz ghz kb mb gb tb usd eur gbp jpy cent cents dollar dollars euro euros pound pounds percent".split())
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = (xxh3_64_intdigest(x) & ~3 for x in (b"<number>", b"<unit>", b"<name>"))
SLOTS = np.array([NUMBER_SLOT, UNIT_SLOT, NAME_SLOT], np.uint64)
CAPITAL, STOP = np.uint64(1), np.uint64(2)
REMEMBERED = 1_000_000
EDIT = 1 << 20  # cost of a word that disagrees; a slot with another value costs 1
PLACES = 1 << 40
PART_BYTES = 8 << 20
NOUNS = 0.3  # share of capitalised words inside sentences above which they are taken for nouns, not names
LEAKS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("item_id", pa.int64()), ("start_word", pa.int64()), ("agreement", pa.float64()), ("changed_slots", pa.int64())])


def token_code(word: bytes) -> int:
    """Hash of the word without case and outer punctuation, or of its slot; the two low bits say capital and sentence end."""
    core = word.strip(EDGES)
    low = core.lower()
    stop = 2 * (word[-1:] in b".!?:")
    if NUMBER.fullmatch(core):
        return NUMBER_SLOT | stop
    if low in UNITS:
        return UNIT_SLOT | stop
    return xxh3_64_intdigest(low.decode().lower().encode() if not low.isascii() else low) & ~3 | (core[:1].isupper() or core.decode()[:1].isupper()) | stop


class Templates:
    """Template codes of texts; each distinct word is looked at once."""

    def __init__(self) -> None:
        self.codes: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.codes) > REMEMBERED:
            self.codes.clear()
        for w in set(words).difference(self.codes):
            self.codes[w] = token_code(w)
        codes = np.fromiter(map(self.codes.__getitem__, words), np.uint64, len(words))
        first = np.r_[True, codes[:-1] & STOP > 0][: len(codes)]
        return np.where((codes & CAPITAL > 0) & ~first, np.uint64(NAME_SLOT), codes & ~np.uint64(3))


def slot_starts(codes: np.ndarray) -> np.ndarray:
    """First word of each template word: neighbouring names are one slot, and so is a number with the numbers or units behind it."""
    before, code = codes[:-1], codes[1:]
    same = (code == before) & np.isin(code, SLOTS) | (code == UNIT_SLOT) & (before == NUMBER_SLOT)
    return np.flatnonzero(np.r_[True, ~same][: len(codes)])


def slot_values(words: list[bytes], starts: np.ndarray) -> list[bytes]:
    """The words of each template word, without outer punctuation."""
    return [b" ".join(w.strip(EDGES) for w in words[a:b]) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(words)])]


def sure_run(n: int, share: float) -> int:
    """Template words in a row that a text of n surely has in common with any passage that agrees to `share`.

    Words changed or left out, and words added, break it into runs; the longest is shortest if they are spread evenly.
    """
    spare = [(gone, int((n - gone) / share - n + 1e-9)) for gone in range(n) if n - gone >= share * n - 1e-9]
    return max(1, min((ceil((n - gone) / (gone + added + 1)) for gone, added in spare), default=n))


class Question:
    """A benchmark text as a template; its first word is a name or not, as that depends on what stands before it."""

    def __init__(self, item: int, words: list[bytes], codes: np.ndarray):
        starts = slot_starts(codes)
        self.item, self.codes, self.values = item, codes[starts], slot_values(words, starts)
        # Slots around a single word fit almost any text, so there the values must be the same.
        strict = int((~np.isin(self.codes, SLOTS)).sum()) < 2
        # A language that capitalises its nouns makes slots of them; one noun is no stand-in for another.
        nouns = (codes == NAME_SLOT).mean() > NOUNS if len(codes) else False
        self.fixed = np.isin(self.codes, SLOTS) & (strict | (nouns & (self.codes == NAME_SLOT)))

    def agreement(self, codes: np.ndarray, values: list[bytes]) -> tuple[float, int, int, int]:
        """Best agreement with a passage of a document's template, minus the slots with another value, the passage's
        first place, and how many words there come before the question.

        Both are laid side by side in word order with the fewest words changed, left out or added, each of
        which counts as one that disagrees; so does a slot whose value stood for another one before.
        """
        n, m = len(self.codes), len(codes)
        ids = {v: i for i, v in enumerate(dict.fromkeys([*self.values, *values]))}
        own, there = (np.array([ids[v] for v in x]) for x in (self.values, values))
        slot, step = np.isin(self.codes, SLOTS), EDIT * np.arange(m + 1)
        cost = np.zeros((n + 1, m + 1), np.int64)
        price = np.where(self.codes[:, None] != codes, EDIT, slot[:, None] & (own[:, None] != there))
        for i in range(n):
            row = cost[i] + EDIT
            row[1:] = np.minimum(row[1:], cost[i, :-1] + price[i])
            cost[i + 1] = np.minimum.accumulate(row - step) + step
        i, j, length = n, int(cost[n].argmin()), 0
        pairs = []
        while i:
            length += 1
            if j and cost[i, j] == cost[i - 1, j - 1] + price[i - 1, j - 1]:
                i, j = i - 1, j - 1
                if price[i, j] < EDIT:
                    pairs.append((i, j))
            elif cost[i, j] == cost[i - 1, j] + EDIT:
                i -= 1
            else:
                j -= 1
        good = changed = skipped = 0
        to: dict[int, int] = {}
        back: dict[int, int] = {}
        for a, b in reversed(pairs):
            x, y = int(own[a]), int(there[b])
            # A name at either end of the question may have merged with one beside it.
            if a == 0 and slot[a] and values[b].endswith(b" " + self.values[a]):
                y, skipped = x, values[b].count(b" ") - self.values[a].count(b" ")
            elif a == n - 1 and slot[a] and values[b].startswith(self.values[a] + b" "):
                y = x
            if not slot[a] or (x == y or not self.fixed[a]) and to.setdefault(x, y) == y and back.setdefault(y, x) == x:
                good += 1
                changed += bool(slot[a]) and x != y
        return good / length, -changed, j, skipped


class Benchmark:
    """Templates of benchmark texts, found by the hashes of their runs of template words."""

    def __init__(self, texts: list[tuple[int | None, bytes]], share: float):
        self.share, self.questions, self.ids = share, [], [item for item, _ in texts]
        template = Templates()
        runs: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, (_, text) in enumerate(texts):
            words = text.split()
            # Behind other words of a sentence a capital makes the first word a name.
            ways = {t.tobytes(): t for t in (template(words), template([b"a", *words])[1:])} if words else {}
            for codes in ways.values():
                q = Question(item, words, codes)
                size = sure_run(len(q.codes), share)
                runs.setdefault(size, []).append((ngram_hashes(q.codes, size), len(self.questions)))
                self.questions.append(q)
        self.runs = {}
        for size, found in runs.items():
            h, owner, place = np.concatenate([h for h, _ in found]), np.repeat([q for _, q in found], [len(h) for h, _ in found]), np.concatenate([np.arange(len(h)) for h, _ in found])
            order = np.argsort(h)
            maybe = np.zeros(1 << 20, bool)
            maybe[h >> np.uint64(44)] = True
            self.runs[size] = maybe, h[order], owner[order], place[order]

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each question that may be there, and the places in codes where it may start."""
        hits = []
        for size, (maybe, wanted, owner, place) in self.runs.items():
            h = ngram_hashes(codes, size)
            at = np.flatnonzero(maybe[h >> np.uint64(44)])  # few are left to look up
            low, high = np.searchsorted(wanted, h[at]), np.searchsorted(wanted, h[at], side="right")
            n = high - low
            entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            hits.append(owner[entry] * PLACES + np.repeat(at, n) - place[entry] + PLACES // 2)
        found = distinct(np.concatenate(hits)) if hits else np.empty(0, np.int64)
        owner, start = found // PLACES, found % PLACES - PLACES // 2
        edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True]) if len(owner) else np.zeros(1, np.int64)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            q = self.questions[owner[a]].codes
            slack = self.slack(len(q))
            padded = start[a:b, None] + np.arange(-slack, len(q) + slack)
            near = np.zeros((b - a, len(q)), bool)
            around = np.where((padded >= 0) & (padded < len(codes)), codes[np.clip(padded, 0, len(codes) - 1)], np.uint64(0))
            for shift in range(2 * slack + 1):
                near |= around[:, shift : shift + len(q)] == q
            likely = near.sum(1) >= self.share * len(q) - 1e-9
            if likely.any():
                yield int(owner[a]), start[a:b][likely]

    def slack(self, n: int) -> int:
        """How far words left out or added can move the others."""
        return int(n / self.share - n + 1e-9)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """(key, doc_id, item_id, start_word, agreement, changed_slots): each benchmark text found in a document, at its best place.

    benchmark has item_id and text. A text counts as found if at least `share` of its template words
    agree in order, slots included; words added in between count as ones that disagree. In a text
    that capitalises many words inside sentences, as German does, these must stay the same. key is the
    document's `row_key`. Rows with a null text or without words never match; a null doc_id or item_id
    is kept as such; rows that repeat both id and text are reported once. The benchmark goes to the
    documents in parts of bounded size.
    """
    base = docs.select(row_key().alias("key"), "doc_id", F.col("text").cast("binary").alias("text"))
    items = benchmark.where("text IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_BYTES

    def search(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        texts = list(zip(own.column("item_id").to_pylist(), own.column("text").to_pylist()))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted, template = Benchmark(texts, share), Templates()
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    out = leaks_of(batch.slice(at, 200), wanted, template)
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), LEAKS.types)], names=LEAKS.names)

        return base.mapInArrow(find, "key long, doc_id long, item_id long, start_word long, agreement double, changed_slots long")

    return reduce(DataFrame.union, map(search, range(parts))).distinct()


def leaks_of(batch: pa.RecordBatch, wanted: Benchmark, template: Templates) -> list[tuple]:
    """Rows of LEAKS for the documents of a batch, which are searched as one text."""
    words = [(t.as_py() or b"").split() for t in batch.column("text")]
    codes = [template(w) for w in words]
    starts = [slot_starts(c) for c in codes]
    edges = np.cumsum([0, *(len(s) + 1 for s in starts)])
    joined = np.concatenate([np.r_[c[s], np.uint64(0)] for c, s in zip(codes, starts)])
    values: dict[int, list[bytes]] = {}
    best: dict[tuple[int, int], tuple] = {}
    for q, places in wanted.candidates(joined):
        question = wanted.questions[q]
        n = len(question.codes)
        slack = wanted.slack(n)
        # Places whose passages overlap are one passage; it may reach into two documents.
        for group in np.split(places, np.flatnonzero(np.diff(places) > slack) + 1):
            low, high = max(0, int(group[0]) - slack), int(group[-1]) + n + slack
            for d in range(int(np.searchsorted(edges, low, side="right")) - 1, min(len(words), int(np.searchsorted(edges, high)))):
                a, b = max(low - int(edges[d]), 0), min(high - int(edges[d]), len(starts[d]))
                if b - a < wanted.share * n - 1e-9:
                    continue
                if d not in values:
                    values[d] = slot_values(words[d], starts[d])
                got, kept, at, skipped = question.agreement(codes[d][starts[d][a:b]], values[d][a:b])
                if got >= wanted.share - 1e-9:
                    found = (got, kept, -int(starts[d][min(a + at, len(starts[d]) - 1)]) - skipped)
                    best[d, question.item] = max(best.get((d, question.item), found), found)
    keys, ids = batch.column("key").to_pylist(), batch.column("doc_id").to_pylist()
    return [(keys[d], ids[d], wanted.ids[item], -place, got, -kept) for (d, item), (got, kept, place) in best.items()]


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark text that a document holds, re-parameterised ones included."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("key")
