"""Byte-pair encoding by forced boundaries, and decoding.

A byte-pair merge only ever builds tokens of the vocabulary. Two neighbouring bytes that stand side
by side in no token can therefore never end up in one: the text may be cut between them, and the
fragments encoded on their own and put together again. Fragments are short and recur, so each is
encoded once per task and looked up after that.
"""
from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lifelens.llm.frames import table, with_columns

REMEMBERED = 32_000_000  # bytes of pieces and their ids; a Python object costs about 100 more


def normalised(text: str) -> str:
    """Composed (NFC) and in lower case, letter by letter: a capital sigma has one small form wherever it stands."""
    return normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class FragmentEncoder:
    """Encodes texts as the `tokenizers` library does for a byte-level BPE file with word ends
    that composes and lower-cases texts and splits them by one pattern."""

    def __init__(self, settings: str):
        spec = json.loads(settings)
        whole = Tokenizer.from_str(settings)
        self.last = whole.model.tokenize
        self.pieces_of = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        suffix = spec["model"]["end_of_word_suffix"] or ""
        spec["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(spec)).model.tokenize
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # The vocabulary writes each byte as one character: those of Latin-1 that print stand for themselves.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        self.characters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        bytes_of = {c: b for b, c in self.characters.items()}
        self.apart = np.ones((256, 256), bool)  # byte pairs that no token holds
        for token in spec["model"]["vocab"]:
            b = [bytes_of[c] for c in token.removesuffix(suffix)]
            self.apart[b[:-1], b[1:]] = False
        self.special_pieces = {s: packed([i]) for s, i in self.special.items()}  # no piece of ordinary text looks like these
        self.forget()

    def forget(self) -> None:
        self.pieces, self.held = dict(self.special_pieces), 0

    def learn(self, new: set[str]) -> None:
        """Cut all new pieces at their forced boundaries at once, then encode fragment by fragment."""
        raw = [p.encode() for p in new]
        ends = np.cumsum([len(r) for r in raw])
        text = np.frombuffer(b"".join(raw), np.uint8)
        cut = np.flatnonzero(self.apart[text[:-1], text[1:]]) + 1
        cut = cut[~np.isin(cut, ends)]
        of = np.searchsorted(ends, cut, side="right")
        cuts: dict[int, list[int]] = {}
        for i, c in zip(of.tolist(), (cut - np.r_[0, ends][of]).tolist()):
            cuts.setdefault(i, []).append(c)
        for i, (piece, b) in enumerate(zip(new, raw)):
            shown = b.decode("latin-1").translate(self.characters)
            ids: list[int] = []
            start = 0
            for c in cuts.get(i, ()):
                ids += [t.id for t in self.inner(shown[start:c])]
                start = c
            self.pieces[piece] = found = packed(ids + [t.id for t in self.last(shown[start:])])
            self.held += len(b) + len(found) + 100

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the strings of special tokens are tokens wherever they stand."""
        parts = [self.cut_special.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        split = [[[p] if p in self.special else self.pieces_of(normalised(p)) for p in some] for some in parts]
        if self.held > REMEMBERED:
            self.forget()
        self.learn({p for some in split for pieces in some for p in pieces}.difference(self.pieces))
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, chain.from_iterable(some))), np.int32) for some in split]


@lru_cache(1)
def encoder(settings: str) -> FragmentEncoder:
    return FragmentEncoder(settings)


@lru_cache(1)
def token_texts(settings: str) -> pa.Array:
    spec = json.loads(settings)
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)])


def token_ids(texts: pa.Array, settings: str) -> pa.ListArray:
    """Token ids of each text; a null text has none."""
    ids = encoder(settings).encode([t or "" for t in texts.to_pylist()])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))


def joined(ids: pa.ListArray, shown: pa.Array) -> pa.Array:
    """One string per list: what is shown for each of its ids, with spaces between; empty for a null list."""
    return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), shown), " ")


def decoded_texts(ids: pa.ListArray, settings: str) -> pa.Array:
    return joined(ids, token_texts(settings).take(ids.flatten()))


def small_parts(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def settings_of(tokenizer_file: str) -> str:
    """The vocabulary file is read once, where the job is planned, and sent to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """docs plus ids, the token ids of the whole text without added special tokens.

    The strings of special tokens in a text become those tokens. A null or empty text has no tokens.
    An existing column ids is replaced.
    """
    settings = settings_of(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            rows = part.column("row")
            yield pa.RecordBatch.from_arrays([rows, token_ids(rows.field("text"), settings)], names=["row", "ids"])
        encoder(settings).forget()  # the worker process lives on and serves other steps
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return with_columns(rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>"), docs.columns, ["ids"])


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """encoded plus decoded: the tokens' texts joined by a space, as a file without a decoder asks for.

    Null ids decode to an empty text. An existing column decoded is replaced.
    """
    settings = settings_of(tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            rows = part.column("row")
            yield pa.RecordBatch.from_arrays([rows, decoded_texts(rows.field("ids"), settings)], names=["row", "decoded"])

    rows = encoded.select(F.struct(*encoded.columns).alias("row"))
    return with_columns(rows.mapInArrow(decode, f"row {rows.schema['row'].dataType.simpleString()}, decoded string"), encoded.columns, ["decoded"])


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document: digests of its token ids and
    of the text decoded from them. Ids and texts stay in the task that makes them."""
    settings = settings_of(tokenizer_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            ids = token_ids(part.column("text"), settings)
            texts = joined(ids, ids.flatten().cast(pa.string())), decoded_texts(ids, settings)
            digests = [pa.array([sha256(t.as_buffer()).hexdigest() for t in some]) for some in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids.value_lengths().cast(pa.int64()), *digests], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_encoding(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: number of tokens and digests of the ids and of the text decoded from them."""
    return round_trip_digests(table(spark, folder, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
