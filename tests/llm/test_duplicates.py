"""Removal of repeated bytes and words, and near-duplicate groups, against plain searches of all pairs and windows."""
import pytest
from pyspark.sql import functions as F

from lifelens.llm.passages import remove_repeated_passages
from lifelens.llm.similar import similar_documents
from lifelens.llm.substrings import remove_repeated_substrings
from tests.llm.rows import SCHEMA, distinct_texts, documents


def uncovered(docs: list[tuple], units_of, length: int) -> dict:
    """Units of each document that no window covers which started earlier."""
    seen, kept = set(), {}
    for i, text in docs:
        units = units_of(text.encode())
        gone = set()
        for at in range(len(units) - length + 1):
            window = tuple(units[at : at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        kept[i] = [u for at, u in enumerate(units) if at not in gone]
    return kept


def in_order() -> list[tuple]:
    without_id = next(t for i, t, *_ in documents() if i is None)
    return [(None, without_id), *sorted(distinct_texts().items())]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_repeated_passages(docs):
    want = uncovered(in_order(), bytes.split, 20)
    out = remove_repeated_passages(docs).collect()
    assert len(out) == len(documents())
    for r in out:
        assert (r.text or "").encode().split() == want[r.doc_id], r.doc_id
        assert r.key in ("clash", None) and r.n_words - r.n_removed == len(want[r.doc_id])
    unchanged = {r.doc_id: r.text for r in out if not r.n_removed}
    assert all(t == (distinct_texts()[i] or None if i == 500 else distinct_texts()[i]) for i, t in unchanged.items() if i is not None)


def test_repeated_substrings(docs):
    want = uncovered(in_order(), bytes, 100)
    for r in remove_repeated_substrings(docs).collect():
        assert list(r.kept) == want[r.doc_id], r.doc_id
        assert r.n_bytes == len(r.kept) + sum(x.end - x.start for x in r.removed)


def test_repeated_rows_are_one_document(spark):
    # Texts made up for the test; the first two are longer than a window of either kind.
    long, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("word", "thing"))
    rows = [(1, long), (1, long), (2, f"before {long}"), (None, other), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = sorted([(1, long), (1, long), (2, "before "), *[(0, other)] * 3])
    assert sorted((r.doc_id or 0, r.text) for r in remove_repeated_passages(docs).collect()) == want
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in remove_repeated_substrings(docs).collect())
    assert [(i, t.strip()) for i, t in kept] == [(i, t.strip()) for i, t in want]


def test_near_duplicate_groups(docs):
    def shingles(text):
        w = text.encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}

    sets = {i: shingles(t) for i, t in distinct_texts().items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len({i for i in group if group[i] != i}) >= 4


def test_empty_table(docs):
    none = docs.where(F.lit(False))
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_substrings(none).count() == 0
    assert similar_documents(none).count() == 0
