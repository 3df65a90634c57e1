"""Languages, tokens, leaks and scores on small texts, and shards of them."""
import hashlib
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import without_benchmark
from lifelens.llm import recurrent, scoring
from lifelens.llm.decontamination import benchmark_leaks
from lifelens.llm.encoding import decode_tokens, encode_texts, round_trip_digests
from lifelens.llm.hashing import word_hashes
from lifelens.llm.languages import identify_language, language_profiles
from lifelens.llm.recurrent import OUTPUTS, flatten, log_likelihoods, new_params, outputs, train, unflatten
from lifelens.llm.scoring import language_model_scores
from lifelens.llm.sharding import shard_by_size
from tests.llm.rows import SCHEMA, distinct_texts, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where(F.length("text") > 50)
    profiles = language_profiles(docs.where("doc_id % 2 = 0"))
    out = identify_language(docs.where("doc_id % 2 = 1"), profiles)
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?"), (4, "abc")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
    one = identify_language(docs, {"xx": np.ones(512)}).collect()
    assert [r.lang_pred for r in sorted(one)] == ["und", "und", "und", "xx"] and all(0 <= r.score <= 1 for r in one)


def test_tokens_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    more = docs.sparkSession.createDataFrame([(900, "x<|endoftext|>y's ΟΣ I'LL 42%"), (901, "é İ ###ab")], "doc_id long, text string")
    for r in decode_tokens(encode_texts(docs.select("doc_id", "text").union(more), path), path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    no_ids = docs.sparkSession.createDataFrame([(1, [5, 6]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert [r.decoded for r in sorted(decode_tokens(no_ids, path).collect(), key=lambda r: r.doc_id)] == [library.decode([5, 6]), "", ""]


def test_digests_of_tokens(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want.append((r.doc_id or -1, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert sorted((r.doc_id or -1, *r[1:]) for r in round_trip_digests(docs, path).collect()) == sorted(want)
    assert round_trip_digests(docs.where("false"), path).count() == 0


def test_leaks_with_other_names_and_figures(spark):
    # Questions and documents made up for the test.
    asked = "Every morning Anna picks 12 apples and gives Bob 5 of them so how many apples does Anna keep for the rest of the week"
    changed = asked.replace("Anna", "Carla").replace("12", "30").replace("Bob", "Dmitri").replace("5", "9")
    mixed = changed.replace("Carla", "Eve", 1).replace("apples", "pears")
    docs = spark.createDataFrame([(1, f"so then. {asked} and on"), (2, f"other words {changed}"), (3, mixed.replace("how many", "which of the")), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, asked), (8, None), (9, "")], "item_id long, text string")
    out = {r.doc_id: r for r in benchmark_leaks(docs, items).collect()}
    assert set(out) == {1, 2} and out[1].changed_slots == 0 and out[2].changed_slots == 5
    assert benchmark_leaks(docs, items.where("item_id = 0")).count() == 0


def test_leaks_with_longer_names_and_other_words(spark):
    # Questions and documents made up for the test.
    asked = "the train from Paris takes 3 days when it rains so how long does it take if the sun is out"
    short = "Where do penguins sleep"
    texts = [
        "we read that " + asked.replace("Paris", "New York City").replace("3 days", "2 1/2 weeks"),
        asked.replace("so how", "so then how"),
        asked.replace("so how", "how"),
        "the train was late and it rains so how long is the sun out",
        "at night we asked Where do penguins sleep and nobody knew it",
        "one two three four five six seven eight nine ten apples fell OFF the tall tree",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, asked), (2, short), (3, texts[5].replace("eight", "acht"))], "item_id long, text string")
    out = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, items).collect()}
    assert set(out) == {(0, 1), (1, 1), (2, 1), (4, 2), (5, 3)}
    assert (out[0, 1].start_word, out[0, 1].agreement, out[0, 1].changed_slots) == (3, 1, 2) and out[4, 2].start_word == 4
    beside = spark.createDataFrame([(1, "then we told Anna Where do penguins sleep")], "doc_id long, text string")
    assert [(r.start_word, r.changed_slots) for r in benchmark_leaks(beside, items).collect()] == [(4, 0)]


def test_leaking_rows_go_with_or_without_an_id(spark, tmp_path):
    # Question and documents made up for the test.
    asked = "how many legs do seven spiders and two ants have"
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"we ask {asked}"), (None, "clean"), (3, asked), (3, "clean too")], "doc_id long, text string")
    assert {tuple(r) for r in without_benchmark(spark, docs, str(tmp_path)).collect()} == {(None, "clean"), (3, "clean too")}


def test_scores(docs):
    learns = F.col("doc_id") % 2 == 0
    words = lambda t: [*t.encode().lower().split(), b""]
    c = Counter(w for i, t, *_ in documents() if i is not None and i % 2 == 0 for w in words(t or ""))
    total = sum(c.values())
    for r in language_model_scores(docs, learns).where("doc_id IS NOT NULL").collect():
        own = words(distinct_texts()[r.doc_id])
        want = sum(math.log10((c[w] + 0.5) / (total + 0.5 * (len(c) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(want) and r.score < 0


def test_model_learns_from_every_training_document(docs, monkeypatch):
    learnt = []
    train = scoring.trained_model
    monkeypatch.setattr(scoring, "trained_model", lambda texts, *rest: learnt.extend(r.doc_id for r in texts.collect()) or train(texts, *rest))
    language_model_scores(docs, F.col("doc_id") % 2 == 0)
    assert sorted(learnt) == sorted(i for i, *_ in documents() if i is not None and i % 2 == 0)


def test_training_reads_ids_and_no_text(docs, monkeypatch):
    """Each text is split into words before the training passes, not in each of them."""
    given = []
    train = scoring.trained_model
    monkeypatch.setattr(scoring, "trained_model", lambda texts, *rest: given.append(texts) or train(texts, *rest))
    language_model_scores(docs, F.lit(True))
    assert "text" not in given[0].columns
    for r in given[0].where("doc_id IS NOT NULL").collect():
        ids = np.frombuffer(r.ids, np.int16)
        assert len(ids) == len((distinct_texts()[r.doc_id] or "").encode().split()) + 1 and ids[-1] == scoring.END_ID


def test_tokens_of_several_texts_at_once():
    texts = [None, "The cat", "", " a\tB  c ", "the", None]
    ((h, ends),) = scoring.tokens(pa.record_batch({"text": pa.array([t and t.encode() for t in texts], pa.binary())}))
    for t, begin, end in zip(texts, [0, *ends], ends, strict=False):
        assert h[begin:end].tolist() == [*word_hashes((t or "").lower().encode()).tolist(), scoring.END]
    assert len(ends) == len(texts) and ends[-1] == len(h)
    assert not list(scoring.tokens(pa.record_batch({"text": pa.array([], pa.binary())})))


def test_model_gives_a_distribution():
    p = unflatten(flatten(new_params(np.arange(OUTPUTS))))
    state = np.random.default_rng(1).normal(size=(1, p["class"].shape[0])).astype(np.float32)
    every = outputs(p, np.repeat(state, OUTPUTS, 0), np.arange(OUTPUTS))[0]
    assert np.exp(every.astype(float)).sum() == pytest.approx(1, rel=1e-4)
    end = 1
    first = [np.array([t, end]) for t in range(OUTPUTS) if t != end]
    chance = np.exp(log_likelihoods(p, [np.array([end]), *[np.array([t, end]) for t in range(3)]]))
    assert (chance > 0).all() and (chance < 1).all() and len(first) == OUTPUTS - 1
    alone, together = log_likelihoods(p, [first[5]])[0], log_likelihoods(p, first)[5]
    assert alone == pytest.approx(together, rel=1e-4)  # the state starts anew for each document


def test_gradients_of_the_model():
    """Against differences of the loss, with classes of no target, of a few and of more than one block."""
    p = new_params(np.arange(OUTPUTS))
    rng = np.random.default_rng(2)
    h, target = rng.normal(size=(60, p["class"].shape[0])).astype(np.float32), np.r_[np.arange(40) % 32, np.full(20, 700)]
    grads = {}
    _, back = outputs(p, h, target, grads)
    loss = lambda: -outputs(p, h, target)[0].sum(dtype=float)
    for x, grad, at in ((h, back, (3, 1)), (h, back, (59, 4)), (p["word"], grads["word"], (0, 2, 5)), (p["word_bias"], grads["word_bias"], (21, 28)), (p["class"], grads["class"], (1, 21)), (p["class_bias"], grads["class_bias"], (0,))):
        was = x[at]
        x[at] = was + 0.01
        more = loss()
        x[at] = was - 0.01
        less = loss()
        x[at] = was
        assert grad[at] == pytest.approx((more - less) / 0.02, rel=0.02, abs=0.01)
    assert not grads["word"][5].any()


def test_large_weights_keep_probabilities_finite():
    p = new_params(np.arange(OUTPUTS))
    h, target = np.ones((OUTPUTS, p["class"].shape[0]), np.float32), np.arange(OUTPUTS)
    p["class_bias"] += 200
    p["word_bias"] -= 300
    assert np.exp(outputs(p, h, target)[0].astype(float)).sum() == pytest.approx(1, rel=1e-3)


def test_training_gradients(monkeypatch):
    """Squared gradients of one update, against differences of the documents' likelihood; two documents share a lane."""
    monkeypatch.setattr(recurrent, "UPDATES", 1)
    rng = np.random.default_rng(3)
    p = {k: 4 * v if k in ("input", "gate", "state", "class") else v for k, v in new_params(np.ones(OUTPUTS)).items()}
    docs = [np.r_[rng.integers(2, 6, n - 1), 1] for n in (24, 12, 12)]
    memory = {k: np.zeros_like(v) for k, v in p.items()}
    train({k: v.copy() for k, v in p.items()}, docs, memory, lanes=2)
    for name, at in (("gate", (3, 1)), ("gate", (8, 12)), ("state", (0, 5)), ("state", (7, 7)), ("input", (1, 4)), ("input", (3, 20)), ("class", (2, 0)), ("word", (0, 3, 4))):
        was, loss = p[name][at], []
        for change in (0.02, -0.02):
            p[name][at] = was + change
            loss.append(log_likelihoods(p, docs).sum() / 48)
        p[name][at] = was
        assert np.sqrt(memory[name][at]) == pytest.approx(abs(loss[0] - loss[1]) / 0.04, rel=0.03, abs=1e-4)


def test_shards(docs):
    out = shard_by_size(docs, 4).collect()
    sizes = Counter()
    slots: dict[int, list[int]] = {}
    for r in out:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    longest = max(r.size for r in out)
    assert len(out) == len(documents()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes[s] for s in range(4)) <= 2 * longest
    assert shard_by_size(docs.where("doc_id < 0")).count() == 0


def test_unrelated_german_sentences_are_no_leak(spark):
    question = "Der Hund von Nachbar Schmidt schläft am Abend vor der Tür"
    texts = ["Das Auto von Kanzler Kohl steht am Bahnhof vor der Stadt", f"Gestern war es so. {question}. Und dann nicht mehr."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = benchmark_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.agreement) for r in leaks] == [(1, 1.0)]
