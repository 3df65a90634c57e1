"""Small documents invented for the tests, odd rows included."""
import random

SCHEMA = "doc_id long, text string, lang string, key string, row int"


def documents() -> list[tuple]:
    """Texts with shared passages, near and exact copies, periodic and empty texts, nulls and repeated rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(60), rng.choices(words, k=120)
    texts = [prose(rng.randint(1, 90)) for _ in range(12)]
    texts += [f"{prose(15)}\n{passage}  {prose(9)}" for _ in range(4)]
    for changes in (0, 0, 1, 2, 3, 9):
        copy = list(base)
        for i in rng.sample(range(len(copy)), changes):
            copy[i] = "changed" + str(i)
        texts.append(" ".join(copy))
    texts += ["", " \t\n", "one two", "One  TWO", "la " * 200, "ab cd " * 40, "é ß Σ 中文 \x1c x y", "word"]
    rows = [(i, t, "xx", "clash", 1) for i, t in enumerate(texts)]
    return rows + [rows[3], (500, None, None, None, None), (None, passage, None, None, None)]


def distinct_texts() -> dict[int, str]:
    return {i: t or "" for i, t, *_ in documents() if i is not None}
