"""Spelling variants against comparing every word with every other."""

import random
from collections import Counter

from skytrail.llm.spelling import signatures, spelling_variants
from tests.llm.rows import empty


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def edited(rng, word):
    at, kind = rng.randrange(len(word)), rng.randrange(3)
    return word[:at] + ("" if kind == 0 else rng.choice("abcdé")) + word[at + (kind < 2) :]


def test_near_words_share_a_signature():
    rng = random.Random(2)
    for _ in range(400):
        word = "".join(rng.choices("aabcdéÀ", k=rng.randint(2, 14)))
        keys, of = signatures([word, edited(rng, word)])
        assert set(keys[of == 0].tolist()) & set(keys[of == 1].tolist())


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdé", k=rng.randint(6, 10))) for _ in range(60)]
    for _ in range(3):
        words += [edited(rng, w) for w in words]
    counts = [(w, rng.choice([1, 2, 2, 3, 30, 400])) for w in words]
    texts = [" ".join([w.upper() if "é" not in w else w] * n) for w, n in counts] + [None, "", "12 !", "a" * 5000 + " b"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long").repartition(4)
    n = Counter()
    for w, times in counts:
        n[w] += times
    n = {w: times for w, times in n.items() if times >= 2 and len(w) >= 7}
    near = {w: sorted((o for o in n if one_edit(w, o)), key=lambda o: (-n[o], o)) for w in n}
    form = {w: o[0] if o and n[o[0]] >= 10 * n[w] else None for w, o in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    expected = {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}
    assert {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()} == expected
    assert any(form[w] and root(w) != form[w] for w in n)
    assert spelling_variants(empty(spark)).collect() == []
