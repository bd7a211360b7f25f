"""Shared passages against a search for every window of every item."""

import re

import pytest

from skytrail.llm.decontamination import benchmark_passages
from tests.llm.rows import documents, empty

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ITEMS = "item_id long, text string, key string"


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected(text, items, window):
    words, hit, found = WORD.findall(lowered(text)), set(), set()
    for item, item_text in items:
        own = WORD.findall(lowered(item_text))
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i : i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("pattern_bytes", [4_000_000, 60])  # one automaton, and a block for every item or two
def test_passages_equal_plain_search(spark, pattern_bytes):
    docs = documents(spark).repartition(3).cache()
    rows = docs.collect()
    texts = [r.text for r in rows if r.text and len(r.text.split()) > 12][:8]
    items = [(i, " ".join(re.sub("[a-z]", lambda m: m[0].upper(), t).split()[i : i + 9])) for i, t in enumerate(texts)]
    items += [(10, "x"), (9, "X!"), (11, None), (12, " .,"), (None, texts[0]), (10, "A-B"), (13, texts[1] + " unlike")]
    table = spark.createDataFrame([(*item, "k") for item in items], ITEMS)
    found = benchmark_passages(docs, table, window=4, pattern_bytes=pattern_bytes).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in rows)
    by_id = {r.doc_id: r.text for r in rows}
    assert sum(r.n_hit > 0 for r in found) > 5
    for r in found:
        n_words, hit, names = expected(by_id[r.doc_id], items, 4)
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, len(hit), names)
        words = WORD.findall(lowered(by_id[r.doc_id]))
        for p in r.passages:
            original = WORD.findall(lowered(by_id[r.doc_id][p.begin : p.end]))
            assert original == words[p.first_word : p.last_word + 1]
        assert {i for p in r.passages for i in range(p.first_word, p.last_word + 1)} == hit


def test_nothing_to_search_for_marks_nothing(spark):
    items = spark.createDataFrame([(1, None, "k")], ITEMS)
    docs = documents(spark)
    found = benchmark_passages(docs, items)
    assert found.count() == docs.count() and found.where("n_hit > 0 or size(items) > 0 or size(passages) > 0").count() == 0
    assert benchmark_passages(empty(spark), items).collect() == []
