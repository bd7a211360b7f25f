"""Divergence of sources against a plain evaluation over all terms."""

import re
from collections import Counter, defaultdict

from skytrail.llm.divergence import source_divergence
from tests.llm.rows import documents, empty

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, least=3, top=200):
    """All rows by the definition: every term of the language for every pair."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(r.text or "")]
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    found = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holders[lang].items() if n >= least]
        sources = sorted(s for at, s in counts if at == lang)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        usual, own = shares(whole), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            p = own[s]
            pairs = [(-sum((p[t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[t] > usual[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                found += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(sorted(items)[:limit])]
    return sorted(found)


def test_divergence_equals_plain_evaluation(spark):
    docs = documents(spark, n=200, seed=4)
    docs = docs.unionByName(docs.where("doc_id % 9 = 0")).repartition(5).cache()
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected(docs.collect())
    few = source_divergence(docs, least_documents=1, top_terms=7)
    assert sorted(map(tuple, few.collect())) == expected(docs.collect(), 1, 7)


def test_sources_without_kept_terms_have_pairs_of_value_zero(spark):
    rows = [("x", "a", "one two"), ("x", "b", None), ("y", "a", "alone")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == [("x", "a", "pair", "b", 0, 1), ("x", "b", "pair", "a", 0, 1)]
    assert source_divergence(empty(spark)).collect() == []
