"""The whole pipeline over the smallest landed tables, and what its stages drop."""

import os
from collections import Counter, defaultdict

import corpus_pipeline
import pytest

from skytrail.llm.packing import encoder
from skytrail.llm.simhash import near_duplicates

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizers
def test_stages_drop_what_they_should_and_pack_every_text_whole(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    bad = "b c d e f " * 30  # made up for the test: one passage, repeated
    odd = [(-1, bad), (-2, None), (-3, "")]
    columns = docs.columns
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, source).write.parquet(f"{scratch}/{name}")
        if name == "near_duplicates":
            groups = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle=4, radius=4).collect()}
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and kept[name] <= before
    assert not {-1, -2, -3} & kept["quality_rules"] and len(kept["quality_rules"]) > 100
    assert sorted(groups[i] for i in kept["near_duplicates"]) == sorted(set(groups.values()))

    pieces, ids = defaultdict(list), encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).ids
    for r in corpus_pipeline.pack(spark, docs, source).collect():
        pieces[r.doc_id, r["copy"]].append((r.start, r.ids))
    packed = Counter((doc_id, b"".join(i.to_bytes(4, "little") for _, part in sorted(found) for i in part)) for (doc_id, _), found in pieces.items())
    assert packed == Counter((r.doc_id, ids(r.text) + b"\1\0\0\0") for r in docs.collect())
