"""The pipeline's stages on the smallest tables: columns, and that decisions take effect."""

import corpus_pipeline
from relayspark.llm import exact_dedup, near_duplicates
from relayspark.llm.common import read, stored


def test_stages(spark, small):
    docs = first = read(spark, small, "documents")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = after[name] = stored(stage(spark, docs, small), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == first.columns
    assert after["toxicity"].count() < first.count()
    assert exact_dedup.copy_groups(after["exact dedup"]).filter("group_size > 1").count() == 0
    near = near_duplicates.near_duplicates(after["near duplicates"])
    assert near.filter("doc_id <> component_id").count() == 0
    assert after["token ids"].count() == after["source mix"].count()
    assert after["token ids"].filter("size(token_ids) = 0").count() == 0
