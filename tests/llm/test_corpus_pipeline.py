"""The corpus pipeline from documents to packed sequences, stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def _folder(spark, path, documents, labels):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def _texts(n):
    rng = random.Random(8)
    return [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(n)]


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_labels_of_one_class_lose_no_document(spark, scratch, toxic):
    texts = _texts(8)
    copies = [texts[0] + " \n", texts[1] + " more", None]
    # The assignment is made up for the test.
    documents = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, *copies, "password: hunter22 " + texts[2][:90]])]
    labels = [] if toxic is None else [(i, 1, toxic) for i in range(8)]
    folder = _folder(spark, scratch / "data", documents, labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder)
        kept[name] = sorted({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or name == "packing"
    everything = list(range(12))
    assert kept["toxicity"] == everything
    assert len(kept["exact dedup"]) == 11 and {1, 9} <= set(kept["exact dedup"])
    assert len(kept["near dedup"]) == 10 and not {1, 9} <= set(kept["near dedup"])
    assert kept["secret scans"] == kept["packing"] == kept["near dedup"]
    packed = corpus_pipeline.run(spark, folder)
    assert sorted({r.doc_id for r in packed.select("doc_id").collect()}) == kept["packing"]
