"""The corpus pipeline from raw documents to packed sequences."""

from collections import defaultdict

import corpus_pipeline
from rankforge.functions.storage import stored


def test_pipeline_packs_what_each_stage_keeps(spark, small_store):
    raw = spark.read.parquet(f"{small_store}/documents.parquet")
    docs, kept = raw, [{r.doc_id for r in raw.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_store))
        assert docs.columns == raw.columns
        rows = docs.collect()
        kept.append({r.doc_id for r in rows})
        assert kept[-1] <= kept[-2]
    good, single, clean = kept[1:4]
    assert single < good < kept[0] and clean == single
    texts = [r.text for r in raw.collect() if r.doc_id in single]
    assert len(texts) == len(set(texts))
    assert not any("@mail" in (r.text or "") for r in rows)

    sequences = defaultdict(list)
    for piece in corpus_pipeline.run(spark, small_store).collect():
        assert piece.doc_id in kept[-1]
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
