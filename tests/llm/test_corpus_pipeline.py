"""The whole pipeline on the small tables."""

from __future__ import annotations

import corpus_pipeline
from salesmart.llm import queries
from salesmart.sources.tables import scratch_dir


def test_stages_drop_what_they_are_for(spark, tables_root):
    for name in ("sf0.01", "odd"):
        folder = f"{tables_root}/{name}"
        documents = queries.read(spark, folder, "documents")
        packed = corpus_pipeline.run(spark, folder)
        kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
        leaking = {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()}
        bad = {r.doc_id for r in queries.read(spark, folder, "labels").filter("quality = 0").collect()}
        groups = {r.doc_id: r.component_id for r in queries.near_duplicate_groups(spark, folder).collect()}
        assert leaking and not kept & leaking
        assert len(kept & bad) <= 0.1 * len(bad)
        assert len({groups[k] for k in kept}) == len(kept)
        assert len(kept) > 0.7 * documents.select("text").distinct().count()


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    """Null ids, repeated rows and columns named as the stages' own; then no rows at all."""
    labels = spark.createDataFrame([(k * 7 % 1009, k % 2, None) for k in range(20)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, None), (None, "a question that no document holds, whatever its length")], "item_id long, text string")
    texts = odd_documents.filter("length(text) > 200")
    documents = texts.unionByName(texts).unionByName(texts.selectExpr("cast(null as long) as doc_id", "concat(text, ' and more words') as text", "label", "start", "score", "shard"))
    for tables in ((documents, labels, benchmark), (no_documents, labels.limit(0), benchmark.limit(0))):
        folder = scratch_dir(spark, "odd-corpus")
        for name, table in zip(("documents", "labels", "benchmark"), tables, strict=True):
            table.write.parquet(f"{folder}/{name}.parquet")
        packed = corpus_pipeline.run(spark, folder)
        assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        pieces = packed.filter("start = 0").collect()
        ids = [r.doc_id for r in pieces if r.doc_id is not None]
        assert len(ids) == len(set(ids))
    assert not pieces
