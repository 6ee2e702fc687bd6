"""The operators applied to a folder of corpus tables, with production settings.

Each function takes a Spark session and a folder with the Parquet tables `documents`
(doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text), `pages`
(page_id, url) and `embeddings` (vec_id, embedding), and returns the result for the whole
table. Tokenizer files are looked for in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    alignment,
    byte_pairs,
    contamination,
    licences,
    manifest,
    packing,
    quality,
    shards,
    simhash,
    token_counts,
    token_files,
    url_rules,
    vector_search,
)
from salesmart.sources.tables import scratch_dir

#: Host, path and verdict of the rules that pages are judged by.
PAGE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents: doc_id, item_id, distance, start, end."""
    return contamination.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score by a classifier that never saw the held-out documents."""
    documents = read(spark, folder, "documents")
    return quality.score_documents(documents, quality.train(documents, read(spark, folder, "labels")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts.count_tokens(read(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and give each document's place and checksum."""
    files = scratch_dir(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 2, files)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    rows = F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(("host", "path", "verdict"), rule, strict=True))) for rule in PAGE_RULES))
    return url_rules.judge_urls(read(spark, folder, "pages"), spark.range(1).select(F.inline(rows)))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that each document states or is a copy of."""
    return licences.scan_licences(read(spark, folder, "documents"), licences.known_licences(spark))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed(read(spark, folder, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    """Each piece's place in the packed sequences and the checksum of its ids."""
    pieces = packing.pack_documents(documents, tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hex and its group of near duplicates."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt out to 16 shards of equal row counts.

    `law` names what holds between shards; grown_shard is null, as the shard of a row under
    one more shard depends on all rows.
    """
    dealt = shards.assign_shards(read(spark, folder, "documents"), 16)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of byte-level tokens, and digests of its ids and of what they decode to."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in each document."""
    documents = read(spark, folder, "documents")
    return alignment.align_documents(documents, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether a copy with some altered rows passes the check.

    In the copy, a seventh of the documents (by the checksum of their id) has one more in n_chars.
    """
    names = ("doc_id", "source", "lang", "n_chars", "text")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    copy = manifest.row_digest(*(F.col(name) + 1 if name == "n_chars" else F.col(name) for name in names))
    leaves = (
        read(spark, folder, "documents")
        .withColumn("leaf", manifest.row_digest(*map(F.col, names)))
        .select("doc_id", F.col("lang").alias("tree"), "leaf", F.when(altered, copy).otherwise(F.col("leaf")).alias("copied"))
    )
    proved = manifest.build_manifest(leaves)
    return proved.select(
        *("doc_id", "leaf", "subroot", "root"),
        manifest.siblings_digest(F.col("proof")).alias("proof_sha256"),
        manifest.fold(F.col("copied"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
