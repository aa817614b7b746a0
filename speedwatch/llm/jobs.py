"""The operators applied to a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedwatch.llm import byte_bpe, clusters, licenses, mixing, neighbours, packing, passages, quality, secret_scan, simhash, toxicity, warc
from speedwatch.llm.words import count_words
from speedwatch.session import checkpoint_root, run_folder
from speedwatch.sources.tables import read_table

# Target weights among siblings; values that are not named weigh 1.
MIX = {
    "domain": {"article": 5.0, "longform": 4.0, "tabular": 1.0},
    "lang": {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0},
    "source": {"src0": 8.0},
}
MIX_RATIO = 1.2


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_domain() -> Column:
    """What kind of text a document is: with tables, long, or neither."""
    tabular = F.contains(F.coalesce("text", F.lit("")), F.lit(" | "))
    return F.when(tabular, "tabular").when(count_words(F.col("text")) >= 1000, "longform").otherwise("article")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word SimHash within two bits."""
    checkpoint_root(spark)
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, most=2)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document, with a digest of the basic kinds' spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in secret_scan.BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    trusted = quality.choose_trusted(read_table(spark, tables_dir, "labels"))
    rated = quality.rate_documents(docs, quality.target_log_ratios(docs, trusted))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return rated.select("row.doc_id", *(f"rating.{m}" for m in measures))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is read when domains, languages and sources are mixed to the target weights."""
    checkpoint_root(spark)
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), text_domain(), MIX, ratio=MIX_RATIO)
    return mixed.select("row.doc_id", "domain", "row.lang", "row.source", "tokens", "copies")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents, with the sentence that holds each."""
    return licenses.find_notices(read_table(spark, tables_dir, "documents"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document or sentence already holds."""
    cut = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("row.doc_id", "text", "removed")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives with one member per record, and list what they hold."""
    folder = run_folder(spark, "warc")
    whole = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(warc.normalise_archives(whole, folder))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    checkpoint_root(spark)
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), most=5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as byte-level tokens and back: how many, and digests of the ids and of the decoded text."""
    tokens = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokens)
    decoded = byte_bpe.decode_documents(encoded, tokens)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with a digest of its final centroid."""
    found = clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid", digest).withColumnRenamed("centroid", "centroid_sha256")
