"""Ready-made queries over a folder of Parquet tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import (cross_entropy, jaccard, manifest, mixing, near_vectors, packing, pair_index, quality, secrets, token_files, tokens,
                           url_rules, warc)
from lodestone.llm.common import materialise
from lodestone.llm.conversation_trie import conversation_trie
from lodestone.llm.digests import number_list_digests
from lodestone.session import new_run_dir
from lodestone.sources.tables import read_table

_PAGE = "urn:page:"
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read those back, and report each page's record."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload"))
    records = warc.with_revisits(pages, "page_id")
    records = records.withColumns({"record_id": F.concat(F.lit(_PAGE), "page_id"),
                                   "refers_to": F.concat(F.lit(_PAGE), "refers_to")})
    archive = new_run_dir(spark, "archives")
    warc.write_archives(records, archive)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return warc.read_archives(spark, archive).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def source_weights(sources: list[str | None]) -> list[float]:
    """3, 1 and 2 in turn."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mixture of all sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), source_weights).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 ids, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokens.tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as token files, read those back, and report each document's place and checksum."""
    out = new_run_dir(spark, "token-files")
    sizes = token_files.write_token_files(read_table(spark, folder, "documents"), out, tokens.tokenizer_path("word_bpe_49k.json"))
    return token_files.read_token_files(spark, out, sizes).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles overlap by 90%."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"), shingle=3, percent=90)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people labelled as good and harmless."""
    return read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of every document under the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge_quality(docs, trusted_documents(spark, folder)).select("row.doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned with a fresh ledger."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan(docs, new_run_dir(spark, "secret-ledger"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    kinds = ("assign", "access", "hex")
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with the same label and a cosine of at least 0.93, as components."""
    return near_vectors.similar_vectors(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of every document between trusted documents and the whole corpus."""
    return cross_entropy.score_documents(read_table(spark, folder, "documents"), trusted_documents(spark, folder))


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the conversation trie, with a digest of the conversations that end there."""
    trie = conversation_trie(turns, conversations)
    nodes = trie.nodes.join(number_list_digests(trie.ends, "node", "conv_id"), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; report the number of ids and digests of ids and text."""
    tokenizer = tokens.tokenizer_path("byte_bpe_50k.json")
    encoded = pair_index.encode_texts(read_table(spark, folder, "documents"), tokenizer)
    return pair_index.decode_texts(encoded, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def verified_documents(documents: DataFrame) -> DataFrame:
    """Check received documents against the manifest of the originals.

    ``documents`` have doc_id, source, lang, n_chars, text and ``received``, the text to check.
    """
    described = ["doc_id", "source", "lang", "n_chars"]
    rows = documents.select("doc_id", "source", manifest.row_digest(*map(F.col, [*described, "text"])).alias("leaf"),
                            manifest.row_digest(*map(F.col, [*described, "received"])).alias("received"))
    proven = manifest.prove_rows(rows, new_run_dir(documents.sparkSession, "manifest"), "source", ["doc_id"], "leaf")
    folded = materialise(proven, folded_root=manifest.folded_root(F.col("path"), F.col("row.received")))
    return folded.select("row.doc_id", "row.leaf", "subroot", "root", manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
