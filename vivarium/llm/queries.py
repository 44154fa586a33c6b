"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir), reads the whole table it is about and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vivarium.llm import (
    bpe, conversation_repair, decontaminate, jaccard_join, language_id, license_scan, main_text, periodic_runs, quality, sharding,
    substring_dedup, toxicity, vector_search,
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _kept_digest(text_col: str) -> Column:
    """Digest of a text's words joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text_col, F.lit("")), "[ \\t-\\r]+", " ")), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in a passage of 35 words that also occurs elsewhere,
    and a digest of the words that are left."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", _kept_digest("text").alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they contain."""
    return decontaminate.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of eight shuffled shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("string")
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shard_rows(docs, ["doc_id", "text_crc32", "size"], 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of documents that share nine tenths of their three-word shingles."""
    docs = read(spark, data_dir, "documents")
    return jaccard_join.near_duplicates(docs, n=3, percent=90).select("doc_id", "n_shingles", "component_id", "n_links")


def _fold(id_col: str, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language predicted from its text by a network that learned on two thirds
    of the documents; ``held_out`` marks the others."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 3) == 1
    tagger = language_id.fit_languages(docs.where(~held_out))
    predicted = language_id.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), tagger)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: the number of its tokens, and digests of their ids and of the decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = bpe.build_lexicon(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = bpe.decode(bpe.encode(docs, lexicon).select("doc_id", "ids"), lexicon)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages, main_text.fit_field())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the license phrases and templates found in it, and where the phrases stand."""
    found = license_scan.scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    labels = F.array_sort(F.array_union("phrase_labels", "template_labels"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score",
    )


def text_runs(docs: DataFrame) -> DataFrame:
    """Per document: the number of periodic runs, the longest one, and digests of all runs and of the
    text without their repetitions."""
    runs = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = runs.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), _kept_digest("text").alias("collapsed_sha256"),
    )
    exponent = F.floor(F.col("length") * 1000 / F.col("period")).cast("long")
    return found.select("doc_id", "n_runs", "start", "length", "period", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the cheapest edits that put its roles in order."""
    return conversation_repair.repair_conversations(turns, conversations)
