"""Prepare a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the last one adds their
token ids.  ``run`` applies all stages to the ``documents`` table of a data folder and stores the
result of each in the shared scratch folder, so a lost executor repeats one stage at most.  A corpus may
have columns of any names; the stages leave them as they are."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vivarium.llm import bpe, decontaminate, jaccard_join, language_id, substring_dedup
from vivarium.llm.queries import read
from vivarium.llm.words import free_name
from vivarium.session import delete_folders, scratch_path, temporary_files

LEAST_LANGUAGE_SCORE = 0.35


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """Rename the columns of ``docs`` that have one of ``names``, which an operator is about to add.  Also
    returns what to select from its result to have all columns back."""
    clashing = {c: free_name([*docs.columns, *names], c) for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(clashing), [F.col(clashing.get(c, c)).alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language the labels know.

    If no document has a language label, none can be learned, and only those without letters go."""
    tagger = language_id.fit_languages(docs)
    if tagger.labels == [language_id.UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs, columns = set_aside(docs, "lang_pred", "score")
    predicted = language_id.predict_languages(docs, tagger)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return predicted.where(known).select(*columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; drop documents left empty by it."""
    docs, columns = set_aside(docs, "n_words", "n_removed")
    cut = substring_dedup.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.select(*columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's packed token ids and their number."""
    lexicon = bpe.build_lexicon(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode(docs, lexicon).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that pass all stages, with their tokens.  Only the last stage's result is left."""
    docs, done = read(spark, data_dir, "documents"), []
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        with temporary_files(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        delete_folders(spark, done)
        done = [path]
    return docs
