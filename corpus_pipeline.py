"""A training corpus from raw documents: five stages, each written and read again.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")  # a folder with documents.parquet and benchmark.parquet

Each stage takes the session, the documents that the stage before it kept and
the folder of tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortscan.llm import bpe, decontaminate, language_id, minhash_dedup, queries, secret_scan
from cohortscan.session import shared_folder

#: Share of a text's n-grams that must be typical of its language; prose has over half of them.
LEAST_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those that look like none of the labelled languages."""
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.with_language(docs, model)
    return found.where((found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= LEAST_SCORE)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares 80 per cent of its shingles."""
    return minhash_dedup.drop_near_duplicates(docs, 80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials by a mark; all documents stay."""
    return secret_scan.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, queries.vocabulary())


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is written to the shared folder."""
    docs = queries.table(spark, folder, "documents")
    home = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{home}/{number}")
        docs = spark.read.parquet(f"{home}/{number}")
    return docs
