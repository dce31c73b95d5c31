"""Jobs over a folder of corpus tables, one for each operator of this package.

Each takes the session and the folder that holds the tables as Parquet
(``documents``, ``pages``, ``embeddings``, ``benchmark``), applies an operator to
the whole table and returns what can be compared: ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm import (
    bpe,
    decontaminate,
    filter_audit,
    html_text,
    language_id,
    minhash_dedup,
    neighbours,
    secret_scan,
    substring_dedup,
    text_likelihood,
    url_filter,
)

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a vocabulary file, by default from the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat benchmark items, and with how many edits."""
    return decontaminate.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, and all spans as text.

    ``base_sha256`` digests the spans that patterns alone find; ``spans`` also
    has the random strings that a single owner carries.
    """
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the four fifths that are not held out."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs.where(~language_id.held_out()))
    return language_id.with_language(docs, model).select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page."""
    return html_text.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text decoded from them."""
    definition = vocabulary()
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), definition), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose five-word shingles overlap by 85 per cent or more."""
    return minhash_dedup.near_duplicates(table(spark, folder, "documents"), 85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), 10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are removed."""
    out = substring_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed, by rule or else by whether rules block most of its host's other pages."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge(pages, URL_RULES, url_filter.mostly_blocked_hosts(pages, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document, learned from the four fifths that are not held out."""
    pieces = text_likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return text_likelihood.score_texts(table(spark, folder, "documents"), pieces, held_out)


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
