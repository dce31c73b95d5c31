"""The corpus jobs and the pipeline over a folder of small tables, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

import corpus_pipeline
from cohortscan.llm import queries

WORD = re.compile("[^\x20\x09-\x0d]+")
SECRET = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


@pytest.fixture(scope="module")
def documents(spark, medium):
    rows = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang").collect()
    return {r.doc_id: r for r in rows}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secrets(spark, medium, documents):
    rows = queries.secrets(spark, medium).collect()
    assert {r.doc_id for r in rows} == set(documents)
    for r in rows:
        text = documents[r.doc_id].text or ""
        found = [(m.start(), 0, "assign", m.end()) for m in SECRET.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        assert r.base_sha256 == sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, _, k, _ in found) for kind in ("assign", "access", "hex"))


def test_languages(spark, medium, documents):
    rows = queries.languages(spark, medium).collect()
    assert {r.doc_id for r in rows} == set(documents)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and documents[r.doc_id].lang]
    assert sum(r.lang_pred == documents[r.doc_id].lang for r in judged) >= 0.97 * len(judged)


def test_repeated_passages(spark, medium, documents):
    words, first = {i: WORD.findall(r.text or "") for i, r in sorted(documents.items())}, {}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(hash(tuple(own[k : k + 13])), i)
    for r in queries.repeated_passages(spark, medium).collect():
        own = words[r.doc_id]
        gone = {j for k in range(len(own) - 12) if first[hash(tuple(own[k : k + 13]))] < r.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), sha(" ".join(w for j, w in enumerate(own) if j not in gone)))


def test_url_verdicts(spark, small):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url").collect()}
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    for r in queries.url_verdicts(spark, small).collect():
        host, path = re.match(r"[^/?#]*", (pages[r.page_id] or "").partition("://")[2])[0], ""
        if "://" in (pages[r.page_id] or ""):
            path = re.match(r"[^?#]*", pages[r.page_id].partition("://")[2][len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(len(h), len(p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fitting)[2] if fitting else None)
        assert r.verdict == max(fitting)[3] if fitting else r.verdict in ("allow", "block")


def test_pipeline_keeps_columns_and_clean_documents(spark, medium, documents):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, medium)
        assert kept.columns == docs.columns, name
        kept.write.parquet(os.path.join(spark.conf.get("cohortscan.output.dir"), "stages", name.replace(" ", "_")))
        docs = spark.read.parquet(os.path.join(spark.conf.get("cohortscan.output.dir"), "stages", name.replace(" ", "_")))
    tokens = {r.doc_id: len(r.ids) for r in corpus_pipeline.run(spark, medium).select("doc_id", "ids").collect()}
    assert set(tokens) == {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0.7 * len(documents) < len(tokens) < len(documents) and min(tokens.values()) > 0
