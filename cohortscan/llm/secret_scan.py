"""Secret scanning with corpus-wide ownership of every candidate.

Patterns find candidates in each text. The hash of each candidate's secret is
then counted over the whole corpus: a value that many owners carry in texts
independent of each other is a copied example, any other looks live. Copies of
one text count once, since a copied document spreads a real secret as well.
Random-looking strings without any telling context are reported only if they
look live by that count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.llm.rows import numbered
from cohortscan.llm.words import hashed_words, shingle_sets, slices, utf8_column
from cohortscan.session import ship, stored

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
#: A value is an example if at least so many owners carry it, each in a text of its own.
EXAMPLE_OWNERS = 5
#: Words in the sequences that tell texts apart.
ORIGIN_WORDS = 5
#: Shortest random string, and its least Shannon entropy in bits per character.
RANDOM_LENGTH, RANDOM_BITS = 24, 4.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(rf"[A-Za-z0-9+/_=-]{{{RANDOM_LENGTH},}}")
_TOKEN_BYTE = np.array([chr(i).isascii() and (chr(i).isalnum() or chr(i) in "+/_=-") for i in range(256)])
_SEPARATOR = np.isin(np.arange(256), [ord(":"), ord("=")])

_SPANS = "array<struct<kind:int,start:int,end:int,secret:long>>"


def _random(value: str) -> bool:
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= RANDOM_BITS


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Kind, start, end (code points) and secret of each candidate, by start and kind.

    ``assign`` is a named value of 6 characters or more, ``access`` an access
    key id, ``hex`` a run of 24 hexadecimal digits or more, and ``random`` a
    random-looking string that overlaps none of these.
    """
    found = [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(kind, m.start(), m.end(), m[0]) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    covered = [(start, end) for _, start, end, _ in found]
    for m in _RANDOM.finditer(text):
        if _random(m[0]) and not any(start < m.end() and m.start() < end for start, end in covered):
            found.append((3, m.start(), m.end(), m[0]))
    return sorted(found, key=lambda x: (x[1], x[0]))


def _worth_reading(column: pa.Array) -> np.ndarray:
    """Rows whose text has a ``:`` or ``=``, or 20 token characters in a row; others hold no candidate."""
    data, offsets = utf8_column(column)
    out = np.zeros(len(column), bool)
    for row, end in slices(offsets):
        part = data[offsets[row] : offsets[end]]
        token = np.concatenate([[False], _TOKEN_BYTE[part], [False]])
        edges = np.flatnonzero(token[1:] != token[:-1])
        lengthy = edges[1::2] - edges[::2] >= 20
        long_runs, ends = edges[::2][lengthy], edges[1::2][lengthy]
        # A run may go on over several short texts; each of them is read.
        first = np.searchsorted(offsets, long_runs + offsets[row], "right") - 1
        last = np.searchsorted(offsets, ends + offsets[row] - 1, "right") - 1
        change = np.zeros(len(out) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, last + 1, -1)
        out |= np.cumsum(change[:-1]) > 0
        out[np.searchsorted(offsets, np.flatnonzero(_SEPARATOR[part]) + offsets[row], "right") - 1] = True
    return out


def _origin(text: str) -> int:
    """The least hash of the text's word sequences: equal for copies, and for most copies with a few changes."""
    (words,) = hashed_words(pa.array([text], pa.large_string()), lower=True)
    return int(shingle_sets(words, ORIGIN_WORDS)[0].min().view(np.int64))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int64())]))
    for batch in batches:
        spans: list[list] = [[] for _ in range(batch.num_rows)]
        origins: list[int | None] = [None] * batch.num_rows
        for row in np.flatnonzero(_worth_reading(batch["text"])):
            text = batch["text"][row].as_py() or ""
            spans[row] = [{"kind": k, "start": a, "end": b, "secret": xxhash.xxh64_intdigest(s) - 2**63} for k, a, b, s in find_candidates(text)]
            if spans[row]:
                origins[row] = _origin(text)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(origins, pa.int64()), pa.array(spans, kind)], [*batch.schema.names[:-1], "origin", "spans"])


def find_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document with ``doc_id`` and ``secrets``, the spans found in its text.

    Each span has kind, start and end (code points, end exclusive), the numbers
    of distinct repositories and owners that carry its secret, and ``live``:
    whether fewer than ``EXAMPLE_OWNERS`` owners do. Copies of a text count for
    one owner only, the first by name. Spans are ordered by start,
    then kind. Those of kind ``random`` are kept only if live. A null or empty
    text has no spans, a null repository or owner counts as a value of its own,
    repeated rows stay, and an empty table gives an empty one. Other columns
    are ignored.
    """
    ship(docs.sparkSession)
    rows = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([*rows.drop("text").schema.fields, T.StructField("origin", T.LongType()), T.StructField("spans", T._parse_datatype_string(_SPANS))])
    # Stored without the texts; row numbers are stable from then on.
    found = stored(rows.mapInArrow(_scan, schema).withColumn("row", F.monotonically_increasing_id()))
    spans = found.select("row", "repository", "owner", "origin", F.inline("spans"))
    repositories = spans.select("secret", "repository").distinct().groupBy("secret").agg(F.count("*").alias("repositories"))
    texts = spans.groupBy("secret", "origin").agg(F.min("owner").alias("owner"))
    owners = texts.select("secret", "owner").distinct().groupBy("secret").agg(F.count("*").alias("owners"))
    judged = spans.drop("repository", "owner", "origin").join(repositories.join(owners, "secret"), "secret").withColumn("live", F.col("owners") < EXAMPLE_OWNERS).where(f"live or kind < {KINDS.index('random')}")
    names = F.array(*map(F.lit, KINDS))
    span = F.struct("start", "kind", "end", "repositories", "owners", "live")
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    secrets = F.transform(
        F.coalesce("s.spans", F.array().cast(by_row.schema["spans"].dataType)),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["live"].alias("live")),
    )
    return found.alias("d").join(by_row.alias("s"), F.col("d.row") == F.col("s.row"), "left").select("d.doc_id", secrets.alias("secrets"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; ``n_chars`` follows where there is one.

    Each row is changed by the spans of its own text, also where ``doc_id`` is
    null or repeated. Columns and rows stay as they are, and texts without
    secrets are unchanged.
    """
    rows = numbered(docs)
    found = find_secrets(rows.select(F.col("row").alias("doc_id"), "doc.text", F.col("doc.doc_id").alias("repository"), "doc.source"), repository="repository")
    joined = rows.join(found.where(F.size("secrets") > 0).withColumnRenamed("doc_id", "row"), "row", "left")
    # Kept pieces between the spans; overlapping spans are covered up to the furthest end.
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    text = F.col("doc.text")
    cut = F.aggregate(
        "secrets",
        start,
        lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(
            F.struct(
                F.concat(acc["text"], F.when(s["start"] >= acc["at"], F.concat(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))).otherwise("")).alias("text"),
                s["end"].alias("at"),
            )
        ),
        lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    changed = F.col("secrets").isNotNull()
    out = joined.select("doc", changed.alias("changed"), F.when(changed, cut).otherwise(text).alias("clean"))
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("changed"), F.length("clean").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars"))
    return out.select(*(value.alias(c) for c, value in columns.items()))
