"""Language identification with a bit-sliced Bloom filter of character n-grams.

For each language the model holds the set of n-grams typical of it. All sets
share one filter: slot ``i`` is a bit mask with a bit per language, so that the
AND of an n-gram's slots is the set of all languages that contain it. A text's
language is the one with the most n-grams in its set, after correcting the
count for the false positives that the language's fill rate explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.words import mix, slices, utf8_column
from cohortscan.session import ship

#: Lengths of n-grams. Words are padded with one blank on each side.
SIZES = (2, 3, 4)
#: Expected number of distinct training texts per language; languages with fewer give all they have.
TRAINING_TEXTS = 2_000
#: An n-gram is typical of the languages in which it is at least this share as frequent as where it is most frequent.
TYPICAL = 0.5
#: N-grams seen in fewer training texts of a language are left out.
LEAST_TEXTS = 2
#: Filter bits per n-gram and language, and slots read per n-gram.
BITS_PER_NGRAM, PROBES = 12, 4
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of each code point, or a blank where it is none."""
    table = np.full(0x110000, 0x20, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slice by slice: first row, number of rows, and each n-gram's hash and row within the slice."""
    data, offsets = utf8_column(column)
    for row, end in slices(offsets, 250_000):
        texts = [data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="replace") for i in range(row, end)]
        lengths = np.array([len(t) + 2 for t in texts])
        codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "replace"), np.uint32)
        codes = _letters()[codes]
        owner = np.repeat(np.arange(end - row, dtype=np.int32), lengths)
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != 0x20) | (codes[:-1] != 0x20) | (owner[1:] != owner[:-1])
        codes, owner = codes[keep].astype(np.uint64), owner[keep]
        blank = codes == 0x20
        hashes, owners = [], []
        for size in SIZES:
            count = max(0, len(codes) - size + 1)
            packed = np.zeros(count, np.uint64)
            inner_blank = np.zeros(count, bool)
            for k in range(size):
                packed = packed * np.uint64(0x1FFFFF) + codes[k : k + count]
                if 0 < k < size - 1:
                    inner_blank |= blank[k : k + count]
            # No n-gram spans two words or two texts.
            good = ~inner_blank & (owner[:count] == owner[size - 1 :][:count]) & ~(blank[:count] & blank[size - 1 :][:count])
            hashes.append(mix(packed[good] + np.uint64(size)))
            owners.append(owner[:count][good])
        yield row, end - row, np.concatenate(hashes), np.concatenate(owners)


def _slots(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield ((hashes + np.uint64(k) * step) & np.uint64(bits - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``slots[i, w]`` has bit ``l % 64`` set where the filter of language ``l = 64 * w + ...`` has bit ``i``."""

    languages: list[str]
    slots: np.ndarray

    def counts(self, hashes: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text its n-grams, and by language those in the language's set, without the expected false positives."""
        total = np.bincount(owners, minlength=texts).astype(float)
        found = np.zeros((texts, len(self.languages)))
        for word in range(self.slots.shape[1]):
            column = self.slots[:, word]
            masks = np.full(len(hashes), ~np.uint64(0))
            for slot in _slots(hashes, len(column)):
                masks &= column[slot]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                own = (masks >> np.uint64(bit)) & np.uint64(1)
                fill = float(((column >> np.uint64(bit)) & np.uint64(1)).mean()) ** PROBES
                hits = np.bincount(owners, own, texts)
                found[:, 64 * word + bit] = np.clip((hits - fill * total) / max(1 - fill, 1e-9), 0, None)
        return total, found


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and n-gram of the partition, the texts that hold it."""
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for row, count, hashes, owners in ngrams(batch["text"]):
            pairs = np.unique(np.stack([owners.astype(np.uint64), hashes], axis=1), axis=0)
            own = langs[row : row + count]
            for lang in set(own):
                found, texts = np.unique(pairs[own[pairs[:, 0].astype(np.int64)] == lang, 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(texts)], ["lang", "ngram", "texts"])


def train(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows where either is null take no part.

    About ``training_texts`` distinct texts of each language are read whole,
    chosen by their hash, so the model's size and the time to fit it are bounded
    and copies neither add to a language nor crowd out its other texts. An empty table gives a model without languages.
    """
    spark = labelled.sparkSession
    ship(spark)
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    copies = labelled.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count("*").alias("copies"))
    sizes = {row["lang"]: row for row in copies.groupBy("lang").agg(F.count("*").alias("texts"), F.sum("copies").alias("rows")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1, 1), np.uint64))
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, training_texts / sizes[lang]["texts"])).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    used = {row["lang"]: row["count"] for row in chosen.groupBy("lang").count().collect()}
    counts = chosen.mapInArrow(_document_frequencies, "lang string, ngram long, texts long").groupBy("ngram", "lang").agg(F.sum("texts").alias("texts"))
    # The n-grams of a language's only text are as frequent as its copies.
    lone = [lang for lang in languages if sizes[lang]["texts"] == 1 and sizes[lang]["rows"] >= LEAST_TEXTS]
    rate = F.lit(0.0)
    for lang, texts in used.items():
        rate = F.when(F.col("lang") == lang, F.col("texts") / texts).otherwise(rate)
    by_ngram = counts.where((F.col("texts") >= LEAST_TEXTS) | F.col("lang").isin(lone)).withColumn("rate", rate).groupBy("ngram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("lang", "rate")).alias("rates"))
    typical = F.transform(F.filter("rates", lambda r: r["rate"] >= F.col("top") * TYPICAL), lambda r: r["lang"])
    table = by_ngram.select("ngram", typical.alias("langs")).toArrow()

    order = {lang: k for k, lang in enumerate(languages)}
    listed = table["langs"].combine_chunks()
    grams = np.repeat(table["ngram"].to_numpy().view(np.uint64), np.diff(listed.offsets.to_numpy()))
    owner = np.array([order[x] for x in listed.flatten().to_pylist()], np.int64)
    most = int(np.bincount(owner).max()) if len(owner) else 1
    slots = np.zeros((1 << max(10, (most * BITS_PER_NGRAM - 1).bit_length()), -(-len(languages) // 64)), np.uint64)
    for word in range(slots.shape[1]):
        own = owner // 64 == word
        for slot in _slots(grams[own], len(slots)):
            np.bitwise_or.at(slots[:, word], slot, np.uint64(1) << (owner[own] % 64).astype(np.uint64))
    return LanguageModel(languages, slots)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text alone.

    ``score`` is the share of the text's n-grams that are typical of the
    predicted language (0 to 1). Of equal languages the first by name wins. A
    text that is null or has no letter gets ``und`` and 0. Columns with these
    names are replaced; other columns and repeated rows stay.
    """
    spark = docs.sparkSession
    ship(spark)
    shared = spark.sparkContext.broadcast(model)  # its size is bounded by the number of training texts

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts):
        import pandas as pd

        known: LanguageModel = shared.value
        langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if known.languages:
            for row, count, hashes, owners in ngrams(pa.array(texts, pa.large_string(), from_pandas=True)):
                total, found = known.counts(hashes, owners, count)
                best, some = found.argmax(axis=1), np.flatnonzero(total > 0)
                langs[row + some] = np.array(known.languages, object)[best[some]]
                scores[row + some] = np.minimum(1.0, found[some, best[some]] / total[some])
        return pd.DataFrame({"lang": langs, "score": scores})

    found = docs.withColumn("_found", predict(F.col(text).cast("string")))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the CRC of its id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0
