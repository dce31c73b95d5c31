"""Byte-level BPE by way of a table of distinct words.

Texts are split into words, and each distinct word of the corpus is encoded
once. Documents are dealt into blocks; a block sends its distinct words, sorted
into buckets by hash, to the word table, and gets their ids back. The ids are
then put in the place of the words. Decoding joins ids to the vocabulary's
pieces.

The vocabulary is a ``tokenizers`` file with a byte-level BPE model; words are
split by the pattern that this kind of model uses.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cohortscan.llm.words import utf8_column
from cohortscan.session import ship

#: Text of one block of documents.
BLOCK_BYTES = 10_000_000

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def _word_pattern(last: int) -> re.Pattern:
    """Contractions, letters, numbers, other signs (each with a blank before it), and white space.

    It holds for texts without characters above ``last``; small classes match faster.
    """
    found: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(last + 1):
        ranges = found.get(unicodedata.category(chr(code))[0])
        if ranges is not None:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    letters, numbers = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in found[k]) for k in "LN")
    s = _SPACES if last > 0xFF else _SPACES[: _SPACES.index(r"\u")]
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{s}{letters}{numbers}]+|[{s}]+(?![^{s}])|[{s}]+")


_ABOVE = {0xFF: re.compile("[^\0-\xff]"), 0xFFFF: re.compile("[^\0-\uffff]")}


@cache
def _tokenizer(definition: str) -> Tokenizer:
    """The tokenizer, without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def added_tokens(definition: str) -> re.Pattern | None:
    """A pattern of the tokens that stand outside of the model, such as special tokens."""
    added = [re.escape(t.content) for t in _tokenizer(definition).get_added_tokens_decoder().values()]
    return re.compile("(" + "|".join(sorted(added, key=len, reverse=True)) + ")") if added else None


def split_words(text: str, added: re.Pattern | None) -> list[str]:
    """The words of a text; added tokens are words of their own."""
    last = next((last for last, above in _ABOVE.items() if not above.search(text)), sys.maxunicode)
    words = _word_pattern(last).findall
    if added is None or not added.search(text):
        return words(text)
    return [w for k, part in enumerate(added.split(text)) for w in ([part] if k % 2 else words(part))]


def _pack(values: list[bytes]) -> bytes:
    lengths = np.array([len(v) for v in values], np.uint32).tobytes()
    return zstandard.compress(np.uint32(len(values)).tobytes() + lengths + b"".join(values), 1)


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    count = int(np.frombuffer(data, np.uint32, 1)[0])
    ends = np.cumsum(np.frombuffer(data, np.uint32, count, 4), dtype=np.int64) + 4 + 4 * count
    return [data[a:b] for a, b in zip([4 + 4 * count, *ends[:-1].tolist()], ends.tolist(), strict=False)][:count]


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they travel to their blocks: compressed, as they are the most of what is shuffled."""
    compress = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        data, offsets = utf8_column(batch["text"])
        texts = [compress(data[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["block"], pa.array(texts, pa.binary())], ["doc_id", "block", "text"])


def _texts(table: pa.Table) -> Iterator[str]:
    decompress = zstandard.ZstdDecompressor().decompress
    for packed in table["text"]:
        yield decompress(packed.as_py()).decode()


def _distinct_words(added: re.Pattern | None, buckets: int):
    def words_of_block(table: pa.Table) -> pa.Table:
        distinct: set[str] = set()
        for text in _texts(table):
            distinct.update(split_words(text, added))
        by_bucket: dict[int, list[bytes]] = {}
        for word in sorted(distinct):
            data = word.encode()
            by_bucket.setdefault(xxhash.xxh32_intdigest(data) % buckets, []).append(data)
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * len(by_bucket), pa.int64()),
                "bucket": pa.array(list(by_bucket), pa.int64()),
                "words": pa.array([_pack(w) for w in by_bucket.values()], pa.binary()),
            }
        )

    return words_of_block


def _encode_words(definition: str):
    def ids_of_bucket(table: pa.Table) -> pa.Table:
        tokenizer = _tokenizer(definition)
        asked = [_unpack(packed) for packed in table["words"].to_pylist()]
        words = list(set().union(*asked))
        ids: dict[bytes, bytes] = {}
        for start in range(0, len(words), 10_000):
            some = words[start : start + 10_000]
            encoded = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            ids.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(some, encoded, strict=True))
        return pa.table({"block": table["block"], "words": table["words"], "ids": pa.array([_pack([ids[w] for w in own]) for own in asked], pa.binary())})

    return ids_of_bucket


def _place_ids(added: re.Pattern | None):
    def encode_block(docs: pa.Table, answers: pa.Table) -> pa.Table:
        ids: dict[str, bytes] = {}
        for words, own in zip(answers["words"].to_pylist(), answers["ids"].to_pylist(), strict=True):
            ids.update(zip((w.decode() for w in _unpack(words)), _unpack(own), strict=True))
        encoded, ends = bytearray(), [0]
        for text in _texts(docs):
            encoded += b"".join(map(ids.__getitem__, split_words(text, added)))
            ends.append(len(encoded) // 4)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(encoded, np.int32)))
        # Workers live on: what this block no longer needs goes back to the machine.
        del ids
        pa.default_memory_pool().release_unused()
        return pa.table({"doc_id": docs["doc_id"], "ids": lists})

    return encode_block


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text.

    ``definition`` is the content of the vocabulary file. The ids equal those
    of the ``tokenizers`` library without added special tokens, truncation and
    padding; special tokens that stand in a text are recognised. A null text
    reads as empty and has no ids. Repeated rows stay; other columns are
    ignored; an empty table gives an empty one.
    """
    ship(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    added = added_tokens(definition)
    # The length spreads rows whose id repeats or is null.
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
    placed = placed.mapInArrow(_compress, "doc_id long, block long, text binary").repartition("block")
    words = placed.groupBy("block").applyInArrow(_distinct_words(added, max(16, blocks)), "block long, bucket long, words binary")
    answers = words.groupBy("bucket").applyInArrow(_encode_words(definition), "block long, words binary, ids binary")
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_place_ids(added), "doc_id long, ids array<int>")


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level piece stands for: itself if printable, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def pieces(definition: str) -> list[bytes]:
    """The bytes of each id."""
    tokenizer, table = _tokenizer(definition), _byte_of_char()
    vocabulary = {i: piece for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}

    def read(piece: str) -> bytes:
        return bytes(table[c] for c in piece) if all(c in table for c in piece) else piece.encode()

    return [read(vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``text``, the text that its ``ids`` stand for, special tokens included.

    Each id takes its piece from the vocabulary's table, which is as large as
    the vocabulary. Bytes that are not valid UTF-8 become U+FFFD. Null ids give
    an empty text; other columns stay, and one named ``text`` is replaced.
    """
    ship(encoded.sparkSession)
    others = encoded.drop("text", "ids")
    rows = encoded.select(*[F.col(f"`{c}`") for c in others.columns], F.col("ids").cast("array<int>").alias("ids"))

    vocabulary = pieces(definition)

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(vocabulary, pa.large_binary())
        for batch in batches:
            own = joined = None
            for start in range(0, batch.num_rows, 500):
                own = batch.slice(start, 500)
                # One take joins all ids of these rows; a text is then a stretch of its bytes.
                lengths = pc.fill_null(pc.list_value_length(own["ids"]), 0).to_numpy(zero_copy_only=False)
                joined = table.take(own["ids"].flatten())
                offsets = np.frombuffer(joined.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(lengths)])].tolist()
                data = joined.buffers()[2].to_pybytes() if offsets[-1] else b""
                texts = [data[a:b].decode(errors="replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(texts, pa.string())], [*own.schema.names, "text"])
            del own, joined
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(join_pieces, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))
