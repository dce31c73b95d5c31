"""Removal of repeated passages by relative Lempel-Ziv parsing against indexed reference blocks.

A passage of 13 words is a repeat if it also starts in a document with a smaller
id. Documents are cut into phrases: runs of passages that share the same anchor,
the least hash of the three-word sequences inside. Equal passages have equal
anchors, so the reference text is indexed in blocks by anchor, and a document's
phrases need to be parsed only against the blocks that hold their anchors.
Where very many distinct passages share an anchor, as around a common phrase, each
passage is its own anchor instead, so that no block outgrows a task.

Within a block, phrases come in the order of their documents, and the text that
none before had joins the reference. A phrase is parsed greedily: the first known
passage points to a place in the reference, and the factor goes on as long as the
two agree. Where it ends, the next passage, which lies across the boundary, is
looked up on its own. The union of a document's factors is its repeated text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.words import hashed_words, mix, utf8_column, windows
from cohortscan.session import ship

PASSAGE_WORDS = 13
ANCHOR_WORDS = 3
#: Bytes of a passage's hash. Nothing else tells the passages of an anchor apart, so all are kept.
HASH_BYTES = 8
#: An anchor of more distinct passages than this is crowded; one of ``SAMPLED`` is counted, in one of ``SAMPLED`` documents.
CROWD, SAMPLED = 100_000, 16

#: ``place`` holds the anchor in its upper 32 bits and the phrase's first passage in the lower ones.
_PHRASES = "place long, doc_id long, passages binary"
_FACTORS = "doc_id long, start int, passages int"


def _least_of_next(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours, by doubling."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _phrases(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch["text"]):
            if len(words.hashes) < PASSAGE_WORDS:
                continue
            passages, whole = windows(words, PASSAGE_WORDS)
            at = np.flatnonzero(whole)
            if not len(at):
                continue
            anchors = _least_of_next(windows(words, ANCHOR_WORDS)[0], PASSAGE_WORDS - ANCHOR_WORDS + 1)[at]
            anchors >>= np.uint64(32)
            if len(crowded):
                anchors = np.where(np.isin(anchors, crowded), mix(passages[at]) >> np.uint64(32), anchors)
            text = np.searchsorted(words.bounds, at, "right") - 1
            first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
            ends = np.append(first, len(at)) * HASH_BYTES
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((anchors[first] << np.uint64(32) | (at[first] - words.bounds[text[first]]).astype(np.uint64)).view(np.int64)),
                    batch["doc_id"].take(pa.array(words.first_row + text[first])),
                    pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(passages[at])]),
                ],
                ["place", "doc_id", "passages"],
            )


def _sampled_passages(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
    """Anchor and hash of the passages whose hash is a multiple of ``share``, once for each part of a batch."""
    for part in _phrases(batches, np.zeros(0, np.uint64)):
        passages = np.frombuffer(part["passages"].buffers()[2], np.uint64)
        anchors = np.repeat(part["place"].to_numpy() >> 32, pc.binary_length(part["passages"]).to_numpy() // HASH_BYTES)
        passages, first = np.unique(passages, return_index=True)
        kept = passages % np.uint64(share) == 0
        yield pa.RecordBatch.from_arrays([pa.array(anchors[first[kept]]), pa.array(passages[kept].view(np.int64))], ["anchor", "passage"])


def crowded_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors of more than about ``CROWD`` distinct passages; their number is bounded by the corpus over ``CROWD``.

    Repeats do not count: a phrase holds them in one row, and a task keeps them once.
    """
    share = SAMPLED
    passages = docs.sample(1 / share, seed=0).mapInArrow(lambda batches: _sampled_passages(batches, share), "anchor long, passage long")
    sizes = passages.distinct().groupBy("anchor").count()
    return sizes.where(F.col("count") * share**2 > CROWD).select("anchor").toArrow()["anchor"].to_numpy().astype(np.uint32).astype(np.uint64)


def _parse(known: np.ndarray, owner: np.ndarray, phrase: np.ndarray, new: int, source: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First passages and lengths of the factors of all phrases from position ``new`` of ``known`` on.

    ``known`` has the passages of the reference and of the phrases, one phrase
    after the other; ``source`` is where each passage of the phrases stands first.
    """
    own = phrase[new:]
    repeat = owner[source] < owner[new:]
    begins = np.flatnonzero(repeat & ~(np.concatenate([[False], repeat[:-1]]) & np.concatenate([[False], own[1:] == own[:-1]])))
    while len(begins):
        start, lengths, growing = source[begins], np.ones(len(begins), np.int64), np.arange(len(begins))
        while len(growing):
            here, there = begins[growing] + lengths[growing], start[growing] + lengths[growing]
            inside = here < len(own)
            growing, here, there = growing[inside], here[inside], there[inside]
            same = (own[here] == own[begins[growing]]) & (phrase[there] == phrase[start[growing]]) & (known[there] == known[new + here])
            growing = growing[same]
            lengths[growing] += 1
        yield begins, lengths
        # A factor may end where another part of the reference goes on.
        ends = begins + lengths
        begins, ends = begins[ends < len(own)], ends[ends < len(own)]
        begins = ends[(own[ends] == own[begins]) & repeat[ends]]


def _factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parses phrases sorted by anchor and document; holds the reference of one anchor between batches."""
    anchor, known, owner, phrase = None, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        places, docs = batch["place"].to_numpy(), batch["doc_id"].to_numpy()
        anchors, starts = places >> 32, places & 0xFFFFFFFF
        counts = pc.binary_length(batch["passages"]).to_numpy() // HASH_BYTES
        offsets = np.frombuffer(batch["passages"].buffers()[1], np.int32)[batch["passages"].offset :]
        data = np.frombuffer(batch["passages"].buffers()[2], np.uint8)[offsets[0] : offsets[batch.num_rows]]
        row = np.repeat(np.arange(batch.num_rows), counts)
        if anchor != anchors[0]:
            known, owner, phrase = known[:0], owner[:0], phrase[:0]
        # What an earlier batch left comes first, so a passage stands first in its smallest document.
        new = len(known)
        known, owner = np.concatenate([known, data.view(np.uint64)]), np.concatenate([owner, docs[row]])
        phrase = np.concatenate([phrase, phrase[-1:].max(initial=0) + 1 + row])
        _, first, which = np.unique(known, return_index=True, return_inverse=True)
        for begins, lengths in _parse(known, owner, phrase, new, first[which[new:]]):
            own = row[begins]
            inner = begins - (np.cumsum(counts) - counts)[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[own]), pa.array(starts[own] + inner, pa.int32()), pa.array(lengths, pa.int32())], ["doc_id", "start", "passages"]
            )
        anchor = anchors[-1]
        last = np.concatenate([np.full(new, anchors[0] == anchor), (anchors == anchor)[row]])
        kept = np.sort(first[last[first]])
        known, owner, phrase = known[kept], owner[kept], phrase[kept]


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they travel to their factors; a null text is an empty one."""
    compress = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        data, offsets = utf8_column(batch["text"])
        texts = [compress(data[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "packed"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        factors = batch["factors"]
        for words in hashed_words(pa.array((decompress(t.as_py()) for t in batch["packed"]), pa.large_binary()).cast(pa.large_string())):
            own = factors.slice(words.first_row, len(words))
            text = np.repeat(np.arange(len(words)), pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False))
            flat = own.flatten()
            start = words.bounds[text] + flat.field("start").to_numpy(zero_copy_only=False)
            end = np.minimum(start + flat.field("passages").to_numpy(zero_copy_only=False) - 1 + PASSAGE_WORDS, words.bounds[text + 1])
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)

            # Copy the kept words, each but a text's first with the white space before it, as a blank.
            bounds = np.searchsorted(kept, words.bounds)
            later = np.ones(len(kept), bool)
            later[bounds[:-1][bounds[:-1] < len(kept)]] = False
            blanks = words.starts[kept[later]] - 1
            edges = np.zeros(len(words.data) + 1, np.int8)
            edges[words.starts[kept]] += 1
            edges[words.ends[kept]] -= 1
            copied = np.cumsum(edges[:-1], dtype=np.int8) > 0
            copied[blanks] = True
            data = words.data.copy()
            data[blanks] = 0x20
            lengths = np.concatenate([[0], np.cumsum(copied)])
            row = np.concatenate([[0], words.ends])[np.where(words.bounds > 0, words.bounds, 0)]
            texts = pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(lengths[row].astype(np.int64)), pa.py_buffer(data[copied])])
            n_words = np.diff(words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(words.first_row, len(words)), pa.array(n_words), pa.array(n_words - np.diff(bounds)), texts.cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words that repeat passages of documents with smaller ids.

    Returns doc_id, n_words, n_removed and text, the kept words joined by one
    blank. A word goes if any 13 consecutive words around it also start in a
    document with a smaller ``doc_id``; passages are judged on the input, not on
    what is left. Words are runs of characters other than ASCII white space,
    unchanged. Null texts have none. Texts of under 13 words and rows without
    ``doc_id`` stay whole; repeated rows are each treated alike; other columns
    are ignored; an empty table gives an empty one.
    """
    ship(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null and text is not null")
    crowded = crowded_anchors(known)
    phrases = known.mapInArrow(lambda batches: _phrases(batches, crowded), _PHRASES)
    anchor = F.shiftright("place", 32)
    factors = phrases.repartition(anchor).sortWithinPartitions(anchor, "doc_id").mapInArrow(_factor, _FACTORS)
    by_doc = factors.groupBy("doc_id").agg(F.collect_set(F.struct("start", "passages")).alias("factors"))
    packed = docs.mapInArrow(_compress, "doc_id long, packed binary")
    joined = packed.join(by_doc, "doc_id", "left").select("doc_id", "packed", "factors")
    return joined.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, text string")
