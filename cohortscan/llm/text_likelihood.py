"""Probability of texts under a model of subword pieces, over all ways to split them.

The model draws pieces of an existing vocabulary one by one. A word's probability
is the sum over all its segmentations, which a forward recursion over the lattice
of pieces adds up in log space. The vocabulary says which pieces there are and in
which order they were merged; that order gives the first weights, and expectation
steps over the words of the training texts refine them.

Every distinct word is weighed once, in one table for the whole corpus. Words that
make up a millionth of the corpus or more, at most a million, are sent to all
tasks; texts find the others by a join, in which no word can be frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.words import Words, hashed_words
from cohortscan.session import ship, stored

#: Words with at least this share of all tokens are sent to all tasks, so they number at most its inverse.
FREQUENT = 1e-6
#: Times that the weights of the pieces are refined on the training words.
STEPS = 2
#: Added to the count of each piece, so that every text has a probability.
SMOOTHING = 0.5
#: The token after a text's last word. No word holds a line break, and each begins with a blank.
END, END_HASH = b"\n", np.uint64(0)

_BLOCK_BYTES = 200_000


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a SentencePiece vocabulary that can occur in lower-cased words, by merge order, then all single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    numbers = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    numbers.sort(key=lambda i: -model.get_score(i))
    texts = [model.id_to_piece(i).replace("▁", " ") for i in numbers]
    usable = [t.encode() for t in texts if " " not in t[1:] and not any("A" <= c <= "Z" for c in t)]
    return list(dict.fromkeys([*usable, *(bytes([i]) for i in range(256))]))


def first_weights(pieces: int) -> np.ndarray:
    """Log probabilities that fall with the rank, as word frequencies do."""
    weights = 1 / np.arange(1, pieces + 1)
    return np.log(weights / weights.sum())


class Lattice:
    """Sums over the segmentations of words into pieces with the given log probabilities."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.weights = np.append(weights, -np.inf)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted({len(p) for p in pieces}):
            numbers = np.array([i for i, p in enumerate(pieces) if len(p) == length], np.int32)
            texts = np.array([pieces[i] for i in numbers], f"S{length}").view(np.uint8).reshape(-1, length)
            keys = list(self._keys(texts, length))[-1][:, 0]
            order = np.argsort(keys)
            self.by_length[length] = keys[order], numbers[order]

    @staticmethod
    def _keys(texts: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """For one byte, two bytes and so on, a 64-bit hash of the bytes from each position on."""
        keys = np.zeros(texts.shape, np.uint64)
        for k in range(longest):
            keys = (keys[:, : texts.shape[1] - k] + texts[:, k:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
            yield keys

    def _matches(self, texts: np.ndarray) -> dict[int, np.ndarray]:
        """By length, the number of the piece that begins at each position of each word, or -1."""
        out = {}
        for length, wanted in enumerate(self._keys(texts, min(max(self.by_length), texts.shape[1])), 1):
            if length in self.by_length:
                keys, numbers = self.by_length[length]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                out[length] = np.where(keys[at] == wanted, numbers[at], np.int32(-1))
        return out

    def _forward(self, matches: dict[int, np.ndarray], words: int, width: int) -> np.ndarray:
        """Log probability of the first bytes of each word, for every number of bytes."""
        sums = np.full((width + 1, words), -np.inf)
        sums[0] = 0
        for end in range(1, width + 1):
            terms = np.array([sums[end - length] + self.weights[found[:, end - length]] for length, found in matches.items() if length <= end])
            top = terms.max(axis=0)
            sums[end] = top + np.log(np.exp(terms - top).sum(axis=0))
        return sums

    def log_probability(self, texts: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability; ``texts`` has a row of bytes for each word."""
        return self._forward(self._matches(texts), *texts.shape)[-1]

    def expected_pieces(self, texts: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece occurs in words that are seen ``times`` times, over all segmentations."""
        matches, (words, width) = self._matches(texts), texts.shape
        before = self._forward(matches, words, width)
        after = np.full((width + 1, words), -np.inf)
        after[width] = 0
        for start in range(width - 1, -1, -1):
            terms = np.array([after[start + length] + self.weights[found[:, start]] for length, found in matches.items() if start + length <= width])
            top = terms.max(axis=0)
            after[start] = top + np.log(np.exp(terms - top).sum(axis=0))
        out = np.zeros(len(self.weights))
        for length, found in matches.items():
            log = before[: width - length + 1].T + self.weights[found] + after[length:].T - before[-1][:, None]
            hit = found >= 0
            out += np.bincount(found[hit], (np.exp(log) * times[:, None])[hit], len(out))
        return out[:-1]


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and bytes of words of equal length, in blocks of bounded size."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data, lengths = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    for length in np.unique(lengths):
        rows = order[np.searchsorted(lengths, length, "left", order) : np.searchsorted(lengths, length, "right", order)]
        size = max(1, _BLOCK_BYTES // int(length))
        for at in range(0, len(rows), size):
            own = rows[at : at + size]
            yield own, data[offsets[own][:, None] + np.arange(length)]


def _distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Hashes of the distinct words, the number of each token's word, and the words with a blank before them."""
    hashes, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    lengths = words.ends[first] - words.starts[first]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    data = words.data[np.repeat(words.starts[first] - bounds[:-1], lengths) + np.arange(bounds[-1])]
    texts = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return hashes, number, pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts, pa.scalar(b"", pa.large_binary()))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn = batch["learn"].to_numpy(zero_copy_only=False).astype(np.float64)
        ends = pa.table({"hash": pa.array([END_HASH.view(np.int64)]), "word": pa.array([END], pa.large_binary()), "seen": [batch.num_rows], "learned": [int(learn.sum())]})
        tables = [ends]
        for words in hashed_words(batch["text"], lower=True):
            hashes, number, texts = _distinct_words(words)
            own = np.repeat(learn[words.first_row : words.first_row + len(words)], np.diff(words.bounds))
            seen, learned = np.bincount(number, minlength=len(hashes)), np.bincount(number, own, len(hashes)).astype(np.int64)
            tables.append(pa.table({"hash": hashes.view(np.int64), "word": texts, "seen": seen, "learned": learned}))
        counted = pa.concat_tables(tables).group_by("hash").aggregate([("word", "min"), ("seen", "sum"), ("learned", "sum")])
        yield from counted.select(["hash", "word_min", "seen_sum", "learned_sum"]).rename_columns(["hash", "word", "seen", "learned"]).cast(
            pa.schema([("hash", pa.int64()), ("word", pa.binary()), ("seen", pa.int64()), ("learned", pa.int64())])
        ).to_batches()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each distinct word of ``text`` is seen, in all rows and in those to ``learn`` from."""
    counted = texts.mapInArrow(_count, "hash long, word binary, seen long, learned long")
    return counted.groupBy("hash").agg(F.min("word").alias("word"), F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))


def learn_weights(words: DataFrame, pieces: list[bytes], steps: int = STEPS) -> np.ndarray:
    """Log probabilities of the pieces after some expectation steps over all training words."""
    weights, context = first_weights(len(pieces)), words.sparkSession.sparkContext
    for _ in range(steps):
        shared = context.broadcast((pieces, weights))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, counts = Lattice(*shared.value), np.zeros(len(shared.value[0]))
            for batch in batches:
                times = batch["learned"].to_numpy()
                for rows, texts in _by_length(batch["word"]):
                    counts += lattice.expected_pieces(texts, times[rows])
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])], ["piece", "times"])

        expected = words.where("learned > 0").select("word", "learned").mapInArrow(expect, "piece int, times double")
        # One row for each piece of the vocabulary at most.
        found = expected.groupBy("piece").agg(F.sum("times").alias("times")).toArrow()
        counts = np.full(len(pieces), SMOOTHING)
        counts[found["piece"].to_numpy()] += found["times"].to_numpy()
        weights = np.log(counts / counts.sum())
        shared.destroy()
    return weights


def _weigher(shared):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            log = np.zeros(batch.num_rows)
            for rows, texts in _by_length(batch["word"]):
                log[rows] = lattice.log_probability(texts) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch["hash"], batch["seen"], batch["learned"], pa.array(log)], ["hash", "seen", "learned", "model"])

    return weigh


def _adder(shared):
    """Sums over the frequent words of each text, and a list of the hashes of its other words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, values = shared.value
        end = values[:, np.searchsorted(hashes, END_HASH)] if END_HASH in hashes else None
        for batch in batches:
            for words in hashed_words(batch["text"], lower=True):
                lengths = np.diff(words.bounds)
                text = np.repeat(np.arange(len(words)), lengths)
                at = np.minimum(np.searchsorted(hashes, words.hashes), max(0, len(hashes) - 1))
                known = hashes[at] == words.hashes if len(hashes) else np.zeros(len(at), bool)
                sums = [np.bincount(text[known], value[at[known]], len(words)) for value in values]
                rare, count = words.hashes[~known], np.bincount(text[~known], minlength=len(words))
                if end is not None:
                    sums = [s + e for s, e in zip(sums, end, strict=True)]
                else:
                    # The end is as rare as any word only if texts are very long.
                    rare, count = np.insert(rare, np.cumsum(count), END_HASH), count + 1
                bounds = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
                ids = [batch[k].slice(words.first_row, len(words)) for k in ("doc_id", "held_out")]
                lists = pa.ListArray.from_arrays(bounds, pa.array(rare.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*ids, pa.array(lengths + 1), *(pa.array(s, pa.float64()) for s in sums), lists], ["doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"])

    return add


def score_texts(docs: DataFrame, pieces: list[bytes], held_out: Column, frequent: float = FREQUENT) -> DataFrame:
    """Log10 probabilities of each text, learned from the rows that are not ``held_out``.

    Texts are read with A-Z in lower case, as words (runs of characters other
    than ASCII white space) and one end. Returns doc_id, held_out, n_tokens
    (words and end), n_known (those that training texts hold), train_tokens,
    base_score and score. ``base_score`` adds up the log10 of
    ``(c + 0.5) / (N + 0.5 * (V + 1))`` for tokens seen ``c`` times among the
    ``N`` training tokens, ``V`` of them distinct. ``score`` is the probability
    under the model of pieces, over all segmentations.

    Null texts are empty: they have an end only. A row whose ``held_out`` is null,
    as without ``doc_id``, is learned from. Repeated rows each count and stay,
    other columns are ignored, and an empty table gives an empty one. Without
    training texts the base gives each token the probability 1, and the pieces
    are equally likely.
    """
    spark = docs.sparkSession
    ship(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    words = stored(count_words(texts.select("text", (~F.col("held_out")).alias("learn"))))
    totals = words.agg(F.sum("seen"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first()
    seen, tokens, distinct = (x or 0 for x in totals)

    shared = spark.sparkContext.broadcast((pieces, learn_weights(words, pieces)))
    base = F.log10((F.col("learned") + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))
    weighed = stored(words.mapInArrow(_weigher(shared), "hash long, seen long, learned long, model double").select("hash", "seen", (F.col("learned") > 0).cast("double").alias("known"), base.alias("base"), "model"))

    common = F.col("seen") >= F.lit(max(1.0, frequent * seen))
    sent = weighed.where(common).toArrow()
    hashes = sent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    values = np.array([sent[k].to_numpy() for k in ("known", "base", "model")])[:, order]
    summed = texts.mapInArrow(
        _adder(spark.sparkContext.broadcast((hashes[order], values))),
        "doc_id long, held_out boolean, n_tokens long, known double, base double, model double, rare array<long>",
    )
    # Stored, so that row numbers are stable.
    summed = stored(summed.withColumn("row", F.monotonically_increasing_id()))
    rest = summed.select("row", F.explode("rare").alias("hash")).join(weighed.where(~common), "hash")
    rest = rest.groupBy("row").agg(*(F.sum(k).alias(f"rare_{k}") for k in ("known", "base", "model")))

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))

    return summed.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        total("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        total("base").alias("base_score"),
        total("model").alias("score"),
    )
