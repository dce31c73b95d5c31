"""Chat formatting: conversations as one training text each, with the spans to learn from.

The template marks turns with control strings::

    [INST] user text [/INST] assistant text</s>[ROLE] name [ROLE] other text [/ROLE]

Control strings inside a text or role get a backslash after their first
character, and those that already have backslashes there get one more, so that
every text can be read back exactly.

The text of a batch of turns is assembled by column: the lengths of headers,
contents and footers give cumulative offsets, these give the target of every
byte, and each column is copied into one preallocated Arrow buffer at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.words import utf8_column
from cohortscan.session import ship

#: Header and footer by role; other roles are named in the text.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}
OTHER = ("[ROLE] ", " [ROLE] ", " [/ROLE]")
#: The role whose texts are learned.
LEARNED = "assistant"
#: A conversation longer than this is returned in several parts.
PART_BYTES = 16_000_000

_CONTROL = r"([<\[])(\\*/?(?:s>|INST\]|ROLE\]))"
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]|ROLE\]))")
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE\] (?P<role>.*?) \[ROLE\] (?P<other>.*?) \[/ROLE\]| (?P<assistant>.*?)</s>", re.S)

FORMATTED = "conv_id long, part int, n_turns int, text string, loss array<struct<start:int,end:int>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _assemble(columns: list[pa.Array]) -> tuple[pa.Buffer, np.ndarray]:
    """The columns' texts interleaved by row in one buffer, and where each piece starts."""
    pieces = [utf8_column(column) for column in columns]
    lengths = np.stack([np.diff(offsets) for _, offsets in pieces], axis=1)
    starts = np.concatenate([[0], np.cumsum(lengths.ravel())])
    buffer = pa.allocate_buffer(int(starts[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for k, (data, offsets) in enumerate(pieces):
        source = data[offsets[0] : offsets[-1]]
        shift = starts[k : -1 : len(columns)] - (offsets[:-1] - offsets[0])
        out[np.arange(len(source)) + np.repeat(shift, lengths[:, k])] = source
    return buffer, starts


def _format(turns: pa.Table, first_part: int) -> pa.RecordBatch:
    """One row per conversation of ``turns``, which are in order."""
    role = pc.fill_null(turns["role"].combine_chunks().cast(pa.large_string()), "")
    content = pc.fill_null(turns["text"].combine_chunks().cast(pa.large_string()), "")
    role, content = (pc.replace_substring_regex(x, _CONTROL, r"\1\\\2") for x in (role, content))
    header = pc.binary_join_element_wise(*(pa.scalar(OTHER[0], pa.large_string()), role, pa.scalar(OTHER[1], pa.large_string())), pa.scalar("", pa.large_string()))
    footer = pa.repeat(pa.scalar(OTHER[2], pa.large_string()), len(role))
    for name, (before, after) in MARKS.items():
        own = pc.equal(role, name)
        header = pc.if_else(own, pa.scalar(before, pa.large_string()), header)
        footer = pc.if_else(own, pa.scalar(after, pa.large_string()), footer)
    buffer, starts = _assemble([header, content, footer])

    ids = turns["conv_id"].combine_chunks().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    last = np.concatenate([first[1:], [len(ids)]])
    text = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(starts[3 * np.append(first, len(ids))].astype(np.int64)), buffer])

    data = np.frombuffer(buffer, np.uint8)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    learned = np.flatnonzero(pc.equal(role, LEARNED).to_numpy(zero_copy_only=False))
    origin = chars[starts[3 * first]][np.searchsorted(first, learned, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(chars[starts[3 * learned + k]] - origin, pa.int32()) for k in (1, 2)], ["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, np.append(first, len(ids))), pa.int32()), spans)
    part = np.zeros(len(first), np.int32)
    part[0] = first_part
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), pa.array(part), pa.array(last - first, pa.int32()), text.cast(pa.string()), loss],
        ["conv_id", "part", "n_turns", "text", "loss"],
    )


def _format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats sorted turns; the last conversation of a batch waits for its remaining turns."""
    waiting, part = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        turns = pa.Table.from_batches([batch])
        if waiting is not None:
            turns = pa.concat_tables([waiting, turns])
        ids = turns["conv_id"].to_numpy()
        start = int(np.searchsorted(ids, ids[-1]))
        if start:
            yield _format(turns.slice(0, start), part)
            part = 0
        waiting = turns.slice(start)
        if waiting.nbytes > PART_BYTES:
            yield _format(waiting, part)
            waiting, part = waiting.slice(0, 0), part + 1
    if waiting is not None and waiting.num_rows:
        yield _format(waiting, part)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its training text and the spans under the loss mask.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``
    (null first), of equal ones by role and text; repeated rows stay. A null
    role or text reads as empty; rows without conv_id are left out. ``loss``
    holds the code point ranges of the assistant texts in ``text``. A
    conversation of over 16 MB comes in several parts, in order, in one
    partition, so that memory is bounded. Other columns are ignored; an empty
    table gives an empty one.
    """
    ship(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order)
    return rows.mapInArrow(_format_partition, FORMATTED)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    for turn in _TURN.finditer(text):
        if turn["role"] is not None:
            yield unescape(turn["role"]), unescape(turn["other"])
        else:
            yield ("user", unescape(turn["user"])) if turn["user"] is not None else ("assistant", unescape(turn["assistant"]))


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in DIGESTS.split(", ")]
    rows: list[tuple] = []
    current, state = None, None
    for batch in batches:
        for conv_id, text, loss in zip(*(batch[k].to_pylist() for k in ("conv_id", "text", "loss")), strict=True):
            if conv_id != current:
                if state:
                    rows.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in read_turns(text):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            for span in loss:
                said = unescape(text[span["start"] : span["end"]])
                state[2] += len(said)
                state[3].update(said.encode())
            state[4] += len(text)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)
            rows = []
    if state:
        rows = [(current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and learned texts read back from ``format_conversations``' output.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped texts under the loss mask.
    Apply it to the output directly: the parts of a conversation are read in
    the order in which they come.
    """
    return formatted.mapInArrow(_digest_partition, DIGESTS)
