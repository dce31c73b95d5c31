"""Links between the rows of groups of any size, and the components that they make.

Rows of a group fall into blocks of bounded size. First each block is compared
within itself and with a few representatives of its group, which joins most
copies at a cost in proportion to the group. Only rows that stay apart from the
group's largest component then meet all others, in tiles of two blocks. Pairs
that are left out are joined already, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.components import connected_components
from cohortscan.session import stored

#: Representatives that each block of a large group is compared with, besides the smallest row.
REPRESENTATIVES = 15


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups and the bounds of each, from rows sorted by the integer column ``key``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        if waiting and waiting[-1][key][0].as_py() == keys[0] == keys[-1]:
            waiting.append(batch)
            continue
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if waiting or last:
            table = pa.Table.from_batches([*waiting, batch.slice(0, last)]).combine_chunks()
            yield table, _bounds(table[key].to_numpy())
        waiting = [batch.slice(last)]
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        yield table, _bounds(table[key].to_numpy())


def _bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _block(seed: int, blocks: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col(blocks))


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _with_representatives(members: DataFrame) -> DataFrame:
    """Each row in the tile of its own block, and representatives in those of all blocks of their group."""
    more = F.least(F.lit(REPRESENTATIVES), F.floor(F.col("n") / F.col("blocks")) - 1)
    chosen = (F.col("doc_id") == F.col("least")) | (F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.col("n")) < more)
    block = F.explode(F.when(chosen, _numbers("blocks")).otherwise(F.array(_block(7, "blocks"))))
    return members.select("group", "doc_id", block.alias("block")).select("doc_id", F.xxhash64("group", "block").alias("tile"))


def _with_rows_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Tiles in which rows outside of their group's largest component meet all rows of the group."""
    joined = members.join(components, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = joined.groupBy("group", "component").agg(F.count("*").alias("rows"), F.sum("weight").alias("part"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("rows", "component", "part")).alias("main"), F.sum("part").alias("all"), F.count("*").alias("parts"))
    rest = F.ceil(F.col("all") - F.col("main.part"))
    largest = largest.where("parts > 1").select("group", F.col("main.component").alias("main"), F.greatest(F.lit(1), rest).cast("long").alias("rests"))
    rows = joined.join(largest, "group").withColumns({"own": _block(7, "blocks"), "rest": _block(13, "rests")})
    among_all = F.transform(_numbers("rests"), lambda rest: F.struct(F.col("own").alias("own"), rest.alias("rest")))
    among_rest = F.transform(_numbers("blocks"), lambda own: F.struct(own.alias("own"), F.col("rest").alias("rest")))
    tiles = F.when(F.col("component") == F.col("main"), among_all).otherwise(F.array_union(among_all, among_rest))
    return rows.select("group", "doc_id", F.explode(tiles).alias("at")).select("doc_id", F.xxhash64("group", "at.own", "at.rest").alias("tile"))


def linked_components(members: DataFrame, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component`` of the rows that are linked within groups, as ``connected_components`` gives them.

    ``members`` has ``group`` and ``doc_id``, the row's ``weight`` as a share of
    a block, and of its group the number of rows ``n``, of ``blocks`` and the
    ``least`` doc_id. ``links`` gets rows of ``doc_id`` and ``tile`` and returns
    edges that join the linked rows of each tile.
    """
    components = connected_components(links(_with_representatives(members)))
    large = stored(members.where("blocks > 1"))
    if large.isEmpty():
        return components
    # Stored tiles have a known size: if they are few, Spark sends them to the rows that ``links`` reads instead of shuffling those.
    apart = stored(_with_rows_apart(large, components))
    if apart.isEmpty():
        return components
    more = stored(links(apart))
    return components if more.isEmpty() else connected_components(more.toDF("node", "component").unionAll(components))


def star_links(nodes: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins each node to the smallest one of its component, given the matrix of links."""
    labels = np.arange(len(nodes))
    order = np.argsort(nodes)
    linked = linked[np.ix_(order, order)]
    while True:
        nearest = np.where(linked, labels, len(nodes)).min(axis=1)
        new = np.minimum(nearest, labels)
        new = new[new]
        if (new == labels).all():
            break
        labels = new
    nodes = nodes[order]
    rest = np.flatnonzero(labels != np.arange(len(nodes)))
    return nodes[rest], nodes[labels[rest]]


def links_by_group(batches: Iterator[pa.RecordBatch], key: str, read: Callable[[pa.Table], list], link: Callable[[list], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Edges ``a``, ``b`` that join the linked rows of each group.

    ``read`` gives a value for each row of a table, ``link`` the matrix of links
    among the values of a group.
    """
    for table, bounds in sorted_groups(batches, key):
        values, nodes = read(table), table["doc_id"].to_numpy()
        a, b = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start > 1:
                linked = link(values[start:end])
                if end - start == 2:
                    if linked[0, 1]:
                        a.append(nodes[start : start + 1])
                        b.append(nodes[start + 1 : end])
                elif np.triu(linked, 1).any():
                    more = star_links(nodes[start:end], linked)
                    a.append(more[0])
                    b.append(more[1])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
