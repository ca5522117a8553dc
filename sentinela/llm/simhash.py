"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint holds 64 majority bits over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. Links within a
small bit distance are found exactly, without comparing all pairs:

* Only distinct fingerprints are compared; copies share one.
* Fingerprints that differ in at most d bits agree on at least one of d+1 bit
  blocks. Each fingerprint is sent once per block, keyed by the block's value,
  so every link meets in some task. A key with too many fingerprints is split
  further by the same argument on its remaining bits, which bounds any group by
  the bits that are left.
* Inside a task the fingerprints are sorted by Gray rank, where neighbours
  share most bits. Runs of them form the nodes of a tree; each node holds the
  bit pattern that all its members share and its parent lacks. A search adds
  up the differences on the way down and leaves a whole group as soon as they
  exceed the distance.
* A task reports one link per linked fingerprint to the smallest one it can
  reach there, never all pairs; connected components join the tasks' findings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import byte_texts, lower_words, map_batches, write_and_read
from sentinela.llm.components import connected_components

FAN_OUT = 16
GROUP_BOUND = 1 << 20
"""A block value with more distinct fingerprints than this is split on its remaining bits."""
QUERY_BLOCK = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text; a text without words has fingerprint 0.

    Hashes are XXH64 with seed 42 over space-joined shingles, repeats included;
    a text with fewer words than a shingle is hashed as a whole. A bit is set
    if it is set in more than half the hashes.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` per row of ``docs``, over the whole text; null text is empty.

    ``text_key`` is the ``xxhash64`` of the text, which tells rows with the same or no ``doc_id`` apart.
    """

    def per_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch.column("doc_id"),
            "text_key": batch.column("text_key"),
            "fingerprint": [fingerprint(t, shingle_words) for t in byte_texts(batch, "text")],
        }

    text = F.col("text").cast("string")
    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return map_batches(wanted, per_batch, "doc_id long, text_key long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in Gray order, where successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over fingerprints in Gray order whose nodes factor out shared bit patterns."""

    def __init__(self, codes: np.ndarray):
        codes = np.unique(codes.astype(np.uint64))
        self.codes = codes[np.argsort(gray_rank(codes))]
        ones, zeros = self.codes, ~self.codes
        levels = [(ones | zeros, self.codes)]
        while len(ones) > FAN_OUT:
            cuts = np.arange(0, len(ones), FAN_OUT)
            ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)
            levels.append((ones | zeros, ones))
        levels.reverse()
        self.levels = []  # per level, top first: the bits a node adds to its parent's, and their values
        above = np.zeros(len(levels[0][0]), np.uint64)
        for shared, values in levels:
            known = above[np.arange(len(shared)) // FAN_OUT] if self.levels else above
            self.levels.append((shared & ~known, values))
            above = shared

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query position, code position) pairs that differ in at most ``max_bits`` bits."""
        top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        differing = np.zeros(len(query), np.uint8)
        for depth, (mask, value) in enumerate(self.levels):
            if depth:
                children = node[:, None] * FAN_OUT + np.arange(FAN_OUT)
                real = children < len(mask)
                query, differing = (np.broadcast_to(x[:, None], children.shape)[real] for x in (query, differing))
                node = children[real]
            differing = differing + np.bitwise_count((queries[query] ^ value[node]) & mask[node])
            near = differing <= max_bits
            query, node, differing = query[near], node[near], differing[near]
        return query, node


def link_to_lowest(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(code, smallest code reachable from it by links among ``codes``) for each linked code."""
    index = GrayIndex(codes)
    codes = index.codes
    root = np.arange(len(codes))
    for start in range(0, len(codes), QUERY_BLOCK):
        a, b = index.search(codes[start : start + QUERY_BLOCK], max_bits)
        a, b = a + start, b
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(root, b, a)
            while (further := root[root]).tobytes() != root.tobytes():
                root = further
    lowest = np.full(len(codes), np.iinfo(np.int64).max)
    signed = codes.view(np.int64)
    np.minimum.at(lowest, root, signed)
    linked = lowest[root] != signed
    return signed[linked], lowest[root][linked]


def _bit_parts(bits: list[int], parts: int) -> list[int]:
    """Split bit positions into ``parts`` runs and return each run's mask."""
    return [sum(1 << b for b in run.tolist()) for run in np.array_split(np.array(bits), parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _routes(codes: DataFrame, max_bits: int, group_bound: int) -> DataFrame:
    """Each code once per key under which it may meet a near one; no key holds an unbounded group."""

    def key(number: int, mask: int):
        return F.struct(F.lit(number).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))

    blocks = _bit_parts(list(range(64)), max_bits + 1)
    keyed = codes.select("fingerprint", F.explode(F.array(*(key(i, m) for i, m in enumerate(blocks)))).alias("k"))
    keyed = keyed.select("fingerprint", "k.block", "k.bits")
    large = keyed.groupBy("block", "bits").count().where(F.col("count") > group_bound)
    keyed = keyed.join(large, ["block", "bits"], "left")
    route = F.array(F.struct("block", "bits"))
    number = len(blocks)
    for i, block in enumerate(blocks if max_bits else []):
        rest = _bit_parts([b for b in range(64) if not block >> b & 1], 2 * max_bits)
        finer = []
        for agreed in combinations(rest, max_bits):
            finer.append(key(number, block | sum(agreed)))
            number += 1
        route = F.when(F.col("count").isNotNull() & (F.col("block") == i), F.array(*finer)).otherwise(route)
    return keyed.select("fingerprint", F.explode(route).alias("k")).select("fingerprint", "k.block", "k.bits")


def near_links(codes: DataFrame, max_bits: int, group_bound: int = GROUP_BOUND) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` apart.

    Not every near pair is listed, but two near fingerprints are always
    connected through the links. ``codes`` holds distinct fingerprints.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def linked() -> pa.RecordBatch:
            code, block, bits = np.concatenate(held, axis=1)
            as_before = (np.diff(block) == 0) & (np.diff(bits) == 0)
            # a fingerprint alone under its key has no partner here
            a, b = link_to_lowest(code[np.r_[False, as_before] | np.r_[as_before, False]], max_bits)
            return pa.RecordBatch.from_pydict({"a": a, "b": b})

        for batch in batches:
            code, block, bits = (batch.column(c).to_numpy() for c in ("fingerprint", "block", "bits"))
            if not len(code):
                continue
            rows = np.stack([code, block, bits]).astype(np.int64)
            if size + len(code) > group_bound and size:
                # whole groups only: cut where the key changes
                new = np.flatnonzero((np.r_[last[0], block[:-1]] != block) | (np.r_[last[1], bits[:-1]] != bits))
                if len(new):
                    held.append(rows[:, : new[0]])
                    yield linked()
                    held, size, rows = [], 0, rows[:, new[0] :]
            held.append(rows)
            size += rows.shape[1]
            last = block[-1], bits[-1]
        if size:
            yield linked()

    routed = _routes(codes, max_bits, group_bound).repartition("block", "bits").sortWithinPartitions("block", "bits")
    return routed.mapInArrow(per_partition, "a long, b long")


def _grouped_rows(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of :func:`fingerprints`, each as ``row`` and with the ``first`` row of its group.

    Rows with the smallest ``doc_id`` come first and those without one last.
    """
    marked = write_and_read(fingerprints(docs, shingle_words), "fingerprints")
    marked = marked.select("fingerprint", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key").alias("row"))
    codes = write_and_read(marked.groupBy("fingerprint").agg(F.min("row").alias("first")), "distinct_fingerprints")
    reached = connected_components(near_links(codes.select("fingerprint"), max_bits))
    rooted = codes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = write_and_read(rooted.drop("first").join(lowest, "root").select("fingerprint", "first"), "fingerprint_groups")
    return marked.join(groups, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document: ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``max_bits`` apart. Null texts count as empty;
    all texts without words share fingerprint 0. Repeated rows are returned as
    often as given. A row without ``doc_id`` never names a group, and a group
    of only such rows has a null ``component_id``.
    """
    rows = _grouped_rows(docs, shingle_words, max_bits)
    return rows.select("row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group, with all its columns: the one with the smallest ``doc_id``.

    A row without ``doc_id`` stays only if no row of its group has one. Rows are
    told apart by id and text, so different texts under one ``doc_id`` are
    judged by their own groups, and one of several equal rows stays.
    """
    rows = write_and_read(_grouped_rows(docs, shingle_words, max_bits).select("row", "first"), "grouped_rows")
    extra = rows.where("row <> first").select("row.doc_id", "row.text_key").distinct()
    text_key = F.xxhash64(docs["text"].cast("string"))
    same = docs["doc_id"].cast("long").eqNullSafe(extra["doc_id"]) & (text_key == extra["text_key"])
    kept = docs.join(extra, same, "left_anti")
    if rows.where("row = first").groupBy("row").count().where("count > 1").isEmpty():
        return kept
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return kept.select(whole.alias("row"), F.struct("doc_id", text_key).alias("key")).dropDuplicates(["key"]).select("row.*")
