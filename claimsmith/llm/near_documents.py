"""Exact Jaccard join of documents on word shingles, by partitioning the universe of shingles.

Two sets that are similar differ in few shingles.  If all shingles are dealt
by hash into more segments than that, some segment holds the same subset of
both.  A document is therefore indexed under the hashes of its segments'
subsets.  It need not use them all: with d differences allowed, d + 1
subsets per document suffice if every document picks them in one common
order.  That order takes the largest subsets first, which others share least
by chance.  Very small sets have one shingle per segment.

Documents that share an index entry form clusters, and the sets of each
cluster are compared exactly.  In a large corpus chance entries chain much of
it into one cluster.  Large clusters are therefore split first, by comparing
sketches of only those sets that share an entry with each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import sketches
from claimsmith.llm import textarrays as ta
from claimsmith.llm.components import Forest, connected_components, in_blocks, least_reachable
from claimsmith.llm.staging import ship_package, staged, with_row_ids

SHINGLE = 5
#: Sets up to this size have a segment for each shingle.
SMALL = 64
#: Cells of the filter that tells wanted rows from others, as a power of two.
FILTER_BITS = 23
#: Sets of a cluster that are compared in one task.
BLOCK = 1_000
_PARITY_BITS = 2_048


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, end to end, and where each set begins."""
    data, offsets = ta.flat_bytes(texts)
    words = ta.find_words(data, offsets, ta.SPACED, lower=True)
    hashes, n = ta.PrefixHash(words.hashes), np.diff(words.offsets)
    text = ta.owners(words.offsets)
    start = np.flatnonzero(np.arange(len(text)) + SHINGLE <= words.offsets[1:][text])
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    values = np.concatenate([hashes.runs(start, start + SHINGLE), hashes.runs(words.offsets[short], words.offsets[short + 1]) + n[short].astype(np.uint64)])
    text = np.concatenate([text[start], short])
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.append(True, (values[1:] != values[:-1]) | (text[1:] != text[:-1]))[: len(values)]
    values, text = values[new], text[new]
    return values, np.searchsorted(text, np.arange(len(n) + 1))


def set_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set."""
    sums = np.cumsum(np.append(np.uint64(0), ta.mix(values)), dtype=np.uint64)
    return ta.mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def differences(n: np.ndarray, per_cent: int) -> np.ndarray:
    """The most shingles in which a set of n can differ from a similar one that is at least as large."""
    largest = n * 100 // per_cent
    return (n + largest) * (100 - per_cent) // (100 + per_cent)


def index_entries(values: np.ndarray, offsets: np.ndarray, per_cent: int, seed: int, often: np.ndarray | None = None, least_band: int = 0) -> tuple[np.ndarray, np.ndarray, bool]:
    """Index hashes with the number of their set.  The last value tells whether too few segments of a set were in use.

    Sets belong to bands of doubling size, each with its own number of
    segments.  A set that may have a partner in the next band is indexed in both.
    ``often`` tells how many times each member occurs in all sets: subsets then
    go by their rarest member instead of their size, and those with a member
    that occurs once lead nowhere and are left out.  So are bands below ``least_band``.
    """
    n = np.diff(offsets)
    band = np.ceil(np.log2(np.maximum(n, SMALL) / SMALL)).astype(np.int64)
    above = np.ceil(np.log2(np.maximum(n * 100 // per_cent, SMALL) / SMALL)).astype(np.int64)
    entries, sets, crowded = [], [], False
    for chosen, bands in ((n > 0, band), (above > band, above)):
        chosen = np.flatnonzero(chosen & (bands >= least_band))
        if not len(chosen):
            continue
        size = n[chosen]
        member = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - offsets[chosen], size)
        owner = np.repeat(np.arange(len(chosen)), size)
        value = values[member]
        segments = np.where(bands[chosen] == 0, 0, SMALL << np.maximum(bands[chosen] - 1, 0))[owner].astype(np.uint64)
        segment = ta.mix(value ^ np.uint64(0xA5A5A5A5 + seed))
        segment = np.where(segments > 0, segment % np.maximum(segments, 1), segment)
        order = np.lexsort((segment, owner))
        owner, segment, value = owner[order], segment[order], ta.mix(value[order] + np.uint64(seed))
        first = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])))
        count = np.diff(np.append(first, len(owner)))
        cost = -count if often is None else np.minimum.reduceat(often[member][order].astype(np.int64), first)
        owner = owner[first]
        entry = ta.mix(np.add.reduceat(value, first) + segment[first] * np.uint64(0x9E3779B97F4A7C15) + bands[chosen][owner].astype(np.uint64))
        order = np.lexsort((entry, cost, owner))
        owner, entry, cost = owner[order], entry[order], cost[order]
        begin = np.searchsorted(owner, np.arange(len(chosen)))
        needed = differences(size, per_cent) + 1
        crowded |= bool((np.diff(np.append(begin, len(owner))) < needed).any())
        keep = np.arange(len(owner)) - begin[owner] < needed[owner]
        keep &= cost != 1
        entries.append(entry[keep].view(np.int64))
        sets.append(chosen[owner[keep]])
    if not entries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), False
    return np.concatenate(entries), np.concatenate(sets), crowded


def link_stars(parts: Iterator[pa.RecordBatch], at_once: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Link all nodes of an index entry to its least node so far.  Rows of an entry must be in one partition."""
    held: list[np.ndarray] = []

    def links() -> pa.RecordBatch:
        entry, node = np.concatenate(held, axis=1)
        order = np.lexsort((node, entry))
        entry, node = entry[order], node[order]
        first = np.flatnonzero(np.append(True, entry[1:] != entry[:-1]))
        least = np.repeat(node[first], np.diff(np.append(first, len(entry))))
        pairs = np.unique(np.stack([node, least])[:, node != least], axis=1)
        held[:] = [np.stack([entry[first], node[first]])]
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    rows = 0
    for part in parts:
        held.append(np.stack([part.column(0).to_numpy(), part.column(1).to_numpy()]))
        rows += part.num_rows
        if rows >= at_once:
            yield links()
            rows = 0
    if rows:
        yield links()


def parities(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set whether the number of its members in each of many cells is odd, as 0 or 1."""
    cell = ta.owners(offsets) * _PARITY_BITS + (values >> np.uint64(40)).astype(np.int64) % _PARITY_BITS
    return (np.bincount(cell, minlength=(len(offsets) - 1) * _PARITY_BITS) & 1).reshape(-1, _PARITY_BITS).astype(np.float32)


def similar_sets(values: np.ndarray, offsets: np.ndarray, per_cent: int) -> list[tuple[int, int]]:
    """Enough pairs of similar sets to connect all that are connected.

    Each set is first reduced to the parities of its shingle counts in a
    fixed number of cells.  Two sets differ at least as much as their parities
    do, so one matrix product rules out most pairs.
    """
    n = np.diff(offsets)
    parity = parities(values, offsets)
    ones, forest, found = parity.sum(1), Forest(len(n)), []
    for at in range(0, len(n), 256):
        part = slice(at, at + 256)
        apart = ones[part, None] + ones - 2 * (parity[part] @ parity.T)
        total = n[part, None] + n
        near = (apart * (100 + per_cent) <= total * (100 - per_cent)) & (np.minimum(n[part, None], n) * 100 >= np.maximum(n[part, None], n) * per_cent)
        for i, j in zip(*np.nonzero(near)):
            i += at
            if i < j and forest.find(i) != forest.find(j):
                both = len(np.intersect1d(values[offsets[i] : offsets[i + 1]], values[offsets[j] : offsets[j + 1]], assume_unique=True))
                if both * 100 >= (n[i] + n[j] - both) * per_cent:
                    forest.join(i, j)
                    found.append((i, j))
    return found


def odd_cells(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Which cells hold an odd number of a set's members, as bits; there are twice as many cells as members or more.

    The cells are a power of two, and the low bits of a member name its cell,
    so sets of different sizes are compared by folding the longer list.
    """
    n = np.diff(offsets)
    words = np.int64(1) << np.ceil(np.log2(np.maximum(n, 32) / 32)).astype(np.int64)
    begin = np.cumsum(np.append(0, words))
    cell = values & (np.repeat(words, n) * 64 - 1).astype(np.uint64)
    bits = np.zeros(begin[-1], np.uint64)
    at = np.repeat(begin[:-1], n) + (cell >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(bits, at, np.uint64(1) << (cell & np.uint64(63)))
    return pa.ListArray.from_arrays(begin.astype(np.int32), bits.view(np.int64))


def possible_pairs(n: np.ndarray, odd: pa.ListArray, per_cent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that may be similar, by their sizes and odd cells; none that is similar is left out."""
    length, flat = odd.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), odd.flatten().to_numpy().view(np.uint64)
    begin = np.cumsum(length) - length
    for words in np.unique(length):
        own = np.flatnonzero(length == words)
        # Similar sets are at most a quarter apart in size, so their lists are equally long, or one is twice as long.
        larger = np.flatnonzero(length == 2 * words)
        others = np.append(own, larger)
        bits = flat[np.append(begin[own], begin[larger])[:, None] + np.arange(words)]
        bits[len(own) :] ^= flat[begin[larger][:, None] + words + np.arange(words)]
        step = max(1, (1 << 21) // (len(others) * int(words)))
        for at in range(0, len(own), step):
            part = own[at : at + step]
            apart = np.zeros((len(part), len(others)), np.int64)
            for word in range(words):
                apart += np.bitwise_count(bits[at : at + len(part), word, None] ^ bits[None, :, word])
            total = n[part][:, None] + n[others]
            near = (apart * (100 + per_cent) <= total * (100 - per_cent)) & (part[:, None] != others)
            i, j = np.nonzero(near)
            yield part[i], others[j]


def with_possible_partner(n: np.ndarray, odd: pa.ListArray, per_cent: int) -> np.ndarray:
    """Which sets may be similar to another one."""
    found = np.zeros(len(n), bool)
    for i, j in possible_pairs(n, odd, per_cent):
        found[i] = found[j] = True
    return found


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_cent: int = 80) -> DataFrame:
    """Per document its id, ``n_shingles`` and ``component_id``, the least id it is linked with directly or through others.

    Two documents are linked if their sets of 5-word shingles have a Jaccard
    similarity of at least ``per_cent`` hundredths.  Case is ignored for A to
    Z.  A text of fewer words is one shingle; texts without words, or null,
    are linked with nothing.  Rows that repeat an id or a text are rows of
    their own.  A row without an id joins its group, which takes its name
    from the others.  Copies are handled as one set, so they make no pairs.
    """
    ship_package(docs.sparkSession)
    docs = with_row_ids(docs, id_col, "documents-with-ids")
    texts = docs.select(F.col("__row_id").alias("row_id"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(parts, "text", ta.SMALL_SLICE_BYTES):
            values, offsets = shingle_sets(part.column("text"))
            columns = [part.column("row_id"), part.column("id"), pa.array(np.diff(offsets)), pa.array(set_keys(values, offsets)), odd_cells(values, offsets)]
            yield pa.RecordBatch.from_arrays(columns, ["row_id", "id", "n", "node", "odd"])

    described = staged(texts.mapInArrow(describe, "row_id bigint, id bigint, n bigint, node bigint, odd array<bigint>"), "shingle-sets")
    sets = described.drop("odd")
    candidates, seed = _candidates(texts, per_cent)
    clusters = staged(connected_components(candidates), "clusters")
    # One text of each distinct set is compared.
    first = F.min_by(F.struct("n", "odd"), "row_id").alias("set")
    examples = described.where("n > 0").join(clusters, "node").groupBy("node", "component").agg(F.min("row_id").alias("row_id"), first)
    examples = _split_large(staged(examples.select("node", "component", "row_id", "set.*"), "examples"), texts, per_cent, seed)

    def possible(group: pa.Table) -> pa.Table:
        some = with_possible_partner(group["n"].to_numpy(), group["odd"].combine_chunks(), per_cent)
        return pa.table({"node": group["node"].to_numpy()[some]})

    # Most members of a cluster share some passage only. They drop out before any text is moved.
    sketched = in_blocks(examples, "component", "node", BLOCK).select("component", "left", "right", "node", "n", "odd")
    nodes = sketched.groupBy("component", "left", "right").applyInArrow(possible, "node bigint").distinct()
    examples = staged(examples.drop("n", "odd").join(nodes, "node"), "possible-copies")
    members = in_blocks(examples, "component", "node", BLOCK).join(_texts_of(texts, examples), "row_id")

    def compare(group: pa.Table) -> pa.Table:
        parts = [shingle_sets(p) for chunk in group["text"].chunks for p in ta.text_slices(chunk)]
        values = np.concatenate([v for v, _ in parts])
        offsets = np.cumsum(np.concatenate([[0], *(np.diff(o) for _, o in parts)]))
        node = group["node"].to_numpy()
        pairs = np.array(similar_sets(values, offsets, per_cent), np.int64).reshape(-1, 2)
        return pa.table({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})

    links = members.select("component", "left", "right", "node", "text").groupBy("component", "left", "right").applyInArrow(compare, "a bigint, b bigint")
    groups = connected_components(links).withColumnRenamed("component", "group")
    # Ids name the groups: the least id of each distinct set first, then of each group of sets.
    classes = staged(sets.where("n > 0").groupBy("node").agg(F.min("id").alias("least")).join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")), "set-groups")
    names = staged(classes.groupBy("group").agg(F.min("least").alias("component_id")), "group-names")
    named = staged(classes.join(names, "group").select("node", "component_id"), "named-sets")
    own = F.when(F.col("n") > 0, F.col("component_id"))
    return sets.join(named, "node", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce(own, "id").alias("component_id"))


def _split_large(examples: DataFrame, texts: DataFrame, per_cent: int, seed: int) -> DataFrame:
    """Split clusters of more than ``BLOCK`` sets so that only sets that may be similar, directly or through others, stay together.

    Similar sets share an index entry, so only sets of the same entry are
    compared, not all sets of the cluster.  Sets without a possible partner drop out.
    """
    large = staged(examples.groupBy("component").count().where(F.col("count") > BLOCK).select("component"), "large-clusters")
    if large.isEmpty():
        return examples
    chained = staged(examples.join(large, "component", "left_semi"), "chained-sets")
    context = texts.sparkSession.sparkContext
    own = staged(_texts_of(texts, chained).select("text"), "chained-texts")

    def shingles(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (shingle_sets(some)[0] for some in ta.text_slices(part.column("text"), ta.SMALL_SLICE_BYTES))

    # Subsets with a rare shingle come first here, so passages that many texts share bring few of them together.
    often = context.broadcast(sketches.merged_counts(own, shingles, FILTER_BITS, rows=1, most=(1 << 31) - 1)[0])
    entries = staged(own.mapInArrow(_indexer(per_cent, seed, context.accumulator(0), often), "entry bigint, node bigint").distinct(), "entries")
    # Near copies share many entries. Of entries with the same sets one is enough.
    same = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same")
    shared = entries.groupBy("entry").agg(F.count("*").alias("sets"), same).where("sets > 1").groupBy("sets", "same").agg(F.min("entry").alias("entry"))
    members = entries.join(shared.select("entry"), "entry").join(chained.select("node", "n", "odd"), "node")

    def stars(group: pa.Table) -> pa.Table:
        node, pairs = group["node"].to_numpy(), list(possible_pairs(group["n"].to_numpy(), group["odd"].combine_chunks(), per_cent))
        i, j = (np.concatenate(side) for side in zip(*pairs))
        least = least_reachable(len(node), i, j)
        linked = np.flatnonzero(least != np.arange(len(node)))
        return pa.table({"a": node[linked], "b": node[least[linked]]})

    blocks = in_blocks(members, "entry", "node", BLOCK).select("entry", "left", "right", "node", "n", "odd")
    parts = connected_components(blocks.groupBy("entry", "left", "right").applyInArrow(stars, "a bigint, b bigint"))
    split = chained.drop("component").join(parts, "node").select(*examples.columns)
    return staged(examples.join(large, "component", "left_anti").unionByName(split), "split-clusters")


def _texts_of(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts of the wanted rows and of a few others that the filter takes for them, so that a join moves no more."""
    mixed = lambda part: ta.mix(part.column("row_id").to_numpy().view(np.uint64))
    counts = sketches.merged_counts(rows.select("row_id"), lambda part: iter([mixed(part)]), FILTER_BITS, rows=1, most=1)[0]
    known = texts.sparkSession.sparkContext.broadcast(counts)

    def wanted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array(known.value[sketches.cells(mixed(part), FILTER_BITS)[0]] > 0))

    return texts.select("row_id", "text").mapInArrow(wanted, "row_id bigint, text string")


def _candidates(texts: DataFrame, per_cent: int) -> tuple[DataFrame, int]:
    """Links between sets that share an index entry, enough to connect all that do, and the seed of the index."""
    for seed in itertools.count():
        # In the rare case that the shingles of a set crowd into too few segments, all are dealt anew.
        crowded = texts.sparkSession.sparkContext.accumulator(0)
        entries = texts.select("text").mapInArrow(_indexer(per_cent, seed, crowded), "entry bigint, node bigint")
        links = staged(entries.repartition("entry").mapInArrow(link_stars, "a bigint, b bigint"), "candidate-links")
        if not crowded.value:
            return links, seed


def _indexer(per_cent: int, seed: int, crowded: Accumulator, often: Broadcast | None = None):
    def entries(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(parts, "text", ta.SMALL_SLICE_BYTES):
            values, offsets = shingle_sets(part.column("text"))
            times = None if often is None else often.value[sketches.cells(values, FILTER_BITS)[0]]
            entry, owner, few = index_entries(values, offsets, per_cent, seed, times)
            crowded.add(int(few))
            yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(set_keys(values, offsets)[owner])], ["entry", "node"])

    return entries
