"""Exact Jaccard similarity join of texts on their word shingles.

1. Each text becomes the set of its distinct shingles, as 64-bit hashes. Equal sets are one from
   here on, so exact copies cost nothing more.
2. All hashes are dealt over a few more parts than the number of shingles in which two similar sets of
   about this size can differ. At least one part then holds the same shingles in both. A part has several
   shingles, so passages that texts merely share seldom make a part equal, however large the corpus is. Sets
   with an equal part are in one family; most sets are alone and done.
3. A family is joined in memory, in the order of set sizes. Its index lists are read in the block
   of positions whose sizes can still match. A set's overlaps with all others are derived from
   those of a highly similar set, by reading the lists of the shingles in which the two
   differ. A family too large for one task is cut into blocks and every pair of blocks is joined.

Tasks return a tree of links for each cluster and the number of each set's links, never all pairs, and
clusters grow together by connected components. The result is that of comparing every pair of texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import broadcast_if_small, mix64, read_documents, shingle_sets, text_blocks
from fleetcast.llm.components import connected_components
from fleetcast.plans.runtime import materialize

WORDS = 5
SIMILARITY_PERCENT = 80

# Most texts, and their bytes, in one block of a family.
BLOCK_SETS = 1_000
BLOCK_TEXT_BYTES = 16 << 20

# Times that a set is dealt anew if it leaves too many parts empty.
DEALS = 4

# The lowest bits of a part's key tell the size class and deal that it comes from.
GROUP_BITS = 10


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart, whatever the order."""
    a, b = mix64(shingles ^ np.uint64(0x5851F42D4C957F2D)), mix64(shingles + np.uint64(0x14057B7EF767814F))
    return int(a.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(b).view(np.int64))


@cache
def size_classes(percent: int) -> np.ndarray:
    """For each class of set sizes its largest size, in how many shingles a set of the class and a similar one that isn't
    smaller can differ, and the number of parts: so many more that some of the equal ones aren't empty."""
    highest, differ, parts = [0], [0], [1]
    while highest[-1] < 1 << 40:
        least, most = highest[-1] + 1, max(highest[-1] + 1, highest[-1] * 5 // 4)
        d = most * (100 - percent) // percent
        k = d + 1
        while d and k - d <= 1 + 1.5 * k * math.exp(-least / k) and k < 8 * most:
            k += 1 + k // 20
        highest.append(most)
        differ.append(d)
        parts.append(k)
    return np.array([highest, differ, parts])


def part_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of the parts of each set that aren't empty, one set after the other, and their numbers. Two sets at least
    ``percent`` % similar have a key in common."""
    highest, differ, parts = size_classes(percent)
    sizes = np.array([len(s) for s in sets])
    # The smaller one of two similar sets decides on the class, so a set takes part in those of all sizes it can match.
    least = np.searchsorted(highest, -(-percent * sizes // 100))
    times = np.where(sizes > 0, np.searchsorted(highest, sizes) - least + 1, 0)
    who = np.repeat(np.arange(len(sets)), times)
    group = least[who] + np.arange(len(who)) - np.repeat(times.cumsum() - times, times)
    owners, keys = [], []
    for deal in range(DEALS):
        if not len(who):
            break
        owner = np.repeat(np.arange(len(who)), sizes[who])
        dealt = np.concatenate([sets[i] for i in who])
        if deal:
            dealt = mix64(dealt + np.uint64(deal))
            dealt = dealt[np.lexsort((dealt, owner))]
        part = (dealt >> np.uint64(32)) * parts[group].astype(np.uint64)[owner] >> np.uint64(32)
        first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])))
        held = np.add.reduceat(mix64(dealt ^ np.uint64(0x5851F42D4C957F2D)), first)
        number = group * DEALS + deal + 1
        place = part[first] + (number[owner[first]].astype(np.uint64) << np.uint64(40))
        owners.append(who[owner[first]])
        keys.append(mix64(held + mix64(place)) << np.uint64(GROUP_BITS) | number[owner[first]].astype(np.uint64))
        # With so many parts filled, not all equal ones can be empty.
        again = np.bincount(owner[first], minlength=len(who)) <= differ[group]
        who, group = who[again], group[again]
    owners, keys = np.concatenate([*owners, who]), np.concatenate([*keys, group.astype(np.uint64) << np.uint64(GROUP_BITS)])
    return keys[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sets))


def equal_parts(keys: np.ndarray, held: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set and group of its parts, how many of them a similar set has too: all but one for each shingle in which they
    can differ. One value for each, with the group in its lowest bits, one set after the other, and their numbers."""
    group = (keys & np.uint64((1 << GROUP_BITS) - 1)).astype(np.int64)
    found, n = np.unique(np.repeat(np.arange(len(held)), held) << GROUP_BITS | group, return_counts=True)
    group = found & (1 << GROUP_BITS) - 1
    least = np.where(group > 0, np.maximum(1, n - size_classes(percent)[1][(group - 1) // DEALS]), 1)
    return least << GROUP_BITS | group, np.bincount(found >> GROUP_BITS, minlength=len(held))


def shingle_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, key_a, key_b``, the keys of the set's ``parts`` and its ``equal_parts``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch.column(1)):
                sets = list(shingle_sets(texts, words))
                keys = [set_key(s) for s in sets]
                parts, held = part_keys(sets, percent)
                equal, groups = equal_parts(parts, held, percent)
                offsets, group_offsets = (np.append(0, n.cumsum()).astype(np.int32) for n in (held, groups))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + len(texts)], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([a for a, _ in keys], pa.int64()), pa.array([b for _, b in keys], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(group_offsets), pa.array(equal))],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "parts", "equal_parts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, key_a long, key_b long, parts array<long>, equal_parts array<long>")


def families(sets: DataFrame) -> DataFrame:
    """``doc_id, family`` of the different sets that may be similar to another one."""
    group = F.lit((1 << GROUP_BITS) - 1)
    same_part, same_group = Window.partitionBy("part"), Window.partitionBy("doc_id", "group")
    shared = (sets.select("doc_id", F.explode("parts").alias("part")).withColumn("n", F.count("*").over(same_part))
              .where("n > 1").withColumn("group", F.col("part").bitwiseAND(group)))
    equal = (sets.select("doc_id", F.explode("equal_parts").alias("least"))
             .groupBy("doc_id", F.col("least").bitwiseAND(group).alias("group"))
             .agg(F.min(F.shiftright("least", GROUP_BITS)).alias("least")))
    # Of the parts that two similar sets have in common, the rarest one is never among those left out.
    place = F.row_number().over(same_group.orderBy(F.desc("n"), F.desc("part")))
    left = shared.join(equal, ["doc_id", "group"]).withColumn("place", place).where("place >= least")
    edges = left.select(F.col("doc_id").alias("a"), F.min("doc_id").over(same_part).alias("b"))
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def join_family(sets: list[np.ndarray], percent: int, copies: np.ndarray | None = None,
                block: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the position of one set of its cluster (the same for all that are linked), and its number
    of links: the ``copies`` of all sets linked with it. If the sets are of two blocks, only links between
    the blocks are counted. Without ``copies`` none are, and sets whose cluster is known are skipped."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    n = len(order)
    shingles, local = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    lists = owner[np.argsort(local, kind="stable")]  # ascending positions for each shingle
    ends = np.bincount(local, minlength=len(shingles)).cumsum()
    starts = ends - np.diff(ends, prepend=0)
    own = np.split(local, sizes.cumsum()[:-1])

    def overlaps(of: np.ndarray) -> np.ndarray:
        """How many of these shingles each set has."""
        counts = ends[of] - starts[of]
        at = np.repeat(starts[of] - (counts.cumsum() - counts), counts) + np.arange(counts.sum())
        return np.bincount(lists[at], minlength=n)

    cluster, links = np.arange(n), np.zeros(n, np.int64)
    if copies is not None:
        copies, block = copies[order], block[order]
        two_blocks = (block != block[0]).any()
    base, known = own[0], overlaps(own[0])
    for x in range(n):
        # Sizes ascend, so those that can still match are one block that starts at x.
        stop = np.searchsorted(sizes, 100 * sizes[x] // percent, side="right")
        if copies is None and (cluster[x:stop] == cluster[x]).all():
            continue
        if len(base) + sizes[x] - 2 * known[x] < sizes[x] // 2:
            found = known + overlaps(np.setdiff1d(own[x], base, True)) - overlaps(np.setdiff1d(base, own[x], True))
        else:
            base, known = own[x], overlaps(own[x])
            found = known
        both = found[x:stop]
        linked = x + np.flatnonzero((100 + percent) * both >= percent * (sizes[x] + sizes[x:stop]))
        if copies is not None:
            counted = linked[block[linked] != block[x]] if two_blocks else linked[linked != x]
            links[x] += copies[counted].sum()
            links[counted] += copies[x]
        joined = np.unique(cluster[linked])
        if len(joined) > 1:
            cluster[np.isin(cluster, joined)] = joined[0]
    result, n_links = np.empty(n, np.int64), np.empty(n, np.int64)
    result[order], n_links[order] = order[cluster], links
    return result, n_links


def family_links(docs: DataFrame, members: DataFrame, words: int, percent: int, count: bool) -> DataFrame:
    """``a, b``: a tree of links for each cluster of the families' sets; and ``key_a, n_links``: of set ``a``, a part of
    the number of its links (0 unless ``count``). ``members`` is a written table of ``doc_id, key_a, family,
    bytes, copies``."""
    totals = members.groupBy("family").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    totals = totals.select("family", F.greatest(F.ceil(F.col("n") / BLOCK_SETS),
                                                F.ceil(F.col("bytes") / BLOCK_TEXT_BYTES)).alias("blocks"))
    placed = (members.join(totals, "family")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.expr("sequence(0L, greatest(0L, blocks - 1))")))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
              .select(F.col("doc_id").alias("_id"), "key_a", "family", "low", "high", "block", "copies"))
    placed = materialize(placed, "members")
    texts = (docs.select(F.col("doc_id").cast("long"), "text")
             .join(broadcast_if_small(placed, 40), F.col("doc_id") == F.col("_id")).drop("_id"))

    def link(group: pa.Table) -> pa.Table:
        found, sets = {}, []
        for at, texts_here in text_blocks(group["text"]):
            part = group.slice(at, len(texts_here))
            rows = zip(*(part[c].to_pylist() for c in ("doc_id", "key_a", "copies", "block")))
            for (i, key, *row), s in zip(rows, shingle_sets(texts_here, words)):
                if set_key(s)[0] == key and (i, key) not in found:  # not another text under a repeated id, nor a repeated row
                    found[i, key] = row
                    sets.append(s)
        ids, keys = np.array([*found], np.int64).reshape(-1, 2).T
        copies, block = np.array([*found.values()], np.int64).reshape(-1, 2).T
        to, n_links = join_family(sets, percent, *((copies, block) if count else ())) if sets else (ids, ids)
        told = (to != np.arange(len(ids))) | (n_links > 0)
        return pa.table({"a": ids[told], "b": ids[to[told]], "key_a": keys[told], "n_links": n_links[told]})

    return texts.groupBy("family", "low", "high").applyInArrow(link, "a long, b long, key_a long, n_links long")


def similar_texts(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT,
                  count_links: bool = True) -> DataFrame:
    """The component and number of links of each row of ``docs`` (``doc_id, text``): ``doc_id, n_shingles,
    component_id, n_links``. Without ``count_links``, which takes less time, the last column is missing.

    Two texts are linked when their shingle sets' intersection is at least ``percent`` % of their
    union. ``component_id`` is the smallest id that links lead to, the row's own included;
    ``n_links`` is the number of other rows that the row itself is linked with.
    Words are runs of characters other than ASCII white space, A-Z in lower case. Texts with
    fewer than ``words`` words have their whole sequence as one shingle. Null and empty texts
    are linked with nothing. Rows with a null id are components without an id.
    """
    sets = materialize(shingle_parts(docs, words, percent), "sets")
    key = ["n_shingles", "key_a", "key_b"]
    groups = materialize(sets.filter("n_shingles > 0").groupBy(*key)
                         .agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies")), "groups")
    # Only one row of each set goes on. The others are few or many, but their parts are never shuffled to find them.
    repeated = materialize(sets.select(*key, "doc_id").join(groups.filter("copies > 1"), key).filter("doc_id <> leader")
                           .select(*key, "doc_id").distinct(), "repeated")
    leaders = sets.filter("n_shingles > 0 and doc_id is not null").join(
        broadcast_if_small(repeated, 40), [*key, "doc_id"], "left_anti")
    family = materialize(families(leaders), "families")
    sizes = groups.select(F.col("leader").alias("doc_id"), "key_a", (F.col("n_shingles") * 8).alias("bytes"), "copies")
    members = materialize(family.join(sizes, "doc_id"), "members")
    links = materialize(family_links(docs, members, words, percent, count_links), "links")
    component = connected_components(links.filter("a <> b").select("a", "b"))
    by_set = groups.join(component, groups.leader == component.node, "left")
    added = [F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        counts = links.groupBy(F.col("a").alias("leader"), "key_a").agg(F.sum("n_links").alias("near"))
        by_set = by_set.join(counts, ["leader", "key_a"], "left")
        added.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    else:
        by_set = by_set.withColumn("near", F.lit(0))
    by_set = by_set.select(*key, F.coalesce("component", "leader").alias("component_id"),
                           (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    return sets.select("doc_id", *key).join(by_set, key, "left").select("doc_id", "n_shingles", *added)


def drop_similar(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the rows that aren't the first (smallest id) of their component."""
    found = similar_texts(docs, words, percent, count_links=False)
    gone = materialize(found.filter("component_id <> doc_id").select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(gone, 16), "doc_id", "left_anti").select(*docs.columns)


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles overlap by at least 90 %."""
    return similar_texts(read_documents(spark, folder).select("doc_id", "text"), words=3, percent=90)
