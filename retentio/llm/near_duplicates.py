"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least the threshold; the groups are the connected components of
these links.  Documents with equal sets are one node from the start, so a text
that is copied a million times costs no more than one that is copied twice.

Candidates come from several sorted orders of the signatures, the trees of the
forest.  Each order compares the signature values in a sequence of its own, so
documents that are alike stand near each other in most orders.  In every order a
node proposes those of the next few nodes that share the longest prefix with it.  So the
depth follows from the region: among many similar documents only the nearest ones, with
long common prefixes, are proposed, elsewhere short ones are enough.  The orders
are range-partitioned sorts, so no bucket of look-alikes has to fit in one task.

Candidates whose signatures rule out the threshold are not compared.  The others are
confirmed on the full shingle sets, first the best one of each node and then only
those that still connect two groups: a link inside a group changes nothing.  In a
crowd of edited copies of one text, a copy may have no link but to the text at the
centre, with the whole crowd in between.  So the groups grow from their centres: a
node is compared with one centre of each other group that its candidates belong to,
whereby it may lead its own candidates there, until no comparison joins two more groups.  Candidates
lead to a centre also when they are themselves too unlike for a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm.graph import both_ways, connected_components
from retentio.llm.storage import GrowingTable, bounded_batches, read_documents, saved
from retentio.llm.words import SPACED, shingle_sets, texts_of, words_of


class Forest(NamedTuple):
    """Settings of the candidate search.

    With 128 signature values an estimate lies within 0.035 of the similarity in
    two of three cases, so a ``slack`` of 0.16 passes all but one true link in
    100,000.  ``key`` values order a tree; nodes further apart than ``reach``
    places, or without ``floor`` common leading values, are not compared there.
    """

    values: int = 128
    trees: int = 32
    key: int = 16
    reach: int = 2
    floor: int = 3
    slack: float = 0.16


def _hash_factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return random.integers(0, 2**32, count, dtype=np.uint32), random.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray, masks: np.ndarray, factors: np.ndarray) -> bytes:
    """One byte of the least hash under each of the hash functions."""
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(masks), 2**32 - 1, dtype=np.uint32)
    for begin in range(0, len(halves), 4096):
        part = halves[begin : begin + 4096]
        np.minimum(least, ((part[None, :] ^ masks[:, None]) * factors[:, None]).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    scattered = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return int((scattered ^ (scattered >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64))


def _described(length: int, values: int):
    """Batches of (document, text, copy) to (document, copy, shingle count, set hash, signature)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks, factors = _hash_factors(values)
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                sizes, nodes, signatures = [], [], []
                for shingles in shingle_sets(words_of(texts, SPACED), length):
                    sizes.append(len(shingles))
                    nodes.append(_set_hash(shingles) if len(shingles) else None)
                    signatures.append(signature(shingles, masks, factors) if len(shingles) else None)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(texts.first, len(sizes)),
                        "copy": batch.column("copy").slice(texts.first, len(sizes)),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "node": pa.array(nodes, pa.int64()),
                        "signature": pa.array(signatures, pa.binary()),
                    }
                )

    return describe


def _tree_rows(forest: Forest):
    """Each node once for every tree, under the key that orders it there."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        sequences = [random.permutation(forest.values)[: forest.key] for _ in range(forest.trees)]
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, forest.values)
            for tree, sequence in enumerate(sequences):
                keys = np.empty((len(matrix), forest.key + 1), np.uint8)
                keys[:, 0], keys[:, 1:] = tree, matrix[:, sequence]
                yield pa.record_batch({"place": pa.array([k.tobytes() for k in keys], pa.binary()), "node": batch.column("node")})

    return rows


def _near_in_order(forest: Forest):
    """From rows in order, the pairs of nearest neighbours, and the rows at either end of the partition."""

    def emit(left, right, ends):
        return pa.record_batch(
            {
                "a": pa.array(np.concatenate([left, ends[1]]), pa.int64()),
                "b": pa.array(np.concatenate([right, ends[1]]), pa.int64()),
                "place": pa.array([None] * len(left) + ends[0], pa.binary()),
            }
        )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach, places, nodes, first, paired = forest.reach, [], np.empty(0, np.int64), True, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            places, nodes = places + batch.column("place").to_pylist(), np.concatenate([nodes, batch.column("node").to_numpy()])
            if first:
                yield emit(nodes[:0], nodes[:0], (places[:reach], nodes[:reach]))
                first = False
            # The last rows still lack neighbours; they are paired along with the next batch.
            complete = max(paired, len(places) - reach)
            yield emit(*neighbours(places, nodes, forest, paired, complete), ([], nodes[:0]))
            keep = max(0, complete - 2 * reach)
            places, nodes, paired = places[keep:], nodes[keep:], complete - keep
        if len(places):
            yield emit(*neighbours(places, nodes, forest, paired), (places[-reach:], nodes[-reach:]))

    return pairs


def neighbours(places: list[bytes], nodes: np.ndarray, forest: Forest, new: int = 0, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes within reach in sorted order, where one has no neighbour with a longer common prefix than the other.

    The second row of a pair lies from ``new`` up to ``end``.
    """
    matrix = np.frombuffer(b"".join(places), np.uint8).reshape(len(places), -1)
    common, deepest = [], np.zeros(len(places), dtype=np.int64)
    for step in range(1, min(forest.reach, len(places) - 1) + 1):
        differ = matrix[:-step] != matrix[step:]
        depth = np.where(differ.any(axis=1), differ.argmax(axis=1), matrix.shape[1])
        np.maximum(deepest[:-step], depth, out=deepest[:-step])
        np.maximum(deepest[step:], depth, out=deepest[step:])
        common.append(depth)
    left, right = [nodes[:0]], [nodes[:0]]
    for step, depth in enumerate(common, 1):
        near = (depth > forest.floor) & ((depth == deepest[:-step]) | (depth == deepest[step:]))  # the first byte names the tree
        near[: max(0, new - step)] = False
        near[max(0, (len(nodes) if end is None else end) - step) :] = False
        one, other = nodes[:-step][near], nodes[step:][near]
        left.append(np.minimum(one, other))
        right.append(np.maximum(one, other))
    return np.concatenate(left), np.concatenate(right)


def candidate_pairs(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Pairs ``a < b`` of nodes that are near neighbours in some tree, with the agreement of their signatures."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = nodes.select("node", "signature").mapInArrow(_tree_rows(forest), "place binary, node long").repartitionByRange(parts, "place", "node").sortWithinPartitions("place", "node")
    near = saved(ordered.mapInArrow(_near_in_order(forest), "a long, b long, place binary"), "forest")
    inside = near.where(F.col("place").isNull()).select("a", "b")
    # Neighbours on two sides of a partition border: only the rows at the borders are sorted again.
    order = Window.partitionBy(F.substring("place", 1, forest.floor + 1)).orderBy("place", "a")
    borders = near.where(F.col("place").isNotNull()).select("place", "a").distinct()
    following = borders.select("a", F.array(*[F.lead("a", i).over(order) for i in range(1, forest.reach + 1)]).alias("next"))
    across = following.select("a", F.explode("next").alias("b")).where("b is not null")
    return estimated(inside.union(across.select(F.least("a", "b"), F.greatest("a", "b"))).where("a != b").distinct(), nodes)


def estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``agreement`` of the signatures to pairs of nodes."""
    left = nodes.select(F.col("node").alias("a"), F.col("signature").alias("a_signature"))
    right = nodes.select(F.col("node").alias("b"), F.col("signature").alias("b_signature"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_agreement, "a long, b long, agreement double")


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Estimate the similarity of each pair from its signatures."""
    for batch in batches:
        sides = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("a_signature", "b_signature")]
        equal = (sides[0] == sides[1]).mean(axis=1) if batch.num_rows else np.empty(0)
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "agreement": pa.array((equal - 1 / 256) / (1 - 1 / 256), pa.float64())})


def _confirmed(length: int, percent: int):
    """Keep the pairs of texts whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left in texts_of(batch.column("a_text")):
                rows = len(left.offsets) - 1
                sets = list(shingle_sets(words_of(left, SPACED), length))
                others = (s for right in texts_of(batch.column("b_text").slice(left.first, rows)) for s in shingle_sets(words_of(right, SPACED), length))
                keep = []
                for one, other in zip(sets, others):
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(100 * common >= percent * (len(one) + len(other) - common))
                part = batch.slice(left.first, rows).filter(pa.array(keep, pa.bool_()))
                yield pa.record_batch({"u": part.column("a"), "v": part.column("b")})

    return confirm


def confirmed_links(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are links, judged on the whole texts."""
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
    return both.select("a", "b", "a_text", "b_text").mapInArrow(_confirmed(length, percent), "u long, v long")


class Comparisons:
    """The pairs of nodes ``compared`` so far, and the ``links`` among them."""

    def __init__(self, nodes: DataFrame, texts: DataFrame, length: int, percent: int, slack: float):
        self.nodes, self.texts, self.length, self.percent = nodes, texts, length, percent
        self.likely = F.col("agreement") >= percent / 100 - slack
        self.compared, self.links = (GrowingTable(nodes.sparkSession, purpose) for purpose in ("compared", "links"))

    def compare(self, pairs: DataFrame) -> DataFrame | None:
        """Compare those pairs that may be links and were not compared before; return the new links, if any."""
        pairs = pairs.where(self.likely).select("a", "b")
        pairs = self.compared.add(pairs.join(self.compared.read(), ["a", "b"], "left_anti") if self.compared.parts else pairs)
        links = self.links.add(confirmed_links(pairs, self.texts, self.length, self.percent))
        return None if links.isEmpty() else links

    def toward_centres(self, candidates: DataFrame, links: DataFrame, every: bool, groups: DataFrame | None = None) -> DataFrame:
        """Pair each node ``b`` with the centres of its candidates ``a`` that ``links`` reach: with ``every`` one or the most linked.

        The centre of a candidate is the most linked node among it and what it is linked to.
        With ``groups``, nodes are paired with centres of other groups only.
        """
        ends = both_ways(self.links.read(), "u", "v", "node", "other")
        degrees = ends.groupBy(F.col("node").alias("other")).agg(F.count("*").alias("degree"))
        reached = both_ways(links, "u", "v", "node", "other").select("node").distinct()
        linked = ends.join(reached, "node", "left_semi").join(degrees, "other").groupBy("node")
        linked = linked.agg(F.max(F.struct("degree", "other")).alias("most"), F.count("*").alias("own"))
        centres = linked.select("node", F.greatest("most", F.struct(F.col("own").alias("degree"), F.col("node").alias("other"))).alias("centre"))
        found = candidates.select(F.col("a").alias("node"), F.col("b").alias("one")).join(centres, "node").select("one", "centre")
        found = found if every else found.groupBy("one").agg(F.max("centre").alias("centre"))
        found = found.select("one", F.col("centre.other").alias("centre")).where("one != centre")
        pairs = found.select(F.least("one", "centre").alias("a"), F.greatest("one", "centre").alias("b")).distinct()
        return estimated(pairs if groups is None else _apart(pairs, groups), self.nodes)


def linked_groups(candidates: DataFrame, comparisons: Comparisons) -> DataFrame:
    """The ``component`` of every linked node, from comparisons that go on until none joins two more groups.

    ``candidates`` has every pair in both orders.
    """
    pair = F.struct("agreement", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    best = saved(candidates.groupBy(F.col("a").alias("node")).agg(F.max(pair).alias("best")).select("best.*").distinct(), "best")
    comparisons.compare(best)
    for nearby in (both_ways(best, "a", "b", "a", "b"), candidates):  # most of a crowd finds its centre before groups are formed
        comparisons.compare(comparisons.toward_centres(nearby, comparisons.links.read(), every=False))
    links = comparisons.links.read()
    groups = saved(connected_components(links), "groups")
    pairs = comparisons.toward_centres(candidates, links, every=True, groups=groups).union(_apart(candidates.where("a < b"), groups))
    while (links := comparisons.compare(pairs.dropDuplicates(["a", "b"]))) is not None:
        groups = saved(_joined(groups, links), "groups")
        # The candidates themselves are compared by now, so only new links can lead to more.
        pairs = comparisons.toward_centres(candidates, links, every=True, groups=groups)
    return groups


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose nodes are not in one group."""
    names = pairs.columns
    for c in "ab":
        pairs = pairs.join(groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")), c, "left")
    return pairs.where("coalesce(a_group, a) != coalesce(b_group, b)").select(*names)


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after some more links between them, which are followed from group to group and not from node to node."""
    of = {c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")) for c in ("u", "v")}
    between = links.join(of["u"], "u", "left").join(of["v"], "v", "left")
    between = between.select(F.coalesce("u_group", "u").alias("u"), F.coalesce("v_group", "v").alias("v"))
    merged = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("into"))
    grown = groups.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    new = merged.join(groups, merged["component"] == groups["node"], "left_anti").select(F.col("component").alias("node"), F.col("into").alias("component"))
    return grown.union(new)


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80, forest: Forest = Forest()) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per row of ``docs`` with ``doc_id``, ``n_shingles``,
    ``component_id`` (the least ``doc_id`` of the group) and ``kept`` (true for
    the rows with that id).  Words stand between white space and compare without
    regard to the case of A-Z.  Null, empty and blank texts have no shingles and
    are groups of their own.  Rows that repeat one id and text are all kept or
    all not; a null id never gives a group its name unless the whole group lacks
    ids, and is then not kept.  Other columns of ``docs`` are ignored.  Two more
    columns serve :func:`without_near_duplicates`: ``group``, null without words, and
    ``copy``, equal for rows with the same id and text.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text", _copy())
    described = saved(docs.mapInArrow(_described(length, forest.values), "doc_id long, copy long, n_shingles long, node long, signature binary"), "signatures")
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("copy").alias("copy"), F.first("signature").alias("signature"))
    nodes = saved(nodes, "nodes")
    # Two texts that are both linked to a third are at least this much alike.
    candidates = candidate_pairs(nodes, forest).where(F.col("agreement") >= 2 * percent / 100 - 1 - forest.slack)
    candidates = saved(both_ways(candidates, "a", "b", "a", "b", keep=("agreement",)), "candidates")  # turned around once for all rounds

    # One text of each node with candidates.
    wanted = candidates.select(F.col("a").alias("node")).distinct().join(nodes.select("node", "copy"), "node")
    texts = saved(docs.join(wanted, "copy").select("node", "text").dropDuplicates(["node"]), "texts")

    groups = linked_groups(candidates, Comparisons(nodes, texts, length, percent, forest.slack)).join(nodes.select("node", "doc_id"), "node")
    named = groups.join(groups.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select("node", "component", "component_id")
    single = nodes.select("node", F.col("doc_id").alias("least_id"))
    result = described.drop("signature").join(single.join(named, "node", "left"), "node", "left")
    component = F.coalesce("component_id", "least_id", "doc_id")
    kept = F.coalesce(F.col("doc_id") == component, F.lit(False))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), F.coalesce("component", "node").alias("group"), "copy")


def _copy() -> Column:
    """A hash that rows share when both their id and their text are equal."""
    return F.xxhash64("doc_id", "text").alias("copy")


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the least id.

    Rows that repeat one id and text count as one document.  Documents without
    words belong to no group and all stay.  The columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, length, percent).where("group is not null")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy"))
    chosen = groups.groupBy("group").agg(least["copy"].alias("copy")).select("copy")
    blank = F.coalesce("text", F.lit("")).rlike(r"^[\x20\x09-\x0D]*$")
    rows = docs.select(F.struct(*docs.columns).alias("document"), _copy(), blank.alias("blank"))
    first = rows.where("not blank").join(chosen, "copy", "left_semi").dropDuplicates(["copy"])
    return first.select("document.*").union(rows.where("blank").select("document.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on shingles of four words at a similarity of 0.8."""
    return near_duplicate_groups(read_documents(spark, folder), length=4).drop("group", "copy")
