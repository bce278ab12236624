"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Documents with the same shingles count as one. The others are joined in a metric space:

1. Of two linked documents, the lower halves of their sets (by hash) must agree to a known
   extent. Documents whose lower half is mostly their own link to nothing and drop out.
2. Linked documents share one of each set's rarest shingles. Every such shingle is a small
   region of its own with one document as pivot. Each document belongs to the pivot that it
   shares most rare shingles with, and small regions merge into that of their pivot's pivot.
3. A document on a boundary is copied into every region that holds a document with which it
   shares a rare shingle, so each possible link lies inside some region.
4. In a region, documents within the radius of the pivot are connected through it. Only the
   outliers become pivots themselves, one after the other, until all are connected or
   compared; the triangle inequality rules out the far ones. Large regions are split into parts,
   each with the pivot and the outliers.
5. Where a region has too many outliers for one task, they and the documents in their reach form
   new, smaller regions around new pivots, again and again. When that no longer thins them out,
   they are cut into blocks by their distance to the pivot, and blocks within the radius of each
   other are compared two by two. So no task ever holds more than a fixed number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.repeats import PACKED, _runs, bucket_count, first_owners, pack, packed_batch, unpack
from phreatic.llm.storage import stored, written
from phreatic.llm.words import hash_words, mix
from phreatic.sources.tables import table_path

SHINGLE_WORDS = 5
#: Least similarity in hundredths: 100 * shared >= 75 * all.
PERCENT = 75
#: Documents of one region that a task compares with each other, or with as many others.
PART_DOCUMENTS = 2_000
#: Shingles that a task settles together; bounds its memory.
SHINGLES_TOGETHER = 250_000
#: Largest distance of linked documents.
RADIUS = 1 - PERCENT / 100

def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, size of each text's set, and the distinct shingle hashes by text, ascending.

    A text of fewer than five words has its whole sequence as its only shingle.
    """
    for words in hash_words(column, lower=True):
        hashes, whole = words.windows(SHINGLE_WORDS)
        owners, counts = words.owners(), np.diff(words.bounds)
        for size in range(1, SHINGLE_WORDS):
            short = words.bounds[:-1][counts == size]
            hashes[short] = mix(words.windows(size)[0][short] + np.uint64(size))
            whole[short] = True
        hashes, owners = hashes[whole], owners[whole]
        order = np.lexsort((hashes, owners))
        hashes, owners = hashes[order], owners[order]
        if len(hashes):
            first = _runs(owners, hashes)
            hashes, owners = hashes[first], owners[first]
        yield words.first_row, np.bincount(owners, minlength=len(words)), hashes


def _digest(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def describe_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id, which is equal for equal sets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(sizes, _digest(sizes, hashes)) for _, sizes, hashes in shingle_sets(batch.column("text"))]
            if parts:
                sizes, ids = map(np.concatenate, zip(*parts, strict=True))
                columns = [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(ids)]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_id"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(describe, "doc_id long, n_shingles long, set_id long")


def repeated_shingles(documents: DataFrame) -> DataFrame:
    """set_id and how many shingles of the set's lower half other lower halves have, or more.

    Shingles that meet within a task are counted there, and one of each is sent on.
    """
    buckets = bucket_count(documents)

    def ask(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        edges, owners, first = first_owners(*map(np.concatenate, zip(*found, strict=True)))
        starts = _runs(edges)
        together = np.repeat(np.diff(np.append(starts, len(edges))) > 1, np.diff(np.append(starts, len(edges))))
        sent = owners == first
        rows = pack((edges[sent] % np.uint64(buckets)).astype(np.int64), owners[sent], edges[sent], False)
        rows += pack(owners[together] % buckets, owners[together], edges[together], True)
        return packed_batch(rows)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, sizes, hashes in shingle_sets(batch.column("text")):
                rank = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                lower = rank < np.repeat((sizes + 1) // 2, sizes)
                if len(hashes):
                    found.append((hashes[lower], np.repeat(_digest(sizes, hashes), sizes)[lower]))
                    size += len(found[-1][0])
                if size >= SHINGLES_TOGETHER:
                    yield ask(found)
                    found, size = [], 0
        if found:
            yield ask(found)

    def count(group: pa.Table) -> pa.Table:
        """Repeats of each set, packed by set: the owners and their counts, without the shingles."""
        _, known = unpack(group.filter(group.column("settled")))
        edges, owners, _ = first_owners(*unpack(group.filter(pc.invert(group.column("settled")))))
        starts = _runs(edges) if len(edges) else np.empty(0, dtype=np.int64)
        sizes = np.diff(np.append(starts, len(edges)))
        owners = np.concatenate([known, owners[np.repeat(sizes > 1, sizes)]])
        packed = pack(owners % buckets, owners, np.zeros(len(owners), dtype=np.uint64), True)
        return pa.Table.from_batches([packed_batch([(*row[:4], b"") for row in packed])])

    def add(group: pa.Table) -> pa.Table:
        owners, counts = (
            np.concatenate([np.frombuffer(cell.as_buffer(), dtype=kind) for cell in group.column(name)])
            for name, kind in (("owners", np.int64), ("counts", np.int32))
        )
        found, inverse = np.unique(owners, return_inverse=True)
        sums = np.bincount(inverse, counts, len(found)).astype(np.int64)
        return pa.table([pa.array(found), pa.array(sums)], names=["set_id", "repeats"])

    packed = documents.select("text").mapInArrow(collect, PACKED)
    counted = packed.groupBy("bucket").applyInArrow(count, PACKED)
    return counted.groupBy("bucket").applyInArrow(add, "set_id long, repeats long")


def _sets(documents: DataFrame) -> DataFrame:
    """doc_id, size and packed sorted hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, hashes in shingle_sets(batch.column("text")):
                ends = np.cumsum(sizes)
                cells = [hashes[end - size : end].tobytes() for end, size in zip(ends, sizes, strict=True)]
                columns = [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes.astype(np.int32)), pa.array(cells)]
                yield pa.record_batch(columns, names=["doc_id", "size", "hashes"])

    return documents.mapInArrow(pack, "doc_id long, size int, hashes binary")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(doc_id, hash) for the rarest shingles of each set, of which linked documents share one."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                hashes = np.concatenate([np.frombuffer(cell.as_buffer(), dtype=np.int64) for cell in part.column("hashes")])
                owners = np.repeat(part.column("doc_id").to_numpy(), part.column("size").to_numpy())
                yield pa.record_batch([pa.array(owners), pa.array(hashes)], names=["doc_id", "hash"])

    rows = sets.mapInArrow(spread, "doc_id long, hash long")
    shared = rows.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1")
    common = rows.join(shared, "hash").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "hash"))).alias("shared")
    )
    # All shingles of its own come first in a document's order and never meet another document.
    own = F.col("size") - F.size("shared")
    wanted = F.floor(F.col("size") * (100 - PERCENT) / 100).cast("int") + 1 - own
    return (
        common.join(sets.select("doc_id", "size"), "doc_id")
        .where(wanted > 0)
        .select("doc_id", F.explode(F.slice("shared", F.lit(1), wanted)).alias("found"))
        .select("doc_id", F.col("found.hash").alias("hash"))
    )


def _regions(cells: DataFrame) -> DataFrame:
    """(doc_id, pivot) for each region a document belongs or is copied to."""
    pivots = cells.groupBy("hash").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("pivot"))
    others = F.struct(F.col("doc_id") != F.col("pivot"), "shared", "pivot")
    homes = stored(
        cells.join(pivots, "hash")
        .groupBy("doc_id", "pivot")
        .agg(F.count("*").alias("shared"))
        .groupBy("doc_id")
        .agg(F.max_by("pivot", others).alias("pivot"), F.lit(True).alias("moved"))
    )
    # A pivot's hash is below its document's, so following pivots of pivots ends at one document.
    while homes.where("moved").count():
        upper = homes.select(F.col("doc_id").alias("pivot"), F.col("pivot").alias("upper"))
        followed = homes.join(upper, "pivot")
        homes = stored(followed.select("doc_id", F.col("upper").alias("pivot"), (F.col("upper") != F.col("pivot")).alias("moved")))
    homes = homes.drop("moved")
    meeting = cells.join(homes, "doc_id").select("hash", "pivot").distinct()
    return cells.join(meeting, "hash").select("doc_id", "pivot").union(homes).distinct()


class _Region:
    """Sets of one region, concatenated so that one pass compares a set with all of them."""

    def __init__(self, group: pa.Table) -> None:
        self.ids = group.column("doc_id").to_numpy()
        self.sizes = group.column("size").to_numpy().astype(np.int64)
        hashes = np.concatenate([np.frombuffer(cell.as_buffer(), dtype=np.uint64) for cell in group.column("hashes")])
        distinct, self.numbers = np.unique(hashes, return_inverse=True)
        self.ends = np.cumsum(self.sizes)
        self.wanted = np.zeros(len(distinct), dtype=np.int32)

    def linked(self, one: int) -> tuple[np.ndarray, np.ndarray]:
        """Which sets link to set ``one``, and their distances to it."""
        own = self.numbers[self.ends[one] - self.sizes[one] : self.ends[one]]
        self.wanted[own] = 1
        both = np.add.reduceat(self.wanted[self.numbers], self.ends - self.sizes)
        self.wanted[own] = 0
        union = self.sizes + self.sizes[one] - both
        return 100 * both >= PERCENT * union, 1 - both / union


def _near_pivot(group: pa.Table) -> pa.Table:
    """For each document of a part, whether it links to the pivot, and its distance."""
    region = _Region(group)
    pivot = int(np.flatnonzero(region.ids == group.column("pivot")[0].as_py())[0])
    linked, distance = region.linked(pivot)
    return pa.table(
        [group.column("pivot"), group.column("part"), group.column("doc_id"), pa.array(linked), pa.array(distance)],
        names=["pivot", "part", "doc_id", "linked", "distance"],
    )


def _outlier_links(group: pa.Table) -> pa.Table:
    """Links that connect a part's outliers with each other and with the pivot's circle.

    Documents become pivots in turn. When those that have not been one are all connected, every
    link between different components has been seen, and the rest need no comparison.
    """
    region = _Region(group)
    linked, distance = group.column("linked").to_numpy(), group.column("distance").to_numpy()
    component = np.where(linked, -1, np.arange(len(linked)))
    waiting = np.ones(len(linked), dtype=bool)
    left, right = [], []
    while waiting.any():
        names, counts = np.unique(component[waiting], return_counts=True)
        rest = np.flatnonzero(waiting & (component != names[counts.argmax()]))
        if not len(rest):
            break
        pivot = rest[0]
        waiting[pivot] = False
        near = np.abs(distance - distance[pivot]) <= RADIUS + 1e-9
        found = np.flatnonzero(region.linked(pivot)[0] & near & (component != component[pivot]))
        merged, first = np.unique(component[found], return_index=True)
        left += [region.ids[pivot]] * len(first)
        right += region.ids[found[first]].tolist()
        component[np.isin(component, merged)] = component[pivot]
    return pa.table([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def _smaller_regions(cells: DataFrame, turn: int) -> DataFrame:
    """(doc_id, pivot) where each rare shingle has one pivot, a new one each turn, and all its documents."""
    pivots = cells.groupBy("hash").agg(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn))).alias("pivot"))
    return cells.join(pivots, "hash").select("doc_id", "pivot").distinct()


def _blocks(crowded: DataFrame) -> DataFrame:
    """Copies of a region's documents so that all that may link meet in a part of at most two blocks.

    Bands are as wide as the radius, so links lie in one band or in two next to each other.
    The first band is the pivot's circle, which is connected already.
    """
    banded = crowded.withColumn("band", F.greatest(F.ceil(F.col("distance") / RADIUS - 1e-6), F.lit(1)).cast("int"))
    sizes = banded.groupBy("pivot", "band").agg((F.floor(F.count("*") / PART_DOCUMENTS) + 1).cast("int").alias("blocks"))
    sizes = sizes.groupBy("pivot").agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))
    placed = banded.join(F.broadcast(sizes), "pivot").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")[F.col("band")]).cast("int")
    )

    def meet(step: int) -> Column:
        band, block = F.col("band"), F.col("block")
        others = F.sequence(F.lit(0), F.try_element_at("blocks", band + step) - 1)

        def part(other: Column) -> Column:
            first, second = {-1: (other, block), 0: (F.least(block, other), F.greatest(block, other)), 1: (block, other)}[step]
            return F.concat_ws(" ", F.least(band, band + step), F.greatest(band, band + step), first, second)

        return F.coalesce(F.when((band > 1) | (step != 0), F.transform(others, part)), F.array().cast("array<string>"))

    parts = F.explode(F.concat(meet(-1), meet(0), meet(1))).alias("part")
    return placed.select("doc_id", "pivot", parts, "linked", "distance")


def _links(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of documents that connect all linked documents that share a rare shingle."""
    regions, turn, before = _regions(cells), 0, None
    shape = "pivot long, part int, doc_id long, linked boolean, distance double"
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")

    def compared(together: DataFrame) -> DataFrame:
        return together.join(sets, "doc_id").groupBy("pivot", "part").applyInArrow(_outlier_links, "a long, b long")

    links = None
    while True:
        parts = regions.groupBy("pivot").agg((F.floor(F.count("*") / PART_DOCUMENTS) + 1).cast("int").alias("parts"))
        members = regions.join(parts, "pivot").where("doc_id <> pivot")
        placed = members.select("doc_id", "pivot", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
        heads = parts.select(F.col("pivot").alias("doc_id"), "pivot", everywhere)
        near = stored(
            placed.union(heads).join(sets, "doc_id").groupBy("pivot", "part").applyInArrow(_near_pivot, shape)
        )
        found = near.where("linked AND doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
        links = found if links is None else links.union(found)
        outliers = near.where("NOT linked").select("doc_id", "pivot", "linked", "distance")
        full = stored(
            outliers.groupBy("pivot")
            .agg(F.count("*").alias("outliers"), F.min("distance").alias("nearest"))
            .where(F.col("outliers") > PART_DOCUMENTS)
            .select("pivot", "nearest")
        )
        crowded = None
        if full.count():
            full = F.broadcast(full)
            # The pivot is in every part of its region but counts once; its links are all known.
            crowded = near.where("doc_id <> pivot").join(full, "pivot")
            crowded = stored(crowded.where(F.col("distance") >= F.col("nearest") - RADIUS - 1e-9))
            near, outliers = (rows.join(full, "pivot", "left_anti") for rows in (near, outliers))
        copies = outliers.join(parts, "pivot").select("doc_id", "pivot", everywhere, "linked", "distance")
        circle = near.where("linked").join(outliers.select("pivot").distinct(), "pivot", "left_semi")
        links = links.union(compared(circle.select("doc_id", "pivot", "part", "linked", "distance").union(copies)))
        if crowded is None:
            return links
        waiting = stored(crowded.select("doc_id").distinct())
        count = waiting.count()
        if before is not None and count > before / 2:
            return links.union(compared(_blocks(crowded)))
        before, turn = count, turn + 1
        regions = stored(_smaller_regions(cells.join(waiting, "doc_id", "left_semi"), turn))


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every linked document; the component is its smallest doc_id.

    Each round, every document hands the smallest id it sees to its larger neighbours, and then
    to all of them with smaller ids, until only stars around the smallest ids are left.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = stored(small.where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = state


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``.

    Two documents link when they share at least 75 % of their shingles, and a component holds
    all that links connect. A document without words is alone. Rows that repeat a doc_id
    belong to one component; a row without one joins the component of its exact copies.
    """
    described = stored(describe_sets(documents))
    classes = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size")
    )
    least = F.ceil(F.col("size") * (PERCENT / 100) * (PERCENT / 100 - 0.5) - 1e-9)
    chosen = (
        classes.where("first_id IS NOT NULL")
        .join(repeated_shingles(documents), "set_id")
        .where(F.col("repeats") >= least)
        .select(F.col("first_id").alias("doc_id"))
        .distinct()
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(written(chosen, "near_copies"), "doc_id", "left_semi")
    sets = written(_sets(texts).where("size > 0").dropDuplicates(["doc_id"]), "shingle_sets")
    components = connected(_links(stored(_rare_shingles(sets)), sets))
    groups = classes.join(components, F.col("first_id") == F.col("doc_id"), "left").select(
        F.col("set_id").alias("group_id"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    joined = described.join(groups, (F.col("set_id") == F.col("group_id")) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each component; rows without a doc_id stay.

    Of rows that repeat a doc_id one stays. Only those are shuffled.
    """
    groups = near_copy_groups(documents)
    rows = groups.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("known_id")).agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), (F.count("*") > 1).alias("repeated")
    )
    special = written(rows.where("copy OR repeated"), "copies")
    same = documents["doc_id"] == special["known_id"]
    repeated = documents.join(special.where("NOT copy"), same, "left_semi").dropDuplicates(["doc_id"])
    return documents.join(special, same, "left_anti").unionByName(repeated)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and component of every document."""
    return near_copy_groups(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
