"""Near-duplicate documents by HyperMinHash.

The shingles of a document fall into buckets by their hash; a bucket's register
keeps the smallest hash in 16 bits, as its number of leading zeros and the ten
bits that follow. Bands of registers find candidates, the registers' agreement
estimates their similarity, and full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.graph import components
from cellwatch.llm.hashing import U64, mix, shingle_sets
from cellwatch.llm.storage import Scratch, sent_if_small, stored

BUCKETS = 128
MANTISSA_BITS = 10
REST_BITS = 57
# Two documents of similarity 0.75 share none of 32 bands of 4 registers once in 200,000 times.
BAND = 4
SIMILARITY_PERCENT = 75
# Pairs estimated below this, six standard deviations under the limit, are not verified.
LEAST_ESTIMATE = 0.52
# Shingles that a task holds at once while it compares documents.
BLOCK_SHINGLES = 1 << 18

_STARTS = np.arange(BUCKETS, dtype=U64) << U64(REST_BITS)
# Where an empty bucket looks for a register to borrow: itself first, then an order of its own.
_BORROW = np.argsort(mix(np.arange(BUCKETS * BUCKETS, dtype=U64) + U64(1)).reshape(BUCKETS, BUCKETS), axis=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit registers of a sorted, non-empty set of hashes."""
    at = np.searchsorted(shingles, _STARTS)
    ends = np.append(at[1:], len(shingles))
    filled = at < ends
    rest = (shingles[np.minimum(at, len(shingles) - 1)] & U64((1 << REST_BITS) - 1)).astype(np.float64) + 1.0
    fraction, exponent = np.frexp(rest)
    zeros = np.clip(REST_BITS + 1 - exponent, 0, 63)
    mantissa = ((fraction - 0.5) * (1 << MANTISSA_BITS + 1)).astype(np.int64)
    out = (zeros << MANTISSA_BITS | mantissa).astype(np.uint16)
    if not filled.all():
        own = np.where(filled, np.arange(BUCKETS), _BORROW[np.arange(BUCKETS), filled[_BORROW].argmax(axis=1)])
        out = out[own]
    return out


def estimate_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (last axis), less the agreement that chance brings.

    Two unrelated registers agree if both their leading zeros, with probability
    1/3, and their mantissas do.
    """
    by_chance = 1 / (3 << MANTISSA_BITS)
    return ((a == b).mean(axis=-1) - by_chance) / (1 - by_chance)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, checks, sketches = [], [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            nodes.append(int(mix(shingles).sum(dtype=U64) >> U64(1)))
            checks.append(int(mix(shingles ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64) >> U64(1)))
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(checks, pa.int64()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], batch["doc_id"], *columns], ["row_key", "doc_id", "n_shingles", "node", "check", "registers"]
        )


def _sketch_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """The key of each band of each sketch; bands of different places never share one."""
    numbers = np.arange(BUCKETS // BAND, dtype=U64) << U64(58)
    return mix(mix(sketches.view("<u8")) ^ numbers).view(np.int64)


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = band_keys(_sketch_rows(batch["registers"]))
            carried = [pa.array(np.repeat(batch[c].to_numpy(), keys.shape[1])) for c in ("node", "n_shingles")]
            yield pa.RecordBatch.from_arrays([*carried, pa.array(keys.ravel())], ["node", "n_shingles", "band"])


def _full_sets(nodes: DataFrame, sketches: DataFrame, documents: DataFrame, scratch: Scratch) -> DataFrame:
    """The whole shingle sets of some nodes (column node), sorted as unsigned numbers."""
    rows = scratch.store(sketches.join(nodes.distinct(), "node", "left_semi").select("row_key", "node"), "wanted-sets")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.view(np.int64) for s in shingle_sets(batch["text"])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["node"], found], ["node", "shingles"])

    texts = documents.join(sent_if_small(rows), "row_key").select("node", "text")
    return scratch.store(texts.mapInArrow(sets, "node long, shingles array<long>"), "shingle-sets")


def _verified(pairs: DataFrame, sketches: DataFrame, documents: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar enough."""
    named = lambda df, side, what: df.select(F.col("node").alias(side), F.col(what).alias(f"{what}_{side}"))

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            a, b = (_sketch_rows(batch[f"registers_{s}"]) for s in "ab")
            yield batch.select(["a", "b"]).filter(pa.array(estimate_similarity(a, b) >= LEAST_ESTIMATE))

    known = pairs.join(named(sketches, "a", "registers"), "a").join(named(sketches, "b", "registers"), "b")
    likely_pairs = scratch.store(known.mapInArrow(likely, "a long, b long"), "likely-pairs")

    wanted = likely_pairs.select(F.col("a").alias("node")).union(likely_pairs.select("b"))
    full = _full_sets(wanted, sketches, documents, scratch)
    both = likely_pairs.join(named(full, "a", "shingles"), "a").join(named(full, "b", "shingles"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - F.col("common")
    close = both.select("a", "b", common.alias("common"), "shingles_a", "shingles_b").where(
        100 * F.col("common") >= SIMILARITY_PERCENT * either
    )
    return scratch.store(close.select("a", "b"), "links")


class _Block:
    """Nodes of one band that stay in place while others visit them."""

    def __init__(self, band: int, rows: list[pa.RecordBatch]):
        held = pa.Table.from_batches(rows).combine_chunks()
        self.nodes, self.groups = held["node"].to_numpy(), held["component"].to_numpy().copy()
        self.visits_too = held["visits_too"].to_numpy()
        self.sketches = _sketch_rows(held["registers"])
        self.shingles = np.concatenate([c.flatten().to_numpy() for c in held["shingles"].chunks]).view(U64)
        self.sizes = pc.list_value_length(held["shingles"]).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.number = int((band_keys(self.sketches[:1])[0] == band).argmax())
        self.joined: dict[int, int] = {}

    def links_of(self, node: int, component: int, sketch: np.ndarray, shingles: np.ndarray) -> list[int]:
        """Nodes similar to a visitor, one for every component that this joins to the visitor's."""
        group = self.joined.get(component, component)
        # Two visitors meet twice, and two nodes may share several bands: one meeting is enough.
        new = (self.groups != group) & (~self.visits_too | (self.nodes < node))
        earlier = slice(0, self.number)
        new &= ~(self.sketches.view("<u8")[:, earlier] == sketch.view("<u8")[earlier]).any(axis=1)
        at = np.flatnonzero(new)
        at = at[estimate_similarity(self.sketches[at], sketch) >= LEAST_ESTIMATE]
        if not len(at):
            return []
        sizes = self.sizes[at]
        first = np.cumsum(sizes) - sizes
        values = self.shingles[np.arange(sizes.sum()) + np.repeat(self.starts[at] - first, sizes)]
        found = shingles[np.minimum(np.searchsorted(shingles, values), len(shingles) - 1)] == values
        common = np.add.reduceat(found.astype(np.int64), first)
        out = []
        for k in at[100 * common >= SIMILARITY_PERCENT * (sizes + len(shingles) - common)]:
            old = int(self.groups[k])
            if old != group:
                out.append(int(self.nodes[k]))
                self.groups[self.groups == old] = group
                self.joined = {c: group if g == old else g for c, g in self.joined.items()} | {old: group}
        return out


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Links found in each block; rows come sorted by band and block, those that stay before the visitors."""
    place, staying, block = None, [], None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("band", "block", "visitor")], axis=1)
        edges = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
        links = []
        for start, end in zip(edges, [*edges[1:], len(keys)], strict=False):
            band, number, visitor = keys[start].tolist()
            if place != (band, number):
                place, staying, block = (band, number), [], None
            rows = batch.slice(start, end - start)
            if not visitor:
                staying.append(rows)
            elif staying:
                block = block or _Block(band, staying)
                visitors = zip(rows["node"].to_pylist(), rows["component"].to_pylist(), _sketch_rows(rows["registers"]), rows["shingles"], strict=True)
                for node, component, sketch, shingles in visitors:
                    found = block.links_of(node, component, sketch, shingles.values.to_numpy().view(U64))
                    links += [(node, other) for other in found]
        a, b = zip(*links, strict=True) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links_across(bands: DataFrame, sketches: DataFrame, labels: DataFrame, documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (a, b) between nodes that share a band but not a component, as many as it takes to join the components.

    In a band most nodes belong to one component. All are dealt to blocks of
    bounded size, and those of other components visit every block, one by one. So
    any two components meet, with full shingle sets, and no band is ever in one place.
    """
    own = F.coalesce("component", "node").alias("component")
    placed = scratch.store(bands.join(labels, "node", "left").select("band", "node", "n_shingles", own), "placed")
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    mixed = placed.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("other"), blocks)
    rows = placed.join(mixed.where("main <> other").drop("other"), "band").withColumn("visits_too", F.col("component") != F.col("main"))
    stay = F.array(F.struct(F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), F.lit(False).alias("visitor")))
    visits = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), F.lit(True).alias("visitor")))
    places = F.when(F.col("visits_too"), F.concat(stay, visits)).otherwise(stay)
    dealt = scratch.store(rows.select("band", "node", "component", "visits_too", F.inline(places)), "dealt")
    sets = _full_sets(dealt.select("node"), sketches, documents, scratch).join(sketches.select("node", "registers"), "node")
    # The rows are few but costly, so they are spread over all partitions whatever their size.
    partitions = int(bands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = dealt.join(sets, "node").repartition(partitions, "band", "block").sortWithinPartitions("band", "block", "visitor")
    return scratch.store(sorted_rows.mapInArrow(_meetings, "a long, b long"), "links-across")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Classes of documents linked by a similarity of 0.75 or more, directly or through others.

    ``documents`` is a stored table with row_key (unique), doc_id and text. Returns row_key, doc_id,
    n_shingles and component, null for documents without a link. Documents of
    equal shingles are one node, so copies cost nothing beyond the first step.
    A text without words has no shingles and no links.
    """
    kind = "row_key long, doc_id long, n_shingles long, node long, check long, registers binary"
    rows = documents.select("row_key", F.col("doc_id").cast("long"), "text")
    scratch = Scratch()
    signed = scratch.store(rows.mapInArrow(_signatures, kind), "signatures")
    signed = signed.withColumn("node", F.xxhash64("node", "check", "n_shingles"))
    first = F.min_by(F.struct("row_key", "n_shingles", "registers"), "row_key").alias("first")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(first, F.count("*").alias("copies"))
    sketches = scratch.store(nodes.select("node", "copies", "first.*"), "sketches")

    bands = sketches.select("node", "n_shingles", "registers").mapInArrow(_bands, "node long, n_shingles long, band long")
    sizes = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = scratch.store(bands.join(sizes, "band"), "bands")
    # The text that others were copied from agrees with most of them in most bands. As the
    # centre of its groups it links them all, and few pairs need a second look.
    popular = shared.groupBy("node").agg(F.sum("n").alias("popularity"))
    ranked = shared.join(popular, "node")
    centres = ranked.groupBy("band").agg(F.max(F.struct("popularity", "node"))["node"].alias("centre"))
    pairs = shared.join(centres, "band").where("node <> centre")
    pairs = pairs.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    links = _verified(pairs, sketches, rows, scratch)
    labels = components(links)
    across = _links_across(shared, sketches, labels, rows, scratch)
    if not across.isEmpty():
        # Each component found so far is a star, which stands for all its links.
        stars = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
        labels = components(stars.union(across))
    copied = sketches.where("copies > 1").select("node", F.col("node").alias("component"))
    labels = labels.union(copied.join(labels, "node", "left_anti"))
    classes = stored(signed.join(labels, "node", "left").select("row_key", "doc_id", "n_shingles", "component"), "classes")
    scratch.drop()
    return classes


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Near-duplicate class of every document.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the class)
    and kept (whether the document is the one to keep), one row per row of
    ``documents``. A class whose ids are all null has a null component_id.
    """
    # Numbered and stored once: numbers given anew could fall to other rows when the input is split differently.
    scratch = Scratch()
    rows = scratch.store(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row_key")), "numbered-documents")
    classes = near_duplicate_classes(rows)
    scratch.drop()
    smallest = classes.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    out = classes.join(smallest, "component", "left").withColumn("component_id", alone)
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of every near-duplicate class, that with the smallest doc_id (nulls last), with its columns."""
    rows = stored(documents.select(F.struct("*").alias("_row"), F.monotonically_increasing_id().alias("row_key")), "numbered-documents")
    classes = near_duplicate_classes(rows.select("row_key", "_row.doc_id", "_row.text")).where("component is not null")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")
    first = classes.groupBy("component").agg(F.min(order)["row_key"].alias("row_key"))
    dropped = stored(classes.join(first, "row_key", "left_anti").select("row_key"), "dropped")
    return rows.join(sent_if_small(dropped), "row_key", "left_anti").select("_row.*")
