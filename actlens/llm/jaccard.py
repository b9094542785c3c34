"""Exact near-duplicate groups by a Jaccard join in metric space.

Documents are sets of word shingles; the Jaccard distance between sets is a
metric.  Two documents link when their similarity is at least a threshold.

1. Equal sets form one class.  Classes whose shingles rarely occur elsewhere
   can't have a partner and leave.
2. Unrelated texts all lie at distance 1 of each other, so plain pivots can't
   part them.  The first regions therefore gather classes that share one of
   their leading shingles; linked sets always share such a region.
3. In every region the pivots meet the other members.  What lies within the
   radius joins the pivot's group.  Bitmaps of the sets rule out most pairs
   that are too far apart before their shingles are read.  A region with several groups goes on with
   more pivots; by the triangle inequality, a pivot only has to meet members
   whose distance to the region's first pivot differs from its own by at most
   the radius.  A region ends when its members form one group or all have
   been pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlens.llm import arrays
from actlens.llm.components import connected_components
from actlens.llm.stored import stored
from actlens.operators.relational import checked_broadcast, top_n_per_group

SHINGLE_WORDS = 5
PERCENT = 80
# Larger sets are screened by the quarter of their shingles with the smallest
# hashes, which holds more than the fifth that a partner may lack.
WHOLE_BELOW = 160
SCREENED_SHARE = 4
ID_LIMIT = 4_000_000
# Shingles that a task holds before it sends them; sorting them takes about ten arrays of this length.
SENT_AT_ONCE = 1 << 20
# Words of 64 bits in the bitmap of a set.
MARKS = [f"mark{i}" for i in range(8)]


def shingle_sets(chunk: arrays.Chunk, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; A-Z count as lower case.

    A text with fewer words is one shingle; a text without words is empty.
    """
    found = arrays.words(chunk, _codes())
    h, out = found.hashes, []
    joined = np.zeros(max(len(h) - size + 1, 0), np.uint64)
    for i in range(size if len(joined) else 0):
        joined = arrays.mix(joined + h[i:i + len(joined)])
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if b - a >= size:
            one = np.sort(joined[a:b - size + 1])
            out.append(one[np.append(True, one[1:] != one[:-1])])
        elif b > a:
            whole = np.uint64(b - a)
            for word in h[a:b]:
                whole = arrays.mix(np.atleast_1d(whole ^ word))[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _codes() -> np.ndarray:
    return arrays.byte_codes(lower=True)


def fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = np.add.reduce(arrays.mix(shingles + np.uint64(0x51ED270B)), initial=np.uint64(len(shingles)))
    return int(arrays.mix(np.atleast_1d(total))[0].astype(np.int64))


def missing_at_most(size: Column | np.ndarray, percent: int):
    """How many of a set's shingles a linked set may lack."""
    return size - -(-size * percent // 100)


def _screened(shingles: np.ndarray, whole_below: float) -> np.ndarray:
    if len(shingles) < whole_below:
        return shingles
    return shingles[:np.searchsorted(shingles, np.uint64((1 << 64) // SCREENED_SHARE))]


def _send(owners: list[int], sets: list[np.ndarray], buckets: int, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """One task's shingles by bucket of their hash.

    A shingle that several of the task's classes hold is sent once, without
    its owners: it is known to be repeated, and they are credited here.
    """
    hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.array(owners, np.int64), [len(s) for s in sets])
    order = np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    heads = np.flatnonzero(new)
    shared = np.diff(np.append(heads, len(hashes))) > 1
    inside = np.repeat(shared, np.diff(np.append(heads, len(hashes))))
    credited, counts = np.unique(owner[inside], return_counts=True)
    hashes, owner = hashes[heads], np.where(shared, 0, owner[heads])
    bucket = (hashes >> np.uint64(32)) * np.uint64(SCREENED_SHARE * buckets) >> np.uint64(32)
    bucket = (bucket % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    hashes, owner, bucket = hashes[order], owner[order], bucket[order]
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    bounds = np.append(cuts[full], len(hashes))
    yield pa.RecordBatch.from_pydict({
        "bucket": pa.array(full), "hashes": arrays.packed(hashes, bounds), "owners": arrays.packed(owner, bounds),
        **{n: pa.nulls(len(full), pa.int64()) for n in ("doc_id", "class", "size", "need", "repeated")}})
    none = pa.nulls(len(rows) + len(credited), pa.binary())
    columns = [np.array(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 4
    ids, classes, sizes, need = (c for c in columns)
    pad = lambda c, more: pa.concat_arrays([pa.array(c.tolist(), pa.int64()), more])
    empty = pa.nulls(len(credited), pa.int64())
    # these rows only pass through, so they go to any bucket: copies of one text spread over all of them
    yield pa.RecordBatch.from_pydict({
        "bucket": pa.array(np.arange(len(none)) % buckets), "hashes": none, "owners": none,
        "doc_id": pad(ids, empty), "class": pad(classes, pa.array(credited)), "size": pad(sizes, empty),
        "need": pad(need, empty), "repeated": pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(counts)])})


SENT = ("bucket long, hashes binary, owners binary, doc_id long, class long, size long, need long, repeated long")
FACTS = "doc_id long, class long, size long, need long, repeated long"


FOUND = FACTS + ", slice long, owners binary, counts binary"


def _confirm(slices: int):
    """Count each class's repeated shingles in one bucket; pass the documents on.

    The counts leave in one row per slice of the classes, so that the rows
    don't multiply with the buckets.
    """
    names = [x.split()[0] for x in FOUND.split(", ")]

    def run(bucket: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for table in tables:
            known = table.filter(table.column("class").is_valid())
            if known.num_rows:
                none = pa.nulls(known.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*known.select(names[:5]).columns, pa.nulls(known.num_rows, pa.int64()), none, none], names)
            for h, o in zip(table.column("hashes"), table.column("owners")):
                if h.is_valid:
                    hashes.append(np.frombuffer(h.as_buffer(), np.uint64))
                    owners.append(np.frombuffer(o.as_buffer(), np.int64))
        h, o = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(h)
        h, o = h[order], o[order]
        if len(h):
            heads = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
            repeated = (np.minimum.reduceat(o, heads) != np.maximum.reduceat(o, heads))
            o = o[np.repeat(repeated, np.diff(np.append(heads, len(h))))]
            owner, count = np.unique(o[o != 0], return_counts=True)
            order = np.argsort(owner % slices, kind="stable")
            owner, count = owner[order], count[order]
            cuts = np.searchsorted(owner % slices, np.arange(slices + 1))
            full = np.flatnonzero(np.diff(cuts))
            bounds = np.append(cuts[full], len(owner))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(full), pa.int64())] * 5
                + [pa.array(full), arrays.packed(owner, bounds), arrays.packed(count, bounds)], names)
    return run


def _tally(part: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of one slice of the classes."""
    owner, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for table in tables:
        read = lambda name: [np.frombuffer(x.as_buffer(), np.int64) for x in table.column(name)]
        owner, where = np.unique(np.concatenate([owner, *read("owners")]), return_inverse=True)
        counts = np.concatenate([total, *read("counts")])
        total = np.zeros(len(owner), np.int64)
        np.add.at(total, where, counts)
    yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(total)], ["class", "repeated"])


def screen(rows: DataFrame, percent: int, whole: bool, name: str) -> DataFrame:
    """Facts about classes: their documents and sizes, and how many screened shingles recur.

    ``rows`` has (doc_id, text), or with ``whole`` (doc_id, class, shingles).
    A class can have a partner only if ``sum(repeated) >= max(need)``.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, slices = 4 * partitions, -(-partitions // 4)
    # both partners must send the shingles by which the larger one is judged
    judged, sent = (np.inf, np.inf) if whole else (WHOLE_BELOW, WHOLE_BELOW * 100 / percent)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        known, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, sets in _sets(batch):
                for i, shingles in enumerate(sets, first):
                    if not len(shingles):
                        known.append((ids[i], 0, 0, 1))
                        continue
                    label = fingerprint(shingles)
                    lacks = missing_at_most(len(shingles), percent)
                    known.append((ids[i], label, len(shingles), len(_screened(shingles, judged)) - lacks))
                    if label not in held:
                        held[label] = _screened(shingles, sent).copy()
                        size += len(held[label])
                if size > SENT_AT_ONCE:
                    yield from _send(list(held), list(held.values()), buckets, known)
                    held, known, size = {}, [], 0
        yield from _send(list(held), list(held.values()), buckets, known)

    found = stored(rows.mapInArrow(send, SENT).groupBy("bucket").applyInArrow(_confirm(slices), FOUND), name)
    counted = (found.filter("slice is not null").select("slice", "owners", "counts")
               .groupBy("slice").applyInArrow(_tally, "class long, repeated long"))
    known = found.filter("slice is null").select("doc_id", "class", "size", "need", "repeated")
    return known.unionByName(counted, allowMissingColumns=True)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    if "shingles" in batch.schema.names:
        yield 0, [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles")]
    else:
        for chunk in arrays.chunks(batch.column("text")):
            yield chunk.first, shingle_sets(chunk)


def survivors(facts: DataFrame) -> DataFrame:
    """One document of each class that may have a partner: (doc_id, class, repeated)."""
    return (facts.filter("class <> 0").groupBy("class")
            .agg(F.min("doc_id").alias("doc_id"), F.sum("repeated").alias("repeated"), F.max("need").alias("need"))
            .filter("coalesce(repeated, 0) >= need")
            .select("doc_id", "class", F.coalesce("repeated", F.lit(0)).alias("repeated")))


def _collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of the chosen classes; rows of the same doc_id with another text stay out."""
    for batch in batches:
        for first, sets in _sets(batch):
            part = batch.slice(first, len(sets))
            own = [i for i, (s, c) in enumerate(zip(sets, part.column("class").to_pylist())) if fingerprint(s) == c]
            if own:
                chosen, part = [sets[i] for i in own], part.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("class"),
                     arrays.packed(np.concatenate(chosen), np.append(0, np.cumsum([len(s) for s in chosen])))],
                    ["doc_id", "class", "shingles"])


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of words per set, in which every shingle flips one bit.

    Two sets differ in at least as many shingles as their bitmaps in bits.
    """
    bits = 64 * len(MARKS)
    place = np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(bits)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    flips = np.bincount(row * bits + place.astype(np.int64), minlength=len(sets) * bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(len(sets), len(MARKS))


def _leading(percent: int):
    """Each set's regions: its smallest hashes, one more than a linked set may lack.

    ``left`` bounds what the set shares with a partner whose first common shingle is the region's.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch):
                sizes = np.array([len(s) for s in sets], np.int64)
                counts = missing_at_most(sizes, percent) + 1
                repeated = np.repeat(batch.column("repeated").to_numpy(), counts)
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                marks = np.repeat(bitmaps(sets), counts, axis=0)
                # the flipped top bit keeps the order of the hashes in signed numbers
                region = np.concatenate([s[:c] for s, c in zip(sets, counts)]) ^ np.uint64(1 << 63)
                yield pa.RecordBatch.from_pydict({
                    "region": pa.array(region.view(np.int64)),
                    "class": pa.array(np.repeat(batch.column("class").to_numpy(), counts)),
                    "size": pa.array(np.repeat(sizes, counts)), "repeated": pa.array(repeated),
                    "left": pa.array(np.minimum(repeated, np.repeat(sizes, counts) - place)),
                    **{name: pa.array(np.ascontiguousarray(marks[:, i])) for i, name in enumerate(MARKS)}})
    return run


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The exact overlap of each pair of sets."""
    for batch in batches:
        overlap = [len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                      assume_unique=True))
                   for x, y in zip(batch.column("x"), batch.column("y"))]
        yield pa.RecordBatch.from_arrays([batch.column("class"), batch.column("pivot"), batch.column("sizes"),
                                          pa.array(overlap, pa.int64())], ["class", "pivot", "sizes", "overlap"])


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact Jaccard distance to pairs of (class, pivot)."""
    x = sets.select("class", F.col("shingles").alias("x"))
    y = sets.select(F.col("class").alias("pivot"), F.col("shingles").alias("y"))
    both = pairs.join(y, "pivot").join(x, "class")
    both = both.select("class", "pivot", ((F.length("x") + F.length("y")) / 8).cast("long").alias("sizes"), "x", "y")
    found = both.mapInArrow(_distances, "class long, pivot long, sizes long, overlap long")
    return found.withColumn("distance", 1 - F.col("overlap") / (F.col("sizes") - F.col("overlap")))


def distinct_regions(members: DataFrame) -> DataFrame:
    """The first region of each set of two or more members; others would only repeat its pairs."""
    each = members.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("x"),
        F.bit_xor(F.xxhash64("class", F.lit(1))).alias("y"))
    # stored, here and below, so that the join can split the members of a very large region
    return stored(each.filter("n > 1").groupBy("n", "x", "y").agg(F.min("region").alias("region")).select("region"),
                  "region-names")


MEMBER = ["region", "class", "size", "repeated", "left", *MARKS]


def _may_link(percent: int) -> Column:
    """Whether sizes, common shingles and bitmaps allow a member to link with a pivot."""
    sizes = F.col("size") + F.col("pivot_size")
    most = F.least("left", "pivot_left")
    differ = sum((F.bit_count(F.col(m).bitwiseXOR(F.col(f"pivot_{m}"))) for m in MARKS), F.lit(0))
    return ((F.least("size", "pivot_size") * 100 >= F.greatest("size", "pivot_size") * percent)
            & (most * 100 >= (sizes - most) * percent)
            & (differ * (100 + percent) <= sizes * (100 - percent)))


def link_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Join the regions recursively: (class, group) of every class that links to another.

    ``members`` has the columns of ``MEMBER``.  None if nothing links.
    The members with the fewest shingles of their own are the first pivots:
    they lie in the middle of their copies.
    """
    radius = 1 - percent / 100
    open_ = stored(members.join(distinct_regions(members), "region"), "regions")
    groups, first, pivots = None, None, 1
    while not open_.isEmpty():
        chosen = top_n_per_group(open_, ["region"], [F.desc(F.col("repeated") / F.col("size")), F.col("class")], pivots)
        chosen = chosen.select(
            "region", F.col("class").alias("pivot"), *(F.col(c).alias(f"pivot_{c}") for c in ["size", "left", *MARKS]),
            *([F.col("group").alias("pivot_group"), F.col("away").alias("pivot_away")] if groups is not None else []))
        chosen = stored(chosen, "pivots")
        pairs = open_.join(chosen, "region").filter((F.col("class") != F.col("pivot")) & _may_link(percent))
        if groups is not None:
            pairs = pairs.filter((F.col("group") != F.col("pivot_group"))
                                 & (F.coalesce(F.abs(F.col("away") - F.col("pivot_away")), F.lit(0.0)) <= radius + 1e-9))
        pairs = pairs.select("class", "pivot").distinct()
        found = stored(measured(pairs, sets), "pivot-distances")
        new = found.filter(F.col("overlap") * 100 >= (F.col("sizes") - F.col("overlap")) * percent).select(
            F.col("class").alias("a"), F.col("pivot").alias("b"))
        joined = new if groups is None else new.union(groups.select(F.col("class"), F.col("group")))
        groups = connected_components(joined).select(F.col("node").alias("class"), F.col("component").alias("group"))
        if first is None:
            first = found.select("class", F.col("pivot").alias("first"), F.col("distance").alias("away"))
            open_ = open_.join(chosen.select("region", F.col("pivot").alias("first")), "region").join(
                first, ["class", "first"], "left")
        rest = (open_.join(chosen.select("region", F.col("pivot").alias("class")), ["region", "class"], "left_anti")
                .select(*MEMBER, "away")
                .join(groups, "class", "left").withColumn("group", F.coalesce("group", "class")))
        several = rest.groupBy("region").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).filter("lo < hi")
        open_ = stored(rest.join(stored(several.select("region"), "region-names"), "region"), "regions")
        pivots *= 64
    return groups


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: (doc_id, n_shingles, component_id), where
    the component is the smallest doc_id reachable by links.  A document
    without words links with nothing.  Rows without a doc_id count as copies of
    equal documents and never name a group; a group without any doc_id has none.
    """
    docs = docs.select("doc_id", "text")
    facts = screen(docs, percent, False, "near-duplicate-facts")
    documents = facts.filter(F.col("size").isNotNull())
    maybe = checked_broadcast(survivors(facts).select("doc_id", "class"), ID_LIMIT)
    sets = stored(docs.join(maybe, "doc_id").mapInArrow(_collect_sets, "doc_id long, class long, shingles binary")
                  .dropDuplicates(["class"]), "shingle-sets")
    likely = survivors(screen(sets, percent, True, "near-duplicate-facts")).select("class", "repeated")
    sets = stored(sets.join(likely, "class"), "shingle-sets")
    groups = link_regions(sets.mapInArrow(_leading(percent), ", ".join(f"`{c}` long" for c in MEMBER)), sets, percent)
    labelled = documents.select("doc_id", "class", F.col("size").alias("n_shingles"))
    if groups is not None:
        labelled = labelled.join(groups, "class", "left")
    else:
        labelled = labelled.withColumn("group", F.lit(None).cast("long"))
    labelled = stored(labelled.withColumn("group", F.coalesce("group", "class")), "near-duplicate-groups")
    smallest = stored(labelled.filter("class <> 0").groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "near-duplicate-groups")
    return (labelled.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
