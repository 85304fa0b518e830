"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

Fingerprints of 64 bits are cut into parts. If part ``i`` has a threshold ``t_i`` and the
thresholds plus one add up to the maximum distance plus one, two fingerprints within that
distance agree up to ``t_i`` bits in at least one part. Bits that vary together share a part,
and thresholds are chosen by dynamic programming for the least estimated work, so a part that
tells fingerprints apart badly is searched strictly or not at all.

Fingerprints meet in buckets, one per part and value. Only distinct fingerprints are
searched, and a bucket yields just enough verified links to connect what it connects.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.components import connected_components
from tickwise.sources.store import written

BITS = 64
SEED = 42
#: Shingles counted at a time, which bounds the memory for very long texts.
SHINGLE_BLOCK = 1 << 16
#: Fingerprints of one bucket compared in one task; larger buckets are dealt out in blocks.
BLOCK_ROWS = 2048
#: Cost of comparing two fingerprints in memory, relative to moving one to a bucket.
COMPARE_COST = 0.02


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: bit i is set if over half of its shingles' hashes have it set.

    A-Z counts as a-z, words stand between ASCII white space, shingles are words joined by one
    space and count as often as they occur. Fewer words than a shingle form one; none gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *itertools.accumulate(len(word) + 1 for word in words)]
    n = max(1, len(words) - shingle_words + 1)
    width = min(shingle_words, len(words))
    set_bits = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for low in range(0, n, SHINGLE_BLOCK):
        high = min(n, low + SHINGLE_BLOCK)
        spans = zip(starts[low:high], starts[low + width : high + width])
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint`` (64 bits as a long) of every row."""

    def of_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(of_batch, batches)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(computed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set, as a 64 x 64 array."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            n += len(values)
        pairs = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array([*together.ravel().astype(int), n])], ["pair", "n"])

    sums = distinct.select("fingerprint").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS + 1)
    for pair, n in sums.collect():
        counts[pair] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of nearly equal size, correlated bits together."""
    share = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for size in [BITS // parts + (i < BITS % parts) for i in range(parts)]:
        group = [max(left, key=lambda b: alike[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: alike[b, group].sum()))
        left = [b for b in left if b not in group]
        groups.append(sorted(group))
    return groups


@dataclass(frozen=True)
class Plan:
    """Bits of each part, the distance searched within each (-1: not at all), and the estimated cost."""

    parts: list[list[int]]
    thresholds: list[int]
    cost: float


def allocate(n: int, together: np.ndarray, parts: list[list[int]], max_distance: int) -> Plan:
    """Thresholds whose ``t + 1`` add up to ``max_distance + 1`` at the least estimated cost.

    A part searched up to t bits costs one row per fingerprint and value probed, and a
    comparison per pair that is expected to agree that far. The expectation follows from how
    often each bit is set, taking bits as independent.
    """
    share = together.diagonal() / max(n, 1)
    costs = []
    for part in parts:
        differs = np.array([1.0])  # probability of each number of differing bits
        for q in 2 * share[part] * (1 - share[part]):
            differs = np.convolve(differs, [1 - q, q])
        probes, cost = 0.0, [0.0]
        for t in range(max_distance + 1):
            # Of two values only the smaller one probes, hence half.
            probes += 1.0 if t == 0 else 0.5 * float(np.prod([(len(part) - i) / (i + 1) for i in range(t)]))
            cost.append(n * probes + COMPARE_COST * n * n / 2 * differs[: t + 1].sum())
        costs.append(cost)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        best = {
            total: min((best[total - k][0] + cost[k], [*best[total - k][1], k - 1]) for k in range(total + 1) if total - k in best)
            for total in range(max_distance + 2)
        }
    cost, thresholds = best[max_distance + 1]
    return Plan(parts, thresholds, cost)


def search_plan(distinct: DataFrame, max_distance: int) -> Plan:
    """The cheapest plan over two to ``max_distance + 1`` parts for these fingerprints."""
    n, together = bit_counts(distinct)
    options = [allocate(n, together, group_bits(n, together, m), max_distance) for m in range(2, max(2, max_distance + 1) + 1)]
    return min(options, key=lambda plan: plan.cost)


def _bucket_rows(distinct: DataFrame, plan: Plan) -> DataFrame:
    """Each fingerprint at its own value of every part, and probing larger values nearby."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view("<u8")
            for number, (part, threshold) in enumerate(zip(plan.parts, plan.thresholds)):
                if threshold < 0:
                    continue
                own = np.zeros(len(values), np.int64)
                for place, bit in enumerate(part):
                    own |= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << place
                for t in range(threshold + 1):
                    for flipped in itertools.combinations(range(len(part)), t):
                        value = own ^ sum(1 << place for place in flipped)
                        chosen = value > own if t else np.full(len(own), True)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(value[chosen] << 6 | number),
                                pa.array(np.full(int(chosen.sum()), t > 0)),
                                pa.array(values[chosen].view("<i8")),
                            ],
                            ["bucket", "probe", "fingerprint"],
                        )

    return distinct.select("fingerprint").mapInArrow(dealt, "bucket long, probe boolean, fingerprint long")


def connecting_links(group: np.ndarray, probe: np.ndarray, values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within ``max_distance`` that connect the members of each group; no redundant ones.

    Rows of a group are neighbours in the arrays. All groups are compared at once: each row
    with the next one, then the next but one, and so on while any group is that long. Two
    probes are not compared: they meet where one of them is at home.
    """
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    label, links = np.arange(len(values)), []
    rows, shift = np.arange(len(values)), 0
    while len(rows):
        shift += 1
        rows = rows[rows + shift < len(values)]
        rows = rows[group[rows] == group[rows + shift]]
        apart = rows[(label[rows] != label[rows + shift]) & ~(probe[rows] & probe[rows + shift])]
        near = apart[np.bitwise_count(values[apart] ^ values[apart + shift]) <= max_distance]
        for i in near.tolist():
            a, b = find(i), find(i + shift)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + shift))
        if len(near):
            touched = np.unique(label[np.concatenate([near, near + shift])])
            renamed = np.arange(len(values))
            renamed[touched] = [find(i) for i in touched.tolist()]
            label = renamed[label]
    return links


def near_links(distinct: DataFrame, plan: Plan, max_distance: int) -> DataFrame:
    """Verified links ``a, b`` that connect all fingerprints within ``max_distance``.

    A bucket with more than ``BLOCK_ROWS`` rows is cut into blocks, and every two blocks of it
    meet in a cell of their own, so no task holds a whole bucket and no pair is lost.
    """
    rows = written(_bucket_rows(distinct, plan), "simhash-buckets")
    large = written(
        rows.groupBy("bucket").count().filter(F.col("count") > BLOCK_ROWS).select(
            F.col("bucket").alias("large"), F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
        ),
        "simhash-large-buckets",
    )
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    cell = lambda other: F.least(F.col("block"), other) * blocks + F.greatest(F.col("block"), other)
    celled = (
        rows.join(large, F.col("bucket") == F.col("large"), "left")
        .withColumn("block", block)
        .select("bucket", "probe", "fingerprint", F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), cell)).alias("cell"))
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = batch if held is None else pa.concat_batches([held, batch])
            if held is None or not held.num_rows:
                continue
            bucket, place, probe, values = (held.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            new_group = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(place) != 0)) + 1
            end = held.num_rows if batch is None else (int(new_group[-1]) if len(new_group) else 0)
            if not end:
                continue  # one group so far, which may go on
            group = np.zeros(end, np.int64)
            group[new_group[new_group < end]] = 1
            links = connecting_links(group.cumsum(), probe[:end], values[:end].view("<u8"), max_distance)
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])
            held = held.slice(end)

    met = celled.select("bucket", "cell", "probe", "fingerprint").repartition("bucket", "cell")
    return met.sortWithinPartitions("bucket", "cell").mapInArrow(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``id_column, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits. Documents whose fingerprints differ in at most
    ``max_distance`` bits are linked, and ``component_id`` is the smallest id reachable over
    links, the document's own included. Null and empty texts have fingerprint zero and are
    linked like any other; null ids count only where a component has no other.
    """
    found = written(fingerprints(docs, shingle_words, id_column, text_column), "simhash-fingerprints")
    distinct = written(found.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    links = near_links(distinct, search_plan(distinct, max_distance), max_distance)
    components = connected_components(links)
    joined = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("value"), "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = written(joined, "simhash-components")
    smallest = written(
        joined.groupBy("component").agg(F.min("first_id").alias("component_id")).withColumnRenamed("component", "root"),
        "simhash-smallest",
    )
    named = written(joined.join(smallest, F.col("component") == F.col("root")).select("value", "component_id"), "simhash-named")
    return found.join(named, F.col("fingerprint") == F.col("value")).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def later_copies(duplicates: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents with a smaller id in their component: all that a group can do without, if ids are unique."""
    return duplicates.filter(F.col(id_column) != F.col("component_id"))
