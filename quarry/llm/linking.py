"""From band keys to classes of near-duplicates, without pairing whole buckets.

Items that share a band key are candidates.  A bucket may hold thousands of edited copies,
or of items that share one passage only, so its members are not all paired with each
other.  First each is compared with the bucket's hub, the member that shares the most
keys with others, often the original of all copies.  If members are still apart, the
bucket is sorted by their sketches, so that similar ones come to stand near each other, and
each is compared with those up to ``REACH`` places before it.  That settles a bucket of up to ``REACH``
members; larger ones are sorted in fresh orders as long as there is a new link for at least one in ``YIELD`` members compared.
What is still apart then is settled exactly: the sketches of all pairs in a bucket that are in no common class are
compared, block by block.  So no candidate is left out.

Whole texts are compared only where two sketches agree in ``LIKELY`` of their draws.  Members that such pairs connect
form a group.  A group is handed on as a list of its members, not as pairs, whose number would grow with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quarry.llm.ordering import running_totals
from quarry.llm.shingles import SHINGLE_BITS, Powers, distinct_shingles, mixed, text_blocks
from quarry.session import cut_lineage

MAX_BROADCAST_IDS = 1_000_000
REACH = 16
YIELD = 50
PARTITION_ROWS = 50_000
BLOCK = 1024
LIKELY = 0.65  # with 64 draws, 1 of 700 pairs at a similarity of just 0.8 agrees in fewer


def kept(rows: DataFrame) -> DataFrame:
    """The rows in the checkpoint folder, in as few partitions as their number asks for.

    Many steps here work on few rows; spread over all partitions, each step would write a file for every one.
    """
    seen = Observation()
    stored = cut_lineage(rows.observe(seen, F.count(F.lit(1)).alias("n")))
    return stored.coalesce(1 + seen.get["n"] // PARTITION_ROWS)


def bucket_members(keyed: DataFrame) -> DataFrame:
    """Rows ``(id, key)`` of the keys that several items share, from rows ``(id, keys)``.

    Keys are unique to their band.  Sizes are summed before rows move.
    """
    rows = keyed.select("id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return kept(rows.join(shared, "key").select("id", "key"))


def linked_members(members: DataFrame, sketches: DataFrame,
                   similar: Callable[[DataFrame], DataFrame],
                   similar_groups: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Links ``(id, hub)`` between members ``(id, key)`` of the same buckets, and their :func:`components`.

    ``sketches (id, draws)`` holds as many random draws of every member, a byte or more each; similar items agree in
    most of them.  ``similar`` gets distinct pairs ``(id, hub)`` and returns those that are near.
    ``similar_groups`` gets groups ``(name, id, root)`` and returns links enough to connect all near members with other
    roots.  Without it ``similar`` gets all pairs of a group, and every link between other roots is returned.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    weights = members.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "id").groupBy("key").agg(
        F.min(F.struct((-F.col("weight")).alias("w"), "id"))["id"].alias("hub"))
    pairs = members.join(hubs, "key").filter("id != hub").select(
        F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub")).distinct()
    other = sketches.select(F.col("id").alias("hub"), F.col("draws").alias("other"))
    found = links = kept(similar(kept(likely(pairs.join(sketches, "id").join(other, "hub")))))
    roots, left, last, fruitless = None, members, False, False
    for step in count():
        edges = found.select(F.col("id").alias("a"), F.col("hub").alias("b"))
        roots = kept(components(edges.union(roots.select("id", "root")) if roots else edges))
        if last:
            return links, roots
        left = left.select("id", "key").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        apart = left.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("n"))
        apart = apart.filter((F.col("least") != F.col("most")) & (F.col("n") > (REACH if step else 1)))
        left = kept(left.join(apart.select("key"), "key"))
        if left.isEmpty():
            return links, roots
        last = fruitless
        groups = kept((all_apart if last else neighbours)(left.join(sketches, "id"), step))
        found = kept(similar_groups(groups) if similar_groups else similar(pairs_in_groups(groups)))
        links, fruitless = links.union(found), found.count() * YIELD <= groups.count()


def pairs_in_groups(groups: DataFrame) -> DataFrame:
    """Distinct pairs ``(id, hub)`` with other roots in groups ``(name, id, root)``."""
    other = groups.select("name", F.col("id").alias("hub"), F.col("root").alias("other"))
    return groups.join(other, "name").filter("id > hub and root != other").select("id", "hub").distinct()


def neighbours(members: DataFrame, step: int) -> DataFrame:
    """The :func:`likely_groups` of members ``(id, key, root, draws)`` near each other in a bucket.

    Each bucket is sorted by its members' draws, from another place on in every step, and cut into stretches of ``REACH``
    members.  A stretch is compared with itself and with the one before it.
    """
    start = F.pmod(F.xxhash64("key", F.lit(step)), F.octet_length("draws")).cast("int")
    rows = members.withColumn("start", start).withColumn("place", F.expr("substring(draws, start + 1) || substring(draws, 1, start)"))
    rows = running_totals(rows.drop("start"), ["place"], {"n": F.lit(1)}, "key")
    own = F.floor(F.col("n_before") / REACH)
    rows = rows.select("key", own.alias("own"), "id", "root", "draws", F.explode(F.array(own, own + 1)).alias("stretch"))
    return likely_groups(rows, ["key", "stretch"], F.col("own") == F.col("stretch"))


def all_apart(members: DataFrame, step: int) -> DataFrame:
    """The :func:`likely_groups` of all members ``(id, key, root, draws)`` of a bucket.

    Members are dealt into blocks of about ``BLOCK``, and every block meets every other one.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rows = members.join(blocks, "key").withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    meets = F.expr("filter(sequence(0, blocks - 1), other -> other != own or own = 0)")
    rows = rows.withColumn("other", F.explode(meets)).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return likely_groups(rows, ["key", "low", "high"], F.col("own") == F.col("high"))


def agreement(sketches: np.ndarray) -> np.ndarray:
    """The share of draws in which each two sketches agree."""
    if len(sketches) <= 128:
        return (sketches[:, None] == sketches).mean(axis=2)
    same = np.zeros((len(sketches), len(sketches)), np.uint16)
    for draw in np.ascontiguousarray(sketches.T):
        same += draw[:, None] == draw
    return same / np.float32(sketches.shape[1])


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member, the first one it is connected with and the one it was reached from (or itself)."""
    first, source = np.full(len(near), -1), np.arange(len(near))
    for start in range(len(near)):
        waiting = [start] if first[start] < 0 else []
        first[waiting] = start
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(near[at] & (first < 0))
            first[found], source[found] = start, at
            waiting += found.tolist()
    return first, source


def likely_groups(rows: DataFrame, within: list[str], new: Column) -> DataFrame:
    """Groups ``(name, id, root)`` of members that likely pairs connect, from rows ``(id, root, draws)``.

    A pair has other roots, at least one new member, and the same values ``within``.  Groups of the same members are one.
    """
    parts = rows.groupBy(*within).agg(F.collect_list(F.struct("id", "root", "draws", new.alias("new"), F.xxhash64("id").alias("mark"))).alias("m"))
    parts = parts.filter(F.exists("m.new", lambda new: new) & (F.size("m") > 1)).select("m.id", "m.root", "m.draws", "m.new", "m.mark")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, at = mixed(batch.column(4).flatten().to_numpy().view(np.uint64)), 0
            names, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for roots, draws, new in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3))):
                sketch, fresh = np.frombuffer(b"".join(draws), np.uint8).reshape(len(draws), -1), np.array(new)
                root = np.unique(roots, return_inverse=True)[1]
                near = (agreement(sketch) >= LIKELY) & (root[:, None] != root) & (fresh[:, None] | fresh)
                some = np.flatnonzero(near.any(axis=1))
                if len(some):
                    first, _ = spanning_links(near[some][:, some])
                    name = np.zeros(len(some), np.uint64)
                    np.add.at(name, first, marks[at + some])
                    names.append(name[first])
                    places.append(at + some)
                at += len(roots)
            members = pa.array(np.concatenate(places))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names).view(np.int64)),
                                              *[batch.column(c).flatten().take(members) for c in (0, 1)]], ["name", "id", "root"])
    kind = rows.schema["id"].dataType.simpleString()
    return parts.mapInArrow(run, f"name bigint, id {kind}, root {kind}").distinct()


def likely(pairs: DataFrame) -> DataFrame:
    """The pairs ``(id, hub)`` of rows ``(id, hub, draws, other)`` whose draws agree often enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((one == other).mean(axis=1) >= LIKELY))
    kind = pairs.schema["id"].dataType.simpleString()
    return pairs.select("id", "hub", "draws", "other").mapInArrow(run, f"id {kind}, hub {kind}")


def group_similarities(text: np.ndarray, shingle: np.ndarray, times: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The weighted Jaccard similarity of each two of ``n`` texts.

    The arrays say which text holds which shingle how many times, and what it weighs each time.
    """
    whole = np.bincount(text, times * weight, n)
    if len(times) and times.max() > 1:  # the second time counts as another shingle, and so on
        at = np.repeat(np.arange(len(times)), times)
        again = (np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)).astype(np.uint64)
        text, weight, shingle = text[at], weight[at], np.where(again > 0, mixed(shingle[at] + (again << np.uint64(SHINGLE_BITS))), shingle[at])
    order = np.argsort(shingle, kind="stable")
    begin = np.flatnonzero(np.r_[True, np.diff(shingle[order]) != 0]) if len(order) else order
    sizes = np.diff(np.r_[begin, len(order)])
    text, weight = text[order[np.repeat(sizes > 1, sizes)]], weight[order[begin[sizes > 1]]]
    bounds = np.r_[0, np.cumsum(sizes[sizes > 1])]
    shared, width = np.zeros((n, n)), max(64, (1 << 20) // n)
    for left in range(0, len(weight), width):
        right = min(left + width, len(weight))
        held = np.zeros((n, right - left))
        held[text[bounds[left]:bounds[right]], np.repeat(np.arange(right - left), np.diff(bounds[left:right + 1]))] = 1
        shared += (held * weight[left:right]) @ held.T
    whole = whole[:, None] + whole - shared
    return np.divide(shared, whole, out=np.zeros((n, n)), where=whole > 0)


def links_in_groups(groups: DataFrame, texts: DataFrame, similarity: float,
                    weigh: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None) -> DataFrame:
    """Links ``(id, hub)`` that connect all members of groups ``(name, id, root)`` with other roots and so similar ``texts (id, text)``.

    All texts of a group are compared with each other, and each is taken apart once.  A group of n members gets fewer
    than n links.  ``weigh`` turns keys and counts of shingles into counts and weights; without it each shingle of a text counts once.
    """
    def links(parts: list[tuple]) -> tuple[pa.Array, pa.Array]:
        ids, roots = (pa.concat_arrays([p[c] for p in parts]) for c in (0, 1))
        before = np.cumsum([0, *[len(p[0]) for p in parts]])
        text = np.concatenate([p[2] + n for p, n in zip(parts, before)])
        root = roots.dictionary_encode().indices.to_numpy()
        near = group_similarities(text, *[np.concatenate([p[c] for p in parts]) for c in (3, 4, 5)], len(ids)) >= similarity
        _, source = spanning_links(near & (root[:, None] != root))
        linked = np.flatnonzero(source != np.arange(len(ids)))
        return ids.take(pa.array(linked)), ids.take(pa.array(source[linked]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, last, parts, found = Powers(), None, [], []
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(3)):
                keys, counts, bounds = distinct_shingles(data, offsets, powers)
                times, weights = weigh(keys, counts) if weigh else (np.ones(len(keys), np.int64), np.ones(len(keys)))
                names = batch.column(0).slice(row, len(offsets) - 1).to_numpy()
                begin = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]).tolist()
                for a, b in zip(begin, [*begin[1:], len(names)]):
                    if parts and names[a] != last:
                        found.append(links(parts))
                        parts = []
                    last, own = names[a], slice(bounds[a], bounds[b])
                    text = (keys[own] >> np.uint64(SHINGLE_BITS)).astype(np.int64) - a
                    parts.append((*[batch.column(c).slice(row + a, b - a) for c in (1, 2)], text,
                                  keys[own] & np.uint64((1 << SHINGLE_BITS) - 1), times[own], weights[own]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(side) for side in zip(*found)], ["a", "b"])
                found = []
        if parts:
            yield pa.RecordBatch.from_arrays(list(links(parts)), ["a", "b"])

    kind = groups.schema["id"].dataType.simpleString()
    rows = groups.join(texts, "id").select("name", "id", "root", "text").repartition("name").sortWithinPartitions("name", "id")
    return rows.mapInArrow(run, f"a {kind}, b {kind}").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("hub")).distinct()


def only_ids(rows: DataFrame, ids: DataFrame, column: str, keep: bool = True) -> DataFrame:
    """The rows whose ``column`` is in ``ids (id)``, or is not, if ``keep`` is false.

    The ids are distinct and read from storage.

    Up to ``MAX_BROADCAST_IDS`` ids go to every executor, so that the rows
    (mostly whole texts) stay where they are; more are joined by a shuffle.
    """
    few = ids.count() <= MAX_BROADCAST_IDS
    wanted = ids.select(F.col("id").alias(column))
    return rows.join(F.broadcast(wanted) if few else wanted, column,
                     "left_semi" if keep else "left_anti")


def components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every item in ``links (a, b)``; the root is the least item it reaches.

    Each round hangs all neighbours of an item under the least of them, first
    the greater ones, then the others, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain.  Rounds are kept in
    the checkpoint folder.
    """
    def hang(rows: DataFrame) -> DataFrame:
        """rows: (item, near); gives (near, least of item and its near ones)."""
        least = rows.groupBy("item").agg(F.min("near").alias("m")).withColumn("m", F.least("m", "item"))
        return rows.join(least, "item")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = kept(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.select(F.col("a").alias("item"), F.col("b").alias("near")).union(
            edges.select(F.col("b").alias("item"), F.col("a").alias("near")))
        greater = hang(both).filter("near > item").select(F.col("near").alias("item"), F.col("m").alias("near"))
        joined = hang(greater)
        edges = kept(joined.select(F.col("near").alias("a"), F.col("m").alias("b"))
                            .union(joined.select(F.col("item").alias("a"), F.col("m").alias("b")))
                            .filter("a != b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
