"""Mixing sources to target weights by proportionate-fair scheduling.

Every source is a stream of blocks of equal bytes.  With weights summing to H,
a cycle has H turns and a source of weight w gets w of them: its i-th block may
not run before turn floor(i H / w) and must run before turn ceil((i+1) H / w).
The earliest deadline goes first among the released blocks.  So at any turn a
source is less than one block ahead of or behind its share.

Sources of about the same size have the same weight.  They form one stream, which
has their weights' sum and gives each of its sources one block in every round.  With
m sources in a round, a source is at most (m - 1) / m blocks off its part of the
stream's turns, and the stream's own deviation adds less than 1 / m.  So the bound of
one block holds for every source, and there are few streams however many sources.

The turns of a cycle repeat, so one cycle is worked out per set of streams that
still have blocks (its size depends on the weights, not on the data) and Spark
applies it to every block.  When a source runs out, its turns go to the others of its
stream, and those of a stream to the other streams; no document is dropped or repeated.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import free_name, text_or_empty
from quarry.llm.ordering import running_totals
from quarry.session import cut_lineage

BLOCK_BYTES = 64 * 1024
#: Sources whose numbers of blocks differ by less than a factor of 2 ** (1 / 8) weigh the same.
SIZE_CLASSES_PER_DOUBLING = 8
SHARE_POWER = 0.5
WEIGHT_UNITS = 1000


def fair_cycle(weights: dict[str, int]) -> dict[str, list[int]]:
    """The turns of each source in a cycle of ``sum(weights)`` turns."""
    length = sum(weights.values())
    names = list(weights)
    released: dict[int, list[tuple[int, int]]] = {}
    for source, weight in enumerate(weights.values()):
        for i in range(weight):
            released.setdefault(i * length // weight, []).append((-(-(i + 1) * length // weight), source))
    turns: dict[str, list[int]] = {name: [] for name in weights}
    waiting: list[tuple[int, int]] = []
    for turn in range(length):
        for job in released.get(turn, []):
            heapq.heappush(waiting, job)
        turns[names[heapq.heappop(waiting)[1]]].append(turn)
    return turns


def fair_phases(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple]:
    """One row per stream and phase: ``(stream, first_block, end_block, start, length, weight, turns)``.

    A phase lasts until a stream has no block left.
    """
    left, done, start, phases = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    while left := {name: n for name, n in left.items() if n > 0}:
        cycle = fair_cycle({name: weights[name] for name in left})
        length = sum(weights[name] for name in left)
        ends = {name: (n - 1) // weights[name] * length + cycle[name][(n - 1) % weights[name]] + 1
                for name, n in left.items()}
        end = min(ends.values())
        for name in left:
            ran = end // length * weights[name] + sum(t < end % length for t in cycle[name])
            phases.append((name, done[name], done[name] + ran, start, length, weights[name], cycle[name]))
            left[name] -= ran
            done[name] += ran
        start += end
    return phases


def tempered_weights(streams: dict[str, tuple[int, int]], power: float = SHARE_POWER) -> dict[str, int]:
    """Weights of streams, given as ``(blocks, sources)``, in parts of ``WEIGHT_UNITS``.

    Each source counts by its size to ``power``, so small sources count for more.
    """
    scaled = {name: sources * (blocks / sources) ** power for name, (blocks, sources) in streams.items()}
    return {name: max(1, round(WEIGHT_UNITS * x / sum(scaled.values()))) for name, x in scaled.items()}


def number_blocks(placed: DataFrame, source: str, block_bytes: int) -> DataFrame:
    """One row per block of each source, with its number ``nth`` in the stream's rounds.

    A block belongs to the row that holds its first byte, so that long rows
    take several turns.
    """
    first = f"(_bytes_before + {block_bytes - 1}) div {block_bytes}"
    last = f"(_bytes_before + _bytes - 1) div {block_bytes}"
    blocks = placed.select("stream", F.col(source).alias("_source"), F.explode(
        F.expr(f"if({first} <= {last}, sequence({first}, {last}), array())")).alias("_block"))
    return cut_lineage(running_totals(blocks, ["_block", "_source"], {"nth": F.lit(1)}, group="stream")
                       .select("stream", "_source", "_block", F.col("nth_before").alias("nth")))


def schedule(rows: DataFrame, source: str, size: str, order: list[str],
             weights: dict[str, int] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``stream, block, release, deadline, turn`` to every row; columns of these names are replaced.

    ``weights`` gives whole-number shares by source; sources that it doesn't
    name form one stream of weight 1 (stream null).  Without it, weights come
    from the sources' sizes (see :func:`tempered_weights`), and ``stream`` is
    the class of a source's size.  Within a source, rows follow ``order``.
    ``block`` counts within the source; its turn lies from ``release`` to
    before ``deadline``.  A null source is a source like others.  Sizes that
    are null or below 1 count as 1.  An empty table gives an empty result.
    """
    spark, block_bytes = rows.sparkSession, int(block_bytes)
    added = ["stream", "block", "release", "deadline", "turn"]
    rows = rows.withColumn("_bytes", F.greatest(F.coalesce(F.col(size), F.lit(1)), F.lit(1)).cast("bigint")).drop(*added)
    if weights is None:
        blocks = F.expr(f"(_bytes_total + {block_bytes - 1}) div {block_bytes}")
        stream = F.round(F.log2(blocks) * SIZE_CLASSES_PER_DOUBLING).cast("int").cast("string")
    else:
        stream = F.when(F.col(source).isin(list(weights)), F.col(source))
    placed = cut_lineage(running_totals(rows, order, {"_bytes": F.col("_bytes")}, group=source)
                         .withColumns({"stream": stream, "block": F.expr(f"_bytes_before div {block_bytes}")}))
    numbered = number_blocks(placed, source, block_bytes)
    streams = {r[0]: (r[1], r[2]) for r in numbered.groupBy("stream").agg(  # a row for each size class or weight
        F.count(F.lit(1)), F.count_if(F.col("_block") == 0)).collect()}
    shares = tempered_weights(streams) if weights is None else {None: 1} | weights
    phases = spark.createDataFrame(
        fair_phases({name: blocks for name, (blocks, _) in streams.items()}, shares),
        "_stream string, first bigint, end bigint, start bigint, length bigint, weight bigint, turns array<bigint>")
    i = "(nth - first)"
    turns = (numbered.join(F.broadcast(phases), numbered["stream"].eqNullSafe(phases["_stream"])  # bounded like the streams
                           & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("end")))
             .select("_source", "_block",
                     F.expr(f"start + {i} * length div weight").alias("release"),
                     F.expr(f"start + (({i} + 1) * length + weight - 1) div weight").alias("deadline"),
                     F.expr(f"start + {i} div weight * length + turns[int({i} % weight)]").alias("turn")))
    return (placed.join(turns, placed[source].eqNullSafe(turns["_source"]) & (placed["block"] == turns["_block"]))
            .drop("_source", "_block", "_bytes", "_bytes_before", "_bytes_total"))


def document_bytes() -> F.Column:
    """UTF-8 bytes of the text plus one, so that empty documents take their turn as well."""
    return (F.octet_length(text_or_empty()) + 1).cast("bigint")


def mix_documents(documents: DataFrame, weights: dict[str, int] | None = None,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with the same columns, sorted into the mixed order.

    Only sizes are scheduled; texts move once, to their place.  Rows equal in
    ``doc_id``, ``source`` and ``text`` stay together in one turn.
    """
    key, turn = (free_name(documents.columns, n) for n in ("_row", "_turn"))
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    units = keyed.groupBy(F.col(key).alias("unit")).agg(
        F.first("source").alias("source"), F.sum(document_bytes()).alias("size"))
    turns = schedule(units, "source", "size", ["unit"], weights, block_bytes)
    return (keyed.join(turns.select(F.col("unit").alias(key), F.col("turn").alias(turn)), key)
            .orderBy(turn, key).select(*documents.columns))
