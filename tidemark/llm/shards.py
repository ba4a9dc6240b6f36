"""Shards of near-equal byte size by a histogram sort."""

from __future__ import annotations

from bisect import bisect_left
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name

LEVEL_BITS = 12
#: Parts get a task each up to this many; with more, a task sorts several.
MOST_TASKS = 1 << 16


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus 8 for its row; a NULL text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def _cells(rows: DataFrame, bits: int, within: list[int] | None = None, base: int = 0) -> list[tuple[int, int, int]]:
    """(first ``bits`` bits of the key, bytes, rows) in key order, optionally
    only below the given prefixes of ``base`` bits."""
    if within is not None:
        rows = rows.filter(F.shiftrightunsigned("key", 64 - base).isin(within))
    found = (rows.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("cell"))
             .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
    return sorted((r.cell, r.size, r.n) for r in found)


def splitters(rows: DataFrame, parts: int, tolerance: float) -> tuple[list[int], int, int]:
    """Key boundaries that cut ``rows`` (key long, size long) into ``parts`` runs
    of equal bytes: part i has the keys from boundary i-1 up to below boundary i.

    Keys are compared as unsigned.  Each pass counts the exact bytes below evenly
    spaced candidate boundaries; the next pass looks only into the gaps between
    candidates that hold a wanted position, until every gap is at most
    ``tolerance`` of a part.  Returns the boundaries, the total bytes and rows.
    The driver sees at most some 16 counts per part and pass.
    """
    bits = min(max(LEVEL_BITS, ceil(log2(max(parts, 1))) + 4), 24)
    cells = _cells(rows, bits)
    total, count = sum(c[1] for c in cells), sum(c[2] for c in cells)
    wanted = [total * i / parts for i in range(1, parts)]
    if not count:
        return [0] * len(wanted), 0, 0
    slack = tolerance * total / parts
    found: dict[int, int] = {}
    gaps = {}  # first bits of a gap -> (bytes below it, wanted positions in it)

    def place(cells: list[tuple[int, int, int]], below: int, goals: list[int], bits: int) -> None:
        ends = []
        for cell in cells:
            below += cell[1]
            ends.append(below)
        for i in goals:
            k = min(bisect_left(ends, wanted[i]), len(cells) - 1)
            cell, size, _ = cells[k]
            low = ends[k] - size
            if size <= slack or bits >= 63:
                found[i] = min((cell + (wanted[i] - low > size / 2)) << (64 - bits), (1 << 64) - 1)
            else:
                gaps.setdefault(cell, (low, []))[1].append(i)

    place(cells, 0, list(range(len(wanted))), bits)
    while gaps:
        base, bits = bits, min(bits + LEVEL_BITS, 63)
        open_gaps, gaps = gaps, {}
        inner: dict[int, list] = {}
        for cell in _cells(rows, bits, list(open_gaps), base):
            inner.setdefault(cell[0] >> (bits - base), []).append(cell)
        for prefix, (low, goals) in open_gaps.items():
            place(inner[prefix], low, goals, bits)
    return [found[i] for i in range(len(wanted))], total, count


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                   tolerance: float = 0.005, part_bytes: int = 64 << 20, copy: str | None = None) -> DataFrame:
    """Put documents into ``shards`` shards of near-equal bytes, in random order.

    Documents are sorted by a hash of key and text, so sources, copies and long
    texts spread over all shards.  Boundaries come from exact byte counts (see
    :func:`splitters`); then the rows move once, in parts of about ``part_bytes``
    that never hold two shards.  Adds ``shard`` and ``slot``, the row's number
    from 0 within its shard (with underscores before them where ``docs`` has such
    columns).  NULL keys and texts are hashed like values; rows equal in key and
    text stay side by side, unless ``copy`` names a column that numbers them: then
    it is hashed too, and copies spread like other rows.  An empty table gives an empty table.
    """
    shard, slot, part, order = (free_name(docs, x) for x in ("shard", "slot", "part", "order_key"))
    hashed = F.xxhash64(*(F.col(f"`{c}`") for c in (key, text, copy) if c is not None))
    rows = docs.select(hashed.alias("key"), text_bytes(F.col(text)).alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, ceil(total / shards / part_bytes))
    cuts, _, _ = splitters(rows, shards * per_shard, tolerance)
    signed = [c - (1 << 63) for c in cuts]
    # With the sign bit flipped, signed order is the unsigned order of the hash.
    flipped = F.col(order).bitwiseXOR(F.lit(-(1 << 63)))
    # A row's first bits tell nearly all; only cuts inside its own cell are compared.
    bits = 10
    cells = []
    for cell in range(1 << bits):
        low, high = (cell << (64 - bits)) - (1 << 63), ((cell + 1) << (64 - bits)) - (1 << 63)
        first = bisect_left(signed, low)
        inside = signed[first:bisect_left(signed, high)]
        cells.append((cell, first, inside))
    spark = docs.sparkSession
    lookup = spark.createDataFrame(cells, "cell long, first int, cuts array<long>")
    cell, first, inside = (free_name(docs, x) for x in ("cell", "first", "cuts"))
    lookup = F.broadcast(lookup.toDF(cell, first, inside))  # 1,024 rows
    placed = (docs.withColumn(order, hashed)
              .join(lookup, F.shiftrightunsigned(F.col(order), 64 - bits) == F.col(cell))
              .withColumn(part, F.col(first) + F.size(F.filter(inside, lambda cut: cut <= flipped))))
    counts = placed.groupBy(F.col(part).alias("part")).agg(F.count("*").alias("n")).collect()
    before, seen = [], {}
    for p, n in sorted((r.part, r.n) for r in counts):
        before.append((p, seen.get(p // per_shard, 0)))
        seen[p // per_shard] = before[-1][1] + n
    start = free_name(docs, "start")
    starts = F.broadcast(spark.createDataFrame(before, "p int, s long").toDF(free_name(docs, "p"), start))  # a row a part
    task, tasks = free_name(docs, "task"), min(shards * per_shard, MOST_TASKS)
    within = Window.partitionBy(task, part).orderBy(order)
    dealt = placed.withColumn(task, F.col(part) % tasks).repartitionById(tasks, F.col(task))
    return (dealt.withColumn(slot, F.row_number().over(within) - 1)
            .join(starts, F.col(part) == F.col(starts.columns[0]))
            .select(*(F.col(f"`{c}`") for c in docs.columns),
                    F.floor(F.col(part) / per_shard).cast("int").alias(shard),
                    (F.col(slot) + F.col(start)).cast("long").alias(slot)))
