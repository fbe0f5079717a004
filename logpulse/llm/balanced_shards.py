"""Cut a table into shards of nearly equal size by a histogram sort.

Every row gets a 63-bit sort key: first the hash of its group, so that copies of
one text stand together, then a hash of the row, so that even a group with a
third of all rows can be cut anywhere. The shards are consecutive ranges of keys.

The cuts are found by counting, not by sampling: one pass sums rows and sizes for
all cells of an even grid of keys; the cells in which a cut must lie are divided
again, until the size below each cut is as wanted or one row is left to decide.
Only such counts come to the driver, at most ``2 ** PROBE_BITS`` for each cut and
pass. Then the table is exchanged once. Each shard is dealt out in several pieces,
so that no task has to sort a whole shard, and the exact row counts below the cuts
give every piece its first slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.tables import fresh_name, settled

SLACK = 0.0001     # of a shard's size: a cut this near to its place is not refined
PROBE_BITS = 8     # a cell that holds a cut is divided into 2 ** PROBE_BITS in the next pass
_KEY_BITS = 63
_GROUP_BITS = 31


@dataclass(frozen=True)
class Cell:
    """A range of keys: the ``number``-th of width ``2 ** shift``, with exact counts below and inside it."""

    shift: int
    number: int
    size_below: int
    rows_below: int
    size: int
    rows: int


def _sort_key(group: str, row: str) -> F.Column:
    low_bits = _KEY_BITS - _GROUP_BITS
    high = F.shiftright(F.xxhash64(group), 64 - _GROUP_BITS).bitwiseAND((1 << _GROUP_BITS) - 1)
    return F.shiftleft(high, low_bits) + F.xxhash64(row).bitwiseAND((1 << low_bits) - 1)


def _divided(keyed: DataFrame, cells: set[Cell], size: str) -> dict[Cell, list[Cell]]:
    """Each of the ``cells`` (all of one width) as its filled parts, in order."""
    wide = next(iter(cells)).shift
    narrow = max(0, wide - PROBE_BITS)
    inside = keyed if wide == _KEY_BITS else keyed.where(F.shiftright("key", wide).isin([c.number for c in cells]))
    counted = inside.groupBy(F.shiftright("key", narrow).alias("number")).agg(F.sum(size).alias("size"), F.count("*").alias("rows"))
    parts: dict[Cell, list[Cell]] = {c: [] for c in cells}
    by_number = {c.number: c for c in cells}
    at = {c: (c.size_below, c.rows_below) for c in cells}
    for number, part_size, rows in sorted(map(tuple, counted.collect())):
        cell = by_number[number >> (wide - narrow)]
        parts[cell].append(Cell(narrow, number, *at[cell], part_size, rows))
        at[cell] = (at[cell][0] + part_size, at[cell][1] + rows)
    return parts


def find_cuts(keyed: DataFrame, size: str, pieces: int, slack: float) -> list[tuple[int, int]]:
    """``pieces - 1`` keys that cut ``keyed`` into parts of equal size, each with the number of rows below it.

    A cut is off by at most ``slack`` times the size of a part, or by one row.
    """
    total, rows = keyed.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    whole = Cell(_KEY_BITS, 0, 0, 0, total, rows)
    wanted = [total * k // pieces for k in range(1, pieces)]
    holding = [whole] * len(wanted)
    while True:
        rough = {c for c in holding if c.rows > 1 and c.shift > 0 and c.size > slack * total / pieces}
        if not rough:
            break
        parts = _divided(keyed, rough, size)
        for k, cell in enumerate(holding):
            if cell in parts:  # the last part that starts at or below the wanted size
                holding[k] = [p for p in parts[cell] if p.size_below <= wanted[k]][-1]
    cuts = []
    for place, c in zip(wanted, holding):
        after = place - c.size_below > c.size_below + c.size - place
        cuts.append(((c.number + after) << c.shift, c.rows_below + after * c.rows))
    return cuts


def into_shards(rows: DataFrame, shards: int, size: str, group: str, slack: float = SLACK) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0 without gaps).

    ``size`` names a column of positive whole numbers; the shards' sums of it
    differ by no more than ``slack`` of a shard or by the largest row. Rows with
    equal ``group`` values (null is a value like any other) are neighbours, in
    as few shards as their size allows. Repeated rows each get a slot of their
    own; an empty table stays empty, and with few rows some shards may be.

    The rows are written once to the shared folder first, so that all passes see
    the same keys; hand over the columns that the result needs and no others.
    """
    key, number, piece = (fresh_name(rows, name) for name in ("key", "row_number", "piece"))
    numbered = rows.withColumn(number, F.monotonically_increasing_id())
    stored = settled(numbered.withColumn(key, _sort_key(group, number)))

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = max(1, -(-tasks // shards))  # pieces of a shard
    cuts = find_cuts(stored.select(F.col(key).alias("key"), F.col(size).alias("size")), "size", shards * each, slack / each)
    keys, first_rows = [k for k, _ in cuts], [0] + [n for _, n in cuts]
    before_piece = [n - first_rows[p - p % each] for p, n in enumerate(first_rows)]

    dealt = stored.withColumn(piece, F.size(F.filter(F.lit(keys), lambda cut: cut <= F.col(key))) if keys else F.lit(0))
    place = F.row_number().over(Window.partitionBy(piece).orderBy(key, number)) - 1
    slot = F.element_at(F.lit(before_piece), F.col(piece) + 1) + place
    exchanged = dealt.repartitionById(shards * each, piece)
    return exchanged.select(*rows.columns, F.floor(F.col(piece) / each).cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`into_shards` as one folder of Parquet files for each shard."""
    sharded.write.partitionBy("shard").parquet(path)
