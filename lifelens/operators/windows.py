"""Window operators, sorts, top-k and scalable global ranking.

Per-key windows shuffle once on the key. Every pick uses a total order (the
caller's order plus tie-break columns) so results do not depend on input order.
Global ranks never use an unpartitioned window (which runs in one task):
`global_positions` numbers rows after a range partition, so the work spreads
over all tasks even when one value holds a third of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.files import checkpoint_root


def _keys(keys) -> list:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def _order(order) -> list[Column]:
    return order_columns(order)


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def parse_order(spec: str) -> tuple[str, bool, bool]:
    """'col [asc|desc] [nulls first|last]' -> (column, descending, nulls_last), Spark defaults."""
    parts = spec.split()
    desc = len(parts) > 1 and parts[1].lower() == "desc"
    nulls_last = desc
    if len(parts) >= 3 and parts[-2].lower() == "nulls":
        nulls_last = parts[-1].lower() == "last"
    return parts[0], desc, nulls_last


def order_columns(order) -> list[Column]:
    """Sort columns from string specs or Columns."""
    out = []
    for o in ([order] if isinstance(order, (str, Column)) else order):
        if isinstance(o, Column):
            out.append(o)
            continue
        name, desc, nulls_last = parse_order(o)
        c = F.col(name)
        if desc:
            out.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def _ascending_key(df: DataFrame, order) -> Column | None:
    """A struct that sorts ascending exactly as `order` does, or None when a descending text
    column (or a Column argument) makes that impossible."""
    if isinstance(order, (str, Column)):
        order = [order]
    types = dict(df.dtypes)
    fields = []
    for i, o in enumerate(order):
        if not isinstance(o, str):
            return None
        name, desc, nulls_last = parse_order(o)
        c, t = F.col(name), types[name]
        flag = c.isNull() if nulls_last else c.isNotNull()
        if not desc:
            value = c
        elif t.startswith(_NUMERIC):
            value = -(c.cast("decimal(38,10)") if t.startswith("decimal") else c.cast("double") if t in ("float", "double") else c.cast("bigint"))
        elif t == "date":
            value = -F.unix_date(c)
        elif t == "timestamp":
            value = -F.unix_micros(c)
        elif t == "timestamp_ntz":
            value = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
        elif t == "boolean":
            value = ~c
        else:
            return None
        fields += [flag.alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*fields)


def pick_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The first row per key under a total order (latest, earliest or best row).

    With an order given as text specs ('pol_eff_dt desc', 'pol_num') the pick is
    a `min_by` aggregate over an ascending struct key: Spark combines it on
    the map side, so a key holding a third of the rows is reduced before the
    shuffle instead of being sorted in one task. Orders it cannot express
    that way (descending text, Column objects) use a row_number window.
    """
    key = _ascending_key(df, order)
    if key is None:
        w = Window.partitionBy(*_keys(keys)).orderBy(*order_columns(order))
        return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.groupBy(*_keys(keys)).agg(F.min_by(row, key).alias("_row")).select("_row.*")


def first_by(df: DataFrame, order, columns: Sequence[str]) -> Column:
    """Aggregate column: struct of `columns` from the first row of the group under `order`.

    The same map-side `min_by` pick as `pick_per_key`, for use next to other
    measures in one `groupBy().agg(...)`, so a frame that feeds both totals
    and a pick is aggregated once. `order` must be text specs that
    `pick_per_key` can express without a window (no descending text column).
    """
    key = _ascending_key(df, order)
    if key is None:
        raise ValueError(f"order {order!r} cannot be expressed as an ascending struct key")
    return F.min_by(F.struct(*[F.col(f"`{c}`") for c in columns]), key)


def latest_with_ties(df: DataFrame, keys, order) -> DataFrame:
    """All rows that tie for first place per key (e.g. every row of the latest run).

    With text specs the best key value per group is a grouped min (combined on
    the map side) joined back to the rows; otherwise a rank window.
    """
    key = _ascending_key(df, order)
    k = _keys(keys)
    if key is None:
        w = Window.partitionBy(*k).orderBy(*_order(order))
        return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")
    keyed = df.withColumn("_ok", key)
    best = keyed.groupBy(*k).agg(F.min("_ok").alias("_best"))
    cond = [keyed[c].eqNullSafe(best[c]) for c in k] + [keyed["_ok"] == best["_best"]]
    return keyed.join(best, cond, "left_semi").drop("_ok")


def sequence_rank(df: DataFrame, keys, order, method: str = "row_number", name: str = "seq") -> DataFrame:
    """Purchase or cycle number per key: 'row_number', 'rank' or 'dense_rank'."""
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*_keys(keys)).orderBy(*_order(order))
    return df.withColumn(name, fn().over(w))


def neighbours(df: DataFrame, keys, order, cols: Sequence[str], prev: bool = True, nxt: bool = True, block: int = 100_000) -> DataFrame:
    """Previous and next values of cols within each key (prev_<col>, next_<col>).

    Rows are numbered once over the whole table by (keys, order) with `global_positions` and cut into
    blocks of `block` rows, so a key holding a third of the rows is spread over many tasks. Inside a
    block the neighbour is the row before or behind; only the rows at the edges of blocks are passed
    on to the next one. `order` must be a total order within each key.
    """
    k = _keys(keys)
    pos = global_positions(df, [*[F.col(c) for c in k], *_order(order)]).drop("_n")
    pos = pos.withColumn("_blk", F.floor((F.col("_pos") - 1) / block))
    seen = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(k)], *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    inside = Window.partitionBy("_blk").orderBy("_pos")
    out = pos
    for enabled, prefix, within, at_edge, step in ((prev, "prev_", F.lag(seen).over(inside), F.col("_pos") % block == 0, 1), (nxt, "next_", F.lead(seen).over(inside), (F.col("_pos") - 1) % block == 0, -1)):
        if not enabled:
            continue
        edges = pos.where(at_edge).select((F.col("_blk") + step).alias("_blk"), seen.alias("_edge"))
        out = out.withColumn("_near", within).join(edges, "_blk", "left").withColumn("_near", F.coalesce("_near", "_edge"))
        same = F.col("_near").isNotNull()
        for i, c in enumerate(k):
            same = same & F.col("_near")[f"k{i}"].eqNullSafe(F.col(c))
        out = out.withColumns({f"{prefix}{c}": F.when(same, F.col("_near")[f"c{i}"]) for i, c in enumerate(cols)}).drop("_near", "_edge")
    return out.drop("_pos", "_blk")


def first_last(df: DataFrame, keys, order: str, cols: Sequence[str], tie: str | None = None) -> DataFrame:
    """First and last observation of cols per key, one row per key (min_by / max_by, no frame pitfalls)."""
    ordering = F.struct(F.col(order), F.col(tie)) if tie else F.col(order)
    aggs = []
    for c in cols:
        aggs.append(F.min_by(c, ordering).alias(f"first_{c}"))
        aggs.append(F.max_by(c, ordering).alias(f"last_{c}"))
    return df.groupBy(*_keys(keys)).agg(*aggs)


def latest_and_previous(df: DataFrame, keys, order, cols: Sequence[str]) -> DataFrame:
    """Newest row per key (by `order`, newest last) with the prior row's cols beside it (prev_<col>).

    Both rows come from a skew-safe per-key numbering; the newest and the
    second-newest meet in a join that has one row per key on each side.
    """
    k = _keys(keys)
    desc = [o.desc() if isinstance(o, Column) else F.col(parse_order(o)[0]).desc() for o in ([order] if isinstance(order, (str, Column)) else order)]
    ranked = group_positions(df, k, desc, name="_rk")
    latest = ranked.where(F.col("_rk") == 1).drop("_rk")
    before = ranked.where(F.col("_rk") == 2).select(*[F.col(c).alias(f"_pk_{c}") for c in k], *[F.col(c).alias(f"prev_{c}") for c in cols])
    cond = [latest[c].eqNullSafe(before[f"_pk_{c}"]) for c in k]
    return latest.join(before, cond, "left").drop(*[f"_pk_{c}" for c in k])


def cap_per_group(df: DataFrame, keys, order, k: int, rank_col: str = "rank") -> tuple[DataFrame, DataFrame]:
    """Top k rows per group and the overflow, kept apart; both carry the rank."""
    ranked = group_positions(df, keys, order, name=rank_col)
    return ranked.where(F.col(rank_col) <= k), ranked.where(F.col(rank_col) > k)


def global_positions(df: DataFrame, order, partitions: int | None = None, name: str = "_pos") -> DataFrame:
    """1-based position of each row in a total order over the whole table.

    Rows are range-partitioned on the order (Spark samples the keys, so a hot
    value is split by the tie-break columns), sorted within each partition,
    and numbered locally with `monotonically_increasing_id` (which encodes the
    partition and the row index), then checkpointed. Per-partition counts form
    a table with one row per partition; its running sum gives each
    partition's offset.
    Adds `name` and `_n` (total rows).
    """
    cols = _order(order)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
    # The numbered rows are written once to the checkpoint directory: partition
    # counts and positions then read the same rows, and a lost executor's
    # partitions are re-read rather than re-sampled into different ranges.
    checkpoint_root(spark)
    tagged = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_id", 33)).withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_n"),
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_id", "_part", "_local", "_offset")


def percent_rank_global(df: DataFrame, value: str, descending: bool = True, tie: Sequence[str] = (), name: str = "pr") -> DataFrame:
    """Percent rank (rank - 1) / (n - 1) of value over the whole table; 0 when n = 1; ties share a rank.

    The rank of a value is the position of its first row, taken with a
    grouped min over positions (partial aggregation absorbs hot values).
    """
    v = F.col(value).desc() if descending else F.col(value).asc()
    pos = global_positions(df, [v, *[F.col(t) for t in tie]])
    first = pos.groupBy(value).agg(F.min("_pos").alias("_rank"))
    out = pos.join(first, value, "left")
    pr = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (F.col("_n") - 1))
    return out.withColumn(name, pr).drop("_pos", "_rank", "_n")


def percentile_buckets(df: DataFrame, value: str, step: float = 0.05, descending: bool = True, tie: Sequence[str] = (), name: str = "bucket") -> DataFrame:
    """Bucket = number of thresholds 0, step, 2*step ... below 1 that are <= the percent rank."""
    thresholds = [round(k * step, 10) for k in range(int(round(1 / step)))]
    pr = percent_rank_global(df, value, descending, tie, name="_pr")
    bucket = sum((F.col("_pr") >= F.lit(t)).cast("int") for t in thresholds)
    return pr.withColumn(name, bucket.cast("int")).drop("_pr")


def ntile_groups(df: DataFrame, order, n: int, name: str = "tile") -> DataFrame:
    """Equal-count tiles over the whole table; the first (rows mod n) tiles get one extra row."""
    pos = global_positions(df, order)
    q = F.floor(F.col("_n") / n)
    rem = F.col("_n") - q * n
    big = (q + 1) * rem
    tile = F.when(F.col("_pos") <= big, F.floor((F.col("_pos") - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((F.col("_pos") - 1 - big) / q) + 1
    )
    return pos.withColumn(name, tile.cast("int")).drop("_n")


def group_positions(df: DataFrame, keys, order, name: str = "rank") -> DataFrame:
    """1-based row number within each group under a total order, safe for hot groups.

    Instead of a window partitioned by the group (one task per group), rows
    are numbered globally by (group, order) with `global_positions`, which
    range-partitions and so splits a group holding a third of the rows over
    many tasks; each group's first position comes from a grouped min.
    """
    k = _keys(keys)
    pos = global_positions(df, [*[F.col(c) for c in k], *_order(order)])
    first = pos.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(k)]).agg(F.min("_pos").alias("_first"))
    same = F.lit(True)
    for i, c in enumerate(k):  # rows without a key are a group too
        same = same & F.col(c).eqNullSafe(F.col(f"_k{i}"))
    out = pos.join(first, same)
    return out.withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int")).drop("_pos", "_first", "_n", *[f"_k{i}" for i in range(len(k))])


def fill_nearest(df: DataFrame, keys, order, col: str, direction="next", name=None, block: int = 1_000_000) -> DataFrame:
    """For each row, the nearest non-NULL `col` at or after it ('next') or at or before it ('prev')
    within the same key, under a total order.

    Rows get global positions (range-partitioned, so no key is one task) and
    are cut into blocks of `block` consecutive positions. Inside a block a
    window finds the nearest value; a row whose block has none takes the
    value carried from the nearest later (or earlier) block, computed on a
    table with one row per block. A value counts only if it belongs to the
    same key. `direction` may list both directions (with one name each);
    they then share one ranking of the rows.
    """
    k = _keys(keys)
    directions = [direction] if isinstance(direction, str) else list(direction)
    names = [name] if name is None or isinstance(name, str) else list(name)
    names = [n or f"{d}_{col}" for d, n in zip(directions, names)]
    pos = global_positions(df, [*[F.col(c) for c in k], *_order(order)]).drop("_n")
    pos = pos.withColumn("_blk", F.floor((F.col("_pos") - 1) / block))
    found = F.when(F.col(col).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(col).alias("v"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(k)]))
    pos = pos.withColumn("_found", found)
    for d, out_name in zip(directions, names):
        # Both directions use a running frame (start of the block up to the
        # current row), which Spark updates row by row; a frame reaching to the
        # end of the block would be re-evaluated for every row.
        if d == "next":
            w = Window.partitionBy("_blk").orderBy(F.col("_pos").desc())
            edge = F.min_by("_found", F.when(F.col("_found").isNotNull(), F.col("_pos")))
            carry_frame = Window.orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
        else:
            w = Window.partitionBy("_blk").orderBy("_pos")
            edge = F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col("_pos")))
            carry_frame = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        local = F.last("_found", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        pos = pos.withColumn("_local", local)
        per_block = pos.groupBy("_blk").agg(edge.alias("_edge"))
        per_block = per_block.withColumn("_carry", F.last("_edge", ignorenulls=True).over(carry_frame)).select("_blk", "_carry")
        pos = pos.join(per_block, "_blk", "left")
        hit = F.coalesce(F.col("_local"), F.col("_carry"))
        same_key = F.lit(True)
        for i, c in enumerate(k):
            same_key = same_key & hit[f"k{i}"].eqNullSafe(F.col(c))
        pos = pos.withColumn(out_name, F.when(same_key, hit["v"])).drop("_local", "_carry")
    return pos.drop("_pos", "_blk", "_found")
