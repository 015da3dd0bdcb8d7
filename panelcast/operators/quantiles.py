"""Exact grouped medians that stay bounded in memory when one group is huge.

Spark's exact ``median`` keeps every distinct value of a group in one buffer,
so a department or store holding a third of all rows, or the global group,
would need its whole column in one task. Here the exact median is found in
two passes instead:

1. values are dealt to narrow steps of a logarithmic scale and counted where they
   are read; the counts tell which step holds the median ranks of each group;
2. the distinct values inside that step alone are counted and put in order, and the
   median is read off their cumulative counts.

Both passes are plain counts, which collapse before the shuffle. The result equals the
interpolated median (the mean of the two middle values for an even count).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import stored

#: Steps for each factor e of the values.
DEFAULT_ACCURACY = 100
#: Rows that a task counts together, and the most codes that it counts without sorting them.
ROWS_AT_ONCE = 50_000
MOST_CODES = 1_000_000


def _middle_ranks() -> tuple[Column, Column]:
    return F.floor((F.col("rows") + 1) / 2), F.ceil((F.col("rows") + 1) / 2)


def _middle_steps(steps: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """The steps that hold the middle values of each group, from counts ``_c`` by ``_step``: ``rows``, ``_from``, ``_to`` and the rows ``_below`` them."""
    group = Window.partitionBy(*keys)
    lower, upper = _middle_ranks()
    steps = steps.withColumns({"_upto": F.sum("_c").over(group.orderBy("_step")), "rows": F.sum("_c").over(group)})
    # The two middle values may lie in two steps, with no value between them.
    return steps.filter((F.col("_upto") >= lower) & (F.col("_upto") - F.col("_c") < upper)).groupBy(*keys, "rows", *more).agg(
        F.min("_step").alias("_from"), F.max("_step").alias("_to"), F.min(F.col("_upto") - F.col("_c")).alias("_below"))


def _middle_values(values: DataFrame, keys: list[str], alias: str) -> DataFrame:
    """The median of each group, read off the counts ``_c`` of the values ``_v`` inside its middle steps."""
    lower, upper = _middle_ranks()
    seen = values.withColumn("_upto", F.col("_below") + F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v")))
    first = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_v")))
    return seen.groupBy(*keys).agg(((first(lower) + first(upper)) / 2).alias(alias))


def exact_median_by(df: DataFrame, keys: list[str], value: str, alias: str = "median",
                    accuracy: int = DEFAULT_ACCURACY, kinds: list[str] | None = None,
                    groups: Column | None = None) -> DataFrame:
    """keys, ``rows``, ``mean``, ``alias``: count, mean and exact median of ``value`` per group, nulls skipped.

    Meant for few groups of any size, such as departments or the whole table: rows are
    counted where they are read, and no group's rows meet in one task. Groups of bounded
    size, such as series, are better served by Spark's ``median``.

    Rows that count in several groups need not be repeated: ``kinds`` then names columns
    that decide the groups of a row, and ``groups`` is an array of structs of the ``keys``,
    written against these columns. Rows are counted by kind, and only the counts are repeated.

    Key columns must not be null (they are joined on). Groups whose values
    are all null give no row.
    """
    kinds = keys if kinds is None else kinds
    v = F.col("_v")
    step = F.when(F.isnan(v), F.lit(2 ** 63 - 1)).otherwise(F.floor(F.signum(v) * F.log1p(F.abs(v)) * accuracy))
    data = df.select(*kinds, F.col(value).cast("double").alias("_v")).filter(v.isNotNull()).withColumn("_step", step)

    def by_group(counts: DataFrame, *columns: str) -> DataFrame:
        return counts if groups is None else counts.select(*columns, F.inline(groups))

    counts = stored(data.groupBy(*kinds, "_step").agg(F.count("*").alias("_c"), F.sum("_v").alias("_sum")), "median-steps")
    steps = by_group(counts, "_step", "_c", "_sum").groupBy(*keys, "_step").agg(F.sum("_c").alias("_c"), F.sum("_sum").alias("_sum"))
    steps = steps.withColumn("mean", F.sum("_sum").over(Window.partitionBy(*keys)) / F.sum("_c").over(Window.partitionBy(*keys)))
    middle = stored(_middle_steps(steps, keys, "mean"), "median-brackets")

    def in_middle(rows: DataFrame) -> DataFrame:
        near = F.broadcast(middle.drop("mean"))
        return (rows.join(near, keys) if keys else rows.crossJoin(near)).filter(F.col("_step").between(F.col("_from"), F.col("_to")))

    wanted = in_middle(by_group(counts.withColumn("_kind", F.struct(*kinds, "_step")), "_kind", "_step")).select("_kind.*").distinct()
    values = data.join(F.broadcast(wanted), [*kinds, "_step"]).groupBy(*kinds, "_step", "_v").agg(F.count("*").alias("_c"))
    values = in_middle(by_group(values, "_step", "_v", "_c")).groupBy(*keys, "rows", "_below", "_v").agg(F.sum("_c").alias("_c"))
    medians = _middle_values(values, keys, alias)
    table = middle.select(*keys, "rows", "mean")
    return table.join(medians, keys, "left") if keys else table.crossJoin(medians)


def _steps_of(values: np.ndarray) -> np.ndarray:
    """The step of each value on a scale whose steps are less than 1 % wide, in the order of the values; NaN comes last."""
    with np.errstate(over="ignore"):
        bits = values.astype(np.float32).view(np.int32)
    bits = np.where(np.isnan(values), np.int32(0x7FC00000), bits)
    return (bits ^ ((bits >> 31) & 0x7FFFFFFF)) >> 16


def _count_codes(codes: np.ndarray, size: int, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes below ``size`` and the number (or total weight) of each."""
    found, place = np.unique(codes, return_inverse=True) if size > MOST_CODES else (np.arange(size), codes)
    counts = np.bincount(place, weights, len(found))
    there = np.flatnonzero(counts)
    return found[there], counts[there].astype(np.int64)


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches put together to tables of about ``ROWS_AT_ONCE`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _column_counts(df: DataFrame, columns: list[str], keys: list[str], count: str | None, brackets: dict[tuple, np.ndarray] | None = None) -> DataFrame:
    """keys, ``_col`` (a place in ``columns``), ``_step`` or ``_v``, and ``_c``: how often each step occurs or, with ``brackets``, each value in them.

    ``brackets`` has the first and the last step of every column for each combination of ``keys``.
    """
    name = "_step" if brackets is None else "_v"
    names = [f"_c{i}" for i in range(len(columns))]
    narrow = df.select(*keys, *[F.col(c).cast("double").alias(n) for c, n in zip(columns, names)], *([F.col(count).alias("_n")] if count else []))
    schema = T.StructType([*df.select(*keys).schema.fields, T.StructField("_col", T.IntegerType()),
                           T.StructField(name, T.IntegerType() if brackets is None else T.DoubleType()), T.StructField("_c", T.LongType())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches):
            code = np.zeros(table.num_rows, np.int64)
            for key in keys:
                coded = table[key].combine_chunks().dictionary_encode()
                code = code * len(coded.dictionary) + coded.indices.to_numpy()
            _, first, group = np.unique(code, return_index=True, return_inverse=True) if keys else (None, np.zeros(1, np.int64), code)
            groups = table.select(keys).take(pa.array(first))
            if brackets is not None:
                limits = np.stack([brackets[tuple(row.values())] for row in groups.to_pylist()] if keys else [brackets[()]])
            number = table["_n"].to_numpy() if count else None
            for place, column in enumerate(names):
                values = table[column].combine_chunks()
                rows = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False)) if values.null_count else slice(None)
                values, of, weights = values.drop_null().to_numpy(), group[rows], None if number is None else number[rows]
                if not len(values):
                    continue
                step = _steps_of(values)
                if brackets is None:
                    least = int(step.min())
                    code, width = step - least, int(step.max()) - least + 1
                else:
                    near = np.flatnonzero((step >= limits[of, place, 0]) & (step <= limits[of, place, 1]))
                    coded = pa.array(values[near]).dictionary_encode()
                    of, weights = of[near], None if weights is None else weights[near]
                    code, width = coded.indices.to_numpy(), len(coded.dictionary)
                found, total = _count_codes(of * width + code, len(first) * width, weights)
                if not len(found):
                    continue
                what = pa.array((found % width + least).astype(np.int32)) if brackets is None else coded.dictionary.take(pa.array(found % width))
                whose = [groups[key].take(pa.array(found // width)).combine_chunks() for key in keys]
                yield pa.record_batch([*whose, pa.array(np.full(len(found), place, np.int32)), what, pa.array(total)], names=schema.names)

    return narrow.mapInArrow(counts, schema).groupBy(*keys, "_col", name).agg(F.sum("_c").alias("_c"))


def exact_median_columns(df: DataFrame, columns: list[str], keys: list[str] | None = None, count: str | None = None) -> DataFrame:
    """Exact medians of several columns per group (all rows when ``keys`` is empty): keys, ``<col>``.

    ``count`` names a column that says how often a row counts. Tasks count the values of
    their rows column by column, so one two-pass computation serves all columns and no row is
    repeated for each of them. The groups are few: one bracket for each and column is known to every task.
    """
    keys = list(keys or [])
    by = [*keys, "_col"]
    # A column without values has an empty bracket.
    brackets = defaultdict(partial(np.tile, [0, -1], (len(columns), 1)))
    middle = stored(_middle_steps(_column_counts(df, columns, keys, count), by), "median-brackets")
    for row in middle.collect():
        brackets[tuple(row[k] for k in keys)][row["_col"]] = row["_from"], row["_to"]
    values = _column_counts(df, columns, keys, count, brackets)
    med = _middle_values(values.join(F.broadcast(middle), by), by, "_m")
    wide = med.groupBy(*keys).agg(*[F.max(F.when(F.col("_col") == i, F.col("_m"))).alias(c) for i, c in enumerate(columns)])
    if keys:
        return wide
    # Exactly one row, even when every column is empty.
    return df.sparkSession.range(1).join(wide, F.lit(True), "left").drop("id")


def exact_quantiles(df: DataFrame, columns: list[str], quantiles: tuple[float, ...]) -> DataFrame:
    """Exact interpolated quantiles of whole columns, nulls skipped: column, quantile, value.

    The distinct values with their counts are dealt to ranges, so they are sorted across
    all tasks. The counts of each range, one row each, tell which range holds the wanted
    ranks; only those few ranges are then read in order.
    """
    spark = df.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.inline(pairs)).filter("value IS NOT NULL").groupBy("column", "value").agg(F.count("*").alias("n"))
    sorted_counts = stored(counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()), "value-counts")
    ranges = Window.partitionBy("column").orderBy("range")
    totals = sorted_counts.groupBy("column", "range").agg(F.sum("n").alias("rows")).withColumns({
        "upto": F.sum("rows").over(ranges), "total": F.sum("rows").over(Window.partitionBy("column"))})
    place = (F.col("total") - 1) * F.col("quantile")
    wanted = spark.createDataFrame([(float(q),) for q in quantiles], "quantile double")
    wanted = (totals.join(F.broadcast(wanted), F.lit(True))
              .select("*", F.explode(F.array_distinct(F.array(F.floor(place), F.ceil(place)))).alias("rank"), (place - F.floor(place)).alias("part"))
              .filter("rank < upto AND rank >= upto - rows")
              .select("column", "range", "quantile", "rank", "part", (F.col("rank") - F.col("upto") + F.col("rows")).alias("offset")))
    in_range = Window.partitionBy("column", "range").orderBy("value")
    read = (sorted_counts.join(F.broadcast(wanted.select("column", "range").distinct()), ["column", "range"])
            .withColumn("seen", F.sum("n").over(in_range)))
    hits = read.join(F.broadcast(wanted), ["column", "range"]).filter("offset < seen AND offset >= seen - n")
    return hits.groupBy("column", "quantile").agg(
        (F.min_by("value", "rank") * (1 - F.first("part")) + F.max_by("value", "rank") * F.first("part")).alias("value"))
