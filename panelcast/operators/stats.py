"""Hierarchical statistics of the target: by series, store, department and overall.

The rows of a store meet once, and its own statistics and those of its series are
read from them in sorted order. Medians are exact by default and interpolate (an
even count averages the two middle values). Those of departments and of the whole
table are computed in two bounded passes (``panelcast.operators.quantiles``), so a
department that holds a large share of the rows never has to fit in one buffer. ``median='approx'`` takes ``percentile_approx`` with a stated rank
error in a single cube aggregation instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.quantiles import exact_median_by
from panelcast.session import stored
from panelcast.spec import DEFAULT_SPEC, PanelSpec

LEVELS = ("store_dept", "store", "dept", "global")


def _level_name(store_grouped: Column, dept_grouped: Column) -> Column:
    return (F.when(~store_grouped & ~dept_grouped, "store_dept")
            .when(~store_grouped, "store").when(~dept_grouped, "dept").otherwise("global"))


def _grouped(df: DataFrame, by: tuple[str, ...], spec: PanelSpec):
    store, dept = spec.store, spec.dept
    if not by:
        return df.cube(store, dept)
    sets = [[*by, store, dept], [*by, store], [*by, dept], list(by)]
    return df.groupingSets(sets, *by, store, dept)


def hierarchical_stats(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                       by: tuple[str, ...] = (), median: str = "exact",
                       relative_error: float = 0.001, member_of: Column | None = None) -> DataFrame:
    """One row per group at four levels: level, [by], Store, Dept, rows, mean, median.

    ``by`` adds grouping columns kept at every level (a fold number, say). A row that counts
    in several such groups need not be repeated in ``history``: ``member_of`` is then an
    array of their values, for the one column in ``by``.
    ``median='approx'`` takes ``percentile_approx`` with accuracy 1/relative_error.
    """
    y = F.col(spec.target)
    if median == "exact":
        return _exact_hierarchical_stats(history, spec, by, member_of)
    if member_of is not None:
        history = history.withColumn(by[0], F.explode(member_of))
    med = F.percentile_approx(y, 0.5, int(round(1.0 / relative_error)))
    agg = _grouped(history, by, spec).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(y).alias("mean"), med.cast("double").alias("median"),
        F.grouping(spec.store).alias("_gs"), F.grouping(spec.dept).alias("_gd"))
    return agg.select(
        _level_name(F.col("_gs") == 1, F.col("_gd") == 1).alias("level"),
        *by, spec.store, spec.dept,
        F.col("rows").cast("bigint").alias("rows"), "mean", "median")


def _count_mean_median(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each distinct group, in order: its number, and the count, mean and median of its values."""
    total = np.bincount(group, value)
    order = np.lexsort((value, group))
    group, value = group[order], value[order]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    n = np.diff(np.append(starts, len(group)))
    return group[starts], n, total[group[starts]] / n, (value[starts + (n - 1) // 2] + value[starts + n // 2]) / 2


def _store_levels(history: DataFrame, spec: PanelSpec, by: tuple[str, ...], member_of: Column | None) -> DataFrame:
    """The statistics of series and stores; the rows of a store, whose number is bounded, meet once for both levels and all groups."""
    types = {f.name: f.dataType for f in history.schema.fields}
    member = F.array(F.lit(0)) if member_of is None else member_of
    listed = member_of is not None
    keys = [spec.store] if listed else [*by, spec.store]
    rows = history.select(*keys, F.col(spec.dept).alias("_dept"), F.col(spec.target).cast("double").alias("_y"), member.alias("_in")).filter(F.size("_in") > 0)
    if listed:
        types[by[0]] = rows.schema["_in"].dataType.elementType
    schema = T.StructType([T.StructField("level", T.StringType()), *[T.StructField(c, types[c]) for c in (*by, spec.store, spec.dept)],
                           T.StructField("rows", T.LongType()), T.StructField("mean", T.DoubleType()), T.StructField("median", T.DoubleType())])

    def summarise(key: tuple, table: pa.Table) -> pa.Table:
        groups = table["_in"].combine_chunks()
        row = pc.list_parent_indices(groups).to_numpy()
        groups = groups.flatten().dictionary_encode()
        depts = table["_dept"].combine_chunks().dictionary_encode(null_encoding="encode")
        value, group = table["_y"].to_numpy()[row], groups.indices.to_numpy().astype(np.int64)
        count = max(len(depts.dictionary), 1)
        parts = []
        for level, code in (("store_dept", group * count + depts.indices.to_numpy()[row]), ("store", group * count)):
            found, n, mean, median = _count_mean_median(code, value)
            columns = {name: pa.array([k.as_py()] * len(found), k.type) for name, k in zip(keys, key)}
            if listed:
                columns[by[0]] = groups.dictionary.take(pa.array(found // count))
            columns[spec.dept] = depts.dictionary.take(pa.array(found % count)) if level == "store_dept" else pa.nulls(len(found), depts.dictionary.type)
            columns |= {"level": pa.array([level] * len(found)), "rows": pa.array(n), "mean": pa.array(mean), "median": pa.array(median)}
            parts.append(pa.table({name: columns[name] for name in schema.names}))
        return pa.concat_tables(parts)

    return rows.groupBy(*keys).applyInArrow(summarise, schema)


def _exact_hierarchical_stats(history: DataFrame, spec: PanelSpec, by: tuple[str, ...],
                              member_of: Column | None = None) -> DataFrame:
    """Series and stores have bounded numbers of rows and are sorted where a store's rows
    meet. For departments and the whole table, rows are counted once by department and
    group for the two-pass median, and the counts go to both levels under
    non-null keys (0 where a level ignores a key); the unused key becomes null again at the end."""
    history = history.filter(F.col(spec.target).isNotNull())
    small = _store_levels(history, spec, by, member_of)
    kinds = [*by, "_dept"] if member_of is None else ["_in", "_dept"]
    rows = history.select(*(by if member_of is None else [member_of.alias("_in")]), F.col(spec.dept).alias("_dept"), F.col(spec.target).alias("_y"))

    def levels(*members: Column) -> Column:
        return F.array(F.struct(*members, F.lit("dept").alias("level"), F.col("_dept").alias("_d")),
                       F.struct(*members, F.lit("global").alias("level"), F.lit(0).cast("int").alias("_d")))

    groups = levels(*map(F.col, by)) if member_of is None else F.flatten(F.transform("_in", lambda m: levels(m.alias(by[0]))))
    out = exact_median_by(rows, [*by, "level", "_d"], "_y", "median", kinds=kinds, groups=groups)
    return small.unionByName(out.select(
        "level", *by,
        F.lit(None).cast(history.schema[spec.store].dataType).alias(spec.store),
        F.when(F.col("level") == "dept", F.col("_d")).alias(spec.dept),
        "rows", "mean", "median"))


def attach_levels(df: DataFrame, stats: DataFrame, columns: dict[str, tuple[str, str]],
                  spec: PanelSpec = DEFAULT_SPEC, by: tuple[str, ...] = ()) -> DataFrame:
    """Left-join statistics of each level onto ``df``.

    ``columns`` maps an output name to (level, statistic). Department and
    global tables are tiny (department codes form a short fixed list) and are
    broadcast; series and store tables grow with the data and are left to
    the planner, which broadcasts them only when their measured size allows. That of the
    stores is stored by itself, so that its size is known before the rows of ``df`` move.
    """
    out = df
    by_level: dict[str, list[tuple[str, str]]] = {}
    for name, (level, stat) in columns.items():
        by_level.setdefault(level, []).append((name, stat))
    keys = {"store_dept": [spec.store, spec.dept], "store": [spec.store], "dept": [spec.dept], "global": []}
    for level, items in by_level.items():
        table = stats.filter(F.col("level") == level).select(
            *by, *keys[level], *[F.col(stat).alias(name) for name, stat in items])
        on = [*by, *keys[level]]
        if level in ("dept", "global"):
            table = F.broadcast(table)
        elif level == "store":
            table = stored(table, "store-statistics")
        out = out.join(table, on, "left") if on else out.crossJoin(table)
    return out


AGGREGATE_FEATURES = {
    "store_dept_mean": ("store_dept", "mean"), "store_dept_median": ("store_dept", "median"),
    "store_mean": ("store", "mean"), "store_median": ("store", "median"),
    "dept_mean": ("dept", "mean"), "dept_median": ("dept", "median"),
    "global_mean": ("global", "mean"), "global_median": ("global", "median"),
}


def aggregate_lookup(requests: DataFrame, stats: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The eight series, store, department and global means and medians per request row."""
    return attach_levels(requests, stats, AGGREGATE_FEATURES, spec, spec.groups)


def approx_quartiles(history: DataFrame, group: str, spec: PanelSpec = DEFAULT_SPEC,
                     relative_error: float = 0.001) -> DataFrame:
    """rows and approximate q25, q50, q75 of the target per group."""
    acc = int(round(1.0 / relative_error))
    q = F.percentile_approx(F.col(spec.target), [0.25, 0.5, 0.75], acc)
    return (history.groupBy(group)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q"))
            .select(group, "rows", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))
