"""Chained-equation imputation with predictive mean matching over whole groups.

Every marker is regressed on all others. With linear equations all of these regressions follow from one
matrix of cross-products per group, so Spark sums that matrix over the group's rows, a gap counting
with its expectation given the row's other markers; a small solve gives the next equations, until they
settle. Each copy of the imputation then gets equations of its own from randomly weighted rows, draws the
gaps of a row, and predicts each of them from the rest of the row. The value comes from a donor: one of
the rows of the group whose marker was observed and has nearly the same prediction. Donors are found by
their place in the order of predictions, which takes sorts and joins on that place, never all pairs.

Only means and covariances (groups x markers squared) reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.exprs import keyed_uniform
from trialspark.operators.ranking import running_sum
from trialspark.session import checkpoint_root

# Tasks run NumPy code defined here; shipping this module's functions with the task (by value)
# means executors need only NumPy and PyArrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_DONORS = 5
MAX_PASSES = 20
#: Equations have settled when no scaled covariance moves by more than this.
TOLERANCE = 2e-3
#: Weight, in rows per marker, of the assumption that markers are unrelated; it matters in tiny groups only.
PRIOR_ROWS = 0.2
DONOR_RANGES = 64


def keyed_normals(keys: np.ndarray, stream: int, n: int) -> np.ndarray:
    """``n`` standard normal draws per key; they depend on the key, the stream and the place only."""
    with np.errstate(over="ignore"):
        h = keys.view(np.uint64)[:, None] + np.uint64(0x9E3779B97F4A7C15) * np.arange(stream * 2 * n + 1, (stream + 1) * 2 * n + 1, dtype=np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    u = ((h ^ (h >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2.0**53
    return np.sqrt(-2 * np.log1p(-u[:, :n])) * np.cos(2 * np.pi * u[:, n:])


def _patterns(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct sets of gaps among the rows, and the rows that have each."""
    gaps, which = np.unique(np.isnan(x), axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    for gap, rows in zip(gaps, np.split(order, np.cumsum(np.bincount(which.ravel(), minlength=len(gaps)))[:-1])):
        yield gap, rows


def expected_rows(x: np.ndarray, rows: np.ndarray, gap: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows with each gap at its expectation, and the covariance that the gaps keep around it."""
    filled, known = x[rows], ~gap
    if not gap.any():
        return filled, np.zeros((0, 0))
    lines = np.linalg.solve(cov[np.ix_(known, known)], cov[np.ix_(known, gap)])
    filled[:, gap] = mean[gap] + (filled[:, known] - mean[known]) @ lines
    return filled, cov[np.ix_(gap, gap)] - cov[np.ix_(gap, known)] @ lines


def expected_products(x: np.ndarray, weights: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """Expected cross-products of (1, x - mean), summed over the rows with each column of ``weights``."""
    p = len(mean)
    total = np.zeros((weights.shape[1], p + 1, p + 1))
    for gap, rows in _patterns(x):
        filled, rest = expected_rows(x, rows, gap, mean, cov)
        z = np.column_stack([np.ones(len(rows)), filled - mean])
        total += np.einsum("rc,ri,rj->cij", weights[rows], z, z, optimize=True)
        at = np.flatnonzero(gap) + 1
        total[:, at[:, None], at] += weights[rows].sum(0)[:, None, None] * rest
    return total


def equations(products: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance from cross-products around ``mean``; the covariance can always be solved."""
    n, p = products[0, 0], len(mean)
    shift = products[0, 1:] / max(n, 1e-9)
    prior = PRIOR_ROWS * p
    return mean + shift, (products[1:, 1:] - n * np.outer(shift, shift) + prior * np.eye(p)) / (n + prior)


def _by_group(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """(group, row positions, scaled-ready markers) of a batch with ``id, group, key, x``."""
    codes = batch.column(1).dictionary_encode()
    index, groups = codes.indices.to_numpy(zero_copy_only=False), codes.dictionary.to_pylist()
    index = np.where(np.isnan(index), len(groups), index).astype(int) if codes.null_count else index
    x = batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(batch), -1)
    for i, group in enumerate([*groups, None]):
        rows = np.flatnonzero(index == i)
        if len(rows):
            yield group, rows, x[rows]


def _summed(rows: DataFrame, models: dict, copies: int) -> dict:
    """Expected cross-products per group: plain ones, and one matrix per copy from randomly weighted rows."""
    shared = rows.sparkSession.sparkContext.broadcast(models)
    kind = rows.schema["group"].dataType.simpleString()
    schema = f"group {kind}, products binary"

    def table(totals: dict, like: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(totals), like), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["group", "products"])

    def products(batches):
        totals, like = {}, pa.string()
        for batch in batches:
            like = batch.column(1).type
            keys = batch.column(2).to_numpy()
            for group, at, x in _by_group(batch):
                centre, scale, mean, cov = shared.value[group]
                # squared normals in pairs are exponential: the weights of a Bayesian bootstrap
                weights = (keyed_normals(keys[at], 0, 2 * copies) ** 2).reshape(len(at), copies, 2).sum(2) / 2 if copies else np.ones((len(at), 1))
                totals[group] = totals.get(group, 0.0) + expected_products((x - centre) / scale, weights, mean, cov)
        if totals:
            yield table(totals, like)

    def add(batches):
        totals, like = {}, pa.string()
        for batch in batches:
            like = batch.column(0).type
            for group, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[group] = totals.get(group, 0.0) + np.frombuffer(part)
        if totals:
            yield table(totals, like)

    found = rows.mapInArrow(products, schema).repartition("group").mapInArrow(add, schema).collect()
    p = {g: len(m[0]) + 1 for g, m in models.items()}
    return {r.group: np.frombuffer(r.products).reshape(-1, p[r.group], p[r.group]) for r in found}


def fit_equations(rows: DataFrame, n_markers: int, copies: int) -> dict:
    """Per group: centre and scale of each marker, and (mean, covariance) pairs: the fitted one, then one per copy."""
    x = [F.get("x", F.lit(j)) for j in range(n_markers)]
    starts = rows.groupBy("group").agg(F.array(*map(F.avg, x)).alias("mean"), F.array(*map(F.stddev_pop, x)).alias("sd")).collect()
    models = {}
    for r in starts:
        centre = np.array([v or 0.0 for v in r["mean"]])
        scale = np.array([v if v and v > 1e-12 else 1.0 for v in r["sd"]])
        models[r["group"]] = (centre, scale, np.zeros(n_markers), np.eye(n_markers))
    for _ in range(MAX_PASSES):
        moved = 0.0
        for group, products in _summed(rows, models, 0).items():
            centre, scale, mean, cov = models[group]
            models[group] = (centre, scale, *equations(products[0], mean))
            moved = max(moved, np.abs(models[group][3] - cov).max())
        if moved < TOLERANCE:
            break
    drawn = _summed(rows, models, copies)
    return {g: (c, s, [(mean, cov), *(equations(t, mean) for t in drawn[g])]) for g, (c, s, mean, cov) in models.items()}


def _predictions(rows: DataFrame, models: dict, copies: int) -> DataFrame:
    """What the rest of its row says about each marker: ``id, group, marker, copy, at, value``.

    Observed markers have one line with copy 0 and their value; gaps have one line per copy.
    """
    shared = rows.sparkSession.sparkContext.broadcast(models)
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "group")}

    def run(batches):
        for batch in batches:
            keys = batch.column(2).to_numpy()
            for group, rows_, x in _by_group(batch):
                centre, scale, equations_ = shared.value[group]
                scaled, gaps = (x - centre) / scale, np.isnan(x)
                for copy, (mean, cov) in enumerate(equations_):
                    full = scaled.copy()
                    for gap, at in _patterns(scaled):
                        if gap.any():
                            filled, rest = expected_rows(scaled, at, gap, mean, cov)
                            noise = keyed_normals(keys[rows_[at]], copy + 1, len(mean))[:, : len(rest)]
                            filled[:, gap] += noise @ np.linalg.cholesky(rest + 1e-9 * np.eye(len(rest))).T
                            full[at] = filled
                    inverse = np.linalg.inv(cov)
                    predicted = full - (full - mean) @ inverse / np.diag(inverse)
                    row, marker = np.nonzero(gaps if copy else ~gaps)
                    of = pa.array(rows_[row])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(of), batch.column(1).take(of), pa.array(marker.astype(np.int32)),
                            pa.array(np.full(len(row), copy, np.int32)), pa.array(predicted[row, marker]), pa.array(x[row, marker], from_pandas=True),
                        ],
                        ["id", "group", "marker", "copy", "at", "value"],
                    )

    return rows.mapInArrow(run, f"id {kinds['id']}, group {kinds['group']}, marker int, copy int, at double, value double")


def matched_values(cells: DataFrame, seed: int) -> DataFrame:
    """Gives each gap the value of one of the five donors around its place in the order of predictions: ``id, marker, copy, value``."""
    keys = ["_group", "marker"]
    # a null group is a group too
    cells = cells.withColumn("_group", F.coalesce(F.concat(F.lit("g"), F.col("group").cast("string")), F.lit("")))
    ranked = running_sum(cells, keys, "at", (F.col("copy") == 0).cast("long"), ["copy", "id"], out="place", n_buckets=DONOR_RANGES).checkpoint()
    donors = ranked.where("copy = 0").select(*keys, "place", F.col("value").alias("given"))
    counts = F.broadcast(donors.groupBy(*keys).agg(F.count("*").alias("n")))
    first = F.greatest(F.lit(1), F.least(F.col("place") - N_DONORS // 2, F.col("n") - N_DONORS + 1))
    chosen = first + F.floor(keyed_uniform("donor", "id", "marker", "copy", seed=seed) * F.least("n", F.lit(N_DONORS)))
    gaps = ranked.where("copy > 0").join(counts, keys).select(*keys, "id", "copy", chosen.alias("place"))
    return gaps.join(donors, [*keys, "place"]).select("id", "marker", "copy", F.col("given").alias("value"))


def panel_fills(df: DataFrame, cols: list[str], group_col: str = "g", id_col: str = "ptid", copies: int = 1, seed: int = 42) -> DataFrame:
    """Values for the gaps of ``cols``, ``copies`` times: ``id, marker, copy, value``, with the marker's place in ``cols``.

    Every value was observed for the same marker and group. A marker that the group never observed gets
    none. Ids must be unique. Draws depend on the seed and the ids, not on partitions.
    """
    checkpoint_root(df.sparkSession)
    x = F.array(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols])
    rows = df.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), x.alias("x")).checkpoint()
    return matched_values(_predictions(rows, fit_equations(rows, len(cols), copies), copies), seed)


def impute_copies(df: DataFrame, cols: list[str], group_col: str = "g", id_col: str = "ptid", copies: int = 10, seed: int = 42) -> DataFrame:
    """Completes ``cols`` several times: one row per id, marker and copy (from 1): ``id_col, marker, copy, value, observed``.

    Observed values stand in every copy. Values stay null only where the group never observed the marker.
    """
    fills = panel_fills(df, cols, group_col, id_col, copies, seed).withColumnRenamed("id", id_col)
    cells = df.select(id_col, F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("marker", "own"))
    cells = cells.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    names = F.array(*map(F.lit, cols))
    return cells.join(fills, [id_col, "marker", "copy"], "left").select(
        id_col, F.get(names, "marker").alias("marker"), "copy", F.coalesce("own", "value").alias("value"), F.col("own").isNotNull().alias("observed")
    )


def impute_chained(df: DataFrame, cols: list[str], group_col: str = "g", id_col: str = "ptid", seed: int = 42) -> DataFrame:
    """Fills the gaps of ``cols`` once: ``id_col, group_col``, the columns, and a flag ``<col>_imputed`` for each.

    Observed values never change. A column without an observed value in the group stays null there.
    """
    fills = panel_fills(df, cols, group_col, id_col, 1, seed)
    wide = fills.groupBy(F.col("id").alias("_id")).pivot("marker", list(range(len(cols)))).agg(F.first("value"))
    done = df.join(wide, F.col(id_col) == F.col("_id"), "left")
    filled = [F.coalesce(F.col(c).cast("double"), F.col(str(i))).alias(c) for i, c in enumerate(cols)]
    flags = [(F.col(c).isNull() & F.col(str(i)).isNotNull()).alias(f"{c}_imputed") for i, c in enumerate(cols)]
    return done.select(id_col, group_col, *filled, *flags)
