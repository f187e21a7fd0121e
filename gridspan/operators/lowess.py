"""Robust locally weighted linear smoothing (Cleveland, 1979) per series.

Each series (e.g. one connection's trailing year of daily energy, at most a
few hundred points) is gathered into arrays by one aggregate, then smoothed by
Spark's higher-order array functions.  All the arithmetic runs in the JVM, a
series is handled by one task, and any number of series run in parallel.

For each point x0 the k = max(2, floor(frac * n)) nearest points in x get
tricube weights (1 - (d/dmax)^3)^3, a weighted straight line is fitted and
evaluated at x0.  Each robustness pass multiplies the weights by the bisquare
(1 - u^2)^2 of u = min(1, |residual| / (6 * median |residual|)); a zero
median gives weight 1 to exact fits and 0 to the rest.  With fewer than two
non-zero weights the fitted value is the observation itself.

The whole computation is one expression.  Intermediate arrays (the sorted
points, each point's neighbourhood, the robustness weights of a pass) are
bound to lambda variables with ``transform(array(value), v -> ...)[0]`` so
they are evaluated once, not re-derived inside the inner loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per target i: the k nearest points of a sorted series lie within k-1 ranks.
_NEIGHBOURHOOD = """
transform(sequence(1, n), i ->
  transform(array(named_struct(
      'lo', greatest(1, i - k + 1),
      'hi', least(n, i + k - 1),
      'dmax', try_element_at(
                sort_array(transform(sequence(greatest(1, i - k + 1), least(n, i + k - 1)),
                                     j -> abs(d.xs[j - 1] - d.xs[i - 1]))),
                k))), b ->
    named_struct(
      'lo', b.lo,
      'hi', b.hi,
      'tw', transform(sequence(b.lo, b.hi), j ->
              CASE WHEN b.dmax IS NULL OR b.dmax <= 0D
                        OR abs(d.xs[j - 1] - d.xs[i - 1]) >= b.dmax THEN 0D
                   ELSE pow(1D - pow(abs(d.xs[j - 1] - d.xs[i - 1]) / b.dmax, 3), 3) END)))[0])
"""

# Tricube weight of neighbour j (computed once per point), times the
# robustness weight of the current pass.
_WEIGHT = "(nb[i - 1].tw[j - nb[i - 1].lo] * s.rw[j - 1])"

# Weighted straight line through the neighbourhood, evaluated at the target
# (x is centred on the target, so the fit at x0 is the intercept).
_FIT = """
transform(sequence(1, n), i -> aggregate(
  transform(sequence(nb[i - 1].lo, nb[i - 1].hi), j -> named_struct(
    'w', {weight}, 'cx', d.xs[j - 1] - d.xs[i - 1], 'y', d.ys[j - 1])),
  named_struct('sw', 0D, 'sx', 0D, 'sy', 0D, 'sxx', 0D, 'sxy', 0D, 'nz', 0),
  (a, p) -> named_struct(
    'sw',  a.sw  + p.w,
    'sx',  a.sx  + p.w * p.cx,
    'sy',  a.sy  + p.w * p.y,
    'sxx', a.sxx + p.w * p.cx * p.cx,
    'sxy', a.sxy + p.w * p.cx * p.y,
    'nz',  a.nz  + if(p.w > 0D, 1, 0)),
  a -> CASE
         WHEN a.nz < 2 THEN d.ys[i - 1]
         WHEN a.sxx / a.sw - (a.sx / a.sw) * (a.sx / a.sw) <= 1e-12 * (a.sxx / a.sw)
           THEN a.sy / a.sw
         ELSE a.sy / a.sw
              - ((a.sxy / a.sw - (a.sx / a.sw) * (a.sy / a.sw))
                 / (a.sxx / a.sw - (a.sx / a.sw) * (a.sx / a.sw))) * (a.sx / a.sw)
       END))
"""

# Bisquare robustness weights from the residuals of fit f.
_ROBUSTNESS = """
transform(array(sort_array(transform(zip_with(d.ys, f, (y, v) -> y - v), e -> abs(e)))), srt ->
  transform(array(CASE WHEN n % 2 = 1 THEN srt[(n + 1) div 2 - 1]
                       ELSE (srt[n div 2 - 1] + srt[n div 2]) / 2D END), med ->
    transform(zip_with(d.ys, f, (y, v) -> y - v), e -> CASE
      WHEN med = 0D THEN if(e = 0D, 1D, 0D)
      ELSE pow(1D - pow(least(1D, abs(e) / (6D * med)), 2), 2)
    END)
  )[0]
)[0]
"""

_LOWESS = """
transform(array(named_struct('xs', pts.x, 'ys', pts.y)), d ->
  transform(array({neighbourhood}), nb ->
    aggregate(
      sequence(0, {iterations}),
      named_struct('rw', array_repeat(1D, n), 'fit', array_repeat(0D, n)),
      (s, it) -> transform(array({fit}), f -> named_struct('rw', {robustness}, 'fit', f))[0],
      s -> s.fit)
  )[0]
)[0]
"""


def lowess(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    out: str = "trend",
    frac: float = 0.08,
    iterations: int = 3,
) -> DataFrame:
    """Add column ``out``: the robust LOWESS fit of ``y`` on ``x`` per ``keys``.

    ``x`` must be numeric (e.g. a day number) and unique within a series.
    Returns one row per input row with ``keys``, ``x``, ``y`` and ``out``.
    """
    keys = list(keys)
    gathered = df.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(x).cast("double").alias("x"), F.col(y).alias("y"), F.col(x).alias("x_orig")
                )
            )
        ).alias("pts")
    )
    expr = _LOWESS.format(
        neighbourhood=_NEIGHBOURHOOD,
        iterations=int(iterations),
        fit=_FIT.format(weight=_WEIGHT),
        robustness=_ROBUSTNESS,
    )
    # The smoothing is compute-heavy but its input is small in bytes; spread
    # the series over the configured shuffle width so adaptive execution does
    # not pack them into a single task.
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    smoothed = (
        gathered.repartition(width, *keys)
        .withColumn("n", F.size("pts"))
        .withColumn("k", F.greatest(F.lit(2), F.floor(F.lit(frac) * F.col("n")).cast("int")))
        .withColumn("fit", F.expr(expr))
    )
    return smoothed.select(
        *keys,
        F.inline(
            F.arrays_zip(
                F.col("pts.x_orig").alias(x), F.col("pts.y").alias(y), F.col("fit").alias(out)
            )
        ),
    )
