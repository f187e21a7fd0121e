"""Trading periods: half-hours of a trading day numbered from 1.

A day normally has 48 periods.  Daylight saving makes the first Sunday of April
50 periods long and the last Sunday of September 46.  Feeds spell a period as a
clock label (``H:MM`` or ``HH:MM``, minutes 00 or 30) or as ``TPnn``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspan.functions._util import as_col

CLOCK_LABEL = r"^([0-9]{1,2}):(00|30)$"
TP_LABEL = r"^TP([0-9]{1,3})$"
# Prefixed column names of wide feeds: TP7, tp7, c_int7, etp7, eTP7.
COLUMN_SUFFIX = r"^(?:[A-Za-z_]*?)([0-9]+)$"


def parse_period(label) -> Column:
    """Integer period of a label, or null when the label does not parse.

    ``H:MM`` / ``HH:MM`` gives ``2*H + M/30 + 1``; ``TPnn`` gives ``nn``.
    """
    s = as_col(label)
    hours = F.regexp_extract(s, CLOCK_LABEL, 1)
    minutes = F.regexp_extract(s, CLOCK_LABEL, 2)
    tp = F.regexp_extract(s, TP_LABEL, 1)
    return (
        F.when(s.rlike(CLOCK_LABEL), hours.cast("int") * 2 + minutes.cast("int") / 30 + 1)
        .when(s.rlike(TP_LABEL), tp.cast("int"))
        .cast("int")
    )


def period_from_column_name(name: str) -> int:
    """Period number in a wide column name such as ``tp12`` or ``c_int12``."""
    digits = "".join(ch for ch in name if ch.isdigit())
    return int(digits)


def periods_in_day(date) -> Column:
    """Number of trading periods of a date: 50, 46 or 48."""
    d = as_col(date)
    sunday = F.dayofweek(d) == 1
    return (
        F.when((F.month(d) == 4) & sunday & (F.dayofmonth(d) <= 7), F.lit(50))
        .when((F.month(d) == 9) & sunday & (F.dayofmonth(d) >= 24), F.lit(46))
        .otherwise(F.lit(48))
    )


def valid_period(period, date) -> Column:
    """True when ``period`` exists on ``date``."""
    p = as_col(period)
    return p.isNotNull() & (p >= 1) & (p <= periods_in_day(date))


def period_label(period) -> Column:
    """1 -> ``00:00`` ... 48 -> ``23:30``; later periods are ``TP49``, ``TP50``."""
    p = as_col(period)
    minutes = (p - 1) * 30
    return F.when(
        p <= 48,
        F.format_string("%02d:%02d", (minutes / 60).cast("int"), minutes % 60),
    ).otherwise(F.format_string("TP%d", p))


def period_code(period) -> Column:
    """``TP01`` ... ``TP50``."""
    return F.format_string("TP%02d", as_col(period))


def period_label_table(spark):
    """Every spelling a period label may take, with its period, built from the rules.

    Clock labels have a one- or two-digit hour and minutes 00 or 30 (220
    spellings); ``TP`` labels have one to three digits (1,110 spellings).  The
    table is fixed in size, so joining it by broadcast replaces per-row regular
    expressions with one hash lookup.
    """
    rows = []
    for width in (1, 2):
        for hour in range(10**width):
            h = str(hour).zfill(width)
            rows.append((f"{h}:00", 2 * hour + 1))
            rows.append((f"{h}:30", 2 * hour + 2))
    for width in (1, 2, 3):
        for n in range(10**width):
            rows.append(("TP" + str(n).zfill(width), n))
    return spark.createDataFrame(rows, "_label string, _period int")


def with_period(df, label: str = "trading_period", out: str = "period"):
    """Add integer column ``out`` parsed from ``label`` (null when it does not parse).

    Same result as ``parse_period`` but through a broadcast hash join on the
    bounded table of label spellings, which is far cheaper per row than
    regular expressions on large feeds.
    """
    table = F.broadcast(period_label_table(df.sparkSession))
    joined = df.join(table, df[label] == table["_label"], "left")
    return joined.withColumnRenamed("_period", out).drop("_label")
