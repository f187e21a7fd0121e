"""gridspan: half-hourly electricity analytics on Spark DataFrames.

Raw meter reads, spot prices, tariffs, solar yields, weather reports and grid
generation become typical load patterns, bill and carbon projections, solar
savings, battery and contract-for-difference back-tests, and grid fuel-mix and
emission reports.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans it and any number of meters,
sites, nodes and scenarios run in one job.
"""

__version__ = "0.1.0"
