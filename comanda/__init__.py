"""comanda: restaurant point-of-sale analytics on Spark.

Credits whole checks to sales partners, measures add-on mix, category shares,
daily cross-tabs, weekday profiles and target attainment, and ingests the raw
sales feed into a versioned check-line table.  Every operator is a plain
function over DataFrames or Columns, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
