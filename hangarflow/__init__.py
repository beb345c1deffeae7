"""Spark analytics for aircraft maintenance material planning.

Stock movements are attributed to maintenance visits, planned material is
reconciled against what was issued, reports are built per period, station and
aircraft type, and the parts count of future visits is forecast with a random
forest.  Every operator is a DataFrame transformation over whole tables.
"""

__version__ = "0.1.0"
