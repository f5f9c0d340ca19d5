"""feeledger: multi-currency lesson revenue reporting on Spark.

The library loads lesson records from sheet exports and workbooks without
duplicating them, joins them to each student's fee and currency, converts
the sums with saved exchange-rate snapshots and builds daily, weekly and
monthly revenue reports.  Every operator is a DataFrame -> DataFrame
function; the named jobs in :mod:`feeledger.plans` wire them to tables.
"""

__all__ = ["session"]
