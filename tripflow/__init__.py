"""tripflow: monthly analytics over city trip records, built on Spark DataFrames.

Subpackages:

* :mod:`tripflow.functions` - column expressions (exact rounding, time, geo, labels)
* :mod:`tripflow.sources` - declared schemas, readers and writers
* :mod:`tripflow.operators` - cleaning, features, lookups, reports, warehouse and insight operators
* :mod:`tripflow.plans` - monthly jobs, the scheduled run and ready-made queries over a data folder
* :mod:`tripflow.streaming` - the incremental hourly report over arriving trip files
"""

__version__ = "0.1.0"
