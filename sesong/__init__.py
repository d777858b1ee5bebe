"""sesong: retail sales seasonality analysis on Apache Spark.

The package turns point-of-sale export lines into a typed, translated sales
fact, joins it with a product dimension and a calendar, and reports each
product's in-season revenue share and seasonality class.  Every job is a
lazy Spark DataFrame plan built from built-in functions, so Catalyst prunes
columns, pushes filters into the Parquet scan and keeps the work inside
whole-stage code generation.

Layout:

* ``sesong.functions``  - Column -> Column helpers (parsing, dates, shares).
* ``sesong.sources``    - readers for the raw tables and the file sinks.
* ``sesong.operators``  - DataFrame -> DataFrame building blocks.
* ``sesong.plans``      - the named jobs, each a function of (spark, data_dir).
* ``sesong.streaming``  - Structured Streaming versions of the fact load.
"""

from sesong.config import CalendarSpec, Thresholds

__all__ = ["CalendarSpec", "Thresholds"]
__version__ = "0.1.0"
