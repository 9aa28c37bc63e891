"""clinicflow: a Spark-native warehouse and analytics engine for hospital visit data.

The package is organised by role:

* ``sources``   - reading the warehouse tables, upload files and request logs; writing reports.
* ``functions`` - column-level transforms (text cleaning, dates, numbers, calendar, encryption).
* ``operators`` - DataFrame-to-DataFrame operations: filters, joins, reports, ingestion, quotas, model.
* ``plans``     - ready-made jobs ``(spark, root) -> DataFrame`` that load the tables under ``root``
                  and run one operator with its standard parameters.
* ``streaming`` - Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
