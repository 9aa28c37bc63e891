"""Ready-made jobs: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the warehouse inputs as ``<table>.parquet``. Each job loads the
tables it needs and runs one operator with its standard parameters. Modules also hold, as
``*_SQL`` constants, plain SQL statements of the same results over tables registered under
their input names; the test suite runs them in DuckDB as an independent check.
"""
