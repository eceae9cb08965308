"""Predefined queries over a data directory, grouped by subject.

Every query is a function `(spark, data_dir, ...) -> DataFrame`. Queries that also write data take
an `output_dir` and default to scratch storage. Queries expressible in SQL have a `.sql` file of
the same name in their package; see `definitions`.
"""
