"""Predefined queries over a directory of recorded tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any tables or reports are written to a new
directory under ``spark.checkpoint.dir``. Queries expressible in plain SQL have an equivalent statement in ``sql``.
"""
