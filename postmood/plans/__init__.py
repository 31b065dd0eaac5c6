"""Runnable jobs over a folder of landed tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` with their declared schemas, runs one job and
returns its result as a DataFrame. Jobs that write output (tables, models,
streams) write to a fresh folder under ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""
