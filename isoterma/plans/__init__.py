"""Jobs: each reads a station-model table folder and runs operators on it.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet
dataset per table (``observaciones.parquet``, ``estaciones.parquet``, ...).
Jobs that write output put it in a committed store under the session's
shared checkpoint folder.
"""
