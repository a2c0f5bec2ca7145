"""Ready-to-run jobs.  Each takes ``(spark, root)``, where ``root`` is a folder
holding ``chat_frames.parquet``, ``alias_lines.parquet`` and
``roster_lines.parquet``, and returns a DataFrame.  Jobs that write output
put it in a fresh folder below ``spark.checkpoint.dir`` and return what they
read back.
"""
