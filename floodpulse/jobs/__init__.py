"""Runnable jobs. Each is called as ``job(spark, data_dir, settings)`` and returns a DataFrame.

``data_dir`` contains the raw tables. Jobs that write output do so under ``settings.output_dir``
and return the written data; the others return a lazily evaluated DataFrame.
"""
