"""Named queries over a data directory, each a function of `(spark, data_dir)`.

A query runs one job or report with its default settings in a new scratch directory and returns the
result as flat columns. Streaming jobs replay their logs and are restarted for each batch.
"""
