"""Predefined queries over a directory of tables, each called as `query(spark, data_dir)`.

Queries never modify `data_dir`. Those that write use a copy in a new directory under
`spark.checkpoint.dir` and return the persisted result. To process your own tables, call the
underlying function in `plans` or `streaming` directly.
"""
