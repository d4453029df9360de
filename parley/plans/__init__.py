"""Named jobs: each reads the tables of a batch from a folder and runs one operator chain.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame, so the same
function serves a scheduler, a notebook and the test-suite.  Jobs that write
(publishing, landing, the lake inventory) work under ``work_root(spark)`` and
return what they wrote, read back.
"""
