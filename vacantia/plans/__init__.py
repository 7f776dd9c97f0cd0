"""Named jobs: each reads the warehouse tables from a folder and returns the job's result DataFrame.

Every job has the signature `(spark, root, **parameters)`; `root` is the folder holding `<table>.parquet`.
"""
