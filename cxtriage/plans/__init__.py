"""Ready-made jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the service's tables as
``<name>.parquet``.  Fixed parameters of each job (the query clock, page
sizes, search text) are module constants next to the job, and every job
is a thin composition of ``cxtriage.operators``.
"""
