"""Built-in queries. Each takes a session and a directory of ``<table>.parquet`` source tables.

Queries that train, load or stream use a new store in the shared scratch directory and never modify
the source tables. To persist their results, run the jobs in ``foreline.plans`` on your own store.
Queries expressible in plain SQL are tested against a reference query in ``sql/<name>.sql``.
"""
