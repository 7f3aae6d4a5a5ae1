"""End-to-end jobs, and one query function per job taking (spark, data_dir).

``data_dir`` is a folder holding the landed tables as ``<table>.parquet``; jobs
that store tables write under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``).
"""
