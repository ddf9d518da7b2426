"""Jobs: each reads the tables of one folder and returns a result DataFrame.

Every job has the signature ``job(spark, tables_dir, as_of=None, policy=...)``
where ``as_of`` is the report date (``DEFAULT_REPORT_DATE`` when omitted).
"""
