"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and keeps its own general
interface; each module ends with a job ``job(spark, tables_dir)`` that applies
it to a whole ``documents`` or ``pages`` table.  Nothing outside this
subpackage imports it.
"""
