"""Structured Streaming jobs that keep ledger and health tables current.

Each job reads a table as a file stream with its declared schema, processes
micro-batches with ``foreachBatch`` and keeps its state as Parquet tables
under one folder: a landed-rows store (the deduplicated input) and a result
log.  Every write is keyed by the micro-batch id and replaces only that
batch's partition, so a batch replayed after a failure or restart overwrites
its own earlier attempt instead of adding rows twice; reads of earlier state
skip the current batch id.  The current result is the latest row per key in
the log (or the merge of additive partial aggregates).
"""
