"""Structured Streaming versions of the curation jobs and live web log metrics.

Feeds arrive as files in delivery folders ``<landing>/yyyy/MM/dd/HH/``; the folder
of each row is taken from its file path. Upsert streams append each micro-batch's
curated changes, through ``foreachBatch``, to a changelog in the versioned table
store and resolve it with the same merge rules as the batch jobs; each commit
records the micro-batch id so a replayed micro-batch is skipped: restarts
neither lose nor double-apply rows. Windowed
metrics use event-time watermarks, so their state is bounded by the lateness
allowance.
"""
