"""Structured Streaming jobs over arriving update files and deactivation lists.

Each micro-batch is merged with `foreachBatch` into the stored table, which is divided by a hash of the NPI, so a
batch rewrites only the parts it touches.  The checkpoint and the table both record the batches that were
committed, so a stopped query resumes from the last one and applies every row exactly once.  Stored rows
carry what is needed to tell whether an arriving row is newer, so the result does not depend on how
rows are split into batches or in which order they arrive.
"""
