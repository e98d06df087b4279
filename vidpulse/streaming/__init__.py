"""Structured Streaming versions of the jobs.

Streams reuse the batch operators. Windowed metrics run as stateful
aggregates with a watermark in append mode, so each window is emitted once,
when it closes. Work that needs whole closed windows (rankings, side-by-side
comparisons) runs on each micro-batch inside ``foreachBatch`` and writes
under ``batch=<id>``, replacing only that batch's files, so a retried batch
never duplicates output. Every query keeps its position in a checkpoint
folder and resumes from it.
"""
