"""Structured Streaming drivers of the passes.

A queue that grows by files is read as a file stream; each micro-batch runs
the matching pass through ``foreachBatch``, writing every output under the
batch id so a restarted or replayed batch writes nothing twice.  No
watermark is used: a late change is never dropped, it simply runs in the
batch that brings it.
"""
