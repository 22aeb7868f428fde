"""relayspark: store-and-forward table replication as Spark jobs.

A hub, its branches and a web consumer keep member tables in step by
queueing single-row changes.  This package replays, routes, settles and
reports on those queues with DataFrame operations, so a pass over billions
of queued changes runs as a handful of shuffles instead of a row-at-a-time
cursor loop.

Subpackages:

* ``sources``   -- readers with declared schemas and the sinks each pass writes.
* ``functions`` -- column expressions: templates, statement parsing, keys,
                   numbers, time text, column protection.
* ``operators`` -- DataFrame-to-DataFrame steps: filters, ordering, replay,
                   settling, routing, catalogue refresh, reports.
* ``plans``     -- whole passes built from the operators (inbound, outbound,
                   web publish, relay, catalogue run, full cycle).
* ``streaming`` -- the same passes driven by Structured Streaming.
* ``jobs``      -- one function per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["schemas"]
