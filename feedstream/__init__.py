"""feedstream: Spark jobs for a feed of forum posts and its keyed topics.

The library turns landed listing responses into keyed post records, counts
posts per key with state that survives restarts, publishes the counts as a
changelog, and reads changelogs back as latest-value tables.  Every job is a
plain ``DataFrame -> DataFrame`` transformation built from Spark's own
expressions, usable in batch and, where it says so, in Structured Streaming.

Subpackages:

* ``sources``   -- readers and writers for landed tables, listing files and topics
* ``functions`` -- column expressions: UTF-8 repair, strict JSON, wire codecs, renderings
* ``operators`` -- reusable transformations (unnesting, validation, counting, tables)
* ``plans``     -- the named reports and jobs, each a function of (spark, tables_dir)
* ``streaming`` -- long-running, checkpointed versions of the jobs
"""

__version__ = "0.1.0"
