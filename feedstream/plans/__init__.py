"""Named reports and jobs of the feed.

Each is a function ``(spark, tables_dir) -> DataFrame`` over the landed tables
in ``tables_dir`` (``listing_polls``, ``post_records``, ``count_changelog`` and
``counter_records``, one ``<name>.parquet`` each).  Jobs that write or stream
put their outputs in a fresh folder under the session's checkpoint folder and
return what they wrote, read back.
"""
