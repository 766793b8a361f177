"""Reusable DataFrame transformations of the feed.

* ``listings``  -- strict parsing, unnesting and validation of listing responses
* ``posts``     -- decoding and validation of post records
* ``records``   -- distinct records, counting, running totals, heavy keys
* ``ordered``   -- previous-record and running aggregates split into offset buckets
* ``changelog`` -- count changelog decoding and latest-value tables
* ``topics``    -- health reports over landed topic tables
"""
