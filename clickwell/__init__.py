"""clickwell: a Spark warehouse for web-shop clickstreams.

It turns raw clickstream exports into analytics tables in three layers:

* RAW keeps what the exports offered: users are overwritten by key, events
  are immutable and the first row offered for an id wins.
* STG (staging) is rebuilt from all of RAW on every run: profile text is
  trimmed, incomplete events are dropped and event types are normalised.
* DDS holds a user dimension (one current row per user) and an append-only
  event fact table, published together.

Data-quality reports (row counts, NULL counts, orphan events and event-type
distributions) run on the staging layer and the marts.  Every step is a
DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
