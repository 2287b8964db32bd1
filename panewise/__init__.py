"""panewise: event analytics for a shop's logs, written as Spark DataFrame jobs.

The package turns raw behaviour, web-server and order logs plus typed marketing,
ad-click and login events into trending rankings, page-view and visitor counts,
click caps, login alerts and order-payment outcomes.  Some jobs write tables, or
cut long plans with checkpoints, before they return; the others are lazy plans.

Sub-packages:

* ``functions``  - column expressions (field stripping, strict numbers, UTC time
  helpers, the visitor-bitmap hash, leaderboard text).
* ``sources``    - table readers and the three log parsers with rejects.
* ``operators``  - reusable DataFrame operators (one-row-per-record, pane
  windows, top-N, distinct counts, ordered positions, pattern pairs, prefix
  scans, lateness).
* ``plans``      - the analytics jobs, one function per result table.
* ``streaming``  - the Structured Streaming forms of the jobs.

``outputs`` holds the tables that batch jobs write.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
