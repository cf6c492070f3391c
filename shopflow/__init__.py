"""shopflow: clickstream and ad-click analytics on Spark DataFrames.

Batch reports over a shop's user-action log (top categories, their most
active sessions, page-to-page conversion, top products per area) and ad-click
jobs (click-fraud blacklist, daily counts, top ads per area, last-hour trend,
daily active users), in batch and as Structured Streaming queries.

Every public function takes and returns DataFrames; the sinks in
``shopflow.sinks`` decide where results land.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
