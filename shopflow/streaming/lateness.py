"""Report the rows that streams drop because they land behind the lateness bound."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.streaming import StreamingQueryListener


class LateRows(StreamingQueryListener):
    """Counts dropped rows by the name of the query; register it with ``spark.streams.addListener``.

    Rows that a task had already added up for one key count as one.
    """

    def __init__(self):
        self.dropped: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        late = sum(state.numRowsDroppedByWatermark for state in event.progress.stateOperators)
        if late:
            self.dropped[event.progress.name] += late

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
