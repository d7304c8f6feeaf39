"""Zone analytics on Spark.

Clean raw open-data tables of a city, locate records in districts and census
blocks with distributed spatial joins, and reduce them to per-zone indicators,
exact medians, comparisons, map features and 0-100 scores. Live feed polls are
turned into append-only histories with Structured Streaming.

Every public function takes and returns Spark ``DataFrame`` or ``Column``
objects; nothing collects fact rows to the driver.
"""

__version__ = "0.1.0"
