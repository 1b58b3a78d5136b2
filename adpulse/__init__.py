"""adpulse: ad-delivery and click analytics on Spark DataFrames and Structured Streaming.

Sub-packages:

* ``sources``   - readers for the raw ad log, the click topic and stored tables; sinks.
* ``functions`` - column-expression helpers (labels, dates, packed text, rounding).
* ``operators`` - DataFrame -> DataFrame building blocks (funnel, clicks, ranking, sessions).
* ``plans``     - whole jobs and reports over a folder of tables, one function per report.
* ``streaming`` - the real-time click job built on ``foreachBatch``.
"""

__version__ = "0.1.0"
