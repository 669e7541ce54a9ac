"""transitlake: public-transport analytics as Spark DataFrame jobs.

The package turns GTFS timetables, live departure predictions and API
snapshot files into staged tables, hourly and daily marts, reports,
data-quality checks and per-route forecasts.  Every operator takes and
returns DataFrames; nothing is collected on the driver.

Layout:

* ``sources``    readers and writers for feed archives, extracted feed rows,
                 snapshot files and landed tables;
* ``functions``  Column-expression helpers (time, delay classes, agency tags,
                 code labels, lenient typing);
* ``operators``  the DataFrame -> DataFrame operators (staging, merges,
                 windows, marts, reports, quality checks, forecasts);
* ``streaming``  Structured Streaming jobs (change filter, topic codec,
                 checkpointed landing, mart refresh);
* ``plans``      whole jobs that chain operators and write their outputs,
                 and one entry function per named query.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
