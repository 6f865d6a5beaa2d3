"""tidemark: keyed and event-time analytics on Spark DataFrames and streams.

The library covers word counts and running totals, tumbling event-time windows
closed by bounded-delay or marker-driven watermarks, late-row classification,
count-window averages, fixed-size batched delivery and restartable streaming
jobs.  Every operator is a function from DataFrames to a DataFrame, expressed
with Spark SQL and Structured Streaming so that Catalyst plans the work.

Packages:

* ``functions``  column expressions (tokenisers, event-line parsing, window bounds)
* ``sources``    readers and writers: tables, text files, result folders, counters
* ``operators``  batch operators: keyed scans, windows and watermark replay, sketches
* ``streaming``  live forms of the operators and restartable stream jobs
* ``plans``      end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
