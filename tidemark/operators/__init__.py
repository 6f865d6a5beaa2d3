"""Batch operators over DataFrames.

* ``scan``        distributed running aggregates (hot keys are split into ranges)
* ``events``      event-line ingest: distinct arrivals, validation, parsing
* ``eventtime``   tumbling windows and batch replay of watermark rules
* ``keyed``       keyed totals, running totals, count-window averages
* ``buffering``   replay of a sink that releases fixed-size groups
* ``text``        tokenising and word counts
* ``sketches``    approximate distinct counts and frequent items
* ``snapshots``   restore points of a counting source
* ``materialize`` checkpointed small tables and size-checked broadcast joins
"""
