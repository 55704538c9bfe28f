"""paysift: fraud analytics over payment transactions, built on Spark DataFrames.

The package validates and enriches transactions arriving as files, JSON feed
responses or streams; runs the zero-balance, velocity and three-sigma fraud
rules; sweeps amount thresholds for the cheapest alerting policy; scores every
transaction with a distributed isolation forest; and produces the watchlists,
histograms and exports a dashboard reads.

Layout:

* ``functions``  column expressions (type normalization, balance flag, labels)
* ``operators``  DataFrame -> DataFrame building blocks (rules, sweeps, model)
* ``sources``    readers, decoders and sinks (tables, CSV landings, JSON feed)
* ``plans``      named batch jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming ingestion and live alerting
"""

__version__ = "0.1.0"
