"""marquee: catalogue analytics for streaming-service title metadata on Spark.

The package loads raw title records (from landing CSV files or a change feed),
models them as a star schema with country, genre and cast bridges, checks their
quality, and answers portfolio questions about the catalogue.  Every operator is
a plain ``DataFrame -> DataFrame`` function built from Spark's own expressions,
so Catalyst plans, prunes and pushes down the whole job.

Layout:

* ``marquee.schema``      column names and the fixed raw schema
* ``marquee.functions``   column expressions (trimming, token lists, dates, bins)
* ``marquee.sources``     table reads and versioned writes, landing CSV parsing
* ``marquee.operators``   star models, filters, grids, checks, change-feed merges
* ``marquee.plans``       the report questions and the end-to-end refresh jobs
* ``marquee.streaming``   Structured Streaming jobs over the change feed and landing files
"""

__version__ = "0.1.0"
