"""reelscope: catalog analytics, search and recommendation jobs for a streaming
service's title catalog, written as Spark DataFrame and Structured Streaming
operations.

Layout:

- ``sources``    readers and writers: the catalog, its flat-file export, the activity logs
- ``functions``  column expressions (text clean-up, list splitting, pattern tests, dates)
- ``operators``  DataFrame -> DataFrame building blocks (filters, aggregates, rankings,
                 profiling, question routing, TF-IDF similarity, word clouds, log analytics)
- ``streaming``  Structured Streaming jobs over the activity logs and the catalog
- ``plans``      end-to-end jobs of ``(spark, data_dir)`` that read the tables and compose
                 the operators; these are what a scheduler runs
"""

__version__ = "0.1.0"
