"""clientele: customer analytics on Spark.

Pure DataFrame-to-DataFrame building blocks (``operators``, ``functions``),
table readers and writers (``sources``), end-to-end analyses (``plans``) and
incremental jobs over streamed invoice lines (``streaming``).
"""

__version__ = "0.1.0"
