"""paperlake: turn large collections of archived PDFs and text files into
TF-IDF feature tables with Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and
``Column -> Column`` functions:

* ``sources``    read object tables, text folders and listings
* ``functions``  column expressions: key handling, text clean-up, event parsing
* ``operators``  archive expansion, PDF text extraction, term features, sinks
* ``plans``      complete jobs of ``(spark, data_dir)`` built from the operators
* ``streaming``  the same jobs as checkpointed Structured Streaming queries
"""

__version__ = "0.1.0"
