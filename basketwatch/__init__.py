"""Fund-holdings analytics on Apache Spark.

``functions``  column expressions: text, numbers, dates, URLs, delimited text, HTML
``sources``    input readers, and the tables and reports that jobs write
``operators``  DataFrame-to-DataFrame transformations
``plans``      runnable batch jobs that wire sources, operators and storage together
``streaming``  jobs that incrementally update stored tables as input arrives
"""

__version__ = "0.1.0"
