"""Word counts and key=value loading on Apache Spark.

``functions``   column expressions: decoding, tokenization, parsing, binary encoding, UTC time
``sources``     the event log, text files and stored tables
``operators``   DataFrame transformations and reports
``models``      models trained on word counts
``jobs``        batch jobs that read input paths and update stored tables
``streaming``   Structured Streaming versions of the batch jobs
``plans``       predefined queries over a directory of Parquet tables
``commands``    subcommands of ``python -m tallyloom`` that run the jobs
"""

__version__ = "0.1.0"
