"""Lodestone: batch and streaming analytics jobs on Spark DataFrames.

The package turns raw web access logs, text corpora, purchase events, mail
archives and labelled tables into typed DataFrames, aggregates them, exports
results, and trains and evaluates MLlib classifiers and an ALS recommender.

Subpackages:

* ``functions``  column expressions and small per-row helpers
* ``sources``    readers and writers for files and folders
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs and ready-made queries over a table folder
* ``streaming``  Structured Streaming versions of the running reports
"""

__version__ = "0.1.0"
