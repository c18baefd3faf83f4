"""Credit analytics on Spark.

People, the screen titles they are known for, and links from both to an
external knowledge-base id (QID).  Every step is a function from DataFrames to
DataFrames built from Spark's own expressions, so Catalyst plans the whole job
and the work is spread by Spark's partitioning and shuffles.

Sub-packages:

* ``sources``   - readers of dumps, link tables and folders; sinks with staged,
  atomic publishing.
* ``functions`` - column expressions and aggregate helpers.
* ``operators`` - table helpers: projections, filters, joins, reshaping.
* ``plans``     - the datasets, reports and batch jobs built from them.
* ``streaming`` - the incrementally maintained people crosswalk.
"""

__all__ = ["schemas"]
