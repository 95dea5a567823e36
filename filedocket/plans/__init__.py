"""Batch jobs.

Every job takes a SparkSession and the ``location`` of the input tables, in any form accepted by
:func:`filedocket.sources.open_source`, and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new one under the cluster's shared directory. No job
modifies its input tables.
"""
