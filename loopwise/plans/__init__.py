"""Whole jobs over a folder of stored tables.

Every job is a function ``job(spark, root)`` that reads the tables it needs
from folder ``root`` with their declared schemas and returns its result as a
DataFrame.  Jobs that publish (topic tables, quarantine tables, saved
positions) write under the shared work folder named by ``spark.checkpoint.dir``
and return what they wrote, read back.
"""
