"""Entry points for every job and report, taking ``(spark, folder)`` for a folder of input tables.

Queries that write tables use a new scratch warehouse, which lasts for the lifetime of the Spark
application, and return the data read back from it. To persist the tables, call the job in
``cardsift.plans`` or ``cardsift.streaming`` with your own warehouse.
"""
