"""vellum: sales ETL, corpus annotation and review classification as Spark jobs.

Every operator takes DataFrames and returns a DataFrame (or a fitted model or a
written table). Operators never create a session, print, or collect data-sized
results to the driver; composed jobs live in :mod:`vellum.plans` and streaming
jobs in :mod:`vellum.streaming`.
"""

__version__ = "0.1.0"
