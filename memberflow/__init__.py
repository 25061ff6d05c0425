"""memberflow: membership, attendance and retail analytics on Spark DataFrames.

The library turns a gym back office's raw sheets and event feeds (members, dues,
door check-ins, shop sales and stock) into typed tables, business reports and
table updates.  Every job is a composition of DataFrame operations that Catalyst
plans and Spark distributes; nothing is collected to the driver except small,
bounded summaries.

Layout:
  functions/  column expressions (lenient parsing, text and money formatting)
  sources/    declared-schema reads, versioned table writes, extracts
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      one job per report or table update, taking (spark, root, ...)
  streaming/  the same rules on Structured Streaming
"""

__all__ = ["session"]
