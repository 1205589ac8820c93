"""farelens: taxi-trip analytics on Spark DataFrames.

The package turns raw, messy trip lines (or a typed live feed) into cleaned trip
tables and answers questions about them: which taxis have the most drivers, which
drivers earn most per minute or per mile, the best hour to work, the cash/card
mix, tip statistics and outlying amounts. Everything is a lazy DataFrame
transformation, so Spark plans, partitions and distributes the work.

Layout:
  sources/    read trip text files and tables
  functions/  column expressions: number and hour parsing, rounding, formatting
  operators/  DataFrame -> DataFrame building blocks (cleaning, rates, aggregates,
              statistics, audits)
  plans/      end-to-end queries over a folder of tables, file-to-file jobs and
              saved-report round trips
  sinks/      text report writers
  streaming/  Structured Streaming versions of the jobs over the live feed
  cli.py      spark-submit entry point for the file-to-file jobs
"""

__version__ = "0.1.0"
