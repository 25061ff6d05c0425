"""Jobs: each reads the stored tables under a root folder and returns a result.

Every job takes ``(spark, root)`` first; clocks, months and output folders are
keyword parameters.  When ``output_root`` is given, a job also writes its
tables there as new versions (see ``memberflow.sources.sinks``).
"""

# Default report clock and month; every job accepts its own.
REPORT_CLOCK = "2025-12-31 12:00:00"
REPORT_DAY = "2025-12-31"
REPORT_MONTH = "2025-11"
