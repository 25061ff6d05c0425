"""Reading stored tables and writing results."""

from memberflow.sources.tables import load_table, load_tables
