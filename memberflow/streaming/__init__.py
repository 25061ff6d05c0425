"""The back office's rules on Structured Streaming.

Feeds are folders of Parquet files that grow over time; every job reads them
with the table's declared schema, keeps its progress in a checkpoint folder
and can be stopped and restarted without losing or repeating output.
"""
