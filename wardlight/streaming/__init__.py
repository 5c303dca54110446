"""Structured Streaming jobs that keep stored tables up to date.

Rows can arrive months late and must still be counted, so no job sets a watermark. Each job writes to journal tables
under its micro-batch ID, which gives exactly-once results when Spark replays a batch after a restart.

Each job stores its tables and its streaming checkpoint under ``output_dir``, in a directory named after the job.
The tables and checkpoint must be kept together.
"""
