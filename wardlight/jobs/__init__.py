"""Batch jobs that read, transform and write data.

Each accepts an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import datetime

# Jobs never read the system clock, so reruns write identical timestamps. Schedulers and the CLI pass their own value.
DEFAULT_RUN_TIME = datetime(2025, 4, 1, 6, 30)
