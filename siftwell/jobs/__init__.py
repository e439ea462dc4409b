"""Jobs for a community site application with profiles, addresses, circles and posts.

Each job is a function `(spark, data_dir)` that reads `<data_dir>/<table>.parquet` and returns its result. Jobs that
write output also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Rerunning with the
same `out_dir` resumes the job. `sql/<job>.sql` holds the equivalent DuckDB query, which tests use to verify the result.
"""

from __future__ import annotations

import re
from importlib import resources


def load_expected_sql(job_name: str) -> str:
    """Load the DuckDB query that produces a job's expected rows from views named after the input tables.

    Each `${name}` placeholder in the file is expanded to the SQL of the referenced job.
    """
    template = (resources.files(__name__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)}", lambda match: load_expected_sql(match[1]), template)
