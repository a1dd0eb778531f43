"""SparkSession setup for CLI commands. Master, memory and the shared folder are configured at submit time."""

from pyspark.sql import SparkSession


def get_spark_session(job_name: str) -> SparkSession:
    """Get or create a session named after the job. The Spark UI is disabled; enable event logging to inspect a run."""
    return (
        SparkSession.builder.appName(f"titlemill {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
