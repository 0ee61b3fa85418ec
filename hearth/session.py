"""Session helpers: where jobs may write their intermediate and output tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write their tables below.

    ``spark.checkpoint.dir`` when set, else the session's ``spark.sql.warehouse.dir``
    (where Spark itself keeps managed tables), so every executor sees the same
    files.  There is deliberately no machine-local temporary fallback.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return d.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (the cluster's unit of parallelism)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in ``spark.checkpoint.dir``.

    The rank reads its input three times (cut points, per-value counts, join back);
    reading a checkpoint avoids recomputing the upstream joins each time, and the
    files survive the loss of an executor.  Without a checkpoint folder the plan is
    left as it is.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def run_concurrently(actions: list) -> None:
    """Run independent write jobs at the same time (Spark schedules concurrent jobs
    from different threads), re-raising the first failure."""
    if not actions:
        return
    with ThreadPoolExecutor(max_workers=min(8, len(actions))) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()


def materialize_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialise independent frames as concurrent jobs."""
    out: dict[str, DataFrame] = {}

    def one(name: str) -> None:
        out[name] = materialize(frames[name])

    run_concurrently([lambda n=n: one(n) for n in frames])
    return {n: out[n] for n in frames}
