"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull

from latecast.errors import InvalidSetting
from latecast.session import BROADCAST_BYTES, SINGLE_TASK_BYTES, is_local
from latecast.sources.files import Location, OwnFolder

# Disable compression and dictionary encoding so that file size reflects the raw data size.
UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
# For tables with as many rows as the input that are retained for a whole job. Parquet v2 delta-encodes IDs.
COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_job_temp_dirs: ContextVar[list[OwnFolder] | None] = ContextVar(
    "folders_of_job", default=None
)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise InvalidSetting(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="latecast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return Location(spark, root)


def _write_scratch(
    rows: DataFrame, options: dict[str, str]
) -> tuple[DataFrame, Location]:
    """Write rows to a new temporary directory that is deleted when its job or the application ends."""
    spark = rows.sparkSession
    temp_dir = OwnFolder(get_scratch_root(spark), "latecast-scratch")
    if (temp_dirs := _job_temp_dirs.get()) is not None:
        temp_dirs.append(temp_dir)
    output_dir = temp_dir / "rows"
    rows.write.options(**options).parquet(output_dir.path)
    return spark.read.schema(rows.schema).parquet(output_dir.path), output_dir


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write rows to scratch storage and read them back, truncating lineage so later jobs do not recompute them."""
    return _write_scratch(rows, COMPRESSED_PARQUET_OPTIONS if compact else {})[0]


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint rows. Unlike `materialize`, this preserves partitioning and row order within each partition."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Sized:
    """A materialized DataFrame and its measured size, which operators use to choose an execution strategy."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, rows: "DataFrame | Sized") -> "Sized":
        if isinstance(rows, Sized):
            return rows
        materialized_df, output_dir = _write_scratch(rows, UNCOMPRESSED_PARQUET_OPTIONS)
        return cls(materialized_df, output_dir.size())

    @classmethod
    def compressed(cls, rows: DataFrame) -> "Sized":
        """Like `of`, but compress the files and estimate size from the values. For large data with a flat schema."""
        materialized_df = materialize(rows)
        row_bytes = sum(
            zeroifnull(octet_length(name)) + 4 if dtype == "string" else 8
            for name, dtype in rows.dtypes
        )
        return cls(
            materialized_df, materialized_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
        )

    def reduced_to(self, rows: DataFrame) -> "Sized":
        """Wrap a subset or aggregate of this table, reusing the measured size as an upper bound."""
        return Sized(rows, self.size_bytes)

    def where(self, condition: Column | str) -> "Sized":
        return self.reduced_to(self.rows.where(condition))

    def select(self, *expressions: str) -> "Sized":
        return self.reduced_to(self.rows.selectExpr(*expressions))

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self.size_bytes <= SINGLE_TASK_BYTES.of(self.rows.sparkSession)

    def as_join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows


def releases_scratch(
    job: Callable[..., DataFrame], compact: bool = False
) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and then delete the intermediate tables it created."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        temp_dirs: list[OwnFolder] = []
        token = _job_temp_dirs.set(temp_dirs)
        try:
            result_df = job(*args, **kwargs)
        finally:
            _job_temp_dirs.reset(token)
        materialized_df = materialize(result_df, compact)
        for temp_dir in temp_dirs:
            temp_dir.discard()
        return materialized_df

    return wrapper
