"""Named Parquet tables under a root directory, with atomic writes so that interrupted jobs can restart safely.

Each write is a standard Spark write to a new directory, `<root>/<table>/<number>-<kind>-<id>`, and is
committed once Spark creates the `_SUCCESS` marker. A table consists of its latest full version plus all
subsequent loads. Nothing is overwritten or deleted, so a failed write leaves the table unchanged, and a
table can be rewritten from its own rows. Concurrent writers to the same table are not supported.
"""

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import desc, substring, substring_index
from pyspark.sql.types import StructType

from latecast.errors import InvalidSetting, MissingUpstream, UnusableInput
from latecast.operators.ranking import first_per_key
from latecast.session import map_concurrently
from latecast.sources.files import Location
from latecast.sources.scratch import get_scratch_root

log = logging.getLogger(__name__)

WRITE_MODES = ("replace", "append")
LOAD_DIR_PATTERN = re.compile(r"(\d{8})-(replace|rewrite|append|upsert)-(.+)")
SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")
# Minimum number of upserts since the latest full version before a table is eligible for compaction.
MIN_OPEN_UPSERTS = 16

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "text": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


class Load(NamedTuple):
    number: int
    kind: str
    load_id: str
    path: str


def validate_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise InvalidSetting(
            f"the mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
        )


def check_name(name: str) -> None:
    if not SAFE_NAME_PATTERN.fullmatch(name):
        raise InvalidSetting(
            f"{name!r} names a folder, so it may hold only letters, digits, '_', '.' and '-'"
        )


class TableStore:
    """A collection of tables under `root`, which defaults to a new directory in the shared checkpoint directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.root = (
            Location(spark, root)
            if root
            else get_scratch_root(spark).unique_child("latecast-store")
        )
        self.is_named = bool(root)
        self.file_format = file_format
        self._schemas: dict[str, StructType] = {}
        self._listings: dict[str, list[Load]] | None = None
        self._write_options = FORMAT_OPTIONS[file_format]

    def as_sole_writer(self) -> "TableStore":
        """Return a copy of this store that caches directory listings. It must be the only writer to its tables."""
        store = copy(self)
        store._listings = {}
        return store

    def compressed(self) -> "TableStore":
        """Return a copy of this store that compresses Parquet with Zstandard and text formats with gzip."""
        store = copy(self)
        codec_options = (
            {"compression": "zstd"} if self.file_format == "parquet" else GZIP_OPTIONS
        )
        store._write_options = self._write_options | codec_options
        return store

    def exports(self, file_format: str) -> "TableStore":
        """Return the store that holds 'csv', 'json' or 'text' exports for consumers outside Spark."""
        return TableStore(
            self.spark, f"{self.root.path}/exports/{file_format}", file_format
        )

    def names(self, prefix: str = "") -> list[str]:
        return [
            name
            for name in self.root.names()
            if name.startswith(prefix) and self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        return any(map(self._is_complete, self._attempts(name)))

    def require(self, *names: str) -> None:
        """Raise `MissingUpstream` if any of the given tables is missing or empty."""
        for name in names:
            if self.read(name).isEmpty():
                raise MissingUpstream(f"table {name} in {self.root.path} is empty")

    def has_load(self, name: str, load_id: str) -> bool:
        """Return whether `load_id` has been committed to the table since it was last replaced."""
        candidate_loads = (
            load
            for load in self._attempts(name)
            if load.load_id == load_id or load.kind == "replace"
        )
        latest_load = next(filter(self._is_complete, candidate_loads), None)
        return latest_load is not None and latest_load.load_id == load_id

    def folders(self, name: str) -> list[str]:
        """Return the table's current load directories, oldest first. All others are superseded."""
        return [load.path for load in reversed(self._current_loads(name))]

    def schema(self, name: str) -> StructType:
        """Return the schema of the table's latest full version, which is also used to read subsequent loads."""
        base_path = self._base(name).path
        if base_path not in self._schemas:
            self._schemas[base_path] = self._reader().load(base_path).schema
        return self._schemas[base_path]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        loads = self._current_loads(name)
        df = (
            self._reader()
            .schema(schema or self.schema(name))
            .load([load.path for load in loads])
        )
        if all(load.kind != "upsert" for load in loads[:-1]):
            return df
        load_number = substring(substring_index("_metadata.file_path", "/", -2), 1, 8)
        keys = (self.root / name / "_keys").read_text().split()
        return first_per_key(
            df.withColumn("_number", load_number), keys, [desc("_number")]
        ).drop("_number")

    def read_load(self, name: str, load_id: str) -> DataFrame:
        """Read the rows written by a single load."""
        load = next(
            filter(
                self._is_complete,
                (load for load in self._attempts(name) if load.load_id == load_id),
            )
        )
        return self._reader().schema(self.schema(name)).load(load.path)

    def write(
        self,
        name: str,
        rows: DataFrame,
        mode: str = "replace",
        load_id: str | None = None,
    ) -> None:
        """Replace or append to the table. Appends are idempotent for a given `load_id`."""
        validate_write_mode(mode)
        if not (mode == "append" and load_id and self.has_load(name, load_id)):
            self._add_load(name, rows, mode, load_id)

    def write_apart(self, name: str, rows: DataFrame, partition_column: str) -> None:
        """Replace the table, partitioning the output by `partition_column`."""
        self._add_load(
            name,
            rows.hint("rebalance", partition_column),
            "replace",
            None,
            partition_column,
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table and read it back, so that its rows are computed only once."""
        self.write(name, rows)
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace multiple tables, running their Spark jobs concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Write and return a new full version of the table. Unlike a replace, this preserves the load ID history."""
        self._add_load(name, rows, "rewrite", None)
        return self.read(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        load_id: str | None = None,
    ) -> None:
        """Upsert rows by `keys`. Only the incoming rows are written, and they are merged on read."""
        if load_id and self.has_load(name, load_id):
            return
        key_file = self.root / name / "_keys"
        if not key_file.exists():
            key_file.write_text("\n".join(keys))
        elif key_file.read_text().split() != list(keys):
            raise InvalidSetting(
                f"table {name} has the key {key_file.read_text().split()}, not {list(keys)}"
            )
        self._add_load(name, rows, "upsert", load_id)
        # Check sizes each time the upsert count doubles. Compaction costs at most twice as much as the upserts did.
        upsert_count = self._attempts(name)[0].number - self._base(name).number
        if upsert_count >= MIN_OPEN_UPSERTS and upsert_count.bit_count() == 1:
            base_size, *upsert_sizes = (
                Location(self.spark, load_dir).size() for load_dir in self.folders(name)
            )
            if sum(upsert_sizes) >= base_size:
                self.rewrite(name, self.read(name))

    def _add_load(
        self,
        name: str,
        rows: DataFrame,
        kind: str,
        load_id: str | None,
        *partition_columns: str,
    ) -> None:
        load_id = load_id or uuid.uuid4().hex[:12]
        check_name(name)
        check_name(load_id)
        if (
            kind in ("append", "upsert")
            and self.file_format == "parquet"
            and self.exists(name)
        ):
            self._check_columns(name, rows)
        load_number = 1 + max((load.number for load in self._attempts(name)), default=0)
        path = f"{self.root.path}/{name}/{load_number:08d}-{kind}-{load_id}"
        options = {
            **self._write_options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        if self._listings is not None:
            self._listings[name].insert(0, Load(load_number, kind, load_id, path))
        rows.write.save(
            path,
            self.file_format,
            partitionBy=list(partition_columns) or None,
            **options,
        )
        self._schemas[path] = rows.schema
        log.info("wrote %s", path)

    def _check_columns(self, name: str, rows: DataFrame) -> None:
        table_dtypes = {
            (field.name, field.dataType.simpleString()) for field in self.schema(name)
        }
        if unexpected_columns := set(rows.dtypes) - table_dtypes:
            raise UnusableInput(
                f"table {name} has no place for these columns: {sorted(unexpected_columns)}"
            )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )

    def _base(self, name: str) -> Load:
        """Return the latest committed full version, or the earliest committed load if there is none."""
        attempts = self._attempts(name)
        full_loads = [load for load in attempts if load.kind in ("replace", "rewrite")]
        base_load = next(
            filter(self._is_complete, [*full_loads, *reversed(attempts)]), None
        )
        if base_load is None:
            raise MissingUpstream(f"there is no table {name} in {self.root.path}")
        return base_load

    def _current_loads(self, name: str) -> list[Load]:
        """Return the base load and all subsequent committed loads, newest first."""
        base_load = self._base(name)
        return [
            *[
                load
                for load in self._attempts(name)
                if load.number > base_load.number and self._is_complete(load)
            ],
            base_load,
        ]

    def _attempts(self, name: str) -> list[Load]:
        """Return all loads, including uncommitted ones, newest first."""
        listings = {} if self._listings is None else self._listings
        if name not in listings:
            table_dir = self.root / name
            matches = filter(
                None, map(LOAD_DIR_PATTERN.fullmatch, reversed(table_dir.names()))
            )
            listings[name] = [
                Load(int(match[1]), match[2], match[3], f"{table_dir.path}/{match[0]}")
                for match in matches
            ]
        return listings[name]

    def _is_complete(self, load: Load) -> bool:
        return Location(self.spark, f"{load.path}/_SUCCESS").exists()
