"""An incrementally refreshed index of policy document chunks. Only changed documents are reprocessed."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from latecast.operators.chunking import (
    chunk_documents,
    get_latest_snapshots,
    source_hash,
)
from latecast.operators.joins import lookup_join
from latecast.operators.text_models import TextModel
from latecast.session import create_small_dataframe
from latecast.sources.scratch import Sized
from latecast.sources.store import TableStore

CHUNK_KEY = ("doc_id", "chunk_idx")
HASH_SCHEMA = "doc_id bigint, source_hash string, revision string, chunk_count bigint"
# Compact the chunk table once superseded chunks exceed this fraction of its rows.
MAX_SUPERSEDED_SHARE = 0.1


def read_markdown(spark: SparkSession, path: str) -> DataFrame:
    """Read each Markdown file at or under `path` as one snapshot row, with a hash of its path as `doc_id`."""
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.md"
    )
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS doc_id",
        "_metadata.file_modification_time AS fetched_at",
        "_metadata.file_path AS path",
        "value AS body",
    )


@dataclass(frozen=True)
class PolicyIndex:
    """A chunk table, plus a table of source hashes that tracks each document's current revision.

    A refresh appends the chunks of changed documents under a new revision and then replaces the hash
    table. That final write commits the revision, so chunks from an interrupted refresh are never visible.
    If `model` is set, chunks are stored with embeddings and the model ID, and are re-embedded when the ID changes.
    """

    store: TableStore
    model: TextModel | None = None
    name: str = "policy"

    @property
    def chunk_table(self) -> str:
        return f"{self.name}_chunks"

    @property
    def hash_table(self) -> str:
        return f"{self.name}_hashes"

    def exists(self) -> bool:
        return self.store.exists(self.hash_table)

    def hashes(self) -> DataFrame:
        return (
            self.store.read(self.hash_table)
            if self.exists()
            else create_small_dataframe(self.store.spark, [], HASH_SCHEMA)
        )

    def chunks(self) -> DataFrame:
        """Return the chunks of each document's current revision."""
        return self._current_chunks().drop("revision", "model_id")

    def refresh(self, snapshots_df: DataFrame, complete: bool = False) -> DataFrame:
        """Index the latest snapshot of each document and return the action taken for each.

        Documents missing from `snapshots_df` are removed if `complete` is true, and retained otherwise.
        Hashes are computed during the scan, so only the bodies of changed documents are shuffled.
        """
        if self.model and self.exists():
            self._follow_model()
        existing_hashes_df = self.hashes()
        latest_df = get_latest_snapshots(
            snapshots_df.select(
                "doc_id", "fetched_at", source_hash().alias("source_hash")
            )
        )
        previous_hash = col("previous_hash")
        action = (
            when(previous_hash.isNull(), "added")
            .when(previous_hash == col("source_hash"), "kept")
            .otherwise("rebuilt")
        )
        diff = latest_df.join(
            existing_hashes_df.selectExpr("doc_id", "source_hash AS previous_hash"),
            "doc_id",
            "left",
        )
        diff = Sized.of(diff.withColumn("action", action))
        if (
            complete
            and self.exists()
            and not existing_hashes_df.join(diff.rows, "doc_id", "left_anti").isEmpty()
        ):
            existing_hashes_df = self.store.save(
                self.hash_table,
                existing_hashes_df.join(diff.rows, "doc_id", "left_semi"),
            )
        changed_docs = diff.where("action != 'kept'")
        if not (self.exists() and changed_docs.rows.isEmpty()):
            self._replace_documents(snapshots_df, changed_docs, existing_hashes_df)
        summary_df = diff.rows.join(
            self.hashes().select("doc_id", "chunk_count"), "doc_id"
        )
        return summary_df.select(
            "doc_id", "previous_hash", "source_hash", "action", "chunk_count"
        )

    def _replace_documents(
        self,
        snapshots_df: DataFrame,
        changed_docs: Sized,
        existing_hashes_df: DataFrame,
    ) -> None:
        revision = uuid.uuid4().hex
        is_first_build = not self.store.exists(self.chunk_table)
        changed_snapshots_df = lookup_join(
            snapshots_df, changed_docs, ["doc_id", "fetched_at"], "left_semi"
        )
        chunks_df = chunk_documents(get_latest_snapshots(changed_snapshots_df))
        if self.model:
            chunks_df = self._embedded(chunks_df)
        self.store.write(
            self.chunk_table, chunks_df.withColumn("revision", lit(revision)), "append"
        )

        stored_df = self.store.read(self.chunk_table)
        chunk_counts_df = (
            stored_df.where(col("revision") == revision).groupBy("doc_id").count()
        )
        new_hashes_df = changed_docs.rows.join(
            chunk_counts_df, "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "source_hash",
            f"'{revision}' AS revision",
            "zeroifnull(count) AS chunk_count",
        )
        hashes_df = self.store.save(
            self.hash_table,
            new_hashes_df.unionByName(
                existing_hashes_df.join(
                    changed_docs.as_join_side(), "doc_id", "left_anti"
                )
            ),
        )
        if not is_first_build:
            current_chunk_count = hashes_df.agg(
                zeroifnull(F.sum("chunk_count"))
            ).first()[0]
            if current_chunk_count < stored_df.count() * (1 - MAX_SUPERSEDED_SHARE):
                self.store.rewrite(self.chunk_table, self._current_chunks())

    def _follow_model(self) -> None:
        """Re-embed the current chunks in a single write if their embeddings came from a different model."""
        first_row = self.store.read(self.chunk_table, "model_id string").first()
        if first_row and first_row.model_id != self.model.model_id:
            self.store.rewrite(self.chunk_table, self._embedded(self._current_chunks()))

    def _embedded(self, chunks_df: DataFrame) -> DataFrame:
        embedded_df = self.model.embed(chunks_df, CHUNK_KEY, "chunk_text")
        embedding = col("embedding").cast("array<double>")
        return embedded_df.withColumns(
            {"embedding": embedding, "model_id": lit(self.model.model_id)}
        )

    def _current_chunks(self) -> DataFrame:
        stored_df = self.store.read(self.chunk_table)
        return stored_df.join(
            self.hashes(), ["doc_id", "revision"], "left_semi"
        ).select(*stored_df.columns)
