"""Batch inference with text models inside Spark tasks.

A model is any picklable callable. An embedder takes a list of texts and returns a vector for each; a
pair scorer takes two lists of texts and returns a score for each pair. No weights are bundled;
`OnnxPairScorer` runs a pretrained model from its files.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from latecast.functions.text import null_to_empty
from latecast.session import ship_to_executors

ship_to_executors(__name__)

Embedder = Callable[[list[str]], Sequence[Sequence[float]]]
PairScorer = Callable[[list[str], list[str]], Sequence[float]]

BATCH_SIZE = 50
PROBE_TEXTS = [
    "delivery",
    "A missed express slot costs ten credits.",
    "Storm delays: targets, penalties and thresholds",
]


class TextModel(Protocol):
    """Embeds texts as vectors of length `dimensions`. Only vectors with the same `model_id` are comparable."""

    model_id: str
    dimensions: int

    def embed(
        self, df: DataFrame, keys: Sequence[str], text: Column | str
    ) -> DataFrame:
        """Add an `embedding` column for `text`. `keys` must uniquely identify each row."""


def embed_text(
    text: Column | str,
    embedder: Embedder,
    dimensions: int,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Embed a text column, calling the embedder with at most `batch_size` texts at a time."""

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            vectors = [
                np.asarray(vector, np.float32)
                for vector in _predict_in_batches(embedder, batch_size, texts)
            ]
            if invalid_lengths := {len(vector) for vector in vectors} - {dimensions}:
                raise ValueError(
                    f"the model gave vectors of {min(invalid_lengths)} numbers instead of {dimensions}"
                )
            yield pa.array(vectors, pa.list_(pa.float32()))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    return embed.asNondeterministic()(null_to_empty(text))


@dataclass(frozen=True)
class BatchEmbedding:
    """Adapts an embedder to the `TextModel` protocol."""

    embedder: Embedder
    model_id: str
    dimensions: int

    @classmethod
    def of(cls, embedder: Embedder) -> "BatchEmbedding":
        """Fingerprint the model by embedding `PROBE_TEXTS`. Calls a copy so the original stays unloaded."""
        vectors = np.asarray(copy(embedder)(PROBE_TEXTS), np.float64)
        return cls(
            embedder,
            hashlib.sha256(vectors.round(4).tobytes()).hexdigest()[:32],
            vectors.shape[1],
        )

    def embed(
        self, df: DataFrame, keys: Sequence[str], text: Column | str
    ) -> DataFrame:
        return df.withColumn(
            "embedding", embed_text(text, self.embedder, self.dimensions)
        )


def score_text_pair(
    left: Column | str,
    right: Column | str,
    scorer: PairScorer,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Score the relevance of each text pair, calling the scorer with at most `batch_size` pairs at a time."""

    @arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left_texts, right_texts in batches:
            yield pa.array(
                map(
                    float,
                    _predict_in_batches(scorer, batch_size, left_texts, right_texts),
                ),
                pa.float64(),
            )

    return score(null_to_empty(left), null_to_empty(right))


def _predict_in_batches(
    model: Callable, batch_size: int, *columns: pa.Array
) -> Iterator:
    for start in range(0, len(columns[0]), batch_size):
        inputs = [column.slice(start, batch_size).to_pylist() for column in columns]
        outputs = model(*inputs)
        if len(outputs) != len(inputs[0]):
            raise ValueError(
                f"the model gave {len(outputs)} answers for {len(inputs[0])} inputs"
            )
        yield from outputs


@dataclass(frozen=True)
class OnnxPairScorer:
    """A pretrained ONNX cross-encoder, loaded once per task. Requires onnxruntime and tokenizers.

    A pair that exceeds the model's context window is split into overlapping windows and gets their maximum score.
    """

    model_file: str
    tokenizer_file: str
    window: int = 512

    @classmethod
    def distribute(
        cls,
        spark: SparkSession,
        model_path: str,
        tokenizer_path: str,
        window: int = 512,
    ) -> "OnnxPairScorer":
        """Distribute the model and tokenizer files to every executor and return a scorer that uses them."""
        for path in (model_path, tokenizer_path):
            spark.sparkContext.addFile(path)
        return cls(
            model_path.rpartition("/")[2], tokenizer_path.rpartition("/")[2], window
        )

    @cached_property
    def _loaded(self) -> tuple:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(self.tokenizer_file))
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window, stride=self.window // 8)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return tokenizer, onnxruntime.InferenceSession(
            SparkFiles.get(self.model_file), options
        )

    def __call__(self, queries: list[str], passages: list[str]) -> np.ndarray:
        tokenizer, model = self._loaded
        pairs = [
            [encoding, *encoding.overflowing]
            for encoding in tokenizer.encode_batch(list(zip(queries, passages)))
        ]
        windows = [window for pair in pairs for window in pair]
        max_length = max(len(window) for window in windows)
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        inputs = {
            model_input.name: np.array(
                [
                    getattr(window, encoding_attrs[model_input.name])
                    + [0] * (max_length - len(window))
                    for window in windows
                ],
                np.int64,
            )
            for model_input in model.get_inputs()
        }
        scores = model.run(None, inputs)[0].reshape(len(windows), -1)[:, -1]
        return np.maximum.reduceat(
            scores, np.cumsum([0] + [len(pair) for pair in pairs[:-1]])
        )
