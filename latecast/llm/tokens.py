"""Executor-side tokenization using a tokenizer definition from the `tokenizers` library."""

import codecs
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from latecast.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    chunk_by_size,
    rebatch_by_text_size,
)
from latecast.session import ship_to_executors

ship_to_executors(__name__)

TEXT_BATCH_BYTES = 4 << 20
TOKENIZER_BATCH_BYTES = 16 << 10
MAX_CACHE_BYTES = 64 << 20
ID_LIST_TYPE = pa.list_(pa.uint32())
LATIN_WORD_PATTERN = "^[!-~\u00c0-\u024f]+$"
WORD_WITH_PUNCTUATION_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
# Byte-level models map unprintable bytes to code points from 256 upwards, and all other bytes to themselves.
UNPRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
BYTE_CHARACTERS = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


class CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word, provided the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.latin_words = LatinWords.of(self.tokenizer, json.loads(definition))
        probe = " One  of the\tdogs, it 's\n\n12 3\r\n\x0b\x0c."
        full_text_ids = self._tokenized(pa.array([probe]))
        per_word_ids = self._tokenized(pa.array(probe.split()))
        self.drops_white_space = full_text_ids.flatten().equals(per_word_ids.flatten())
        self.words = pa.array([], pa.string())
        self.word_ids = full_text_ids[:0]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets at which each text starts."""
        ids = (
            _encode_by_word(texts, self._ids_of_forms)
            if self.drops_white_space
            else self._tokenized(texts)
        )
        return ids.flatten().to_numpy(), lengths_to_offsets(list_lengths(ids))

    def _ids_of_forms(self, unique_words: pa.StringArray) -> pa.ListArray:
        """Encode words, sharing one cache entry for 'Word', 'word,' and 'word.' when the ids are unaffected."""
        if not (self.latin_words and self.latin_words.folds_case_and_parts_stops):
            return self._ids_of_words(unique_words)
        normalized = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(unique_words), ".", " ."), ",", " ,"
        )
        can_normalize = pc.match_substring_regex(
            unique_words, WORD_WITH_PUNCTUATION_PATTERN
        )
        return _encode_by_word(
            pc.if_else(can_normalize, normalized, unique_words), self._ids_of_words
        )

    def _ids_of_words(self, unique_words: pa.StringArray) -> pa.ListArray:
        if self.words.nbytes + self.word_ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since common words tend to be seen early.
            self.words, self.word_ids = (
                self.words[: len(self.words) // 2],
                self.word_ids[: len(self.words) // 2],
            )
        cache_indices = np.full(len(unique_words) + 1, -1)
        cache_indices[
            pc.index_in(self.words, unique_words)
            .fill_null(len(unique_words))
            .to_numpy()
        ] = np.arange(len(self.words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_latin = (
            self.latin_words.takes(unique_words.take(misses))
            if self.latin_words
            else np.zeros(len(misses), bool)
        )
        latin_words = unique_words.take(misses[is_latin])
        other_words = unique_words.take(misses[~is_latin])
        cache_indices[np.append(misses[is_latin], misses[~is_latin])] = len(
            self.words
        ) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, latin_words, other_words])
        self.word_ids = pa.concat_arrays(
            [self.word_ids, *self._latin_ids(latin_words), self._tokenized(other_words)]
        )
        return self.word_ids.take(cache_indices[:-1])

    def _latin_ids(self, words: pa.StringArray) -> Iterator[pa.ListArray]:
        for chunk in chunk_by_size(
            pc.binary_length(words).to_numpy(), TOKENIZER_BATCH_BYTES
        ):
            ids = self.latin_words.ids(words[chunk])
            yield self._tokenized(words[chunk]) if ids is None else ids

    def _tokenized(self, texts: pa.StringArray) -> pa.ListArray:
        ids = []
        for chunk in chunk_by_size(
            pc.binary_length(texts).to_numpy(), TOKENIZER_BATCH_BYTES
        ):
            encodings = self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids.append(pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE))
        return pa.chunked_array(ids, ID_LIST_TYPE).combine_chunks()


class LatinWords:
    """A fast path that calls a tokenizer's normalizer, split pattern and model once each per batch of words.

    The full tokenizer tracks character offsets through these steps, which dominates the per-word cost.
    This path accepts only words made of Latin letters and printable ASCII, because all regex engines
    behave the same on those.
    """

    def __init__(self, tokenizer: Tokenizer, split_pattern: str):
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = regex.compile(f" |{split_pattern}").findall
        self.added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = CharDelimiterSplit(_to_byte_level("\n"))
        self.space_ids = self._ids_of([" "])
        lowercases_and_splits = self.split(self.normalize("Aé.ÉB,")) == [
            "aé",
            ".",
            "éb",
            ",",
        ]
        self.folds_case_and_parts_stops = lowercases_and_splits and all(
            regex.search(r"[^\p{L}., ]", token) for token in self.added
        )

    @classmethod
    def of(cls, tokenizer: Tokenizer, definition: dict) -> "LatinWords | None":
        """Build the fast path, or return None unless the tokenizer keeps regex matches and byte-level encodes them."""
        match definition["normalizer"] and (definition["pre_tokenizer"] or {}).get(
            "pretokenizers"
        ):
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if not regex.compile(pattern).groups:
                return cls(tokenizer, pattern)
        return None

    def takes(self, words: pa.StringArray) -> np.ndarray:
        is_supported = pc.match_substring_regex(words, LATIN_WORD_PATTERN)
        for token in self.added:
            is_supported = pc.and_not(
                is_supported, pc.match_substring(words, token, ignore_case=True)
            )
        return is_supported.to_numpy(zero_copy_only=False)

    def ids(self, words: pa.StringArray) -> pa.ListArray | None:
        """Return each word's ids by splitting on the space token, or None if the space and word counts differ."""
        ids = self._ids_of(
            self.split(
                self.normalize(" ".join(words.to_numpy(zero_copy_only=False)) + " ")
            )
        )
        space_indices = np.flatnonzero(np.isin(ids, self.space_ids))
        if len(space_indices) != len(words):
            return None
        offsets = np.append(0, space_indices - np.arange(len(words))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, space_indices))

    def _ids_of(self, pre_tokens: list[str]) -> np.ndarray:
        (encoding,) = self.model.encode_batch_fast(
            [_to_byte_level("\n".join(pre_tokens))], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _encode_by_word(
    texts: pa.StringArray, encode_words: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once, then assemble the token ids of each text."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    ids = encode_words(encoded.dictionary).take(encoded.indices)
    offsets = lengths_to_offsets(list_lengths(ids))[
        lengths_to_offsets(list_lengths(words))
    ]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.flatten())


def _to_byte_level(text: str) -> str:
    return codecs.charmap_decode(text.encode(), "strict", BYTE_CHARACTERS)[0]


def choose_id_dtype(definition: str, end_id: int) -> str:
    """Return the narrowest little-endian NumPy dtype (uint16 or uint32) that fits every token id."""
    return (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )


def tokenize(
    batches: Iterator[pa.RecordBatch], broadcast: Broadcast, end_id: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `doc_tokens` (the token count) and `ids` (the token ids followed by `end_id`, as bytes).

    `broadcast` holds a dict with the tokenizer's 'definition'. Workers reuse broadcast values across
    tasks, so the encoder is stored in the same dict to keep its word cache warm.
    """
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = CachingTokenizer(broadcast.value["definition"])
    for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
        ids, offsets = broadcast.value["encoder"].encode(
            batch["text"].cast(pa.string()).fill_null("")
        )
        terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
        counts = np.diff(offsets) + 1
        yield batch.drop_columns("text").append_column(
            "doc_tokens", pa.array(counts)
        ).append_column("ids", as_binary(terminated_ids, counts))


def as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Pack `ids` into a binary array in which row i holds the bytes of the next `counts[i]` ids."""
    offsets = (lengths_to_offsets(counts) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
