"""Batch byte-level BPE encoding, in which each task encodes each distinct word only once.

The byte-level BPE pre-tokenizer always starts a new pre-token at the last whitespace character before a word,
regardless of the preceding text, so splitting there does not change the tokens. The spans between these split
points are called segments here: a word with its leading space and its punctuation.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from funnelwright.llm.support.batches import Texts, lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ENCODING_BATCH_BYTES = 2 << 20
_MAX_CACHE_BYTES = 32 << 20
_SEGMENTS_PER_CALL = 4096

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# Leading bytes of every character that Unicode or a regex engine may treat as whitespace.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class EncodedBatch:
    """The concatenated token ids of a batch, with the offsets of its segments and texts."""

    ids: np.ndarray
    segment_bytes: np.ndarray
    segment_tokens: np.ndarray
    text_segments: np.ndarray

    @property
    def text_tokens(self) -> np.ndarray:
        return self.segment_tokens[self.text_segments]


class Encoder:
    """Wraps a byte-level BPE tokenizer from the ``tokenizers`` library. Serialized with the tasks that use it.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory set by ``TOKENIZER_DIR``. The token ids match
    ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        definition = json.loads(path.read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = definition["pre_tokenizer"] or {}
        added_tokens = definition["added_tokens"]
        if (
            definition["normalizer"]
            or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"]
                or token["rstrip"]
                or any(map(str.isspace, token["content"]))
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer, so texts cannot be cut at spaces"
            )
        # The vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in definition["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self.vocabulary_size = max(byte_lengths) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(self.vocabulary_size)],
            np.int32,
        )
        # A special token terminates the preceding text, which changes how the whitespace before it is split.
        self._begins_word = ~_MAY_BEGIN_SPACE
        self._begins_word[[token["content"].encode()[0] for token in added_tokens]] = (
            False
        )
        self._definition = json.dumps(definition, ensure_ascii=False)
        self._tokenizer: Tokenizer | None = None
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.id_type)))

    def encode(self, texts: Texts) -> EncodedBatch:
        is_boundary = self._cuts(texts)
        is_boundary[texts.offsets] = True
        segments = Texts(texts.data, np.flatnonzero(is_boundary))
        dict_encoded = segments.to_arrow().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return EncodedBatch(
            ids=ids.values.to_numpy(),
            segment_bytes=segments.offsets,
            segment_tokens=ids.offsets.to_numpy(),
            text_segments=np.searchsorted(segments.offsets, texts.offsets),
        )

    def _ids_of(self, distinct_segments: pa.Array) -> pa.LargeListArray:
        """Return token ids per segment. The earliest segments, including all common ones, are cached up to a limit."""
        batch_indices = (
            pc.index_in(self._known, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_segments(Texts.of(uncached))]
        )
        if self._known.nbytes + uncached.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Return a mask of segment split points over all byte offsets and the end offset, excluding text boundaries."""
        is_split_point = np.zeros(len(texts.data) + 1, bool)
        is_split_point[:-2] = (
            _IS_SPACE[texts.data[:-1]] & self._begins_word[texts.data[1:]]
        )
        is_split_point[texts.offsets[1:] - 1] = False
        return is_split_point

    def _encode_segments(self, segments: Texts) -> pa.LargeListArray:
        """Tokenize each segment. A segment that starts at a split point can follow any other in one tokenizer call."""
        if self._tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
        is_chunk_boundary = ~self._cuts(segments)[segments.offsets]
        is_chunk_boundary[::_SEGMENTS_PER_CALL] = True
        id_chunks = [np.empty(0, self.id_type)]
        for chunk in Texts(segments.data, segments.offsets[is_chunk_boundary]):
            [encoding] = self._tokenizer.encode_batch_fast(
                [chunk.decode()], add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, self.id_type))
        ids = np.concatenate(id_chunks)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), segments.offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)
