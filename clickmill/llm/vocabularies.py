"""Batch tokenization with public tokenizer files. Each file must be available at the same path on every executor."""

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from clickmill.llm import arrays
from clickmill.llm.texts import WordSpans

# Pre-tokenization pattern applied before the BPE merges of a ``.tiktoken`` rank file.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A vocabulary clears its word cache once it holds more than this many token ids.
_MAX_REMEMBERED_IDS = 8_000_000
_STRINGS_PER_CALL = 4_096


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer loaded from a ``.json`` (tokenizers), ``.model`` (SentencePiece) or ``.tiktoken`` file.

    Token ids are returned as a ragged array with one row per text, without added special tokens. Only the path
    is serialized, so each task loads its own copy and releases it on completion.
    """

    def __init__(self, path: str):
        self.path = path
        self.fallback_ids = np.zeros(0, np.uint32)
        loaders = {
            ".json": self._load_json,
            ".model": self._load_model,
            ".tiktoken": self._load_ranks,
        }
        self._encode = loaders[Path(path).suffix](path)
        self._forget()

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.path,)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts and return their token ids and offsets."""
        ids, sizes = [np.zeros(0, "<u4")], []
        for batch in batched(texts, _STRINGS_PER_CALL):
            encoded = self._encode(list(batch))
            sizes.extend(map(len, encoded))
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
        return np.concatenate(ids), arrays.sizes_to_offsets(np.array(sizes, np.int64))

    def encode_words(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word and return their token ids and offsets. Only uncached words are tokenized."""
        if len(self._ids) > _MAX_REMEMBERED_IDS:
            self._forget()
        codes, unique_hashes = pd.factorize(words.hashes, sort=True)
        word_idx = np.empty(len(unique_hashes), np.int64)
        word_idx[codes] = np.arange(len(codes))
        cache_idx = np.searchsorted(self._hashes, unique_hashes)
        is_miss = self._hashes[cache_idx] != unique_hashes
        self._remember(words, word_idx[is_miss], cache_idx[is_miss])
        cache_idx += np.cumsum(is_miss) - is_miss
        starts = self._starts[cache_idx][codes]
        sizes = self._sizes[cache_idx][codes]
        return (
            self._ids[arrays.concat_ranges(starts, sizes)],
            arrays.sizes_to_offsets(sizes)[words.bounds],
        )

    def _remember(
        self, words: WordSpans, word_idx: np.ndarray, cache_idx: np.ndarray
    ) -> None:
        lengths = words.ends[word_idx] - words.starts[word_idx]
        word_bytes = words.symbols[
            arrays.concat_ranges(words.starts[word_idx], lengths)
        ]
        strings = arrays.to_binary_array(
            word_bytes, arrays.sizes_to_offsets(lengths)
        ).cast(pa.string())
        ids, offsets = self.encode(strings.to_numpy(zero_copy_only=False).tolist())
        self._hashes = np.insert(self._hashes, cache_idx, words.hashes[word_idx])
        self._starts = np.insert(self._starts, cache_idx, len(self._ids) + offsets[:-1])
        self._sizes = np.insert(self._sizes, cache_idx, np.diff(offsets))
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        # The cache is sorted by hash and ends with a max-value sentinel, so binary searches always stay in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._sizes, self._ids = (
            np.zeros(1, np.int32),
            np.zeros(1, np.int32),
            np.zeros(0, "<u4"),
        )

    def _load_json(self, path: str) -> Callable[[list[str]], list[list[int]]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_file(path)
        return lambda texts: [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _load_model(self, path: str) -> Callable[[list[str]], list[list[int]]]:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.fallback_ids = np.flatnonzero(model.is_byte(list(range(len(model)))))
        return lambda texts: model.encode(texts, num_threads=1)

    def _load_ranks(self, path: str) -> Callable[[list[str]], list[list[int]]]:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        model = tiktoken.Encoding(
            Path(path).stem,
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        # Prepend a space, as SentencePiece does, so words are tokenized as they would be in running text.
        return lambda texts: [model.encode_ordinary(" " + text) for text in texts]


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary and cache it in the worker for reuse across tasks."""
    return Vocabulary(path)
