"""Full-text encoding with a pretrained tokenizer, matching its library's output exactly."""

import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from importlib.metadata import version
from itertools import batched, chain, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from pagemill.llm.arrays import cut_bytes, flatten_bytes, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each task caches token ids for the first chunks it sees, up to this many bytes of chunks.
_MAX_CACHE_BYTES = 12 << 20
_TEXTS_PER_CALL = 256

# Tokenizer pipeline steps that never read across the boundaries from `_chunk_offsets`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_CHUNK_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass
class Tokenizer:
    """A picklable tokenizer, sent to executors as its library name and vocabulary file content.

    It does not add special tokens, truncate or pad. If the config guarantees that tokens never span
    words, texts are split into word-sized chunks and each distinct chunk is encoded only once.
    """

    library: str
    content: bytes = field(repr=False)

    def __post_init__(self):
        self._remembered = (pa.array([], pa.large_binary()),) * 2

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a `.model` file for `sentencepiece` or a `.json` file for `tokenizers`."""
        file = Path(path)
        return cls(
            "sentencepiece" if file.suffix == ".model" else "tokenizers",
            file.read_bytes(),
        )

    def __reduce__(self):
        return type(self), (self.library, self.content)

    def version_digest(self) -> str:
        """Return a digest that changes whenever the vocabulary or library version changes."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offset."""
        if not self._splits_words:
            return self._encode_whole(texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = cut_bytes(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_chunks(chunks.dictionary).take(chunks.indices)
        )
        first_chunks = np.searchsorted(chunk_offsets, text_offsets)
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[first_chunks] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each distinct chunk's token ids as bytes, encoding only cache misses."""
        cached_chunks, ids = self._remembered
        cache_indices = np.array(pc.index_in(chunks, cached_chunks).fill_null(-1))
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.asarray(
            pc.match_substring_regex(chunks.take(misses), "^ [A-Za-z]")
        )
        words = misses[is_word]
        non_words = misses[~is_word]
        cache_indices[np.append(words, non_words)] = len(cached_chunks) + np.arange(
            len(misses)
        )
        words = chunks.take(words)
        non_words = chunks.take(non_words)
        encoded = [
            *map(self._encode_words, batched(_decode_chunks(words), _TEXTS_PER_CALL))
        ]
        encoded.append(self._encode_whole(_decode_chunks(non_words)))
        cached_chunks = pa.concat_arrays([cached_chunks, words, non_words])
        ids = pa.concat_arrays([ids, *starmap(cut_bytes, encoded)])
        if cached_chunks.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = cached_chunks, ids
        return ids.take(cache_indices)

    def _encode_words(self, chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks that start with a space and a letter as one string, halving the cost."""
        encoding = self._loaded.encode("".join(chunks), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        offsets = np.searchsorted(
            token_starts, lengths_to_offsets(list(map(len, chunks)))
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE), offsets

    def _encode_whole(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = []
        for batch in map(list, batched(texts, _TEXTS_PER_CALL)):
            if self.library == "sentencepiece":
                rows += self._loaded.encode(batch, num_threads=1)
            else:
                encodings = self._loaded.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                rows += [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(rows), TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, rows)))

    @cached_property
    def _loaded(self):
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A post-processor could trim the offsets that `_encode_words` relies on.
        tokenizer.post_processor = tokenizers.processors.Sequence([])
        return tokenizer

    @cached_property
    def _splits_words(self) -> bool:
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        splitter, *later_steps = _flatten_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        other_steps = [
            *_flatten_steps(config["normalizer"], "normalizers"),
            *later_steps,
        ]
        return (
            _matches_any(splitter, _WORD_SPLITTERS)
            and all(_matches_any(step, _CHUNK_SAFE_STEPS) for step in other_steps)
            and all(map(_is_chunk_safe_token, config["added_tokens"]))
        )


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries.

    Split between texts, after an ASCII letter followed by a byte up to `.` (such as whitespace or
    a comma), and before a space followed by an ASCII letter.
    """
    lowered = data | 0x20
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & (data[1:] <= ord("."))
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decode_chunks(chunks: pa.Array) -> list[str]:
    return chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
    return any(pattern.items() <= step.items() for pattern in patterns)


def _is_chunk_safe_token(added_token: dict) -> bool:
    """Check that the token matches on its bytes alone, with no chunk boundary inside or after it."""
    if any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        return False
    return (
        len(_chunk_offsets(*flatten_bytes(pa.array([added_token["content"] + "a"]))))
        == 2
    )
