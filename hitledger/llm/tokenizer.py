"""Batch tokenization using a ``tokenizers`` vocabulary file.

The library spends most of its time on per-word overhead for repeated words. When a vocabulary is
known to encode words independently, texts are split into words, each distinct word is encoded
once per batch, and plain alphabetic words are encoded in bulk by ``merges``. All other text falls
back to the library. The resulting ids always match the library's.
"""

import json
import os
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hitledger.llm.arrays import Ragged
from hitledger.llm.merges import BpeModel, byte_symbols
from hitledger.llm.tasks import WorkerSingleton

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_PLAIN_WORD_BYTES = 32
_TEXTS_PER_CALL = 4096

# Pipeline steps that never cross word boundaries, as serialised in vocabulary files.
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = (
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# ASCII letters and digits, and UTF-8 lead bytes that never start a whitespace character.
_STARTS_WORD = np.array(
    [
        bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_tokenizer(
    spark: SparkSession, path: str, match_special_tokens: bool = True
) -> WorkerSingleton["BatchTokenizer"]:
    """Read a vocabulary file and distribute it to the executors, so they need no local copy."""
    return WorkerSingleton(
        spark, BatchTokenizer, Path(path).read_text("utf-8"), match_special_tokens
    )


class BatchTokenizer:
    """Encodes and decodes Arrow arrays, without truncation, padding or added special tokens.

    If ``match_special_tokens`` is false, special token strings are encoded as ordinary text.
    """

    def __init__(self, config_json: str, match_special_tokens: bool = True) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = not match_special_tokens
        config = json.loads(config_json)
        self._words = (
            _PlainWords(config, self._library)
            if _encodes_words_independently(config)
            else None
        )
        self.id_limit = max(self._library.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._library.id_to_token, range(self.id_limit)), pa.string()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as 32-bit token ids. ``texts`` must not contain nulls."""
        if self._words is None:
            return self._encode_by_library(texts)
        segments, offsets = self._words.cut(texts)
        encoded = segments.dictionary_encode()
        is_plain = self._words.are_plain(encoded.dictionary)
        plain_ids = self._words.encode(encoded.dictionary.filter(is_plain))
        fallback_ids = self._encode_by_library(encoded.dictionary.filter(~is_plain))
        lookup_rows = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        lookup = Ragged.from_arrow(
            pa.concat_arrays([plain_ids.to_arrow(), fallback_ids.to_arrow()])
        )
        return Ragged(lookup_rows[encoded.indices.to_numpy()], offsets).expand(lookup)

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to text, including special tokens. Unknown ids are skipped."""
        ids = ids.where((ids.values >= 0) & (ids.values < self.id_limit))
        if self._library.decoder is None and not self._tokens.null_count:
            return pc.binary_join(
                ids.holding(self._tokens.take(ids.values)).to_arrow(), " "
            )
        texts = [
            self._library.decode(row.tolist(), skip_special_tokens=False) for row in ids
        ]
        return pa.array(texts, pa.string())

    def _encode_by_library(self, texts: pa.Array) -> Ragged:
        rows = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._library.encode_batch_fast(batch, add_special_tokens=False)
            rows += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, rows), np.int64)
        return Ragged.from_lengths(
            np.fromiter(chain.from_iterable(rows), np.int32), lengths
        )


class _PlainWords:
    """Fast-path encoder for plain words.

    A plain word is a short run of letters with an optional leading space, unchanged by
    normalisation apart from lowercasing.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer) -> None:
        self._merges = BpeModel(config["model"])
        self._lowers = _LOWERCASE in _steps(config["normalizer"], "normalizers")
        self._drops_spaces = _WORD_SPLIT in _steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        # Up to U+07FF, characters take at most two bytes and no two letters compose under NFC.
        candidates = list(filter(str.isalpha, map(chr, range(0x800))))
        letters = [
            letter
            for letter, normalized in zip(
                candidates, self._normalize(pa.array(candidates)).to_pylist()
            )
            if normalize(letter) == normalized
            and len(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{normalized}a")) == 1
        ]
        self._pattern = f"^ ?[{''.join(letters)}]+$"
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, letters):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True
        added_token_chars = set(
            chain(*(token["content"] for token in config["added_tokens"]))
        )
        self._is_mark = np.isin(
            np.arange(256), [ord(char) for char in set(punctuation) - added_token_chars]
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed token boundaries and return the segments and per-text offsets.

        Splits occur before a space or around a newline that precedes a word, and between a
        letter and a punctuation mark.
        """
        text_bytes = _utf8_byte_view(texts)
        data = text_bytes.values
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[text_bytes.offsets] = True
        precedes_word = _STARTS_WORD[data[1:]] & ~is_boundary[1:-1]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & precedes_word
        newlines = np.flatnonzero((data[:-1] == ord("\n")) & precedes_word)
        punct_offsets = np.flatnonzero(self._is_mark[data[2:]])
        punct_offsets = (
            punct_offsets[
                self._ends_letter[data[punct_offsets], data[punct_offsets + 1]]
            ]
            + 2
        )
        is_boundary[np.concatenate([newlines, newlines + 1, punct_offsets])] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return segments, np.searchsorted(boundaries, text_bytes.offsets)

    def are_plain(self, segments: pa.Array) -> np.ndarray:
        is_short = pc.binary_length(segments).to_numpy() <= _MAX_PLAIN_WORD_BYTES
        return is_short & np.asarray(pc.match_substring_regex(segments, self._pattern))

    def encode(self, words: pa.Array) -> Ragged:
        return self._merges.encode(_utf8_byte_view(self._normalize(words)))

    def _normalize(self, words: pa.Array) -> pa.Array:
        words = pc.utf8_lower(words) if self._lowers else words
        return pc.ascii_ltrim(words, " ") if self._drops_spaces else words


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _encodes_words_independently(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, where ``_PlainWords`` splits preserve ids."""
    model = config["model"]
    normalizers = _steps(config["normalizer"], "normalizers")
    *split_steps, last_step = _steps(config["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    suffixes = "", model.get("end_of_word_suffix") or ""
    uses_regex = last_step.get("use_regex", True)
    return (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            byte + suffix in model["vocab"]
            for byte in byte_symbols()
            for suffix in suffixes
        )
        and len(set(map(str, model["merges"]))) == len(model["merges"])
        and last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"]
        and (
            not split_steps and not normalizers
            if uses_regex
            else split_steps == [_WORD_SPLIT]
        )
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or any(map(str.isspace, token["content"]))
            or _STARTS_WORD[token["content"].encode()[0]]
            for token in config["added_tokens"]
        )
    )


def _utf8_byte_view(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of each string's UTF-8 bytes. ``strings`` must not contain nulls."""
    strings = strings.cast(pa.string())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8), bounds).between(0, len(strings))
