"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of distinct words."""

import json
import re
import string
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from callsift.llm.texts import EncodedWords, lengths_to_offsets

# Each worker caches the first words it sees, up to this limit; these include the common ones.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 64

# Preprocessing config of lowercasing BPE tokenizers with end-of-word markers. With it, a token
# never spans whitespace or a letter-to-punctuation boundary, and Latin letters are lowercased.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*+,-./:;?'
_WORDS_PER_CALL = 128


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split words like "Word," into "word" and ",". Others are unchanged, with an empty suffix."""
    stems, suffixes = pc.ascii_rtrim(words, _PUNCTUATION), pc.utf8_ltrim(
        words, _LATIN_LETTERS
    )
    n_bytes = [pc.binary_length(part) for part in (words, stems, suffixes)]
    is_splittable = pc.equal(n_bytes[0], pc.add(*n_bytes[1:]))
    stems = pc.if_else(is_splittable, pc.utf8_lower(stems), words)
    return pa.concat_arrays([stems, pc.if_else(is_splittable, suffixes, "")])


@dataclass(frozen=True)
class Encoder:
    """Encodes texts inside a task, exactly matching the tokenizer with no special tokens added.

    If the tokenizer encodes words independently, only uncached words are passed to it, which is
    many times faster. The cache lives in the broadcast value, which a worker reuses across tasks.
    """

    shared: Broadcast[tuple[Tokenizer, dict[str, bytes]]]
    dtype: np.dtype
    word_by_word: bool

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be non-null."""
        if not self.word_by_word:
            return [np.array(self._in_full(text.as_py()), self.dtype) for text in texts]
        words = EncodedWords.of(texts)
        parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids_per_part = self._ids_of(parts.dictionary).take(interleaved_indices)
        ids_per_word = pa.LargeListArray.from_arrays(
            ids_per_part.offsets[::2], ids_per_part.values
        )
        token_ids = ids_per_word.take(words.codes)
        end_offsets = token_ids.offsets.to_numpy()[np.cumsum(words.counts)]
        return np.split(token_ids.flatten().to_numpy(), end_offsets)[:-1]

    def _in_full(self, text: str) -> list[int]:
        tokenizer, _ = self.shared.value
        return tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of(self, distinct_words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word, using the cache where possible.

        Words of only lowercase Latin letters need just the BPE merges, so they skip normalization
        and pre-tokenization.
        """
        tokenizer, cache = self.shared.value
        apply_merges = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        lowercase_letters = _LATIN_LETTERS.lower()
        byte_level_map = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in lowercase_letters
        }
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(cache.get, words))
        for index in [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]:
            if (word := words[index]).strip(lowercase_letters):
                token_ids = self._in_full(word)
            else:
                token_ids = [
                    token.id for token in apply_merges(word.translate(byte_level_map))
                ]
            encodings[index] = array(self.dtype.char, token_ids).tobytes()
            if len(word) <= MAX_CACHED_WORD_LENGTH and len(cache) < MAX_CACHED_WORDS:
                cache[word] = encodings[index]
        lengths = (
            np.fromiter(map(len, encodings), np.int64, len(encodings))
            // self.dtype.itemsize
        )
        flat_ids = np.frombuffer(b"".join(encodings), self.dtype)
        return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), flat_ids)


@contextmanager
def shared_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Iterator[Encoder]:
    """Load a driver-local tokenizer file and broadcast it for the duration of a ``with`` block."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    max_token_id = max(end_id, *tokenizer.get_vocab().values())
    dtype = np.dtype(np.uint16 if max_token_id < 1 << 16 else np.uint32)
    broadcast = spark.sparkContext.broadcast((tokenizer, {}))
    try:
        yield Encoder(broadcast, dtype, _encodes_word_by_word(tokenizer))
    finally:
        broadcast.unpersist()
