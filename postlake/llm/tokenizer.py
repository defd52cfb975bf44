"""Broadcast a Hugging Face ``tokenizers`` file to the executors and apply it to batches of texts."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from postlake import storage
from postlake.llm.arrays import to_binary_array, flatten_bytes

# Token ids are serialized as binary values of little-endian uint32.
ID_TYPE = np.dtype("<u4")

# A worker clears its cache of encoded words once it exceeds this size.
MAX_CACHE_BYTES = 48 << 20

# Unicode noncharacter used as a delimiter when encoding many words in one call.
_SEPARATOR = "\uffff"
_WORDS_PER_CALL = 256
# Lookup table of the bytes that can end a UTF-8 encoded whitespace character.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "It's one of the  12 345 texts, i.e. isn't it?\nYes.\n\n \tNo!  \n(so) 's 中文 é \u0301 end \n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Read a tokenizer file and broadcast it. Its size does not depend on the corpus."""
    definition = storage.read_text_file(spark, path)
    version = f"{PurePosixPath(path).stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
    return BroadcastTokenizer(
        version, spark.sparkContext.broadcast({"definition": definition})
    )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A broadcast tokenizer for use in tasks. ``version`` combines the file name with a content hash."""

    version: str
    broadcast: Broadcast

    def codec(self) -> Codec:
        """Return this process's codec, cached on the broadcast value so that a worker's tasks share its word cache."""
        shared = self.broadcast.value
        if "codec" not in shared:
            shared["codec"] = Codec(shared["definition"])
        return shared["codec"]


class Codec:
    """Encodes and decodes text exactly as ``tokenizers`` does, without adding special tokens, truncating or padding.

    Most tokenizers never merge a word with the whitespace or punctuation that follows it. For those, texts are split
    into words and each distinct word is encoded once and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = _load_tokenizer(definition)
        self._unchanged = None
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        self._tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self.id_count = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(self.id_count)],
            pa.large_string(),
        )
        self._forget()
        self._marks = [
            punctuation for punctuation in ".," if self._ends_a_word(punctuation)
        ]
        self._by_word = all(map(self._ends_a_word, " \n")) and (
            self._encode_by_word(pa.array([_PROBE_TEXT])).to_pylist()
            == self.encode_each([_PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts to token ids. A null text produces no tokens."""
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array(
            self.encode_each(texts.cast(pa.large_string()).fill_null("").to_pylist()),
            pa.large_binary(),
        )

    def encode_each(self, texts: list[str]) -> list[bytes]:
        """Encode a small list of texts directly with the tokenizer, bypassing the word cache."""
        tokenizer = (
            self._without_separator()
            if any(_SEPARATOR in text for text in texts)
            else self._tokenizer
        )
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode serialized token ids to text, keeping special tokens. Null decodes to an empty string."""
        data, bounds = flatten_bytes(encoded)
        ids, bounds = data.view(ID_TYPE), bounds // ID_TYPE.itemsize
        if (
            self._tokenizer.decoder is None
            and ids.max(initial=0) < self.id_count
            and not self._tokens.null_count
        ):
            # Without a decoder, the library just joins the tokens with spaces.
            tokens = pa.LargeListArray.from_arrays(bounds, self._tokens.take(ids))
            return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))
        sequences = [sequence.tolist() for sequence in np.split(ids, bounds[1:])[:-1]]
        return pa.array(
            self._without_separator().decode_batch(
                sequences, skip_special_tokens=False
            ),
            pa.large_string(),
        )

    def _ends_a_word(self, character: str) -> bool:
        """Return whether there is always a token boundary between a letter and a following ``character``."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(
            character in token.content or token.rstrip for token in added_tokens
        ):
            return False
        return pre_tokenizer.pre_tokenize_str(f"a{character}b")[0][1] == (0, 1)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(texts)
        before_whitespace = np.flatnonzero(
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            before_whitespace[~_IS_WHITESPACE_END_BYTE[data[before_whitespace]]] + 1
        ] = True
        for punctuation in self._marks:
            before_punctuation = np.flatnonzero(data[1:] == ord(punctuation))
            is_boundary[
                before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
            ] = True
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids, word_bounds = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, word_bounds[np.searchsorted(split_offsets, bounds)])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct words, encoding only the cache misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the batch's words, the much smaller side, and probe it with the cached words.
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(matches) + np.arange(len(new_words))

        word_strings = (
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        chunks = (
            word_strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_together, chunks)]
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return self._known_ids.take(cache_indices)

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Return each word's token ids using one tokenizer call, which is much cheaper than one call per word."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [_SEPARATOR.join([*words, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        if len(ends) != len(words):
            return pa.array(self.encode_each(words), pa.large_binary())
        return to_binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _without_separator(self) -> Tokenizer:
        """Return the unmodified tokenizer, loaded lazily because most workers never need this second copy."""
        self._unchanged = self._unchanged or _load_tokenizer(self._definition)
        return self._unchanged

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.large_binary())


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
