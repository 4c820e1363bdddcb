"""Shuffle-free byte-pair encoding (BPE) and decoding.

Text is split into words by the tokenizer file's normalizer and pre-tokenizer, then tokenized by ``MergeTransducer``.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tiltbook.llm.batches import map_batches, slices
from tiltbook.llm.columns import sanitize_text, with_struct_fields
from tiltbook.llm.transducer import MergeTransducer

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}
# Each added token is passed to the transducer as a single-symbol word, using a code point outside that alphabet.
_FIRST_ADDED_SYMBOL = 0x200
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# UTF-8 patterns for a common Han or hiragana character, and for the CJK commas and full stop that can follow it.
_UNSPACED_LETTER = rb"[\xe5-\xe8][\x80-\xbf]{2}|\xe3\x81[\x81-\xbf]"
_UNSPACED_STOP = "、|，|。".encode()
_LONG_CHUNK_BYTES = 1024
_NEW_BYTES_PER_STEP = 1 << 20
_MAX_REMEMBERED_CHUNKS = 500_000
_DECODED_IDS_PER_STEP = 65_536


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Tokenize each document's full text, adding ``token_ids``, ``n_tokens`` and optionally ``decoded_text``.

    The ids match the output of the ``tokenizers`` library without special tokens added. Null or empty text yields no
    tokens. All rows are preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    encoder = Encoder(tokenizer_path)
    decoder = Decoder(tokenizer_path) if decoded else None

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        fields = {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
        if decoder:
            fields["decoded_text"] = decoder.decode(ids)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded_text string" if decoded else ""
    )
    return with_struct_fields(docs, map_batches(sanitize_text(), encode_batch, schema))


def decode(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text`` (see ``Decoder``). Null or empty arrays yield an empty string."""
    decoder = Decoder(tokenizer_path, readable)
    return df.withColumn(
        "decoded_text", map_batches(col("token_ids"), decoder.decode, "string")
    )


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Count the tokens in a non-null text. The UDF returns only the count, not the token ids."""
    encoder = Encoder(tokenizer_path)
    return map_batches(
        text,
        lambda texts: encoder.encode(texts).value_lengths().cast(pa.int64()),
        "long",
    )


class Encoder:
    """Encodes batches of texts using a byte-level BPE file from the ``tokenizers`` library.

    Texts are split into chunks where whitespace begins. Long runs without whitespace, such as minified code, base64
    or Chinese, are also split where a digit or punctuation follows a letter. Chunks are deduplicated and encoded in
    size-limited batches, and the results are stored in a bounded cache.
    """

    def __init__(self, tokenizer_path: str):
        spec = _read_spec(tokenizer_path)
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = _build_vocabulary(spec)
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in spec["model"]["merges"]
        ]
        self.transducer = MergeTransducer(merges, vocabulary, word_suffix)

        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added_symbols = {
            token: chr(_FIRST_ADDED_SYMBOL + i) for i, token in enumerate(added_tokens)
        }
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._inner_ids, self._last_ids = np.zeros(
            (2, _FIRST_ADDED_SYMBOL + len(added_tokens)), np.int32
        )
        for symbol in _BYTE_OF:
            self._inner_ids[ord(symbol)] = vocabulary[symbol]
            self._last_ids[ord(symbol)] = vocabulary[symbol + word_suffix]
        for token, symbol in self._added_symbols.items():
            self._last_ids[ord(symbol)] = vocabulary[token]

        self._known_chunks = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._word_end = _word_end_pattern(added_tokens)
        probe_chunks = [
            "One",
            ",",
            " 22.",
            "\n\nthree",
            "3",
            "\tfour",
            "'s",
            "  five五",
            "。",
        ]
        if self._words("".join(probe_chunks)) != [
            word for chunk in probe_chunks for word in self._words(chunk)
        ]:
            raise ValueError(
                "this tokenizer's words do not end where white space, digits and punctuation begin"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        chunks, text_offsets = _split_into_chunks(texts, self._word_end)
        num_cached = len(self._known_chunks)
        dict_encoded = pa.concat_arrays(
            [self._known_chunks, chunks]
        ).dictionary_encode()
        uncached_batches = slices(
            dict_encoded.dictionary[num_cached:], _NEW_BYTES_PER_STEP
        )
        ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_chunks, uncached_batches)]
        )
        self._known_chunks = dict_encoded.dictionary.slice(0, _MAX_REMEMBERED_CHUNKS)
        self._known_ids = ids.slice(0, _MAX_REMEMBERED_CHUNKS)
        return _concat_lists(ids.take(dict_encoded.indices[num_cached:]), text_offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        chunk_words = [
            self._words(chunk) for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        words = list(chain.from_iterable(chunk_words))
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner_ids[code_points]
        last_indices = np.cumsum(word_lengths) - 1
        symbols[last_indices] = self._last_ids[code_points[last_indices]]
        tokens, token_counts = self.transducer.encode(symbols, word_lengths)
        word_tokens = pa.ListArray.from_arrays(_counts_to_offsets(token_counts), tokens)
        return _concat_lists(
            word_tokens,
            _counts_to_offsets(
                np.fromiter(map(len, chunk_words), np.int64, len(chunk_words))
            ),
        )

    def _words(self, chunk: str) -> list[str]:
        if chunk in self._added_symbols:
            return [self._added_symbols[chunk]]
        if self._added_pattern.search(chunk):
            return [
                word
                for part in self._added_pattern.split(chunk)
                for word in self._words(part)
            ]
        if self._normalizer is not None:
            chunk = self._normalizer.normalize_str(chunk)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(chunk)]


class Decoder:
    """Incrementally decodes token ids to bytes and then text, buffering at most one incomplete character.

    Like the ``tokenizers`` library, it skips unknown ids, replaces invalid UTF-8 with U+FFFD, and joins the raw tokens
    with spaces if the tokenizer file defines no decoder. Set ``readable`` to reconstruct the words in that case too.
    """

    def __init__(self, tokenizer_path: str, readable: bool = False):
        spec = _read_spec(tokenizer_path)
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"the {spec['decoder']['type']} decoder is not supported")
        vocabulary = _build_vocabulary(spec)
        word_suffix = spec["model"].get("end_of_word_suffix") if readable else None
        self._separator = b"" if spec["decoder"] or readable else b" "
        # All unknown ids map to the last entry.
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            if self._separator or not set(token) <= _BYTE_OF.keys():
                token_bytes[token_id] = self._separator + token.encode()
            elif word_suffix and token.endswith(word_suffix):
                token_bytes[token_id] = (
                    bytes(map(_BYTE_OF.get, token.removesuffix(word_suffix))) + b" "
                )
            else:
                token_bytes[token_id] = bytes(map(_BYTE_OF.get, token))
        self._pieces = pa.array(token_bytes, pa.binary())

    def stream(self, steps: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each array of token ids, then flush any buffered bytes."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        unknown_id = len(self._pieces) - 1
        bytes_to_skip = len(self._separator)
        for ids in steps:
            token_bytes = self._pieces.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            size = token_bytes.total_values_length
            yield (
                utf8_decoder.decode(
                    token_bytes.buffers()[2][bytes_to_skip:size].to_pybytes()
                )
                if size
                else ""
            )
            bytes_to_skip = 0 if size else bytes_to_skip
        yield utf8_decoder.decode(b"", final=True)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = _counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).tolist()
        batch_size = _DECODED_IDS_PER_STEP
        texts = [
            "".join(
                self.stream(
                    ids[i : min(i + batch_size, end)]
                    for i in range(start, end, batch_size)
                )
            )
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        return pa.array(texts, pa.string())


def _read_spec(path: str) -> dict:
    spec = json.loads(Path(path).read_text("utf-8"))
    model = spec["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and spec["normalizer"] else []
        )
    if unsupported:
        raise ValueError(
            f"{path} uses options that are not supported: {', '.join(unsupported)}"
        )
    return spec


def _build_vocabulary(spec: dict) -> dict[str, int]:
    return spec["model"]["vocab"] | {
        token["content"]: token["id"] for token in spec["added_tokens"]
    }


def _word_end_pattern(added_tokens: list[str]) -> re.Pattern[bytes]:
    """Build a regex matching a digit or punctuation after a letter, unless the pair could be part of an added token."""
    added_chars = "".join(added_tokens)
    delimiters = (
        "|".join(
            re.escape(char) for char in digits + punctuation if char not in added_chars
        )
        or "(?!)"
    )
    pattern = f"(?<=[A-Za-z])(?:{delimiters})".encode()
    return re.compile(
        pattern + b"|(?<=%b)(?:%b)" % (_UNSPACED_LETTER, _UNSPACED_STOP)
        if added_chars.isascii()
        else pattern
    )


def _split_into_chunks(
    texts: pa.Array, word_end_pattern: re.Pattern[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the chunks of all texts, and the index of each text's first chunk.

    Texts are split where ASCII whitespace follows non-whitespace. Long chunks are also split at ``word_end_pattern``.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    text_starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, text_starts[-1])
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    split_points = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    is_start = np.zeros(len(data) + 1, bool)
    is_start[split_points] = (data[split_points - 1] < 0x80) | ~np.isin(
        data[split_points - 2], _WIDE_SPACE_BYTES
    )
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    long_chunks = np.flatnonzero(np.diff(starts) > _LONG_CHUNK_BYTES)
    for pos, end in zip(
        starts[long_chunks].tolist(), starts[long_chunks + 1].tolist(), strict=True
    ):
        while match := word_end_pattern.search(data, pos + _LONG_CHUNK_BYTES, end):
            pos = match.start()
            is_start[pos] = True
    if len(long_chunks):
        starts = np.flatnonzero(is_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(starts, text_starts)


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
