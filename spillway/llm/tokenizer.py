"""A `tokenizers` vocabulary inside tasks. Ids travel *packed*: as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spillway.llm.batches import as_list, binary_array, flatten_binary

ID_BYTES = 4

# A worker remembers the ids of this many words of up to this length, which takes about 80 MB.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 48

# Latin letters, perhaps after a line feed or a space and before a stop or comma. The middle group is one pre-token.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f"(\n?)( ?[{_PLAIN_LETTERS}]+)([.,]?)")

# Steps of a tokenizer that cannot reach from a word into the white space behind it.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default in the one that `TOKENIZER_DIR` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder, name))


def read_definition(path: str) -> str:
    """The JSON of a tokenizer. It goes to the executors with their tasks, so they need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def word_boundaries(data: np.ndarray, offsets: np.ndarray | list[int]) -> np.ndarray:
    """The sorted `offsets`, and the places in UTF-8 `data` where a space or line feed follows a word."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # All white space beyond ASCII starts with one of these lead bytes, so such characters never end a word here.
    cut[2:-1] &= data[:-2] != 0xC2
    cut[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Gives the ids that the library gives without special tokens, truncation or padding.

    Where the tokenizer is known to treat the stretches between `word_cuts` independently, each distinct one goes
    to the library once and is then looked up. Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _is_wordwise(json.loads(definition))
        self._model = self.tokenizer.model
        self._remembered: dict[bytes, bytes] = {}
        self._misses = 0

    def encode_one(self, text: bytes) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return pack_ids(encoding.ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each UTF-8 text."""
        if not self.wordwise:
            return pa.array(map(self.encode_one, as_list(texts)), pa.binary())
        data, offsets = flatten_binary(texts)
        cuts = word_boundaries(data, offsets)
        words = binary_array(data, cuts).dictionary_encode()
        distinct_ids = pa.array(self._look_up(as_list(words.dictionary)), pa.binary())
        ids, id_offsets = flatten_binary(distinct_ids.take(words.indices))
        return binary_array(ids, id_offsets[np.searchsorted(cuts, offsets)])

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text of each value's ids, special tokens included."""
        data, offsets = flatten_binary(packed)
        ids, offsets = data.view("<u4"), pa.array(offsets // ID_BYTES, pa.int32())
        if (
            self.tokenizer.decoder is None
            and ids.max(initial=0) < len(self._tokens)
            and not self._tokens.null_count
        ):
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
            )
        lists = (part.tolist() for part in np.split(ids, offsets.to_numpy()[1:-1]))
        return pa.array(
            [self.tokenizer.decode(part, skip_special_tokens=False) for part in lists],
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())),
            pa.string(),
        )

    @cached_property
    def _symbols(self) -> dict[int, str]:
        """What the steps before the model make of each plain letter, and of a space before a word."""

        def prepared(text: str) -> str:
            normalizer = self.tokenizer.normalizer
            splitter = self.tokenizer.pre_tokenizer
            return splitter.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )[0][0]

        return {ord(letter): prepared(letter) for letter in _PLAIN_LETTERS} | {
            ord(" "): prepared(" a")[:-1]
        }

    @cached_property
    def _marks(self) -> dict[str, bytes]:
        return {mark: self.encode_one(mark.encode()) for mark in ("", "\n", ".", ",")}

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._misses > 10 * _MAX_CACHED_WORDS:
            # The words that were met last are the rarest, so now and then they make room for others.
            self._misses = 0
            while len(self._remembered) > _MAX_CACHED_WORDS / 2:
                self._remembered.popitem()
        recall = self._remembered.get
        return [recall(word) or self._learn(word) for word in words]

    def _learn(self, word: bytes) -> bytes:
        """A plain word goes straight to the model, which takes a third of the time of the whole tokenizer."""
        if plain := _PLAIN_WORD.fullmatch(word.decode()):
            before, letters, after = plain.groups()
            tokens = self._model.tokenize(letters.translate(self._symbols))
            ids = (
                self._marks[before]
                + pack_ids([token.id for token in tokens])
                + self._marks[after]
            )
        else:
            ids = self.encode_one(word)
        self._misses += 1
        if (
            len(self._remembered) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_BYTES
        ):
            self._remembered[word] = ids
        return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The encoder of this worker process, which later tasks reuse."""
    return Encoder(definition)


def _is_wordwise(definition: dict) -> bool:
    splitters = _steps(definition.get("pre_tokenizer"), "pretokenizers")
    byte_levels = [
        step
        for step in splitters
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    return (
        not definition["model"].get("dropout")
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in _steps(definition.get("normalizer"), "normalizers")
        )
        and all(step == _WORDWISE_SPLIT or step in byte_levels for step in splitters)
        and any(
            step == _WORDWISE_SPLIT or step.get("use_regex", True)
            for step in splitters[:1]
        )
        and all(map(_respects_word_boundaries, definition.get("added_tokens", ())))
    )


def _respects_word_boundaries(token: dict) -> bool:
    reaches_out = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not reaches_out and re.fullmatch(r"[<\[]\S*", token["content"]) is not None


def _steps(component: dict | None, sequence_member: str) -> list[dict]:
    return component.get(sequence_member, [component]) if component else []
