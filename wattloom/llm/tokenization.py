"""A common interface for applying pretrained subword tokenizers. Training is not supported."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from wattloom.llm.arrays import offsets
from wattloom.llm.text import iter_chunks

# Limit the model file size because it is sent to every executor.
MAX_MODEL_BYTES = 2**26

_WORD_BREAK = re.compile(r" (?<=\S )(?=.)", re.DOTALL)
_BYTES_PER_CALL = 2**10

# Byte-level vocabularies map these bytes to their Latin-1 characters, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class SplitTexts:
    """Texts pre-tokenized by splitting at each space that follows a word.

    ``ends`` holds the last piece of each text, and ``words`` holds the other pieces, deduplicated. ``pieces`` indexes
    into ``words`` followed by ``ends``. The pieces of text ``i`` start at ``bounds[i]``.
    """

    whole: pa.Array
    words: pa.Array
    ends: Sequence[str]
    pieces: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SplitTexts":
        """Split a string column, which must not contain nulls."""
        word_lists = list(map(_WORD_BREAK.split, texts.to_pylist()))
        last_pieces = [words.pop() for words in word_lists]
        words = pa.array(chain(*word_lists), pa.string()).dictionary_encode()
        starts = offsets(list(map(len, word_lists)))
        pieces = np.insert(
            words.indices.to_numpy(),
            starts[1:],
            len(words.dictionary) + np.arange(len(texts)),
        )
        return cls(
            texts,
            words.dictionary,
            last_pieces,
            pieces,
            starts + np.arange(len(starts)),
        )


@dataclass(frozen=True)
class Tokenizer(ABC):
    """A tokenizer backed by a serialized model. Only the model bytes are pickled; each process loads them lazily."""

    model: bytes

    def __reduce__(self) -> tuple:
        return type(self), (self.model,)

    @abstractmethod
    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text`` prefixed with a space. Special tokens are neither added nor recognised."""

    @abstractmethod
    def vocabulary(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""

    @cached_property
    def spellings(self) -> pa.Array:
        """The ``vocabulary`` as an Arrow binary array."""
        return pa.array(self.vocabulary(), pa.large_binary())

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently because no token spans a word and the following space."""
        return not any(
            re.search(r"\S ", token.decode(errors="replace"))
            for token in self.spellings.to_pylist()
        )

    @cached_property
    def token_lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.spellings).to_numpy().astype(np.int32)

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array(
            [np.int32(self.encode(text) if text else []) for text in texts],
            pa.list_(pa.int32()),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words with one tokenizer call per chunk, then split the tokens back into words by byte offset."""
        ids = self._encode_each(
            [
                " ".join(words[rows].to_pylist())
                for rows in iter_chunks(words, _BYTES_PER_CALL)
            ]
        ).values
        token_starts = offsets(self.token_lengths[ids.to_numpy()])
        word_starts = offsets(pc.binary_length(words).to_numpy() + 1)
        if token_starts[-1] == word_starts[-1]:
            return pa.ListArray.from_arrays(
                np.searchsorted(token_starts, word_starts), ids
            )
        # At least one word does not round-trip. Bisect to isolate it so it cannot shift the other words' offsets.
        if len(words) == 1:
            return pa.ListArray.from_arrays([0, len(ids)], ids)
        return pa.concat_arrays(
            map(
                self._encode_words, (words[: len(words) // 2], words[len(words) // 2 :])
            )
        )

    def encode_all(self, texts: SplitTexts) -> pa.ListArray:
        """Apply ``encode`` to a batch of texts, encoding repeated words once where possible. Empty texts get no tokens."""
        if not self.keeps_words_apart:
            return self._encode_each(texts.whole.to_pylist())
        ids = pa.concat_arrays(
            [self._encode_words(texts.words), self._encode_each(texts.ends)]
        ).take(texts.pieces)
        return pa.ListArray.from_arrays(ids.offsets.take(texts.bounds), ids.values)

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each row of token ids from ``encode_all`` back to bytes."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.spellings.take(ids.values))
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))


class ByteLevelTokenizer(Tokenizer):
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    @cached_property
    def _loaded(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> list[int]:
        return self._loaded.encode(" " + text, add_special_tokens=False).ids

    def vocabulary(self) -> list[bytes]:
        byte_decoder = dict(
            enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        added_tokens = self._loaded.get_added_tokens_decoder()
        tokens = enumerate(
            map(self._loaded.id_to_token, range(self._loaded.get_vocab_size()))
        )
        return [
            (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token_id, token in tokens
        ]


class PieceTokenizer(Tokenizer):
    """A SentencePiece tokenizer whose model adds the leading space itself."""

    @cached_property
    def _loaded(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def encode(self, text: str) -> list[int]:
        return self._loaded.encode(text)

    def vocabulary(self) -> list[bytes]:
        pieces = enumerate(self._loaded.id_to_piece(list(range(len(self._loaded)))))
        return [
            (
                bytes([int(piece[1:-1], 16)])
                if self._loaded.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in pieces
        ]


def load_tokenizer(path: str | PathLike) -> Tokenizer:
    """Load a byte-level BPE ``.json`` or SentencePiece ``.model`` file. Executors do not need access to the file."""
    path = Path(path)
    class_by_suffix = {".json": ByteLevelTokenizer, ".model": PieceTokenizer}
    if path.suffix not in class_by_suffix or path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is not a {' or '.join(class_by_suffix)} file of at most {MAX_MODEL_BYTES} bytes"
        )
    return class_by_suffix[path.suffix](path.read_bytes())
