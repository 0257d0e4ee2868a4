"""Turning texts into token ids inside tasks, with a tokenizer of the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from perigee.llm.texts import split_buffer
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
# How much text to encode at once, and how many bytes of distinct words to keep between calls.
TEXT_BYTES_PER_CALL = 4 << 20
MAX_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_CALL = 256
# Model settings under which tokens vary from call to call, or are longer than their text.
_WORD_SETTINGS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
# Settings under which an added token depends on the characters around it.
_NEIGHBOUR_SETTINGS = ("lstrip", "rstrip", "single_word")


class Encoder:
    """Encodes whole texts, exactly as the tokenizer does without adding special tokens.

    A byte-level tokenizer never merges across the end of a word. Texts are therefore cut into
    words, and each distinct one is sent through the tokenizer once and remembered, which is
    several times faster. Any other tokenizer gets the texts as they are.
    """

    def __init__(self, definition: str):
        """`definition` is the content of a tokenizer's JSON file."""
        # A task has one core, but the library would start a thread for each of the host's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._vocabulary = self._tokenizer.get_vocab()
        added = self._tokenizer.get_added_tokens_decoder()
        self._added_tokens = {
            number: token.content.encode() for number, token in added.items()
        }
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    @property
    def largest_id(self) -> int:
        return max(self._vocabulary.values())

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 `texts` in a row, and where those of each text end."""
        if not self._by_word:
            each = list(map(self._ids, texts))
            return np.concatenate(each), np.cumsum(list(map(len, each)))

        data = b"".join(texts)
        text_ends = np.cumsum(list(map(len, texts)))
        is_bound = np.append(_split_point_mask(data), True)
        for token in self._added_tokens.values():
            place = -1
            while (place := data.find(token, place + 1)) >= 0:
                is_bound[place + 1 : place + len(token)] = False
        is_bound[0] = is_bound[text_ends] = True
        bounds = np.flatnonzero(is_bound)
        ids, word_starts = _concat_pieces(self._look_up(split_buffer(data, bounds)))
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_starts[bounds.searchsorted(text_ends)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._known_words.nbytes > MAX_REMEMBERED_BYTES:
            self._known_words = self._known_ids = pa.array([], pa.large_binary())
        # Words are numbered in order of appearance, so the known ones keep their numbers.
        n_known = len(self._known_words)
        numbered = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        if len(new_words := numbered.dictionary[n_known:]):
            self._known_words = numbered.dictionary
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._ids_of_words(new_words)]
            )
        return self._known_ids.take(numbered.indices[n_known:])

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per call, and find each word's ids by counting the bytes of tokens."""
        data, bounds = _concat_pieces(words)
        # A line break keeps a word without a leading space apart from the one before.
        unspaced = np.flatnonzero(data[bounds[:-1]] != ord(" "))
        text = np.insert(data, bounds[unspaced], ord("\n")).tobytes()
        bounds = np.append(0, np.cumsum(np.insert(np.diff(bounds), unspaced, 1)))

        needs_call = ~_split_point_mask(text)[bounds[:-1]]
        needs_call[::_WORDS_PER_CALL] = True
        calls = pairwise([*bounds[:-1][needs_call].tolist(), len(text)])
        ids = np.concatenate([self._ids(text[start:stop]) for start, stop in calls])

        token_bounds = np.append(0, np.cumsum(self._token_bytes[ids]))
        pieces = split_buffer(
            ids.tobytes(), token_bounds.searchsorted(bounds) * TOKEN_ID_DTYPE.itemsize
        )
        return pieces.filter(np.insert(np.ones(len(words), bool), unspaced, False))

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.largest_id + 1, np.int64)
        for token, number in self._vocabulary.items():
            lengths[number] = len(token)
        for number, token in self._added_tokens.items():
            lengths[number] = len(token)
        return lengths


def _concat_pieces(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of `cut`: the bytes of all pieces, and their bounds."""
    _, offsets, data = pieces.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(pieces) + 1, 8 * pieces.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _split_point_mask(text: bytes) -> np.ndarray:
    """Places that a byte-level tokenizer splits at, whatever stands further away.

    Those lie where a Latin letter meets an ASCII non-letter, where a visible character meets a
    space or line break, and after a lone line break between visible characters.
    """
    data = np.frombuffer(b"   " + text, np.uint8)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_graphic = (data > 0x20) & (data < 0x7F)
    opens_wide = (data >= 0xC3) & (data <= 0xDF)
    ends_letter = is_letter.copy()
    ends_visible = is_graphic.copy()
    ends_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    ends_visible[1:] |= opens_wide[:-1]

    here, before = data[3:], slice(2, -1)
    after_word = ends_letter[before] & (here < 0x80) & ~is_letter[3:]
    at_gap = ends_visible[before] & ((here == ord(" ")) | (here == ord("\n")))
    after_break = (
        ends_visible[1:-2] & (data[before] == ord("\n")) & (is_graphic | opens_wide)[3:]
    )
    return after_word | at_gap | after_break


def _is_plain_byte_level(settings: dict) -> bool:
    splitter = settings.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not settings.get("normalizer")
        and settings["model"].get("type") == "BPE"
        and settings["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(settings["model"].get, _WORD_SETTINGS))
        and not any(
            any(map(str.isspace, token["content"]))
            or any(map(token.get, _NEIGHBOUR_SETTINGS))
            for token in settings.get("added_tokens", [])
        )
    )
