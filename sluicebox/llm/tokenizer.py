"""Fast encoding with public tokenizers by deduplicating the words in each batch.

The tokenizer file is read where the application is submitted and shipped to executors with the tasks.
"""

import codecs
import os
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from operator import attrgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Maps an array of texts to one binary value per text, holding its token ids packed as uint32.
Encoder = Callable[[pa.Array], pa.Array]

ID_BYTES = 4

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_END_OF_CYRILLIC = 0x530
_PROBE_TEXT = "It's  a Probe,\nÉtude (Σίσυφος) №42: ДАННЫЕ!! 数据 done. "


def get_tokenizer_path(filename: str) -> str:
    """Return the path to ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer definition file as text."""
    return Path(path).read_text(encoding="utf-8")


def to_byte_level(pre_token: bytes) -> str:
    """Convert a pre-token to the byte-level BPE alphabet."""
    return codecs.charmap_decode(pre_token, "strict", _BYTE_LEVEL_ALPHABET)[0]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Encoder:
    """Build an encoder that tokenizes texts without adding special tokens.

    A lower-casing byte-level tokenizer with an end-of-word suffix encodes words independently, so each distinct
    word is encoded only once. Any other tokenizer encodes full texts. Parsing a definition takes twice the memory
    of the tokenizer itself, so each worker caches the most recent encoder across tasks.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        return _as_binary(
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )

    if (
        not getattr(tokenizer.model, "end_of_word_suffix", None)
        or tokenizer.normalizer is None
    ):
        return encode_full_texts
    encode_by_word = _make_word_encoder(tokenizer, encode_full_texts)
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if encode_by_word(probe) == encode_full_texts(probe)
        else encode_full_texts
    )


def _make_word_encoder(tokenizer: Tokenizer, fallback_encoder: Encoder) -> Encoder:
    """Build a word-level encoder that passes letter-only stems directly to the BPE model.

    Most words are such a stem plus optional trailing punctuation. This fast path skips the normalizer and the
    pre-tokenizer, which cost several times more than the BPE merges.
    """
    letters = _find_fast_path_letters(tokenizer)
    tokenize = tokenizer.model.tokenize
    get_token_id = attrgetter("id")

    def encode_stems(stems: pa.Array) -> pa.Array:
        return _as_binary(
            map(get_token_id, tokenize(to_byte_level(stem)))
            for stem in stems.cast(pa.binary()).to_pylist()
        )

    def encode_words(words: pa.Array) -> pa.Array:
        stems = pc.utf8_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, letters)
        use_fast_path = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        stems = pc.if_else(use_fast_path, pc.utf8_lower(stems), "")
        suffixes = pc.if_else(use_fast_path, suffixes, words)
        return pc.binary_join_element_wise(
            _encode_with_dedup(encode_stems, stems),
            _encode_with_dedup(fallback_encoder, suffixes),
            b"",
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, _encode_with_dedup(encode_words, words.values)
            ),
            b"",
        )

    return encode_texts


def _find_fast_path_letters(tokenizer: Tokenizer) -> str:
    """Return the cased letters for which the tokenizer's normalizer matches Arrow's lower-casing."""
    cased_letters = [
        letter
        for letter in map(chr, range(_END_OF_CYRILLIC))
        if unicodedata.category(letter) in ("Lu", "Ll")
    ]
    case_pairs = zip(cased_letters, pc.utf8_lower(pa.array(cased_letters)).to_pylist())
    return "".join(
        letter
        for letter, lower in case_pairs
        if tokenizer.normalizer.normalize_str(letter) == lower
    )


def _encode_with_dedup(encode: Encoder, texts: pa.Array) -> pa.Array:
    dict_array = texts.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _as_binary(encodings: Iterable[Iterable[int]]) -> pa.Array:
    ids, offsets = array("I"), array("i", [0])
    for encoding in encodings:
        ids.extend(encoding)
        offsets.append(len(ids) * ID_BYTES)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
