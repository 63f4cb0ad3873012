"""Serialization of text to packed token ids using a ``tokenizers`` tokenizer."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbflow.llm.tasks import BoundedCache

# Latin, Greek and Cyrillic letters that remain alphabetic when lowercased.
# Normalization never combines them with adjacent characters.
_LETTERS = "".join(char for char in map(chr, range(0x530)) if char.lower().isalpha())
_PLAIN_WORD = f"^(?P<stem>[{_LETTERS}]+)(?P<signs>[!#$%&)*,.:;?]*)$"
_PROBE_TEXT = (
    f" Two  words,\tit's 12 3\n\nlines.\r\n\x0b\x0cEnd!#$%&)*:;? ΟΔΟΣ {_LETTERS} "
)


class IdSerializer:
    """Encodes text as packed token ids using the tokenizer defined by ``tokenizer_json``.

    With ``word_wise``, tokenization is cached per word, and plain alphabetic words are passed directly to the
    tokenizer's model. This is several times faster, but only correct if :func:`supports_per_word_encoding` is true.
    """

    def __init__(self, tokenizer_json: str, end_id: int, word_wise: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._word_wise = word_wise
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        known_ids = end_id, *self._tokenizer.get_vocab().values()
        self.id_bytes = 2 if max(known_ids) < 2**16 else 4
        self._packed = {
            token_id: token_id.to_bytes(self.id_bytes, "little")
            for token_id in known_ids
        }
        self._end = self._packed[end_id]
        self._stems, self._others = BoundedCache(
            self._tokenize_stem, 1_000_000
        ), BoundedCache(self._tokenize, 80_000)
        self._model = self._tokenizer.model
        self._prepared = [
            self._prepare(chr(code_point))
            for code_point in range(ord(_LETTERS[-1]) + 1)
        ]

    def serialize(self, texts: pa.StringArray) -> list[bytes]:
        """Encode each text as little-endian token ids followed by ``end_id``. No other special tokens are added."""
        if not self._word_wise:
            return [self._tokenize(text) + self._end for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        stems, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        if self._prepare("A") == self._prepare("a"):
            stems = pc.ascii_lower(stems)
        parts = _lookup_cached(self._stems, stems.fill_null("")), _lookup_cached(
            self._others, pc.coalesce(punctuation, words.dictionary)
        )
        packed = pa.ListArray.from_arrays(
            word_lists.offsets,
            pc.binary_join_element_wise(*parts, b"").take(words.indices),
        )
        return [ids + self._end for ids in pc.binary_join(packed, b"").to_pylist()]

    def _tokenize(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _tokenize_stem(self, stem: str) -> bytes:
        return self._pack(
            [token.id for token in self._model.tokenize(stem.translate(self._prepared))]
        )

    def _prepare(self, char: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = char if normalizer is None else normalizer.normalize_str(char)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )

    def _pack(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self._packed.__getitem__, ids))


def supports_per_word_encoding(tokenizer_json: str, examples: Iterable[str]) -> bool:
    """Return whether per-word and full-text encoding match on a probe text, the added tokens and ``examples``."""
    added_tokens = (
        token.content
        for token in Tokenizer.from_str(tokenizer_json)
        .get_added_tokens_decoder()
        .values()
    )
    probes = pa.array(
        [
            _PROBE_TEXT,
            *(f"{content} a{content}." for content in added_tokens),
            *examples,
        ]
    )
    word_serializer, text_serializer = (
        IdSerializer(tokenizer_json, 0, word_wise) for word_wise in (True, False)
    )
    return word_serializer.serialize(probes) == text_serializer.serialize(probes)


def _lookup_cached(cache: BoundedCache, keys: pa.StringArray) -> pa.BinaryArray:
    encoded_keys = keys.dictionary_encode()
    values = map(
        cache.__getitem__, encoded_keys.dictionary.to_numpy(zero_copy_only=False)
    )
    return pa.array(list(values), pa.binary()).take(encoded_keys.indices)
