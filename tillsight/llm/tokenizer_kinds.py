"""Tokenizer adapters that find safe pre-token boundaries and encode the resulting pre-tokens.

Texts are split only where the adjacent bytes guarantee that no merge crosses the boundary. Everything else is
delegated to the tokenizer library, so the ids match its output exactly. For an unrecognised tokenizer configuration,
each text is a single pre-token.
"""

import json
from itertools import chain, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillsight.llm.arrays import to_utf8_bytes, translate_bytes

_LETTER, _DIGIT, _MARK, _APOSTROPHE, _SPACE, _BREAK, _WIDE, _UNSURE = range(8)
# UTF-8 lead bytes of non-ASCII whitespace, plus the ASCII separators that may be treated as whitespace.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3\x1c\x1d\x1e\x1f"

# Recognised component configs in tokenizer JSON format: the byte-level pre-tokenizer, pre-tokenizers that drop all
# whitespace, and normalisers whose output for a word does not depend on its position.
_BYTE_LEVEL_PRETOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZERS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORDWISE_NORMALIZERS = (
    *(
        {"type": name}
        for name in (
            "NFC",
            "NFD",
            "NFKC",
            "NFKD",
            "Lowercase",
            "StripAccents",
            "BertNormalizer",
        )
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The symbol SentencePiece uses to represent a space.
_METASPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class JsonTokenizer:
    """Adapter for a Hugging Face ``tokenizers`` tokenizer, loaded from its JSON definition."""

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        normalizers = _component_configs(self._library.normalizer)
        pretokenizers = _component_configs(self._library.pre_tokenizer)
        self._is_byte_level = (
            not normalizers
            and len(pretokenizers) == 1
            and _matches_any_config(pretokenizers[0], _BYTE_LEVEL_PRETOKENIZERS)
        )
        self._drops_spaces = (
            all(
                _matches_any_config(config, _WORDWISE_NORMALIZERS)
                for config in normalizers
            )
            and any(
                _matches_any_config(config, _WORD_PRETOKENIZERS)
                for config in pretokenizers[:1]
            )
            and all(config["type"] == "ByteLevel" for config in pretokenizers[1:])
            and all(len(special_token.split()) == 1 for special_token in self._special)
        )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the UTF-8 bytes, text offsets and boundary mask. Texts containing a special token are not split."""
        data, offsets = to_utf8_bytes(texts)
        if self._is_byte_level:
            is_boundary = _byte_level_boundaries(data, offsets)
        else:
            is_boundary = np.append(data == ord(" "), True) & self._drops_spaces
        for special_token in self._special:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, special_token)
            ).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        return data, offsets, is_boundary

    def encode(self, pretokens: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token."""
        encoding = self._library.encode(
            pretokens, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pretokens)
        )


class SentencePieceTokenizer:
    """Adapter for a SentencePiece model, loaded from its serialised bytes."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._keeps_words_apart = _keeps_words_apart(self._library)

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the UTF-8 bytes, text offsets and boundary mask.

        If the model allows splitting, non-empty texts get a prefix space and each run of spaces starts a pre-token.
        """
        data, offsets = to_utf8_bytes(texts)
        if self._keeps_words_apart:
            starts = offsets[:-1][np.diff(offsets) > 0]
            data = np.insert(data, starts, ord(" "))
            offsets = offsets + np.searchsorted(starts, offsets)
        is_boundary = np.append(data == ord(" "), True) & self._keeps_words_apart
        is_boundary[1:] &= (data != ord(" ")) & (data != _METASPACE.encode()[-1])
        return data, offsets, is_boundary

    def encode(self, pretokens: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token."""
        if self._keeps_words_apart:
            # SentencePiece adds the prefix space back, except for empty input.
            space_ids = [self._library.piece_to_id(_METASPACE)]
            encoded = [
                self._library.encode(pretoken[1:]) or space_ids
                for pretoken in pretokens
            ]
        else:
            encoded = list(map(self._library.encode, pretokens))
        return list(chain.from_iterable(encoded)), np.fromiter(
            map(len, encoded), np.int64
        )


def _keeps_words_apart(model: SentencePieceProcessor) -> bool:
    """Return whether normalisation only adds a prefix space, merges are rank-based, and no piece spans two words."""
    pieces = [model.id_to_piece(piece_id) for piece_id in range(len(model))]
    probe = "  " + "".join(map(chr, range(1, 0x3000)))
    return (
        model.normalize(probe) == f" {probe}".replace(" ", _METASPACE)
        and all(
            model.get_score(piece_id).is_integer() for piece_id in range(len(model))
        )
        and _METASPACE in pieces
        and not any(_METASPACE in piece.lstrip(_METASPACE) for piece in pieces)
    )


def _component_configs(component: object | None) -> list[dict]:
    """Return the configs of a normaliser or pre-tokenizer, one per step if it is a sequence."""
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers", config.get("pretokenizers", [config]))


def _matches_any_config(config: dict, known_configs: tuple[dict, ...]) -> bool:
    return any(known_config.items() <= config.items() for known_config in known_configs)


def _byte_level_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the safe boundary mask for byte-level BPE, whose pre-tokens are roughly words with a leading space."""
    byte_classes = translate_bytes(data, _BYTE_CLASSES)
    next_classes = np.append(byte_classes, np.uint8(_UNSURE))
    next_classes[offsets] = _UNSURE
    class_pairs = byte_classes * 8 + next_classes[1:]
    is_boundary = np.append(translate_bytes(class_pairs, _CUTS_BEFORE).view(bool), True)
    is_boundary[1:] |= translate_bytes(class_pairs, _CUTS_BETWEEN).view(bool)
    return is_boundary


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if byte in _WHITESPACE_LEAD_BYTES:
        return _UNSURE
    if not character.isascii():
        return _WIDE
    if character.isspace():
        return _SPACE if character == b" " else _BREAK
    if character.isalnum():
        return _LETTER if character.isalpha() else _DIGIT
    return _APOSTROPHE if character == b"'" else _MARK


def _is_boundary_before(left: int, right: int) -> bool:
    """Return whether a boundary precedes ``left``, which holds for the last whitespace before a visible character."""
    return left in (_SPACE, _BREAK) and right not in (_SPACE, _BREAK, _UNSURE)


def _is_boundary_between(left: int, right: int) -> bool:
    """Return whether a boundary separates two adjacent byte classes.

    Runs of letters, digits or punctuation end where the class changes, but an apostrophe may start "'s" or "'ll".
    """
    if left in (_LETTER, _DIGIT):
        return right not in (left, _WIDE, _UNSURE)
    if left in (_MARK, _APOSTROPHE):
        return right in (_DIGIT, _SPACE, _BREAK) or (left, right) == (_MARK, _LETTER)
    return left == _BREAK and _is_boundary_before(left, right)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_CUTS_BEFORE, _CUTS_BETWEEN = (
    bytes(starmap(rule, product(range(8), repeat=2))).ljust(256, b"\0")
    for rule in (_is_boundary_before, _is_boundary_between)
)
