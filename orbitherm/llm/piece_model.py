"""Parse a SentencePiece model's normalisation settings, which the library does not expose."""

from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND, _USER_DEFINED = 1, 3, 4
_MODEL_KIND, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP = 2
_ADD_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _SIZED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class ModelSettings:
    character_map: bytes
    user_symbols: tuple[bytes, ...]
    add_dummy_space: bool
    space_as_suffix: bool
    squeeze_spaces: bool
    escape_spaces: bool
    is_bpe: bool


def read_settings(model: bytes) -> ModelSettings:
    specs = {_TRAINER: {}, _NORMALISER: {}}
    user_symbols = []
    for field_number, payload in _fields(model):
        if field_number in specs:
            specs[field_number].update(_fields(payload))
        elif field_number == _PIECE:
            piece = dict(_fields(payload))
            if piece.get(_PIECE_KIND) == _USER_DEFINED:
                user_symbols.append(piece[_PIECE_TEXT])
    trainer = specs[_TRAINER]
    normaliser = specs[_NORMALISER]
    return ModelSettings(
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        user_symbols=tuple(user_symbols),
        add_dummy_space=bool(normaliser.get(_ADD_DUMMY_SPACE, True)),
        space_as_suffix=bool(trainer.get(_SPACE_AS_SUFFIX, False)),
        squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        escape_spaces=bool(normaliser.get(_ESCAPE_SPACES, True)),
        is_bpe=trainer.get(_MODEL_KIND) == _BPE,
    )


def without_normalisation(model: bytes) -> bytes:
    """Return the model with normalisation disabled. Appended fields override earlier ones."""
    overrides = [_CHARACTER_MAP << 3 | _SIZED, 0]
    for flag in (_ADD_DUMMY_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES):
        overrides += [flag << 3 | _VARINT, 0]
    return model + bytes([_NORMALISER << 3 | _SIZED, len(overrides), *overrides])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_SIZES:
            value = _FIXED_SIZES[wire_type]
        else:
            value, offset = _read_varint(message, offset)
        if wire_type != _VARINT:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
