"""Byte-level BPE encoding and decoding with a SentencePiece model built from a rank file.

The vocabulary is a file of byte sequences with merge ranks. It is serialised directly as a
SentencePiece BPE model: every byte becomes one letter, every piece is scored by its negative
rank and the normaliser is the identity, so the model merges the same pairs in the same order.
Texts are cut by a split pattern, each pre-token is encoded on its own, and decoding maps the ids
back to their bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Split pattern of the public byte-level BPE rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the letter U+0100 + b: no white space, no control characters.
FIRST_LETTER = 0x100
#: Encoded pre-tokens that a Python worker remembers before it starts afresh, and their letters in all.
REMEMBERED, REMEMBERED_LETTERS = 200_000, 8_000_000


def read_ranks(path: str) -> list[bytes]:
    """Byte sequences of a rank file (base64 and rank on each line), in the order of their ranks.

    Raises ValueError if the ranks are not 0, 1, 2, ... without gaps.
    """
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} have gaps or repeats")
    return [piece for _, piece in ranked]


def as_letters(data: bytes) -> str:
    """Bytes as letters, one for each byte."""
    return "".join(chr(FIRST_LETTER + b) for b in data)


def serialise_model(pieces: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=as_letters(piece), score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size = proto.TrainerSpec.BPE, len(pieces) + 1
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(pieces), -1, -1, -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


def slices(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The batches in pieces of a few rows, so that a worker holds the tokens of no more at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encode(text: Column, pieces: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text, as array<int>; a null or empty text has none.

    Special tokens get no special treatment: their strings are ordinary text.
    """
    model = serialise_model(pieces)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import numpy as np
        import regex
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        whole = {piece: rank for rank, piece in enumerate(pieces)}
        split, packed, letters = regex.compile(pattern).findall, {}, 0

        def pack(token: str) -> bytes:
            """Ids of one pre-token as 32-bit numbers; a pre-token that is a piece is that piece."""
            data = token.encode()
            rank = whole.get(data)
            ids = processor.encode(as_letters(data)) if rank is None else [rank]
            return np.array(ids, np.int32).tobytes()

        def encoded(value: str | None) -> bytes:
            nonlocal letters
            tokens = split(value or "")
            for token in {*tokens}.difference(packed):
                packed[token] = pack(token)
                letters += len(token)
            return b"".join(map(packed.__getitem__, tokens))

        for batch in slices(batches):
            rows = []
            for value in batch:
                rows.append(encoded(value.as_py()))
                if len(packed) > REMEMBERED or letters > REMEMBERED_LETTERS:
                    packed.clear()
                    letters = 0
            ends = np.cumsum([0, *map(len, rows)]) // 4
            data = pa.py_buffer(b"".join(rows))
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, data])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids_of(text)


def decode(ids: Column, pieces: list[bytes]) -> Column:
    """Bytes that token ids stand for, as binary; null or no ids give no bytes."""

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(pieces, pa.binary())
        for batch in slices(batches):
            offsets = pc.subtract(batch.offsets, batch.offsets[0])
            found = pa.ListArray.from_arrays(offsets, table.take(batch.flatten()))
            yield pc.coalesce(pc.binary_join(found, b""), pa.scalar(b"", pa.binary()))

    return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))
