"""SentencePiece encoding and decoding through tables of distinct chunks.

SentencePiece writes each space as a marker. If no piece of a BPE model has a marker after another
character, no merge crosses the start of a marked word. A text then falls into chunks, each a run of
markers with the characters up to the next one, that can be encoded on their own. Texts repeat most
of their chunks, so each task keeps a table of the distinct chunks of its texts, segments each of
them once, and joins the ids back by the chunks' positions. Chunks never leave the task that reads
them: a single table for all texts would shuffle every occurrence of every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rxflow.llm.bpe import slices

#: What SentencePiece writes for a space.
MARKER = "▁"
#: Characters in the chunks that a task remembers before it starts a new table.
REMEMBERED_CHARACTERS = 8_000_000
#: Characters of a text that are cut into chunks at once.
WINDOW = 1_000_000


def read_model(path: str) -> bytes:
    """A SentencePiece BPE model whose chunks can be encoded on their own.

    Raises ValueError for models of another kind, those that rewrite texts before they encode them,
    and those with a piece that crosses the start of a marked word.
    """
    with open(path, "rb") as file:
        data = file.read()
    model = parsed(data)
    rules = model.normalizer_spec
    if model.trainer_spec.model_type != model.trainer_spec.BPE:
        raise ValueError(f"{path} is not a BPE model")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError(f"{path} rewrites texts before it encodes them")
    if any(MARKER in piece.piece.lstrip(MARKER) for piece in model.pieces):
        raise ValueError(f"{path} has pieces that cross the start of a word")
    return data


def parsed(data: bytes):
    """The model as a protocol buffer message."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    return proto.ModelProto.FromString(data)


def chunk_model(data: bytes) -> bytes:
    """The same model for chunks: it adds no space at the start of what it encodes."""
    model = parsed(data)
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


def windows(marked: str, size: int = WINDOW) -> Iterator[str]:
    """The text in parts of ``size`` characters or a little more, cut only where a chunk starts."""
    import re

    word_start, start = re.compile(f"(?<!{MARKER}){MARKER}"), 0
    while start < len(marked):
        found = word_start.search(marked, start + size)
        end = found.start() if found else len(marked)
        yield marked[start:end]
        start = end


def read_together(texts: Iterator[str], prefix: str, size: int = WINDOW) -> Iterator[list[tuple[int, str]]]:
    """The windows of marked texts, each with its text's number, in groups of about ``size`` characters."""
    group, held = [], 0
    for number, text in enumerate(texts):
        for window in windows(prefix + text.replace(" ", MARKER) if text else ""):
            group.append((number, window))
            held += len(window)
            if held >= size:
                yield group
                group, held = [], 0
    yield group


def encode(text: Column, model: bytes, end_id: bool = False) -> Column:
    """Token ids of a text as array<int>, those that the SentencePiece library gives for ``model``.

    With ``end_id`` the model's end id follows. A null text is encoded as an empty one.
    """
    prefix = MARKER if parsed(model).normalizer_spec.add_dummy_prefix else ""
    own_model = chunk_model(model)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import re
        from array import array

        import numpy as np
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=own_model)
        chunks_of = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+").findall
        end = array("i", [processor.eos_id()] if end_id else []).tobytes()
        table: dict[str, bytes] = {}  # ids of each distinct chunk, as 32-bit numbers
        remembered = 0

        for batch in slices(batches):
            rows: list[list[bytes]] = [[] for _ in batch]
            for group in read_together((text.as_py() or "" for text in batch), prefix):
                chunks = [chunks_of(window) for _, window in group]
                new = list(set().union(*chunks).difference(table))
                table.update(zip(new, (array("i", ids).tobytes() for ids in processor.encode(new, num_threads=1))))
                for (place, _), own in zip(group, chunks):
                    rows[place].append(b"".join(map(table.__getitem__, own)))
                remembered += sum(map(len, new))
                if remembered > REMEMBERED_CHARACTERS:
                    table.clear()
                    remembered = 0
            data = [b"".join([*row, end]) for row in rows]
            ends = np.cumsum([0, *map(len, data)]) // 4
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(data))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids_of(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that token ids stand for, as the SentencePiece library decodes them; null gives ''."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for batch in slices(batches, 100):
            yield pa.array([processor.decode(row.values.to_numpy().tolist()) for row in batch], pa.string())

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))
