"""Conversation prefixes, SentencePiece chunks and ranked search against brute-force versions.

All conversations, texts and questions here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re

import pytest

from rxflow.llm import pieces, prefixes, queries, search

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def brute_force_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every distinct beginning with its counts, from all conversations' turns in order."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(ids), len(path), parent, len(ids), len(children), len(leaves), saved))
    return rows


def turn_rows(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


TURN_SCHEMA = "conv_id long, turn int, role string, text string, node string"


def test_windows_cut_where_words_start():
    rng = random.Random(5)
    for size in (1, 3, 10):
        text = "".join(rng.choices("a▁", k=200))
        parts = list(pieces.windows(text, size))
        assert "".join(parts) == text and len(parts) > 1
        assert all(part[0] == "▁" and before[-1] != "▁" for before, part in zip(parts, parts[1:]))


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto.FromString(open(MODEL, "rb").read())
    model.pieces.add(piece="of▁the", score=-40000)
    (tmp_path / "crossing.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="cross the start"):
        pieces.read_model(str(tmp_path / "crossing.model"))
