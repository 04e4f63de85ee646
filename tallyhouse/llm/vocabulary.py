"""A SentencePiece vocabulary as a unigram model over UTF-8 bytes, in arrays that tasks can use."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tallyhouse.llm.arrays import start_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
# How SentencePiece spells a space inside a piece.
SPACE_MARK = "▁"


class Vocabulary:
    """Pieces by id with their log-probabilities, and an Aho-Corasick automaton that finds them.

    ``surfaces`` are the bytes that the pieces stand for, empty for control pieces. ``byte_ids``
    are the 256 fallback pieces, which spell whatever no other piece covers.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        log_probs: Sequence[float],
        byte_ids: Sequence[int],
    ) -> None:
        if len(byte_ids) != 256:
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss"
            )
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in surfaces], np.int32)
        self.log_probs = np.asarray(log_probs, np.float64)
        self.is_fallback = np.isin(np.arange(len(surfaces)), byte_ids)

        regular = np.flatnonzero(~self.is_fallback & (self.lengths > 0)).tolist()
        pieces = {surfaces[piece]: piece for piece in [*byte_ids, *regular]}
        self.separable = _separable_byte_pairs(list(pieces))
        self._build_automaton(pieces)

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """The automaton's states after one more byte each. State 0 has read nothing."""
        reached = self._moves.get_indexer(states * 256 + next_bytes) + 1
        if len(stuck := np.flatnonzero(reached == 0)):
            reached[stuck] = self.advance(
                self._shorter[states[stuck]], next_bytes[stuck]
            )
        return reached

    def _build_automaton(self, pieces: dict[bytes, int]) -> None:
        """A state is a prefix of a piece; its ``endings`` are the pieces that end it."""
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        states = {
            text: n
            for n, text in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        moves, shorter, endings = [], [0], [[]]
        for text in list(states)[1:]:
            suffix = next(
                states[text[n:]] for n in range(1, len(text) + 1) if text[n:] in states
            )
            moves.append(states[text[:-1]] * 256 + text[-1])
            shorter.append(suffix)
            endings.append(([pieces[text]] if text in pieces else []) + endings[suffix])
        self._moves, self._shorter = pd.Index(moves), np.array(shorter)
        self.endings = np.array(
            [piece for ending in endings for piece in ending], np.int32
        )
        self.ending_counts = np.array([len(ending) for ending in endings], np.int32)
        self.ending_starts = start_offsets(self.ending_counts)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    A unigram model's scores are log-probabilities already. A BPE model's are whole numbers that
    only rank its pieces, and become probabilities by Zipf's law. The model's text normalisation is
    not applied, since it could not be undone.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_proto=file.read_bytes())
    ids = range(model.get_piece_size())
    surfaces = [_piece_to_bytes(model, piece) for piece in ids]
    scores = np.array([model.get_score(piece) for piece in ids])
    if (scores == scores.round()).all():
        regular = np.array(
            [piece for piece in ids if surfaces[piece] and not model.is_byte(piece)]
        )
        shares = 1 / np.arange(1, len(regular) + 1)
        scores[regular[np.argsort(-scores[regular], kind="stable")]] = np.log(
            shares / shares.sum()
        )
    return Vocabulary(
        surfaces, scores, [piece for piece in ids if model.is_byte(piece)]
    )


def _piece_to_bytes(model: sentencepiece.SentencePieceProcessor, piece: int) -> bytes:
    if model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece):
        return b""
    spelling = model.id_to_piece(piece)
    if model.is_byte(piece):
        return bytes([int(spelling.strip("<>"), 16)])
    return spelling.replace(SPACE_MARK, " ").encode()


def _separable_byte_pairs(pieces: Sequence[bytes]) -> np.ndarray:
    """By ``256 * first + second``: whether two bytes never meet inside a piece or a character."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for first, second in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        separable[first, second] = False
    return separable.ravel()
