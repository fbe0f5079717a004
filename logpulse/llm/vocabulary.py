"""The pieces of a SentencePiece model file, as plain values for tasks."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Vocabulary:
    """``pieces[i]`` are the bytes that piece ``i`` stands for, a word's start being a space (empty: a control piece).

    ``ids`` finds ordinary pieces; ``byte_ids[b]`` is the piece of the single
    byte ``b``, used for characters that have no piece.
    """

    pieces: list[bytes]
    ids: dict[bytes, int]
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str | None = None) -> Vocabulary:
        """Read ``model_file``; by default ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR."""
        import sentencepiece

        model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, ids, byte_ids = [], {}, np.full(256, model.unk_id(), np.int32)
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                pieces.append(bytes([int(name[3:-1], 16)]))
                byte_ids[pieces[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
            else:
                pieces.append(name.replace("▁", " ").encode())
                ids[pieces[-1]] = i
        return cls(pieces, ids, np.array([model.get_score(i) for i in range(len(pieces))]), byte_ids)

    def log_probabilities(self) -> dict[bytes, float]:
        """Unigram log probability of each ordinary piece.

        Unigram models store them. Merge models store minus the rank instead;
        by Zipf's law the probability of rank ``r`` is about ``1 / r``.
        """
        scores = np.array([self.scores[i] for i in self.ids.values()])
        if (scores == np.round(scores)).all():
            scores = -np.log(2.0 - np.maximum(scores, -len(self.pieces))) - np.log(np.log(len(self.pieces)))
        return dict(zip(self.ids, scores.tolist()))
