"""Counting the tokens of texts without producing them."""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from retail_analytics.llm.batches import Memo, map_texts
from retail_analytics.llm.merging import merge_pairs

SPACE = "▁"  # stands for a space in sentencepiece vocabularies


class TokenCounter:
    """Counts tokens as a sentencepiece byte-pair model with byte fallback does.

    A text's count is its number of initial symbols less the merges made
    among them; a character that the vocabulary lacks counts as its bytes.
    Texts are cut where no piece can reach across, and the count of each
    part is remembered, so that a frequent word is merged once per worker.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = SentencePieceProcessor(model_file=model_file)
        spec = ModelProto.FromString(model.serialized_model_proto())
        norm = spec.normalizer_spec
        if (norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not norm.escape_whitespaces or not spec.trainer_spec.byte_fallback):
            raise ValueError("only models that keep texts as they are, with a leading space and byte fallback")
        scores = {p.piece: p.score for p in spec.pieces if p.type == ModelProto.SentencePiece.NORMAL}
        self.known = {piece for piece in scores if len(piece) == 1}
        self.joined = {piece[i:i + 2] for piece in scores for i in range(len(piece) - 1)}
        self.ranks = {(piece[:i], piece[i:]): -score for piece, score in scores.items() for i in range(1, len(piece))}
        if any(pair[1] == SPACE != pair[0] for pair in self.joined):
            raise ValueError("a piece holds a space after another character")
        self.words, self.parts = Memo(self._word), Memo(self._part)

    def count(self, text: str) -> int:
        if not text:
            return 0
        # Cut before each space that follows a character other than a space; the space that
        # a cut removes, and the one put before a text, start each word.
        plain = text[0] != " " and "  " not in text and SPACE not in text
        words = text.split(" ") if plain else re.split(f"(?<=[^ {SPACE}]) ", text)
        return sum(map(self.words.__getitem__, words))

    def _word(self, word: str) -> int:
        word = SPACE + word.replace(" ", SPACE)
        total, start = 0, 0
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in self.joined:
                total += self.parts[word[start:i]]
                start = i
        return total + self.parts[word[start:]]

    def _part(self, part: str) -> int:
        symbols, merges = merge_pairs(list(part), self.ranks)
        strange = sum(len(s.encode()) - 1 for s in symbols if s and len(s) == 1 and s not in self.known)
        return len(part) - merges + strange


@lru_cache(maxsize=2)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    A null text counts as an empty one (0 bytes, 0 tokens); repeated rows
    give repeated rows and a null id stays null. ``model_file`` must be
    readable on every worker.
    """
    def count(texts: list[str]) -> dict:
        counter = _counter(model_file)
        tokens = [counter.count(t) for t in texts]
        return {"n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_())}

    return map_texts(documents, count, "n_bytes bigint, n_tokens bigint, over_limit boolean")
