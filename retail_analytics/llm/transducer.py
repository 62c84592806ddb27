"""Byte-pair encoding and decoding as streams with constant memory."""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retail_analytics.llm.batches import Memo, map_texts, split_words


NEVER = 1 << 60
REMEMBERED = 250_000  # words, pieces and pairs of tokens that a worker remembers each


def sufficient_lookahead(merges: Iterable[tuple[tuple[str, ...], int]]) -> int:
    """How many further symbols can change the tokens before a position.

    ``merges`` holds the symbols of each merged token and the length of its
    left part, in rank order. Suppose two texts agree up to a position and
    their tokens differ before it. From the last token end that both share,
    the differences form a chain of merges: each is possible in one text
    only because, in the other, an earlier merge had crossed its right end.
    Ranks fall along the chain and each token overlaps the next, so its
    length is at most that of the longest such chain, found here in one pass
    over the merges: ``beyond[s]`` is how far a chain reaches past a token
    that ends in ``s``.
    """
    beyond: dict[tuple[str, ...], int] = {}
    longest = 1
    for symbols, _ in merges:
        n = len(symbols)
        reach = max((beyond.get(symbols[i:], 0) for i in range(1, n)), default=0)
        longest = max(longest, n + reach)
        for i in range(1, n):
            start = symbols[:i]
            beyond[start] = max(beyond.get(start, 0), n - i + reach)
    return longest


def merge_all(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The tokens left once the pair of lowest rank has been merged until none has a rank."""
    rest = list(map(ranks.get, zip(symbols, symbols[1:]), repeat(NEVER)))
    while rest and (least := min(rest)) < NEVER:
        i = rest.index(least)
        token = symbols[i] = symbols[i] + symbols.pop(i + 1)
        del rest[i]
        if i < len(rest):
            rest[i] = ranks.get((token, symbols[i + 1]), NEVER)
        if i:
            rest[i - 1] = ranks.get((symbols[i - 1], token), NEVER)
    return symbols


class Transducer:
    """Encodes and decodes as the ``tokenizers`` library does with the same file.

    Supports byte-pair models over byte-level symbols, with or without a
    suffix at word ends. Tokens are those of a text exactly if each two
    neighbours are those of their own text. So the tokens up to any symbol end
    in one token that can follow those before it, and symbols are read one by
    one, noting that token. A later token can only start among the last few
    symbols, no more than the longest token has. What the tokens up to each
    of these have in common is final and leaves the buffer, at the latest when
    ``lookahead`` further symbols have been read.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("only byte-pair models over byte-level symbols")
        if (spec.get("decoder") or {"type": "ByteLevel"})["type"] != "ByteLevel":
            raise ValueError("only byte-level decoders or none")
        library = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in reversed(list(enumerate(pairs)))}
        self.ids = model["vocab"]
        self.longest = max(len(self._symbols(a + b)) for a, b in pairs)
        self.follows = Memo(lambda pair: merge_all([s for t in pair for s in self._symbols(t)], self.ranks) == [t for t in pair if t], REMEMBERED)
        self.lookahead = sufficient_lookahead((self._symbols(a + b), len(self._symbols(a))) for a, b in pairs)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.added)) or '(?!)'})")
        self.tokens = {i: t for t, i in chain(self.ids.items(), self.added.items())}
        self.byte_level = spec.get("decoder") is not None
        self.words = Memo(lambda word: self._word(" " + word), REMEMBERED)
        self.pieces = Memo(lambda piece: array("i", self.stream(piece)).tobytes(), REMEMBERED)
        # Marks that a word's last letter is always parted from.
        self.marks = [m for m in ".," if [p for p, _ in self.splitter.pre_tokenize_str("é" + m)][1:] == [m]]
        # Whether a word of plain letters is one piece, without the space before it.
        self.whole = [p for p, _ in self.splitter.pre_tokenize_str(" word")] == ["word"]

    def _symbols(self, token: str) -> tuple[str, ...]:
        if self.end and token.endswith(self.end):
            body = token[:-len(self.end)]
            return (*body[:-1], body[-1:] + self.end)
        return tuple(token)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers; added tokens in it keep their own ids."""
        if not self.specials.search(text):
            return self._plain(text)
        parts = self.specials.split(text)
        return b"".join(array("i", [self.added[part]]).tobytes() if i % 2 else self._plain(part) for i, part in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        # No token reaches across a space that another character follows.
        first, *words = split_words(text)
        self._learn({word for word in words if word not in self.words})
        return self._word(first) + b"".join(map(self.words.__getitem__, words))

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of words without inner white space, normalized in one call."""
        words = [word for word in words if word.split() == [word]]
        normal = self._normal(" ".join(words)).split(" ")
        if len(normal) == len(words) <= self.words.limit - len(self.words):
            self.words.update((word, self._split(" " + plain)) for word, plain in zip(words, normal))

    def _word(self, word: str) -> bytes:
        return self._split(self._normal(word))

    def _normal(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def _split(self, word: str) -> bytes:
        if word[-1:] in self.marks and word[-2:-1].isalpha():
            return self._split(word[:-1]) + self.pieces[word[-1]]
        if self.whole and word.isascii() and word[1:].isalpha() and word[0] == " ":
            return self.pieces[word[1:]]
        return b"".join([self.pieces[piece] for piece, _ in self.splitter.pre_tokenize_str(word)])

    def stream(self, piece: Iterable[str]) -> Iterator[int]:
        """The ids of one piece of byte-level symbols, each as soon as it is final."""
        held, ends = "", [""]  # symbols not yet in a final token, and the last token up to each; before them, the last final one
        symbols = iter(piece)
        symbol = next(symbols, None)
        while symbol is not None:
            after = next(symbols, None)
            held += symbol
            suffix = self.end if after is None else ""
            for size in range(1, len(held) + 1):
                token = held[-size:] + suffix
                if (size == 1 or token in self.ids) and self.follows[ends[-size], token]:
                    ends.append(token)
                    break
            if len(held) >= 2 * self.longest and after is not None:
                final = self._shared(ends)
                yield from self._ids_up_to(final, ends)
                held, ends = held[final:], ends[final:]
            symbol = after
        yield from self._ids_up_to(len(held), ends)

    def _shared(self, ends: list[str]) -> int:
        """Where the tokens end that all texts starting like this one have in common."""
        places = set(range(len(ends) - self.longest, len(ends)))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - len(ends[last]))
        return places.pop()

    def _ids_up_to(self, place: int, ends: list[str]) -> list[int]:
        found = []
        while place:
            found.append(ends[place])
            place -= len(self._symbols(ends[place]))
        return [self.ids[token] for token in reversed(found) if token in self.ids]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``: bytes are turned to text as they arrive, and one
        that belongs to no character becomes U+FFFD."""
        if not self.byte_level:
            return " ".join(filter(None, map(self.tokens.get, ids)))
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for i in ids:
            token = self.tokens.get(i, "")
            known = i not in self.added.values() and all(c in BYTES for c in token)
            out.append(state.decode(bytes(BYTES[c] for c in token) if known else token.encode()))
        return "".join(out) + state.decode(b"", True)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


BYTES = byte_symbols()


@lru_cache(maxsize=2)
def _transducer(tokenizer_file: str) -> Transducer:
    return Transducer(tokenizer_file)


def encode_and_decode(documents: DataFrame, tokenizer_file: str, keep: list | None = None) -> DataFrame:
    """Per document: ``ids`` (its token ids) and ``decoded`` (the text they decode to).

    A null text is encoded as an empty one (no ids, empty text); repeated rows
    give repeated rows and a null id stays null. ``keep`` are the columns to
    return before these (default: ``doc_id``). ``tokenizer_file`` must be
    readable on every worker.
    """
    def run(texts: list[str]) -> dict:
        coder = _transducer(tokenizer_file)
        ids = [np.frombuffer(coder.encode(t), np.int32) for t in texts]
        offsets = pa.array(np.fromiter(accumulate(map(len, ids), initial=0), np.int32, len(ids) + 1))
        return {"ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                "decoded": [coder.decode(i.tolist()) for i in ids]}

    return map_texts(documents, run, "ids array<int>, decoded string", keep)
