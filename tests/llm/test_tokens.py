import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from retail_analytics.llm import token_counts, token_files, transducer
from retail_analytics.llm.queries import tokenizer
from tests.llm.rows import documents, odd_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")


def library(name):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer(name))
    found.no_truncation()
    found.no_padding()
    return found


def test_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    texts = odd_texts()
    rows = token_counts.count_tokens(documents(spark, texts), tokenizer("piece_bpe_32k.model"), limit=50).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in sorted(rows)] == [
        (i, len((t or "").encode()), n := len(model.encode(t or "")), n > 50) for i, t in enumerate(texts, 1)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_transducer_equals_the_library(spark, name):
    texts, known = odd_texts(), library(name)
    rows = transducer.encode_and_decode(documents(spark, texts), tokenizer(name)).collect()
    for row, text in zip(sorted(rows, key=lambda r: r.doc_id), texts, strict=True):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_leave_the_stream_long_before_a_word_ends(name):
    """With the whole vocabulary, and equal to merging each made-up word at once."""
    coder, rng = transducer.Transducer(tokenizer(name)), random.Random(1)

    def merged(word):
        return [coder.ids[t] for t in transducer.merge_all([*word[:-1], word[-1] + coder.end], coder.ranks)]

    for _ in range(2000):
        word = "".join(rng.choices(rng.choice(["etaoin", "ab", "aeiouthsrn", "lo", "-=", "0123"]), k=rng.randint(1, 40)))
        assert list(coder.stream(word)) == merged(word)
    word, read, waited, ids = "".join(rng.choices("etaoinshr", k=3000)), 0, [], []

    def symbols():
        nonlocal read
        for symbol in word:
            read += 1
            yield symbol

    done = 0
    for token in coder.stream(symbols()):
        ids.append(token)
        done += len(coder.tokens[token].removesuffix(coder.end or "\n"))
        waited.append(read - done)
    assert ids == merged(word)
    assert max(waited) <= 3 * coder.longest < coder.lookahead


def test_pack_round_trip():
    for n in (0, 1, 7, 100, 1000):
        ids = np.random.default_rng(n).integers(2 ** 32, size=n, dtype=np.uint32)
        assert (token_files.unpack_ids(token_files.pack_ids(ids, block=64)) == ids).all()
    with pytest.raises(ValueError):
        token_files.unpack_ids(b"something else")


def test_files_hold_the_library_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 100)
    texts, known = odd_texts(), library("byte_bpe_50k.json")
    token_files.write_token_files(documents(spark, texts).repartition(3), str(tmp_path / "ids"), tokenizer("byte_bpe_50k.json"), 2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True), 1):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table_and_repeats(spark, tmp_path):
    empty = documents(spark, ["x"]).where("false")
    assert token_counts.count_tokens(empty, tokenizer("piece_bpe_32k.model")).count() == 0
    assert transducer.encode_and_decode(empty, tokenizer("word_bpe_49k.json")).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"), tokenizer("byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    twice = documents(spark, ["same", "same", None], ids=[4, 4, None])
    counts = Counter(tuple(r) for r in token_counts.count_tokens(twice, tokenizer("piece_bpe_32k.model")).collect())
    assert sorted(counts.values()) == [1, 2]


def test_encoder_equals_the_library_on_marks_and_apostrophes():
    """Made-up texts of letters, marks and line feeds, with and without several blanks in a row."""
    encoder, rng = token_files.Encoder(tokenizer("byte_bpe_50k.json")), random.Random(3)
    pieces = [*"aZésdtm.,!$&'09_-\n\n  ", "'re", "ll", "漢", "\u0301", "×", "ʰ", "\xa0", "<|endoftext|>"]
    for _ in range(300):
        texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(20)]
        texts = texts if rng.random() < 0.5 else [" ".join(t.split()).replace("<|endoftext|>", "").strip() for t in texts]
        assert encoder.encode(texts) == encoder._encode(texts)
