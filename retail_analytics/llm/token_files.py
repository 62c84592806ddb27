"""Token ids in compact files: id blocks transposed to byte planes and compressed."""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_analytics.llm.batches import LOOSE_SPACE, Memo, slices, split_words

BLOCK_IDS = 65_536
# A chunk is closed once it holds this many ids; it holds whole documents.
CHUNK_IDS = 1_000_000
MAGIC = b"IDPL"
# Words of Latin letters, and those with marks or single line feeds between; apostrophes can belong to letters.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ʯ]+"
MARKS = r"(?:[!-&(-/:-@\[-`{-~]+\n?|\n)"
LATIN, MIXED, PARTS = re.compile(LETTERS), re.compile(f"{LETTERS}(?:{MARKS}{LETTERS})*{MARKS}?"), re.compile(f"{LETTERS}|{MARKS}")


def pack_ids(ids: np.ndarray, block: int = BLOCK_IDS) -> bytes:
    """One chunk: magic, id count and block size, then the index (the compressed
    length of each plane of each block), then the planes.

    Plane k of a block holds byte k of each of its little-endian 32-bit ids;
    the high planes of small ids are constant and shrink to almost nothing.
    """
    import zstandard

    pack = zstandard.ZstdCompressor(level=3).compress
    ids = np.ascontiguousarray(ids, "<u4")
    planes = [pack(np.ascontiguousarray(ids[i:i + block].view(np.uint8).reshape(-1, 4)[:, k]).tobytes())
              for i in range(0, len(ids), block) for k in range(4)]
    index = np.array([len(p) for p in planes], "<u4").tobytes()
    return b"".join([MAGIC, struct.pack("<QI", len(ids), block), index, *planes])


def unpack_ids(chunk: bytes) -> np.ndarray:
    """The ids of a chunk that ``pack_ids`` made."""
    import zstandard

    if chunk[:4] != MAGIC:
        raise ValueError("not a chunk of token ids")
    unpack = zstandard.ZstdDecompressor().decompress
    count, block = struct.unpack_from("<QI", chunk, 4)
    lengths = np.frombuffer(chunk, "<u4", 4 * -(-count // block), 16)
    at, out = 16 + lengths.nbytes, np.empty((count, 4), np.uint8)
    for i, length in enumerate(lengths.tolist()):
        row = i // 4 * block
        out[row:row + block, i % 4] = np.frombuffer(unpack(chunk[at:at + length]), np.uint8)
        at += length
    return out.view("<u4").ravel()


class Encoder:
    """Ids by the ``tokenizers`` library, which sees each frequent word once.

    Byte-level models that split texts at the usual pattern never join a
    space to what precedes it when another character follows. Texts are cut
    there, words not met before are encoded, and a batch's ids are gathered in
    one step. A text with an added token in it goes to the library whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        if self.library.normalizer is not None or "ByteLevel(" not in repr(self.library.pre_tokenizer):
            raise ValueError("only byte-level models without a normalizer")
        added = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.words, self.parts = Memo(self._word), Memo(self._part)  # with and without a space before them
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): spelled(c)[0][0] for c in map(chr, range(0x41, 0x2B0)) if LATIN.fullmatch(c)}
        self.space = spelled(" ")[0][0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if any(LOOSE_SPACE.search(t) or self.added.search(t) for t in texts):
            lists = pa.array([[t] if self.added.search(t) else split_words(t) for t in texts], pa.large_list(pa.large_string()))
            words, starts = lists.flatten(), lists.offsets.to_numpy()
        else:
            lists = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
            words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
        coded = words.dictionary_encode()
        names, places = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        # Only the first word of a text has no space before it.
        firsts = self._encode(words.take(pa.array(starts[:-1])).to_pylist())
        places[starts[:-1]] = len(names) + np.arange(len(texts))
        used = np.bincount(places, minlength=len(names))[:len(names)].tolist()
        pieces = [self.words[name] if n else b"" for name, n in zip(names, used)]
        ids = pa.array(pieces + firsts, pa.large_binary()).take(pa.array(places))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[starts].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]

    def _word(self, word: str) -> bytes:
        if LATIN.fullmatch(word):
            return self._letters(self.space + word.translate(self.letters))
        if MIXED.fullmatch(word):  # the pattern parts letters from marks
            first, *others = PARTS.findall(word)
            return self.words[first] + b"".join(map(self.parts.__getitem__, others))
        return self._encode([" " + word])[0]

    def _part(self, part: str) -> bytes:
        return self._letters(part.translate(self.letters)) if LATIN.fullmatch(part) else self._encode([part])[0]

    def _letters(self, spelled: str) -> bytes:
        return array("I", [t.id for t in self.library.model.tokenize(spelled)]).tobytes()

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of ``documents`` to ``path`` in ascending ``doc_id`` order
    (null first), with ``end_id`` after each document.

    Each file covers a range of ids and holds rows of one packed chunk
    (``ids``) beside its index: ``shard`` (the range's number), ``start`` (ids
    before the chunk in its shard), ``doc_ids`` and ``lengths``. Spark's
    writer commits the files, so a lost task leaves nothing behind and any
    storage will do. A null text gives the end id alone; rows that repeat an id
    are written each, in order of their texts.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
            .select(F.spark_partition_id().alias("shard"), "doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        shard, start, size, docs, held = 0, 0, 0, [], []

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())), pa.array([[len(h) // 4 for h in held]], pa.list_(pa.int64())),
                 pa.array([pack_ids(ids)], pa.binary())],
                names=["shard", "start", "n_ids", "doc_ids", "lengths", "ids"])

        for part in slices(batches):
            shard = part["shard"][0].as_py()
            encoded = _encoder(tokenizer_file).encode(part["text"].to_pylist())
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoded):
                docs.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    start, size, docs, held = start + size, 0, [], []
        if held:
            yield chunk()

    schema = "shard int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
    rows.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit
    integers, as binary)."""
    files = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # A row per file, from the index columns alone.
    before = files.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = files.join(F.broadcast(before), "shard").select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "lengths", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, lengths, chunk in zip(*(batch[c].to_pylist() for c in range(4))):
                ends = np.cumsum([0, *lengths])
                data = unpack_ids(chunk).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + ends[:-1], pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")

