"""Token ids in Arrow files of equal-length sequences."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from docsift.llm.storage import new_file, open_file, stored, work_folder

ROWS = 256
SLICE_BYTES = 4 << 20
KNOWN_BYTES = 64 << 20  # memory for pieces of text whose ids are known, in each worker process
PIECE_BYTES = 200  # what a known piece takes besides its own bytes and ids
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FILES = "shard int, tokens_path string, documents_path string, n_tokens long"


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of UTF-8 text: white space after anything else starts one.

    White space beyond ASCII starts none, and none starts right after it, so that a run of both stays together.
    """
    space = IS_SPACE[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & ~space[:-1]
    at = np.flatnonzero(starts[3:] & (data[2:-1] >= 0x80)) + 3  # the characters that can be such white space
    lead, middle, last = data[at - 3], data[at - 2], data[at - 1]
    wide = (((lead == 0xE1) & (middle == 0x9A)) | ((lead == 0xE2) & ((middle == 0x80) | (middle == 0x81)))
            | ((lead == 0xE3) & (middle == 0x80)) | ((middle == 0xC2) & ((last == 0x85) | (last == 0xA0))))
    starts[at[wide]] = False
    starts[:3] = False  # too near the beginning to tell
    return starts


class Encoder:
    """Ids of texts from a byte-level tokenizer file.

    Such a tokenizer never joins a word to the white space after it. So ids are found for each word with the white space
    before it, once, and put together. What is known is kept up to a limit in bytes, so memory stays bounded however long
    and different the pieces are.
    """

    def __init__(self, path: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks keep all cores busy already
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = "<u2" if max(self.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else "<u4"
        added = self.tokenizer.get_added_tokens_decoder()
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # in the text, for each id
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(added[i].content.encode() if i in added else token)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        self.held = 0  # bytes that the known pieces take

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null is empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, edges, data = texts.buffers()
        edges = np.frombuffer(edges, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        at = 0
        while at < len(texts):
            after = max(at + 1, int(np.searchsorted(edges, edges[at] + SLICE_BYTES, side="right")) - 1)
            yield from self._encode(data[edges[at]:edges[after]], edges[at:after + 1] - edges[at])
            at = after

    def _encode(self, data: np.ndarray, edges: np.ndarray) -> Iterator[bytes]:
        starts = piece_starts(data)
        starts[edges[:-1][edges[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(starts), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                       [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        ids = self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(self.dtype).itemsize
        which = pieces.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        # An id's place in the ids of distinct pieces is its place in the text moved by as much as its piece is.
        moved = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        flat = np.frombuffer(b"".join(ids), self.dtype)[np.arange(ends[-1]) + np.repeat(moved, sizes[which])]
        bounds = ends[np.searchsorted(starts, edges)].tolist()
        return (flat[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces. Those still in use move on before the rest is forgotten."""
        if self.held > KNOWN_BYTES // 2:
            self.before, self.known, self.held = self.known, {}, 0
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.before.get(pieces[i])
        new = [i for i in missing if found[i] is None]
        for i, ids in zip(new, self._learn([pieces[i] for i in new])):
            found[i] = ids
        self.known.update((pieces[i], found[i]) for i in missing)
        self.held += sum(len(pieces[i]) + len(found[i]) + PIECE_BYTES for i in missing)
        return found

    def _learn(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of new pieces.

        One call for one long text is several times faster than a call for each piece. The bytes that each id stands for
        tell where a piece ends. Pieces that do not begin with white space, or that end with it, could change in company.
        """
        apart = [not IS_SPACE[p[0]] or p.decode()[-1].isspace() for p in pieces]
        alone = self.tokenizer.encode_batch_fast([p.decode() for p in compress(pieces, apart)], add_special_tokens=False)
        together = [p for p, one in zip(pieces, apart) if not one]
        text = b"".join(together)
        ids = np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, self.dtype)
        ends = np.cumsum(self.bytes[ids])
        if len(text) != (ends[-1] if len(ends) else 0):
            raise ValueError("the tokenizer file is not a byte-level one without a normalizer")
        cuts = np.searchsorted(ends, np.cumsum([0, *map(len, together)]), side="right").tolist()
        rest, single = (ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])), iter(alone)
        return [np.array(next(single).ids, self.dtype).tobytes() if one else next(rest) for one in apart]


@lru_cache(maxsize=1)
def encoder_of(path: str, end: int) -> Encoder:
    """The encoder of this worker process. Tasks share the vocabulary; what they learn they forget when they end."""
    return Encoder(path, end)


def schema(dtype: str, length: int) -> pa.Schema:
    ids = pa.uint16() if dtype == "<u2" else pa.uint32()
    return pa.schema([("input_ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Packs token ids into sequences of one length and writes them in batches of equally many rows.

    ``mask`` is true where a sequence holds an id and false in the padding at the end of the file.
    """

    def __init__(self, out, dtype: str, length: int):
        self.schema, self.dtype, self.length = schema(dtype, length), np.dtype(dtype), length
        self.writer, self.waiting, self.held = pa.ipc.new_stream(out, self.schema), [], 0

    def write(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.held += len(ids) // self.dtype.itemsize
        if self.held >= ROWS * self.length:
            self._flush(self.held // (ROWS * self.length) * ROWS)

    def _flush(self, rows: int) -> None:
        flat = np.frombuffer(b"".join(self.waiting), self.dtype)
        size = min(len(flat), rows * self.length)
        ids, mask = np.zeros(rows * self.length, self.dtype), np.zeros(rows * self.length, bool)
        ids[:size], mask[:size] = flat[:size], True
        for at in range(0, rows, ROWS):
            part = slice(at * self.length, (at + ROWS) * self.length)
            self.writer.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(values[part]), self.length) for values in (ids, mask)],
                schema=self.schema))
        self.waiting, self.held = [flat[size:].tobytes()], len(flat) - size

    def close(self) -> None:
        if self.held:
            self._flush(-(-self.held // self.length))
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = 2, length: int = 1024) -> DataFrame:
    """Encode every whole text and write the ids, in ascending doc_id order, as equal-length sequences.

    Each task writes two Arrow stream files. One has the sequences: fixed-size lists ``input_ids`` and ``mask``, in
    uncompressed batches of equally many rows, so that a memory-mapped reader finds sequence i without a search or copy.
    The other lists doc_id, start (within the file's ids) and n_tokens of each document. ``end`` is appended to every
    text; null and empty texts are just that id. Ids are 16-bit where the vocabulary allows it, else 32-bit.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read.
    Returns one row per pair of files: shard (in doc_id order), tokens_path, documents_path, n_tokens. Documents without
    an id come first; those that share an id are ordered by text. An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if sequences is None:
                shard = batch["shard"][0].as_py()
                encoder = encoder_of(tokenizer, end)
                last = np.array([end], encoder.dtype).tobytes()
                tokens_path, tokens_out = new_file(folder, "tokens.arrow")
                documents_path, documents_out = new_file(folder, "documents.arrow")
                sequences, total = SequenceWriter(tokens_out, encoder.dtype, length), 0
                fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
                index = pa.ipc.new_stream(documents_out, fields)
            sizes = []
            for ids in encoder.encode(batch["text"]):
                sequences.write(ids + last)
                sizes.append(len(ids) // len(last) + 1)
            ends = total + np.cumsum(sizes, dtype=np.int64)
            index.write_batch(pa.record_batch([batch["doc_id"], pa.array(ends - sizes), pa.array(sizes, pa.int64())],
                                              schema=fields))
            total = int(ends[-1])
        if sequences is not None:
            sequences.close()
            index.close()
            tokens_out.close()
            documents_out.close()
            encoder.forget()
            yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "tokens_path": [tokens_path],
                                   "documents_path": [documents_path], "n_tokens": [total]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = placed.withColumn("shard", F.spark_partition_id()).mapInArrow(write, FILES)
    return stored(files, "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in files that ``write_token_files`` has listed, read back from them.

    Returns doc_id, start (ids of all documents before it, over all files), n_tokens and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with open_file(file["tokens_path"]) as tokens, open_file(file["documents_path"]) as documents:
                    ids = _ids(pa.ipc.open_stream(tokens))
                    for part in pa.ipc.open_stream(documents):
                        sums = [zlib.crc32(ids.take(n).astype("<u4").tobytes()) for n in part["n_tokens"].to_pylist()]
                        yield pa.record_batch({
                            "doc_id": part["doc_id"], "n_tokens": part["n_tokens"], "ids_crc32": pa.array(sums, pa.int64()),
                            "start": pa.compute.add(part["start"], file["before"])})

    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.withColumn("before", F.coalesce(before, F.lit(0).cast("long")))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a number keeps small rows apart
    return (listed.repartition(tasks, "shard").mapInArrow(read, "doc_id long, n_tokens long, ids_crc32 long, start long")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


class _ids:
    """The ids of a stream of sequences, in order, without padding."""

    def __init__(self, stream):
        self.stream, self.rest = stream, np.empty(0, np.uint32)

    def take(self, n: int) -> np.ndarray:
        parts, have = [self.rest], len(self.rest)
        while have < n:
            batch = self.stream.read_next_batch()
            ids, mask = (batch[name].flatten() for name in ("input_ids", "mask"))
            parts.append(ids.to_numpy()[: mask.true_count])
            have += len(parts[-1])
        flat = np.concatenate(parts) if len(parts) > 1 else self.rest
        self.rest = flat[n:]
        return flat[:n]
