"""Pack tokenised documents into fixed-length sequences along a Hilbert curve.

Each document's hashed token vector is projected to a few dimensions, and its
cell's place on a Hilbert curve becomes the sort key, so documents with
similar vocabulary lie side by side. In that order all ids form one stream
that is cut every ``sequence_length`` ids: every sequence but the last is
full. Ties on the curve are ordered by row, so a region that holds a third of
the documents still spreads over many range partitions.

Ids are stored once; only sort keys and lengths are range-sorted. The driver
sees one total per partition.

Defined cases: a null or empty text is its end id alone; repeated rows are
packed as often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import columns, kept_in_worker, limit_batches, slices, stored

_BUCKETS, _DIMENSIONS, _BITS = 4096, 3, 10
# Rows whose distinct words are encoded together, unless their texts are long, and
# rows whose vectors are projected together.
_TOGETHER, _PROJECTED = 5000, 100


# Latin-1 without white space, controls and "<", which may begin a special token.
_PLAIN = "^[!-;=-~¡-ÿ]*$"
# The split of the tokenizer file.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by the bytes of each entry, with a zero byte for the end of a word.

    The file writes printable Latin-1 bytes as themselves and the others, in
    order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    values = {chr(b): b for b in printable}
    values |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {}
    for entry, number in vocabulary.items():
        word = entry.removesuffix("</w>") or entry
        ranks[bytes(map(values.__getitem__, word)) + b"\0" * (word != entry)] = number
    return ranks


class WordTokenizer:
    """Ids of texts from a tokenizer file that never joins text across spaces.

    Each distinct part between spaces is encoded once a batch. Parts of
    Latin-1 characters are merged in bulk by rank, with a zero byte standing
    for the end of a word; all others go to the tokenizer library. Both give
    the same ids, because every vocabulary entry encodes to itself and merges
    rank in the order of their ids.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        ranks = _byte_ranks(self._tokenizer.get_vocab(with_added_tokens=False))
        self._by_rank = Encoding("words", pat_str="[^\0\n]+\0|\n", mergeable_ranks=ranks, special_tokens={})
        self._line_end = ranks[b"\n"]

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All parts' ids in one array, and where each part's ids start and end there."""
        plain = pc.match_substring_regex(parts, _PLAIN)
        lines = pa.ListArray.from_arrays([0, pc.sum(plain).as_py() or 0], parts.filter(plain))
        marked = _WORD.sub("\\g<0>\0", pc.binary_join(lines, "\n")[0].as_py().lower())
        ids = self._by_rank.encode_to_numpy(marked + "\n")
        breaks = np.flatnonzero(ids == self._line_end)[: len(lines.values)]
        starts, ends = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        is_plain = plain.to_numpy(zero_copy_only=False)
        starts[is_plain], ends[is_plain] = np.append(0, breaks + 1)[:-1], breaks
        if not is_plain.all():
            others = parts.filter(pc.invert(plain)).to_pylist()
            found = [x.ids for x in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            after = len(ids) + np.cumsum([0, *map(len, found)])
            starts[~is_plain], ends[~is_plain] = after[:-1], after[1:]
            ids = np.concatenate([ids, *(np.array(x, ids.dtype) for x in found)])
        return ids.astype(self.dtype), starts, ends

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if not len(texts):
            return []
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = parts.flatten().dictionary_encode()
        ids, starts, ends = self._encode_parts(coded.dictionary)
        # Copy the ids of the distinct parts to every place of the part.
        place = coded.indices.to_numpy()
        lengths = (ends - starts)[place]
        filled = np.cumsum(lengths)
        joined = ids[np.repeat(starts[place] - filled + lengths, lengths) + np.arange(filled[-1])]
        last = np.cumsum(pc.list_value_length(parts).to_numpy()) - 1
        return np.split(joined, filled[last][:-1])


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below 2**bits.

    Skilling, "Programming the Hilbert curve", 2004.
    """
    x = cells.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(n):
            low = q - 1
            inside = (x[i] & q) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap if i else 0
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips, q = np.zeros_like(x[0]), top
    while q > 1:
        flips = np.where(x[n - 1] & q, flips ^ (q - 1), flips)
        q >>= 1
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> bit & 1)
    return place


_PROJECTION = np.random.default_rng(7).standard_normal((_BUCKETS, _DIMENSIONS))


def curve_cells(vectors: np.ndarray) -> np.ndarray:
    """Cells of unit vectors' projections, equally likely for random directions."""
    spread = np.vectorize(math.erf)(vectors @ _PROJECTION / math.sqrt(2))
    return np.clip((spread + 1) / 2 * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64)


def _hashed_vector(ids: np.ndarray) -> np.ndarray:
    counts = np.log1p(np.bincount(ids.astype(np.int64) * 2654435761 % (1 << 32) >> 20, minlength=_BUCKETS))
    return counts / np.linalg.norm(counts)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Per row: its ids with the end id, their number and its place on the curve."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept_in_worker(("words", tokenizer_file), lambda: WordTokenizer(tokenizer_file))
        end = np.array([end_id], tokenizer.dtype)
        for part in (part for batch in batches for part in slices(batch)):
            for at in range(0, part.num_rows, _TOGETHER):
                doc_ids, texts = part.slice(at, _TOGETHER).columns
                ids = [np.append(x, end) for x in tokenizer.encode(texts)]
                places = [
                    hilbert_index(curve_cells(np.stack([_hashed_vector(x) for x in ids[i : i + _PROJECTED]])), _BITS)
                    for i in range(0, len(ids), _PROJECTED)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids,
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([end.itemsize] * len(ids), pa.int32()),
                        pa.array(np.concatenate(places)),
                    ],
                    names=["doc_id", "ids", "doc_tokens", "id_bytes", "place"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary, doc_tokens long, id_bytes int, place long"
    )


def _running_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids before each row within its partition."""
    before = 0
    for rows, parts, lengths in columns(batches, "row", "part", "doc_tokens"):
        ends = before + np.cumsum(lengths, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.array(parts, pa.int32()), pa.array(ends - lengths), pa.array(ends)],
            names=["row", "part", "start", "end"],
        )
        before = int(ends[-1]) if len(ends) else before


def _stream_starts(documents: DataFrame) -> DataFrame:
    """``(row, at)``: ids before each row in the order of the curve."""
    spark = documents.sparkSession
    ordered = (
        documents.select("row", "place", "doc_tokens")
        .repartitionByRange("place", "row")
        .sortWithinPartitions("place", "row")
        .select("row", F.spark_partition_id().alias("part"), "doc_tokens")
    )
    starts = stored(ordered.mapInArrow(_running_starts, "row long, part int, start long, end long"), "packing-order")
    before, offsets = 0, []
    for part, total in starts.groupBy("part").agg(F.max("end")).orderBy("part").collect():
        offsets.append((part, before))
        before += total
    # One row per partition, so its size is bounded.
    table = F.broadcast(spark.createDataFrame(offsets, "part int, before long"))
    return starts.join(table, "part").select("row", (F.col("start") + F.col("before")).alias("at"))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 1, with_ids: bool = True
) -> DataFrame:
    """Pieces of documents and their places in sequences.

    Per piece: doc_id, start (its document's ids before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id, offset and, unless left out, ``ids``. Rows of one sequence_id
    in the order of offset make up the sequence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for doc_ids, blobs, widths, begins in columns(batches, "doc_id", "ids", "id_bytes", "at"):
            rows, pieces = [], []
            for doc_id, blob, width, at in zip(doc_ids, blobs, widths, begins):
                ids = np.frombuffer(blob, f"<u{width}").astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(at + start, sequence_length)
                    piece = ids[start : start + sequence_length - offset]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), sequence, offset))
                    if with_ids:
                        pieces.append(piece)
                    start += len(piece)
            arrays = [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * len(names))]
            if with_ids:
                arrays.append(pa.array(pieces, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=names + ["ids"] * with_ids)

    limit_batches(docs.sparkSession)
    documents = stored(
        tokenized(docs, tokenizer_file, end_id).withColumn("row", F.monotonically_increasing_id()), "packing-ids"
    )
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (
        documents.select("row", "doc_id", "ids", "id_bytes")
        .join(_stream_starts(documents), "row")
        .mapInArrow(cut, schema + ", ids array<int>" * with_ids)
    )
