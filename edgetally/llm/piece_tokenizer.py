"""Exact encoding with merge-type (BPE) SentencePiece models by backtracking.

Merging a text pair by pair gives the only token sequence in which merging
the text of any two neighbours again gives those two tokens. So the encoder
walks from left to right, takes the longest piece that an Aho-Corasick
automaton finds at a position, and checks it with its left neighbour by
re-merging the pair. If they don't fit, it tries the next shorter piece; if
none fits, it steps back and marks the position as failed in a bitfield, so
no position is tried twice.

A text is cut where no piece can span two characters (a space before a word,
say), and the encodings of short cuts are kept in a cache bounded by bytes.

Only models without text normalisation are supported, which covers models
whose normaliser is ``identity``. Unknown characters become byte pieces.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import columns, kept_in_worker, sha256_hex, utf8

SPACE = "▁"
# Bytes of encodings kept, and the longest text worth keeping.
_CACHE_BYTES, _CACHED_LENGTH = 160 << 20, 40
_CACHED_PAIRS = 200_000


class EncodingCache:
    """Encodings (ids joined by commas) by text, up to about ``most_bytes``.

    They lie in two halves. When the recent half is full it becomes the older
    one, and what was not asked for since the last time goes.
    """

    def __init__(self, most_bytes: int):
        self._half, self._used = most_bytes // 2, 0
        self.recent: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def keep(self, text: str, ids: str) -> None:
        if len(text) > _CACHED_LENGTH:
            return
        self._used += sys.getsizeof(text) + sys.getsizeof(ids) + 100  # and the entry itself
        if self._used > self._half:
            self.older, self.recent, self._used = self.recent, {}, 0
        self.recent[text] = ids


class PieceTokenizer:
    """Encoder and decoder of one model file."""

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.scores = {self.pieces[i]: model.get_score(i) for i in range(size) if i not in special}
        self.ids = {self.pieces[i]: i for i in range(size) if i not in special}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        texts = ["" if i in special else piece.replace(SPACE, " ") for i, piece in enumerate(self.pieces)]
        texts[model.unk_id()] = " ⁇ "
        # By id as written in joined ids.
        self._bytes = {str(i): text.encode() for i, text in enumerate(texts)}
        self._bytes.update((str(i), bytes([b])) for b, i in enumerate(self.byte_ids))
        self._starts_spaced = {str(i) for i, text in enumerate(texts) if text.startswith(" ")}
        self._written = {piece: str(i) for piece, i in self.ids.items()}
        self._matcher = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:  # where none matches, the character itself is taken
                self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._bigrams = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        # Words with the spaces and marks before them. Letters and digits that
        # some piece holds before a mark (a power before a full stop, say)
        # count as marks themselves, so that no piece spans the end of a word.
        tied: set[str] = set()
        while more := {
            a for a, b in self._bigrams if a.isalnum() and a not in tied and b != SPACE and (not b.isalnum() or b in tied)
        }:
            tied |= more
        others = re.escape("".join(sorted(tied)))
        mark = f"(?:[^\\w{SPACE}]|[_{others}])"
        self._chunk = re.compile(f"{SPACE}*{mark}*[^\\W_{others}]+|{SPACE}*{mark}+|{SPACE}+")
        self._shorter: dict[str, str | None] = {}
        self._merges: dict[str, tuple[float, str, str] | None] = {}
        self._fits: dict[tuple[str, str], bool] = {}
        self.cache = EncodingCache(_CACHE_BYTES)

    def merge(self, text: str, stop: int = 1) -> list[str]:
        """The plain method: merge the best-scored, leftmost pair until none or ``stop`` parts are left."""
        parts = list(text)
        while len(parts) > stop:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _made(self, piece: str) -> tuple[float, str, str] | None:
        """Rank and parts of the merge that ends in this piece, None if merging never does.

        Smaller ranks merge first; single characters are not merged.
        """
        if piece not in self._merges:
            if len(piece) == 1:
                self._merges[piece] = (-1, piece, piece)
            else:
                parts = self.merge(piece, stop=2)
                whole = len(parts) == 2 and self.merge(piece) == [piece]
                self._merges[piece] = (-self.scores[piece], *parts) if whole else None
        return self._merges[piece]

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text again gives the two pieces.

        Takes back the merges that made them, latest first. They fit unless at
        some point the parts beside the border would have merged earlier.
        """
        limit = float("inf")
        while left and left[-1] + right[0] in self._bigrams:
            crossing = self.scores.get(left + right)
            if crossing is not None and -2 * crossing < limit:
                return False
            made_left, made_right = self._made(left), self._made(right)
            if made_left[0] > made_right[0]:
                limit, left = 2 * made_left[0], made_left[2]
            elif made_right[0] >= 0:
                limit, right = 2 * made_right[0] + 1, made_right[1]
            else:
                break
        return True

    def _next_shorter(self, piece: str) -> str | None:
        """The longest piece that is a proper prefix of this one."""
        if piece not in self._shorter:
            self._shorter[piece] = next(
                (piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids or n == 1), None
            )
        return self._shorter[piece]

    def split(self, text: str) -> list[str]:
        """Encode one cut of text (spaces already written as pieces write them)."""
        # Ends grow, so the longest match at each position stays.
        longest = {end - len(piece) + 1: piece for end, piece in self._matcher.iter(text)}
        at, found, failed, size, last = 0, [], 0, len(text), ""
        fits = self._fits
        piece = longest.get(0, text[0])
        while True:
            end = at + len(piece)
            if not failed >> end & 1:
                fit = fits.get((last, piece))
                if fit is None:
                    if len(fits) >= _CACHED_PAIRS:
                        fits.clear()
                    fit = fits[last, piece] = self._made(piece) is not None and self._fit(last, piece)
                if fit:
                    found.append(piece)
                    if end == size:
                        return found
                    at, last = end, piece
                    piece = longest.get(at, text[at])
                    continue
            while (shorter := self._next_shorter(piece)) is None:
                failed |= 1 << at
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else ""
            piece = shorter

    def _encode_chunk(self, chunk: str) -> str:
        written = self._written
        return ",".join(
            [written.get(piece) or self._as_bytes(piece) for cut in self._cuts(chunk) for piece in self.split(cut)]
        )

    def _as_bytes(self, character: str) -> str:
        return ",".join([str(self.byte_ids[b]) for b in utf8(character)])

    def _cuts(self, chunk: str) -> list[str]:
        """Cut a long chunk where no piece holds the two characters side by side."""
        if len(chunk) <= _CACHED_LENGTH:
            return [chunk]
        cuts, start = [], 0
        for i in range(1, len(chunk)):
            if chunk[i - 1 : i + 1] not in self._bigrams:
                cuts.append(chunk[start:i])
                start = i
        return [*cuts, chunk[start:]]

    def chunks(self, text: str) -> list[str]:
        """The text with its leading space, cut into words, each with the spaces before it."""
        return self._chunk.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode_joined(self, text: str | None) -> str:
        """Ids of the whole text joined by commas, without begin or end ids."""
        chunks = self.chunks(text or "")
        out = list(map(self.cache.recent.get, chunks))
        for i in [i for i, ids in enumerate(out) if ids is None]:
            out[i] = self._looked_up(chunks[i])
        return ",".join(out)

    def _looked_up(self, chunk: str) -> str:
        """Ids of a chunk that was not among the recent ones when its text began."""
        cache = self.cache
        ids = cache.recent.get(chunk)
        if ids is None:
            ids = cache.older.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
            cache.keep(chunk, ids)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text, without begin or end ids."""
        joined = self.encode_joined(text)
        return [int(i) for i in joined.split(",")] if joined else []

    def decode_joined(self, joined: str) -> str:
        """The text of ids joined by commas; bytes that are not UTF-8 become replacement characters."""
        if not joined:
            return ""
        ids = joined.split(",")
        data = b"".join(map(self._bytes.__getitem__, ids))
        return _decode_bytes(data[1:] if ids[0] in self._starts_spaced else data)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, as ``decode_joined`` gives it."""
        return self.decode_joined(",".join(map(str, ids)))


def _decode_bytes(data: bytes) -> str:
    """Decode bytes; each one outside a whole character is replaced by itself."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "\ufffd", data.decode("utf-8", "surrogateescape"))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row: number of ids, and digests of the ids and of the text decoded from them.

    A null or empty text has no ids. The model file must be readable at the
    same path by every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept_in_worker(("pieces", model_file), lambda: PieceTokenizer(model_file))
        for doc_ids, texts in columns(batches, "doc_id", "text"):
            counts, ids_digests, text_digests = [], [], []
            for text in texts:
                joined = tokenizer.encode_joined(text)
                counts.append(joined.count(",") + 1 if joined else 0)
                ids_digests.append(sha256_hex(joined.encode()))
                text_digests.append(sha256_hex(utf8(tokenizer.decode_joined(joined))))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(ids_digests, pa.string()),
                    pa.array(text_digests, pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
