"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Instead of merging symbol by symbol, the encoder lays whole pieces from left
to right. Aho-Corasick gives the longest piece at every position; a piece may
follow another only if merging their texts again gives back just these two,
which is seen by replaying the merges next to the seam; positions from which no piece works are remembered in a bitfield, so none is
tried twice. The only token sequence whose neighbours are all compatible is
the one that merging gives.
"""

from __future__ import annotations

import hashlib
import struct

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scorewright.llm.texts import with_text_columns

SPACE = "▁"
_models: dict[str, PieceCodec] = {}


class PieceCodec:
    """Encoder and decoder for one BPE model with byte fallback.

    Supported are models that keep text as it is (no normalisation rules),
    mark spaces with U+2581 and put one space before the text.
    """

    def __init__(self, model: bytes, cache_size: int = 600_000):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.vocab_size()
        self.begin, self.end = source.bos_id(), source.eos_id()
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {k for k in range(size) if source.is_control(k) or source.is_unknown(k) or source.is_byte(k)}
        self.pieces = {source.id_to_piece(k): k for k in range(size) if k not in special}
        self.score = {k: source.get_score(k) for k in self.pieces.values()}
        single = {p for p in self.pieces if len(p) == 1}
        if any(c not in single for p in self.pieces for c in p) or any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("this vocabulary is not supported: every character of a piece must be a piece, spaces only lead")
        if not all(source.is_byte(k) for k in self.bytes):
            raise ValueError("this vocabulary is not supported: it has no byte pieces")
        self.breaks_at_newline = "\n" not in single
        self.newline = struct.pack("<I", self.bytes[10])
        self.known = single

        self.length = [0] * size
        self.surface = [b""] * size
        for b, k in enumerate(self.bytes):
            self.surface[k] = bytes([b])
        for piece, k in self.pieces.items():
            self.length[k] = len(piece)
            self.surface[k] = piece.replace(SPACE, " ").encode()
        # Pieces that merging never reaches can't be laid. The others keep the two halves of their last merge.
        self.text_of = {k: p for p, k in self.pieces.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        reachable = {p: k for p, k in self.pieces.items() if len(p) == 1 or self.merge(p) == [k]}
        self.longest = ahocorasick.Automaton()
        self.shorter = [-1] * size
        for piece, k in reachable.items():
            self.longest.add_word(piece, k)
            self.shorter[k] = next((reachable[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reachable), -1)
        self.longest.make_automaton()
        self.neighbours = {p[n : n + 2] for p in reachable for n in range(len(p) - 1)}
        self.compatible: dict[int, bool] = {}
        self.cache_size = cache_size
        self.after_space = _Words(self, SPACE)
        self.bare = _Words(self, "")

    def merge(self, text: str) -> list[int]:
        """The pieces of a short text, by merging the best-scored neighbours (ties: leftmost) until none fits."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                piece = self.pieces.get(parts[k] + parts[k + 1])
                if piece is not None and (best is None or self.score[piece] > best):
                    best, at = self.score[piece], k
            if best is None:
                return [self.pieces[p] for p in parts]
            if len(parts) == 2:
                self.halves[self.pieces[text]] = self.pieces[parts[0]], self.pieces[parts[1]]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the texts of two pieces together gives just these two."""
        key = left << 32 | right
        known = self.compatible.get(key)
        if known is None:
            if len(self.compatible) >= self.cache_size:
                self.compatible.clear()
            known = self.compatible[key] = self.seam_holds(left, right)
        return known

    def seam_holds(self, left: int, right: int) -> bool:
        """Undo merges next to the seam, latest first; a better merge across it at any stage would have come before."""
        text_of, score, pieces, halves = self.text_of, self.score, self.pieces, self.halves
        limit, ties = float("-inf"), False  # the merge undone last; equal ones win only to its left
        while True:
            across = pieces.get(text_of[left] + text_of[right])
            if across is not None and (score[across] > limit or ties and score[across] == limit):
                return False
            undo_left = left in halves and (right not in halves or score[left] < score[right])
            if undo_left:
                limit, ties = score[left], False
                left = halves[left][1]
            elif right in halves:
                limit, ties = score[right], True
                right = halves[right][0]
            else:
                return True

    def lay(self, text: str) -> list[int]:
        """The pieces of a text of known characters, by backtracking."""
        n = len(text)
        longest = [-1] * n
        for end, piece in self.longest.iter(text):
            longest[end - self.length[piece] + 1] = piece  # later matches are longer
        failed = bytearray(n + 1)
        laid: list[int] = []
        at, piece = 0, longest[0]
        while at < n:
            if piece < 0:
                failed[at] = 1
                piece = laid.pop()
                at -= self.length[piece]
                piece = self.shorter[piece]
                continue
            end = at + self.length[piece]
            if failed[end] or laid and not self.fits(laid[-1], piece):
                piece = self.shorter[piece]
                continue
            laid.append(piece)
            at = end
            piece = longest[at] if at < n else -1
        return laid

    def encode_chunk(self, text: str) -> bytes:
        """Ids (little-endian, 32 bits) of a text in which spaces are marked; unknown characters become bytes."""
        if self.known.issuperset(text):
            return struct.pack(f"<{len(laid := self.lay(text))}I", *laid)
        out: list[int] = []
        start = 0
        for k, c in enumerate(text):
            if c not in self.known:
                if k > start:
                    out += self.lay(text[start:k])
                out += [self.bytes[b] for b in c.encode()]
                start = k + 1
        if start < len(text):
            out += self.lay(text[start:] if start else text)
        return struct.pack(f"<{len(out)}I", *out)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` without begin and end. No piece spans a space that follows another character, nor a line break."""
        if not text:
            return np.empty(0, dtype="<u4")
        text = text.replace(SPACE, " ")
        lines = text.split("\n") if self.breaks_at_newline else [text]
        out = []
        for k, line in enumerate(lines):
            words = line.split(" ")
            if k:
                out.append(self.newline)
                head = words[0]
                if head:
                    out.append(self.bare[head])
                words = words[1:]
            if "" in words:
                words = _joined(words)
            out.extend(map(self.after_space.__getitem__, words))
        return np.frombuffer(b"".join(out), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; control ids give nothing, and the space put before the text goes."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        first = next((k for k in ids[:2].tolist() if self.surface[k]), None)
        if first in self.text_of and data[:1] == b" ":
            data = data[1:]
        return data.decode("utf-8", "replace")


def _joined(words: list[str]) -> list[str]:
    """Runs of spaces go with the word behind them: each empty word adds a space mark to the next one."""
    out, marks = [], ""
    for word in words[:-1]:
        if word:
            out.append(marks + word)
            marks = ""
        else:
            marks += SPACE
    return [*out, marks + words[-1]]


class _Words(dict):
    """Ids of the words met so far, behind ``prefix``; emptied when full."""

    def __init__(self, codec: PieceCodec, prefix: str):
        self.codec, self.prefix = codec, prefix

    def __missing__(self, word: str) -> bytes:
        codec, cut = self.codec, len(word)
        # Punctuation behind a word that no piece joins to it is looked up by itself.
        while cut > 1 and not word[cut - 1].isalnum():
            cut -= 1
        if cut < len(word) and word[cut - 1 : cut + 1] not in codec.neighbours:
            return self[word[:cut]] + codec.bare[word[cut:]]
        ids = codec.encode_chunk(self.prefix + word)
        if len(word) <= 40:
            if len(self) >= codec.cache_size:
                self.clear()
            self[word] = ids
        return ids


def codec_for(model: bytes) -> PieceCodec:
    """The codec of ``model``, built once per Python process."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _models:
        _models[key] = PieceCodec(model)
    return _models[key]


def encode_and_decode(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` in place of the text.

    ``token_ids`` holds the ids of the whole text between the begin and end
    ids, packed as little-endian unsigned 32-bit integers (numpy: ``<u4``);
    ``decoded`` is the text decoded from them. A null or empty text gives the
    begin and end ids and an empty text. Rows are independent of each other, so
    repeated rows and null ids need no care; columns named like the new ones
    are replaced. The model file is read once, where this function is called.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def describe(text: str) -> tuple[bytes, str]:
        codec = codec_for(model)
        ids = np.concatenate([[codec.begin], codec.encode(text), [codec.end]]).astype("<u4")
        return ids.tobytes(), codec.decode(ids)

    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return with_text_columns(docs, fields, describe, text_col)
