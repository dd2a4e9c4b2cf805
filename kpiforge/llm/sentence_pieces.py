"""SentencePiece encoding that knows which bytes of the original text each piece stands for.

A text is first normalised: wherever the model's compiled character map knows a prefix of what
follows, the longest such prefix is replaced.  Every normalised byte remembers the place in the
source that it came from, so that the pieces' borders can be projected back.

No piece holds a space after another character.  The normalised text is therefore cut before every
word, and each distinct word is encoded once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kpiforge.llm.encoding import Fragments, stretches

#: The character that stands for a space in pieces.
SPACE = "▁"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        size = {0: 0, 1: 8, 5: 4}.get(key & 7)
        if size == 0:
            yield key >> 3, number()
            continue
        size = number() if size is None else size
        at += size
        yield key >> 3, message[at - size:at]


def character_map(compiled: bytes) -> dict[str, str]:
    """The rules of a compiled character map: what each known sequence of characters is replaced by.

    The map is a double-array trie over UTF-8 bytes, led by its size and followed by the replacements.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]
    labels, rules = np.arange(1, 256), {}

    def children(place: int) -> int:
        unit = int(units[place])
        return place ^ (unit >> 10 << (unit >> 6 & 8))

    todo = [(b"", children(0))]
    while todo:
        key, base = todo.pop()
        for label in labels[units[np.minimum(base ^ labels, len(units) - 1)] & 0x800000FF == labels].tolist():
            place, longer = base ^ label, key + bytes([label])
            below = children(place)
            if units[place] >> 8 & 1:
                start = int(units[below]) & 0x7FFFFFFF
                rules[longer.decode()] = texts[start:texts.index(0, start)].decode()
            todo.append((longer, below))
    return rules


class Normaliser:
    """Replace the longest known prefix at every place of a text, and remember where each byte came from."""

    def __init__(self, rules: dict[str, str]):
        self.rules, self.longest = rules, max(map(len, rules), default=0)
        pairs = {key[:2] for key in rules if len(key) > 1}
        several = f"[{_any_of(x[0] for x in pairs)}](?=[{_any_of(x[1] for x in pairs)}])" if pairs else "(?!)"
        self.places = re.compile(f"[{_any_of(key for key in rules if len(key) == 1)}]|{several}" if any(len(key) == 1 for key in rules) else several)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes the source byte where what gave it begins; the last entry is the text's end."""
        parts, sources, done, source = [], [], 0, 0

        def copy(end: int) -> None:
            nonlocal source
            data = np.frombuffer(text[done:end].encode(), np.uint8)
            places = np.arange(source, source + len(data))
            places[data & 0xC0 == 0x80] = 0
            parts.append(text[done:end])
            sources.append(np.maximum.accumulate(places))
            source += len(data)

        at = 0
        while found := self.places.search(text, at):
            at = found.start()
            key = next((text[at:at + n] for n in range(self.longest, 0, -1) if text[at:at + n] in self.rules), None)
            if key is None:
                at += 1
                continue
            copy(at)
            parts.append(self.rules[key])
            sources.append(np.full(len(self.rules[key].encode()), source))
            source += len(key.encode())
            done = at = at + len(key)
        copy(len(text))
        return "".join(parts), np.concatenate([*sources, [source]]).astype(np.int64)


def _any_of(characters: Iterator[str]) -> str:
    return "".join(map(re.escape, sorted(set(characters))))


class SentencePieces:
    """Piece ids of texts by a model of kind BPE with byte fallback, and the source bytes of each piece."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        parts = list(_fields(model))
        settings = {2: b"", 3: 1, 4: 1, 5: 1} | dict(_fields(next((value for field, value in parts if field == 3), b"")))
        trained = dict(_fields(next((value for field, value in parts if field == 2), b"")))
        if trained.get(3) != 2 or not trained.get(35) or trained.get(24) or settings[4] or not settings[3] or not settings[5]:
            raise ValueError("only BPE models with byte fallback, a space put first, and all spaces kept are supported")
        rules = character_map(settings[2])
        self.normalise = Normaliser({SPACE: " "} | rules)
        self.plain = not rules

        count, library = self.library.get_piece_size(), self.library
        # ranks: single bytes, then beginnings of characters, whole characters, and longer pieces in the model's order
        pieces = {library.id_to_piece(i).replace(SPACE, " "): i for i in range(count) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        characters = [x.encode() for x in dict.fromkeys("".join(pieces)) if not x.isascii()]
        ranks = {bytes([b]): b for b in range(256)}
        for size in (2, 3, 4):
            for character in characters:
                ranks.setdefault(character[:size], len(ranks))
        for piece in sorted(pieces, key=lambda x: (-library.get_score(pieces[x]), pieces[x])):
            ranks.setdefault(piece.encode(), len(ranks))
        fallback = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # what a rank stands for: one piece, or the bytes of a character without a piece
        known = {piece.encode(): i for piece, i in pieces.items()}
        spelled = [[known[token]] if token in known else [fallback[b] for b in token] for token in ranks]
        self.widths = np.array([len(ids) for ids in spelled])
        self.ids = np.array([ids + [0] * (4 - len(ids)) for ids in spelled], "<i4")
        self.sizes = np.ones(count, np.int64)  # bytes of each piece
        self.bytes = [b""] * count
        for i, b in [*((i, piece.encode()) for piece, i in pieces.items()), *((i, bytes([b])) for b, i in enumerate(fallback))]:
            self.sizes[i], self.bytes[i] = len(b), b
        self.fast = tiktoken.Encoding("pieces", pat_str=" [^ ]*", mergeable_ranks=ranks, special_tokens={})
        self.remembered = Fragments(self.encode_words)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and the source byte before which each one ends; it begins where the one before ends.

        When a character falls back to bytes, the last of its pieces covers it and the others are empty.
        """
        ids, ends, done = [np.zeros(0, "<i4")], [np.zeros(0, np.int64)], 0
        plain = self.plain and SPACE not in text
        for stretch in (stretches(text) if plain else [text]) if text else []:
            # the space before a stretch takes the place of the one that is put before a text
            found, places = self._stretch(stretch[1:] if done else stretch, plain)
            ids.append(found)
            ends.append(places + done + (done > 0))
            done += len(stretch.encode())
        return np.concatenate(ids), np.concatenate(ends)

    def _stretch(self, text: str, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        normal, source = (text, None) if plain else self.normalise(text)
        words = normal.split(" ")
        if "" in words:  # spaces in a row may form pieces of their own
            words = [x[1:] for x in re.findall(" +[^ ]*", " " + normal)]
        ids = np.frombuffer(b"".join(self.remembered(words)), "<i4")
        ends = np.cumsum(self.sizes[ids]) - 1  # without the space put first
        if not plain:
            return ids, source[ends]
        if not text.isascii():
            data = np.frombuffer(text.encode() + b" ", np.uint8)
            while (inside := data[ends] & 0xC0 == 0x80).any():
                ends = ends - inside
        return ids, ends

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that each follow a space, as little-endian 32-bit numbers."""
        apart = [not x.startswith(" ") for x in words]
        if not all(apart):  # equal scores, which a table of ranks can't hold
            rest = iter(self.encode_words([x for x, a in zip(words, apart, strict=True) if a]))
            return [next(rest) if a else np.array(self.library.encode(x), "<i4").tobytes() for x, a in zip(words, apart, strict=True)]
        if not words:
            return []
        ranks = np.array(self.fast.encode_ordinary(" " + " ".join(words)), np.int64)
        widths = self.widths[ranks]
        ids = self.ids[ranks, 0]
        if len(widths) and widths.max() > 1:
            step = np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths)
            ids = self.ids[np.repeat(ranks, widths), step]
        data = ids.tobytes()
        ends = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([1 + len(x.encode()) for x in words])) + 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that pieces stand for, without the space put first."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


@functools.lru_cache(2)
def piece_encoder(model: bytes) -> SentencePieces:
    """The encoder of a model, with what this process remembers of it."""
    return SentencePieces(model)


def encode_with_spans(documents: DataFrame, model: bytes) -> DataFrame:
    """Pieces of every whole text: doc_id, ids, ends, decoded.

    Piece i stands for the text's UTF-8 bytes from ``ends[i - 1]`` (0 for the first) up to
    ``ends[i]``.  A null text counts as empty and gives no pieces; repeated rows are encoded each;
    an empty table gives no rows; columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # one model file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [encoder(text or "") for text in part.column(1).to_pylist()]
                places = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]).astype(np.int32))
                ids, ends = (pa.ListArray.from_arrays(places, pa.array(np.concatenate(x))) for x in zip(*found, strict=True))
                decoded = pa.array([encoder.decode(ids) for ids, _ in found], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, ends, decoded], ["doc_id", "ids", "ends", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, ends array<long>, decoded string")
