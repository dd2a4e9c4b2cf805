"""Token ids of whole texts by byte-pair vocabularies, with every distinct fragment encoded once per task.

A text is cut where no token can cross, each fragment is encoded on its own, and the ids are
put together.  Natural text repeats its fragments, so most of the work becomes a dictionary look-up.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes that a worker spends on remembered fragments, about, in each of two generations.
REMEMBERED = 12 << 20
#: What a remembered fragment takes besides its text.
ENTRY = 160
#: Characters of a long text that are encoded at a time.
STRETCH = 1 << 20
#: White space as the vocabularies see it; Python's own class differs.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Text with characters from here on goes the slow way: libraries may differ in what they call a letter.
_LATIN_END = "\u0250"


def vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def regular_words(text: str) -> list[str] | None:
    """The words of a text in which one space or line feed stands between any two, and none around them."""
    if any(x in text for x in "\x1c\x1d\x1e\x1f"):  # split() takes them for white space, vocabularies don't
        return None
    found = text.split()
    return found if len(found) == text.count(" ") + text.count("\n") + 1 else None


def model_file(name: str, folder: str | None = None) -> bytes:
    """The content of a binary tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def stretches(text: str) -> Iterator[str]:
    """Cut a long text before single spaces between words, where no token can cross."""
    start = 0
    while len(text) - start > STRETCH and (cut := _BETWEEN_WORDS.search(text, start + STRETCH)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


_BETWEEN_WORDS = re.compile(f"(?<=[^{WHITE}]) (?=[^{WHITE}])")


class Fragments:
    """Encode fragments of texts, remembering what each distinct one gave.

    Results are kept in two generations: when the young one is full it becomes the old one, and
    what is used again moves back, so frequent fragments stay and memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode, self.known, self.older, self.size = encode, {}, {}, 0

    def __call__(self, fragments: list[str]) -> list:
        found = list(map(self.known.get, fragments))
        if None in found:
            places = [i for i, x in enumerate(found) if x is None]
            missing = dict.fromkeys(map(fragments.__getitem__, places))
            if self.size > REMEMBERED:
                self.known, self.older, self.size = {}, self.known, 0
            new = []
            for fragment in missing:
                missing[fragment] = self.older.get(fragment)
                if missing[fragment] is None:
                    new.append(fragment)
            missing.update(zip(new, self.encode(new) if new else [], strict=True))
            short = {x: ids for x, ids in missing.items() if len(x) <= ENTRY}
            self.known.update(short)
            self.size += sum(map(len, short)) + ENTRY * len(short)
            for i in places:
                found[i] = missing[fragments[i]]
        return found


def _untouched(tokenizer_json: str) -> Tokenizer:
    """The tokenizer without truncation and padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


def _plain(text: str) -> bool:
    """No special token, no mark of ours, and only letters that all libraries know."""
    return "<|" not in text and "\0" not in text and "\1" not in text and (text.isascii() or max(text) < _LATIN_END)


class BytePieces:
    """Ids by a byte-level vocabulary, as little-endian 32-bit numbers.

    A text falls into words, each with the single space before it, and runs of other white space;
    tokens never cross from one to the next.
    """

    def __init__(self, tokenizer_json: str):
        parts = json.loads(tokenizer_json)
        codes = _byte_characters()
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(map(codes.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.sizes = np.zeros(1 + max(ranks.values()), np.int64)  # bytes of each token
        for token, i in ranks.items():
            self.sizes[i] = len(token)
        pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
        self.fast = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.parts = re.compile(f"[{WHITE}]+(?![^{WHITE}])| ?[^{WHITE}]+|[{WHITE}]")
        self.whole = functools.cache(lambda: _untouched(tokenizer_json))  # made when a text needs it
        self.remembered = Fragments(self.encode_all)

    def __call__(self, text: str) -> bytes:
        if self.special.search(text):
            return self._slowly(text)
        return b"".join([ids for stretch in stretches(text) for ids in self.remembered(self.parts.findall(stretch))])

    def encode_all(self, fragments: list[str]) -> list[bytes]:
        """Ids of words and runs of white space, each as if it stood alone."""
        joint = [_plain(x) and (x[0] == " " or not x[0].isspace()) and not x[-1].isspace() for x in fragments]
        # a word that no space leads gets a line feed, whose token is then taken away
        run = ["\n" * (x[0] != " ") + x for x, j in zip(fragments, joint, strict=True) if j]
        text = "".join(run)
        ids = np.array(self.fast.encode_ordinary(text), "<u4")
        sizes = list(map(len, run)) if text.isascii() else [len(x.encode()) for x in run]
        data, ends = ids.tobytes(), (4 * np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes)) + 4).tolist() if run else []
        words = iter([data[a + 4 * (x[0] == "\n"):b] for x, a, b in zip(run, [0, *ends], ends)])
        return [next(words) if j else self._alone(x) for x, j in zip(fragments, joint, strict=True)]

    def _alone(self, fragment: str) -> bytes:
        return np.array(self.fast.encode_ordinary(fragment), "<u4").tobytes() if _plain(fragment) else self._slowly(fragment)

    def _slowly(self, text: str) -> bytes:
        return np.array(self.whole().encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(2)
def byte_encoder(tokenizer_json: str) -> BytePieces:
    """The encoder of a vocabulary, with what this process remembers of it."""
    return BytePieces(tokenizer_json)


class WordPieces:
    """Ids and token texts by a vocabulary with word ends, cut wherever no token can cross.

    Two neighbouring bytes that stand inside no token of the vocabulary can never be merged, so
    the word is cut between them and its parts are encoded independently.  In the joined text that
    is encoded at once, a zero byte marks a word's end and a one byte a forced boundary.
    """

    def __init__(self, tokenizer_json: str):
        parts = json.loads(tokenizer_json)
        self.whole = functools.cache(lambda: _untouched(tokenizer_json))  # made when a text needs it
        model, codes = parts["model"], _byte_characters()
        suffix = model["end_of_word_suffix"]
        special = {t["content"] for t in parts["added_tokens"]}

        def raw(token: str) -> bytes:
            return bytes(map(codes.__getitem__, token.removesuffix(suffix))) + b"\0" * token.endswith(suffix)

        merged = [a + b for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        order = {bytes([b]): b for b in range(256)}
        for token in [*(c + suffix for c in codes), *merged]:
            order.setdefault(raw(token), len(order))
        self.fast = tiktoken.Encoding("words", pat_str="[^\\x00\\x01]*[\\x00\\x01]", mergeable_ranks=order, special_tokens={})
        tokens = {raw(t): (i, t) for t, i in model["vocab"].items() if t not in special}
        self.ids, self.names, self.ends = np.zeros(len(order), "<i4"), [""] * len(order), np.zeros(len(order), bool)
        for token, rank in order.items():
            self.ids[rank], self.names[rank] = tokens.get(token, (0, ""))
            self.ends[rank] = token.endswith(b"\0")
        self.joined = np.zeros(1 << 16, bool)
        for token in tokens:
            for a, b in zip(token, token[1:]):
                self.joined[a << 8 | b] = True
        self.joined[:256] = self.joined[256:512] = True  # what follows a word's end is cut already
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.remembered = Fragments(self.encode_all)

    def cut(self, marked: str) -> str:
        """Put a one byte at every forced boundary between two characters."""
        data = np.frombuffer(marked.encode(), np.uint8)
        pairs = data[:-1].astype(np.int64) << 8 | data[1:]
        forced = np.flatnonzero(~self.joined[pairs] & (data[1:] & 0xC0 != 0x80)) + 1
        return np.insert(data, forced, 1).tobytes().decode()

    def __call__(self, text: str) -> tuple[bytes, str]:
        parts = list(map(self._stretch, stretches(text)))
        return b"".join([ids for ids, _ in parts]), " ".join([tokens for _, tokens in parts if tokens])

    def _stretch(self, text: str) -> tuple[bytes, str]:
        fragments = regular_words(text)
        if fragments is None:
            fragments = [x for x in re.split("[ \t\n\r]+", text) if x]
        found = self.remembered(fragments)
        return b"".join([ids for ids, _ in found]), " ".join([tokens for _, tokens in found if tokens])

    def encode_all(self, fragments: list[str]) -> list[tuple[bytes, str]]:
        """Ids and tokens of texts without white space."""
        if not _plain("".join(fragments)):
            return list(map(self._slowly, fragments))
        words = [self.words.findall(x) for x in "\n".join(fragments).lower().split("\n")]
        marked = "\0".join(itertools.chain.from_iterable(words))
        ranks = np.array(self.fast.encode_ordinary(self.cut(marked + "\0") if marked else ""), np.int64)
        ranks = ranks[ranks != 1]
        ids, names = self.ids[ranks].tobytes(), list(map(self.names.__getitem__, ranks.tolist()))
        ends = np.concatenate([[0], np.flatnonzero(self.ends[ranks]) + 1])
        places = ends[np.cumsum([0, *map(len, words)])].tolist()
        return [(ids[4 * a:4 * b], " ".join(names[a:b])) for a, b in zip(places, places[1:])]

    def _slowly(self, fragment: str) -> tuple[bytes, str]:
        found = self.whole().encode(fragment, add_special_tokens=False)
        return np.array(found.ids, "<i4").tobytes(), " ".join(found.tokens)


@functools.lru_cache(2)
def word_encoder(tokenizer_json: str) -> WordPieces:
    """The encoder of a vocabulary, with what this process remembers of it."""
    return WordPieces(tokenizer_json)


def encode_and_decode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every whole text and the text that they decode to: doc_id, ids, decoded.

    The vocabulary has word ends and ignores white space; decoding puts a space between tokens.
    A null text counts as empty and gives no ids; repeated rows are encoded each; an empty table
    gives no rows; columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [encoder(text or "") for text in part.column(1).to_pylist()]
                ids = [x[0] for x in found]
                places = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(places), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                decoded = pa.array([x[1] for x in found], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], ["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoded_texts(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every whole text by a byte-level vocabulary: doc_id, ids (little-endian 32-bit numbers).

    A null text counts as empty and gives no ids; repeated rows are encoded each; an empty table
    gives no rows; columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = pa.array([encoder(text or "") for text in part.column(1).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")
