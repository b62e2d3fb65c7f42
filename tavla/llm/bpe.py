"""Byte-level BPE encoding and decoding by replaying merges over a whole set of words.

Instead of merging each word on its own, all distinct new words of a batch lie in one
symbol sequence with an inverted index from merge rank to the positions where that merge
applies. Merges are taken in rank order; each updates only the neighbours it touches, so
work follows the number of merges made, not word length squared. Encoded words are kept
for later batches, and documents are put together from them.

The vocabulary is a file of ``<base64 token> <rank>`` lines. Encoding equals that of the
tiktoken library with the same ranks and split pattern, without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from collections import defaultdict
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The letters and numbers below U+0250, where the standard library's faster expressions
# agree with Unicode classes on everything but the control characters U+001C to U+001F.
_LATIN_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_LATIN_NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_NOT_LATIN = re.compile("[^\x00-\x1b\x20-\u024f]")

# Encoded words kept for later texts; beyond this many, all are forgotten and met anew.
KEPT_WORDS = 200_000


def _latin(pattern: str) -> str:
    """The split pattern with its letter and number classes written out for Latin text."""
    for name, members in ((r"\p{L}", _LATIN_LETTERS), (r"\p{N}", _LATIN_NUMBERS)):
        pattern = pattern.replace(f"{name}+", f"[{members}]+").replace(name, members)  # the latter within a class
    return pattern


# Marks between words and in place of merged symbols, and the rank of what does not merge.
_GAP, _GONE = -1, -2
_NO_MERGE = 1 << 60


class _Merges(dict):
    """Rank of the merge of two neighbours, looked up in the vocabulary when first asked for."""

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes]):
        self.ranks, self.tokens = ranks, tokens

    def __missing__(self, pair: tuple[int, int]) -> int:
        left, right = pair
        rank = _NO_MERGE if left < 0 or right < 0 else self.ranks.get(self.tokens[left] + self.tokens[right], _NO_MERGE)
        self[pair] = rank
        return rank


class Codec:
    """Encodes texts to token ids and decodes ids to bytes, with one vocabulary."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, kept_words: int = KEPT_WORDS):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.latin_pattern = re.compile(_latin(pattern))
        self.kept_words = kept_words
        self.words: dict[str, tuple[int, ...]] = {}
        self.first = [self.ranks[bytes([byte])] for byte in range(256)]
        self.pairs = _Merges(self.ranks, self.tokens)

    def encode(self, text: str | None) -> list[int]:
        """The token ids of a text; none for a null or empty one."""
        text = text or ""
        pieces = (self.pattern if _NOT_LATIN.search(text) else self.latin_pattern).findall(text)
        if len(self.words) > self.kept_words:
            self.words.clear()
            self.pairs.clear()
        new = set(pieces).difference(self.words)
        if new:
            self.learn(list(new))
        return list(chain.from_iterable(map(self.words.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def learn(self, words: list[str]) -> None:
        """Encode distinct words together by replaying the merges in rank order."""
        first, pairs = self.first, self.pairs
        symbols: list[int] = []
        ends: list[int] = []
        for word in words:
            symbols.extend([first[byte] for byte in word.encode("utf-8", "surrogatepass")])
            symbols.append(_GAP)
            ends.append(len(symbols))
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols)))
        places: defaultdict[int, list[int]] = defaultdict(list)  # merge rank -> positions of its left neighbour
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            places[pairs[pair]].append(at)
        places.pop(_NO_MERGE, None)
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            positions = places.pop(rank)
            if len(positions) > 1:
                positions.sort()
            for index, at in enumerate(positions):
                other = after[at]
                if pairs[symbols[at], symbols[other]] != rank:
                    continue  # one of the two has been merged with another meanwhile
                symbols[at] = rank
                symbols[other] = _GONE
                following = after[at] = after[other]
                before[following] = at
                previous = before[at]
                on_right = pairs[rank, symbols[following]]
                on_left = pairs[symbols[previous], rank]
                if on_right != _NO_MERGE:
                    if on_right not in places:
                        heapq.heappush(waiting, on_right)
                    places[on_right].append(at)
                if on_left != _NO_MERGE:
                    if on_left not in places:
                        heapq.heappush(waiting, on_left)
                    places[on_left].append(previous)
                if (on_right < rank or on_left < rank) and index + 1 < len(positions):
                    # A merge of lower rank has become possible: it goes before the rest of this one.
                    if rank not in places:
                        heapq.heappush(waiting, rank)
                    places[rank].extend(positions[index + 1 :])
                    break
        start = 0
        for word, end in zip(words, ends):
            self.words[word] = tuple([x for x in symbols[start : end - 1] if x != _GONE])
            start = end


_CODECS: dict[bytes, Codec] = {}


def codec(rank_lines: bytes) -> Codec:
    """The codec of a vocabulary, built once per Python process."""
    key = hashlib.sha256(rank_lines).digest()
    if key not in _CODECS:
        _CODECS[key] = Codec(rank_lines)
    return _CODECS[key]


def read_ranks(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> bytes:
    """The lines of a rank file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return lines.read()


def encode(text: Column | str, rank_lines: bytes) -> Column:
    """The token ids of a text column; an empty array for a null or empty text."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        own = codec(rank_lines)
        ids, ends = array("i"), array("i", [0])  # one flat run of ids, as Arrow holds lists
        for text in texts:
            ids.extend(own.encode(text.as_py()))
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)]))

    return F.arrow_udf(encode_batch, "array<int>")(text)


def decode(ids: Column | str, rank_lines: bytes) -> Column:
    """The bytes that an array of token ids stands for; empty for null."""

    def decode_batch(arrays: pa.Array) -> pa.Array:
        own = codec(rank_lines)
        return pa.array([own.decode(ids.as_py() or []) for ids in arrays], pa.binary())

    return F.arrow_udf(decode_batch, "binary")(ids)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text, keeping ``doc_id, n_tokens`` and digests of both results.

    ``ids_sha256`` is the digest of the decimal ids joined by spaces, ``decoded_sha256``
    that of the decoded bytes. Tokens are summed up where they are made, so none travel.
    """
    rank_lines = read_ranks(tokenizer_dir)

    def digest(batches):
        own = codec(rank_lines)
        decimal = {rank: str(rank) for rank in own.tokens}
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch.column("text"):
                ids = own.encode(text.as_py())
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    columns = docs.select("doc_id", "text")
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and return the digests of both."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
