"""Byte-level BPE by guessing and checking, with the vocabulary files of the tokenizers library.

Taking the longest token that fits, again and again, is fast but not always what merging
gives. Yet a row of tokens is the merged one exactly if each two neighbours are: if merging
the text of just those two gives the same two tokens. So all new words of a portion of
texts are guessed together and each pair of neighbours is checked, in numpy over all pairs
at once. Only words with a failing pair are merged step by step. Encoded words are kept for
later texts.

Results equal those of the library for vocabularies without a normaliser, prefix space or
special tokens that swallow white space. Strings of special tokens in a text become those
tokens unless ``specials`` is false. A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

VOCABULARY_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for Latin text, up to U+024F, in the standard library's faster expressions.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼-¾"
_SPACE = "\t-\r \u0085 "
_LATIN_PATTERN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_NOT_LATIN = re.compile("[^\0-ɏ]")
_PATTERN = regex.compile(SPLIT_PATTERN)

# Encoded words kept for later texts; beyond this many, all are forgotten and met anew.
KEPT_WORDS = 200_000

# Texts are encoded in portions of about this many characters, whole texts each.
PORTION_CHARS = 1 << 20

# Longer words, in bytes, are merged one by one.
LONG_WORD = 100

_GAP = 0xFF  # between words: no byte of UTF-8 text
_NEVER = 1 << 30  # rank of what does not merge


def _unassigned() -> re.Pattern:
    """Characters without a meaning in Python's Unicode version, on whose class libraries may differ."""
    runs = groupby(range(0x110000), lambda point: unicodedata.category(chr(point)) == "Cn")
    ends = [(points[0], points[-1]) for unknown, run in runs if unknown for points in [list(run)]]
    return re.compile("[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in ends) + "]")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files, mapped to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


def portions(texts: list[str], size: int = PORTION_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` characters; a longer text is a range of its own."""
    start = chars = 0
    for end, text in enumerate(texts):
        if chars and chars + len(text) > size:
            yield start, end
            start, chars = end, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


class Encoder:
    """Encodes texts to token ids and decodes ids, with one vocabulary."""

    def __init__(self, definition: str, specials: bool = True, kept_words: int = KEPT_WORDS):
        parsed = json.loads(definition)
        letters = byte_letters()
        ids = parsed["model"]["vocab"]
        self.tokens = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()}
        self.specials = {t["content"]: np.uint32(t["id"]).tobytes() for t in parsed["added_tokens"]} if specials else {}
        self.tokens |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.kept_words = kept_words
        self.words: dict[str, bytes] = dict(self.specials)
        self.unassigned = None
        self._read_merges(parsed["model"]["merges"], ids)
        self._build_trie({i: self.tokens[i] for i in ids.values()})

    def _read_merges(self, merges: list, ids: dict[str, int]) -> None:
        size = max(ids.values()) + 1
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        left, right, whole = (np.array(column, np.int64) for column in zip(*[(ids[a], ids[b], ids[a + b]) for a, b in pairs]))
        order = np.arange(len(pairs))
        self.rank = np.full(size, -1)  # when a token comes about; single bytes are there from the start
        self.rank[whole] = order
        if (self.rank[whole] != order).any() or (np.maximum(self.rank[left], self.rank[right]) >= order).any():
            raise ValueError("every token must have one merge, of tokens that come before it")
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.left[whole], self.right[whole] = left, right
        self.rank_of = dict(zip(zip(left.tolist(), right.tolist()), range(len(pairs))))
        self.whole = whole
        keys = left << 32 | right
        self.merge_ranks = np.argsort(keys)
        self.merge_keys = keys[self.merge_ranks]

    def _build_trie(self, tokens: dict[int, bytes]) -> None:
        """The tokens that merging can yield, as sorted (node, byte) steps with the node and token they lead to."""
        merged = np.flatnonzero(self.rank >= 0)
        sound = self.stay_apart(self.left[merged], self.right[merged], self.rank[merged])
        unsound = set(merged[~sound].tolist())
        steps: dict[int, int] = {}
        ends = {0: -1}
        self.longest = max(map(len, tokens.values()))
        for i, token in tokens.items():
            if i in unsound or _GAP in token:
                continue
            node = 0
            for byte in token:
                node = steps.setdefault(node << 8 | byte, len(steps) + 1)
            ends[node] = i
        keys = np.fromiter(steps, np.int32, len(steps))
        order = np.argsort(keys)
        self.step_keys = keys[order]
        self.step_nodes = np.fromiter(steps.values(), np.int32, len(steps))[order]
        self.first_nodes = np.array([steps.get(byte, -1) for byte in range(256)], np.int32)
        self.node_tokens = np.array([ends.get(node, -1) for node in range(len(steps) + 1)])
        self.byte_ids = np.full(256, -1)
        for i, token in tokens.items():
            if len(token) == 1 and token[0] != _GAP:
                self.byte_ids[token[0]] = i

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each two tokens, ``_NEVER`` if they have none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], _NEVER)

    def stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether merging the text of each two tokens gives these two, up to the merge of rank ``before``.

        Merges are taken back from the latest on, which shows every two parts that once
        met at the border. The two tokens are wrong if some such parts had a merge that came
        while both were there. Of equal merges the leftmost goes first, hence ``+ 1``.
        """
        apart = np.ones(len(left), bool)
        live, limit = np.arange(len(left)), np.broadcast_to(before, left.shape)
        while len(live):
            clash = self.merge_rank(left, right) < limit
            apart[live[clash]] = False
            left_rank, right_rank = self.rank[left], self.rank[right]
            on = ~clash & (np.maximum(left_rank, right_rank) >= 0)
            undo_left = left_rank > right_rank
            limit = np.where(undo_left, left_rank, right_rank + 1)[on]
            left, right = np.where(undo_left, self.right[left], left)[on], np.where(undo_left, right, self.left[right])[on]
            live = live[on]
        return apart

    def split(self, text: str) -> list[str]:
        """The words that are encoded on their own, with special tokens in their places."""
        if self.specials and self.special.search(text):
            parts = self.special.split(text)
            return [word for part in parts for word in ([part] if part in self.specials else self._split(part))]
        return self._split(text)

    def has_unassigned(self, text: str) -> bool:
        """Whether a text has characters on whose class libraries may differ."""
        if not _NOT_LATIN.search(text):
            return False
        self.unassigned = self.unassigned or _unassigned()
        return bool(self.unassigned.search(text))

    def _split(self, text: str) -> list[str]:
        if not _NOT_LATIN.search(text):
            return _LATIN_PATTERN.findall(text)
        if self.has_unassigned(text):
            spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in spans]
        return _PATTERN.findall(text)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        texts = [text or "" for text in texts]
        for start, end in portions(texts):
            if len(self.words) > self.kept_words:
                self.words = dict(self.specials)
            split = [self.split(text) for text in texts[start:end]]
            new = set().union(*split).difference(self.words)
            if new:
                self.learn(list(new))
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes | np.ndarray) -> str:
        """The text that token ids stand for; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(ids, "<u4") if isinstance(ids, bytes) else ids
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def learn(self, words: list[str]) -> None:
        """Encode distinct words: guess them all, check all neighbours, merge the words that fail."""
        tokens = self.guess(np.frombuffer(b"".join([word.encode() + bytes([_GAP]) for word in words]), np.uint8))
        gaps = np.flatnonzero(tokens < 0)
        pairs = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        keys, which = np.unique(tokens[pairs] << 32 | tokens[pairs + 1], return_inverse=True)
        apart = self.stay_apart(keys >> 32, keys & 0xFFFFFFFF)
        flat = tokens.astype("<u4").tobytes()
        start = 0
        for word, gap in zip(words, gaps.tolist()):
            self.words[word] = flat[4 * start : 4 * gap]
            start = gap + 1
        wrong = [words[n] for n in np.unique(np.searchsorted(gaps, pairs[~apart[which]])).tolist()]
        for n, ids in self.merge([word.encode() for word in wrong]):
            self.words[wrong[n]] = ids

    def guess(self, data: np.ndarray) -> np.ndarray:
        """The longest token that fits, one after the other, with -1 for each gap between words."""
        at = np.flatnonzero(data != _GAP)
        node = self.first_nodes[data[at]]
        best, length = self.byte_ids[data], np.ones(len(data), np.int64)
        for depth in range(1, self.longest):
            keys = node << 8 | data[at + depth]
            step = np.minimum(np.searchsorted(self.step_keys, keys), len(self.step_keys) - 1)
            on = self.step_keys[step] == keys
            at, node = at[on], self.step_nodes[step[on]]
            if not len(at):
                break
            token = self.node_tokens[node]
            ends = token >= 0
            best[at[ends]], length[at[ends]] = token[ends], depth + 1
        lengths, taken, place, end = length.tolist(), [], 0, len(data)
        while place < end:
            taken.append(place)
            place += lengths[place]
        return best[taken]

    def merge(self, words: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Encode words by merging: in each round every word makes its next merge, the leftmost of lowest rank.

        Yields the ids with the word's place in ``words``, in no particular order.
        """
        short = [n for n, word in enumerate(words) if len(word) <= LONG_WORD]
        yield from ((n, self._merge_long(word)) for n, word in enumerate(words) if len(word) > LONG_WORD)
        symbols = self.byte_ids[np.frombuffer(b"".join([words[n] + bytes([_GAP]) for n in short]), np.uint8)]
        sizes = np.array([len(words[n]) + 1 for n in short], np.int64)
        number = np.array(short, np.int64)
        ranks = self.merge_rank(symbols, np.append(symbols[1:], -1))
        while len(number):
            starts = np.cumsum(sizes) - sizes
            first = np.minimum.reduceat(ranks * len(ranks) + np.arange(len(ranks)), starts)
            rank, at = first // len(ranks), first % len(ranks)
            done = rank == _NEVER
            if done.any():
                over = np.repeat(done, sizes)
                flat, end = symbols[over].astype("<u4").tobytes(), 0
                for n, size in zip(number[done].tolist(), sizes[done].tolist()):
                    yield n, flat[end : end + 4 * size - 4]
                    end += 4 * size
                before = np.cumsum(over)
                at = (at - before[at])[~done]
                symbols, ranks, rank, sizes, number = symbols[~over], ranks[~over], rank[~done], sizes[~done], number[~done]
                starts = np.cumsum(sizes) - sizes
            symbols[at] = self.whole[rank]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, ranks, sizes = symbols[stays], ranks[stays], sizes - 1
            at -= np.arange(len(at))
            ranks[at] = self.merge_rank(symbols[at], symbols[at + 1])
            ahead = at[at > 0] - 1
            ranks[ahead] = self.merge_rank(symbols[ahead], symbols[ahead + 1])

    def _merge_long(self, word: bytes) -> bytes:
        """The same for one word, with a heap of possible merges: long words have many rounds."""
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting = [(self.rank_of[pair], at, pair) for at, pair in enumerate(pairwise(symbols)) if pair in self.rank_of]
        heapq.heapify(waiting)
        while waiting:
            rank, at, pair = heapq.heappop(waiting)
            other = after[at]
            if other == len(symbols) or (symbols[at], symbols[other]) != pair:
                continue  # one of the two has merged with another meanwhile
            symbols[at], symbols[other] = int(self.whole[rank]), -1
            after[at] = following = after[other]
            if following < len(symbols):
                before[following] = at
            for first, second in ((before[at], at), (at, following)):
                if first >= 0 and second < len(symbols) and (pair := (symbols[first], symbols[second])) in self.rank_of:
                    heapq.heappush(waiting, (self.rank_of[pair], first, pair))
        return np.array([symbol for symbol in symbols if symbol >= 0], "<u4").tobytes()


_ENCODERS: dict[tuple, Encoder] = {}


def encoder(definition: str, specials: bool = True) -> Encoder:
    """The encoder of a vocabulary, built once per Python process."""
    key = hashlib.sha256(definition.encode()).digest(), specials
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition, specials)
    return _ENCODERS[key]


def read_vocabulary(tokenizer_dir: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """A vocabulary file's text; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(text: Column | str, definition: str, specials: bool = True) -> Column:
    """The token ids of a text column; an empty array for a null or empty text."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        rows = list(encoder(definition, specials).encode(texts.to_pylist()))
        ends = np.cumsum([0, *[len(row) // 4 for row in rows]], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    return F.arrow_udf(encode_batch, "array<int>")(text)


def decode(ids: Column | str, definition: str) -> Column:
    """The text that an array of token ids stands for; empty for null."""

    def decode_batch(arrays: pa.Array) -> pa.Array:
        own = encoder(definition)
        return pa.array([own.decode(np.array(ids.as_py() or [], np.int64)) for ids in arrays], pa.string())

    return F.arrow_udf(decode_batch, "string")(ids)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text, keeping ``doc_id, n_tokens`` and digests of both results.

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` that of the decoded text in UTF-8. One row comes back per row of
    ``docs``, repeated rows included; columns other than ``doc_id`` and ``text`` are not read.
    """
    definition = read_vocabulary(tokenizer_dir)

    def digest(batches):
        own = encoder(definition)
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for ids in own.encode(batch.column("text").to_pylist()):
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                decoded_sha.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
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
