"""Byte-level BPE encoding as a streaming transducer, and the matching byte-to-text decoder.

A merge decision depends on a bounded stretch of the bytes to its right. `sufficient_lookahead`
derives that bound from the merge list, so a run of any length is encoded in windows: tokens that end
further than the bound from the window's end are final and leave at once. Working memory beyond the
text itself therefore does not grow with a text's length.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.llm.rows import per_batch

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 30  # rank of a pair that no rule merges
CHUNK = 1 << 16
WINDOW = 256
CACHED = 300_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 byte values in a vocabulary file, each with its byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: list[int]) -> int:
    """Bytes beyond a token's end that can still change whether the token is final.

    `merges` lists (left, right, result) token ids by rank; `sizes` gives each token's length in bytes.
    Whether a rule applies depends on how its two parts were formed and on earlier rules that could
    take one of them away; each of those lies a known number of bytes further right or left. Going
    through the rules by rank gives every rule's reach from the reach of earlier ones.
    """
    formed, as_left, as_right = {}, {}, {}  # reach past a token's end: by its making, by loss to the right, to the left
    most = 0
    for left, right, result in merges:
        known = lambda token: max(formed.get(token, 0), as_left.get(token, 0), as_right.get(token, 0))
        reach = max(known(right), known(left) - sizes[right], 0)
        formed[result] = max(formed.get(result, 0), reach)
        as_left[left] = max(as_left.get(left, 0), sizes[right] + reach)
        as_right[right] = max(as_right.get(right, 0), reach)
        most = max(most, sizes[right] + reach)
    return most


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.specials.values()]) + 1)
        for text, token in vocab.items():
            self.bytes_of[token] = bytes(letters[c] for c in text)
        for text, token in self.specials.items():
            self.bytes_of[token] = text.encode()
        self.of_byte = [vocab[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.results = [result for _, _, result in merges]
        self.lookahead = sufficient_lookahead(merges, [len(b) for b in self.bytes_of])
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.words: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Token ids of `data` taken on its own: the earliest rule first, leftmost first."""
        parts, rank_of, results = [self.of_byte[b] for b in data], self.ranks.get, self.results
        if len(parts) > 48:
            return self._merge_long(parts)
        ranks = [rank_of(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (first := min(ranks)) < NEVER:
            i = ranks.index(first)
            parts[i:i + 2] = [merged] = [results[first]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], merged), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((merged, parts[i + 1]), NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same result with a queue of possible merges over linked parts."""
        rank_of, last = self.ranks.get, len(parts)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        queue = [(rank_of(pair, NEVER), i, pair) for i, pair in enumerate(zip(parts, parts[1:]))]
        heapq.heapify(queue)
        while queue and queue[0][0] < NEVER:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if parts[i] != pair[0] or j >= last or parts[j] != pair[1]:
                continue
            parts[i], parts[j], after[i] = self.results[rank], -1, after[j]
            if after[i] < last:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < last:
                    pair = parts[a], parts[b]
                    heapq.heappush(queue, (rank_of(pair, NEVER), a, pair))
        return [p for p in parts if p >= 0]

    def stream(self, data: bytes) -> Iterator[list[int]]:
        """Tokens of one word of any length, sent out as soon as no later byte can change them."""
        start = 0
        while start < len(data):
            stop = min(len(data), start + WINDOW + self.lookahead)
            tokens = self.merge(data[start:stop])
            if stop < len(data):
                stable, at = 0, start
                while at + len(self.bytes_of[tokens[stable]]) <= stop - self.lookahead:
                    at += len(self.bytes_of[tokens[stable]])
                    stable += 1
                tokens, stop = tokens[:stable], at
            yield tokens
            start = stop

    def _learn(self, words: set[str]) -> None:
        """Put the ids of words in the cache, which starts anew when it is full."""
        if len(self.words) + len(words) > CACHED:
            self.words.clear()
        for word in words:
            self.words[word] = b"".join(struct.pack(f"<{len(t)}I", *t) for t in self.stream(word.encode()))

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids as little-endian unsigned 32-bit integers, a piece of text at a time."""
        for piece in self.split_specials.split(text) if self.split_specials else [text]:
            if piece in self.specials:
                yield struct.pack("<I", self.specials[piece])
                continue
            start = 0
            while start < len(piece):
                stop = start + CHUNK
                while stop < len(piece) and (piece[stop] not in " \n" or piece[stop - 1].isspace()):
                    stop += 1  # words never run on from other characters into white space
                found = WORDS.findall(piece, start, stop)
                if new := set(found).difference(self.words):
                    self._learn(new if len(self.words) + len(new) <= CACHED else set(found))
                yield b"".join(map(self.words.__getitem__, found))
                start = stop

    def decode(self, pieces: Iterator[bytes]) -> Iterator[str]:
        """Text of id pieces as it becomes complete; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for piece in pieces:
            ids = memoryview(piece).cast("I")
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield state.decode(b"", final=True)


_CODECS: dict[str, BytePairCodec] = {}


def codec(path: str) -> BytePairCodec:
    """One codec per process and file, so its word cache serves every task of a worker."""
    if path not in _CODECS:
        _CODECS[path] = BytePairCodec(path)
    return _CODECS[path]


def round_trip(text: str, bpe: BytePairCodec) -> tuple[int, str, str]:
    """Number of ids, digest of the ids, and digest of the text decoded from them."""
    ids, decoded, count = hashlib.sha256(), hashlib.sha256(), 0

    def passing() -> Iterator[bytes]:
        nonlocal count
        for piece in bpe.encode(text):
            count += len(piece) // 4
            ids.update(piece)
            yield piece

    for part in bpe.decode(passing()):
        decoded.update(part.encode())
    return count, ids.hexdigest(), decoded.hexdigest()


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, `ids` (array of token ids) and `decoded` text for each row; a null text counts as empty."""
    def encode(ids, texts):
        bpe = codec(vocabulary)
        pieces = [list(bpe.encode(t or "")) for t in texts]
        return [ids, pa.array([memoryview(b"".join(p)).cast("I").tolist() for p in pieces], pa.list_(pa.int32())),
                pa.array(["".join(bpe.decode(iter(p))) for p in pieces], pa.string())]

    return per_batch(docs.select(id_col, text_col), encode, {"ids": "array<int>", "decoded": "string"})


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_tokens, ids_sha256 and decoded_sha256 for each row; a null text counts as empty.

    Rows with repeated or null ids are kept as they are; other columns are ignored.
    """
    def digest(ids, texts):
        found = [round_trip(t or "", codec(vocabulary)) for t in texts]
        counts, encoded, decoded = zip(*found) if found else ((), (), ())
        return [ids, pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

    return per_batch(docs.select(id_col, text_col), digest,
                     {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"})


def token_digests_job(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; by default with `byte_bpe_50k.json` of TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", F.col("text")), vocabulary)
