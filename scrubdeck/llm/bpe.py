"""Byte-pair encoding through a trie of distinct words, and decoding.

A byte-pair encoding has a useful property: cut the last token off the
encoding of a string, and what stays is the encoding of the shorter string.
So the whole encoding of a word follows from one *last token* per prefix.
The distinct words of a batch form a trie: every node takes the last token of its
prefix from its ancestors' states, which are passed down, so a prefix that many words
share is encoded once.

In sorted words, the part that a word shares with its predecessor is the path from the
root that both walk.  All words take a step at once: the nodes of one depth are found
from the states above them in a few array operations.

The tokenizer file is a JSON of the ``tokenizers`` library: a lower-casing BPE
model with word ends (``</w>``), byte-level symbols and no decoder.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import map_batches, table

END = "</w>"
#: White space as Unicode defines it; \x1c to \x1f are ordinary characters.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORDS = re.compile(f"[^{_SPACE}]+")
#: Characters that str.split() takes for white space, unlike Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
#: Encoded words that one Python worker keeps (about 30 MB): those met last.
CACHED_WORDS = 200_000
#: Bytes of words that walk the trie together.
WALK_BYTES = 1 << 20
#: Words of more bytes are walked one by one.
LONG = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(LONG + 1, _BASE)) * np.uint64(pow(int(_BASE), -1, 1 << 64))
_UNDO = np.array([pow(int(p), -1, 1 << 64) for p in _POWERS], np.uint64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_AT_END = np.uint64(0xC2B2AE3D27D4EB4F)
_NEVER = np.int32(2**31 - 1)


def _byte_symbols() -> list[str]:
    """A printable character for each byte: itself where printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class _Table:
    """Whole numbers by 64-bit key, looked up for whole arrays; -1 where a key is absent."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, (8 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
        at = self._slot(keys)
        while len(keys):
            free = self.values[at] < 0
            self.keys[at[free]], self.values[at[free]] = keys[free], values[free]
            left = self.keys[at] != keys  # another key took the place
            keys, values, at = keys[left], values[left], (at[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _BASE) >> self.shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self._slot(keys)
        out = np.where(self.keys[at] == keys, self.values[at], -1)
        open_ = np.flatnonzero((out < 0) & (self.values[at] >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            found = self.values[at[open_]]
            same = self.keys[at[open_]] == keys[open_]
            out[open_] = np.where(same, found, -1)
            open_ = open_[~same & (found >= 0)]
        return out


def _hash(word: bytes, ends: bool) -> int:
    h = sum(int(_BYTE[b]) * int(p) for b, p in zip(word, _POWERS))
    return (h + ends * int(_AT_END)) % (1 << 64)


class TrieEncoder:
    """Encodes texts with one tokenizer file; keeps the words it has met.

    Tokens are numbers and everything known about them lies in arrays, a few MB in all.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END or spec.get("decoder"):
            raise ValueError(f"{path} is not a BPE model with word ends and no decoder")
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        n = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * n
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        a, b, made = (np.array([ids[m] for m in side], np.int64) for side in zip(*((x, y, x + y) for x, y in merges)))
        self.n, self.rank = np.uint64(n), _Table((a * n + b).astype(np.uint64), np.arange(len(a), dtype=np.int32))
        # the merge that first makes a token, and its two parts
        self.made, self.parts = np.full(n, -1, np.int32), np.zeros((2, n), np.int32)
        first = np.unique(made, return_index=True)[1]
        self.made[made[first]], self.parts[:, made[first]] = first, (a[first], b[first])
        byte = {c: i for i, c in enumerate(_byte_symbols())}
        usable = np.zeros(n, bool)
        usable[[ids[c + e] for c in byte for e in ("", END)]] = True
        fits = self._apart(a, b, np.arange(len(a)), np.arange(len(a)))
        for r in np.sort(first).tolist():
            usable[made[r]] = fits[r] and usable[a[r]] and usable[b[r]]
        spelled = {i: (bytes(byte[c] for c in self.tokens[i].removesuffix(END)), self.tokens[i].endswith(END))
                   for i in np.flatnonzero(usable).tolist()}
        self.sizes = np.zeros(n, np.int32)
        self.sizes[list(spelled)] = [len(w) for w, _ in spelled.values()]
        self.find = _Table(np.array([_hash(*w) for w in spelled.values()], np.uint64), np.array(list(spelled), np.int32))
        # the longest token for each ending of two bytes, within a word and at its end
        self.reach = np.ones((2, 1 << 16), np.int32)
        for word, ends in spelled.values():
            if len(word) > 1:
                pair = word[-2] << 8 | word[-1]
                self.reach[int(ends), pair] = max(self.reach[int(ends), pair], len(word))
        self.words: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _apart(self, a: np.ndarray, b: np.ndarray, until_a=_NEVER, until_b=_NEVER) -> np.ndarray:
        """Whether no merge ever joins the end of each token ``a`` to the start of the ``b`` next to it.

        Goes back in time: the younger of the two neighbours is taken apart
        again.  A pair would have merged if its rank comes before the merges
        that took up its members; among equal ranks the leftmost pair goes first.
        """
        out = np.ones(len(a), bool)
        rows = np.arange(len(a))
        until_a, until_b = (np.broadcast_to(u, len(a)).astype(np.int64) for u in (until_a, until_b))
        while len(rows):
            r = self.rank[a.astype(np.uint64) * self.n + b.astype(np.uint64)]
            joined = (r >= 0) & (r < until_a) & (r <= until_b)
            out[rows[joined]] = False
            made_a, made_b = self.made[a], self.made[b]
            split_a = made_a > made_b
            until_a, a = np.where(split_a, made_a, until_a), np.where(split_a, self.parts[1][a], a)
            split_b = ~split_a & (made_b >= 0)
            until_b, b = np.where(split_b, made_b, until_b), np.where(split_b, self.parts[0][b], b)
            on = ~joined & (split_a | split_b)
            rows, a, b, until_a, until_b = rows[on], a[on], b[on], until_a[on], until_b[on]
        return out

    def _last(self, rows: np.ndarray, end: np.ndarray | int, ends: bool, pair: np.ndarray,
              sums: Callable, last: Callable) -> np.ndarray:
        """The last token of the first ``end`` bytes of ``rows``, given those of all shorter prefixes.

        ``pair`` holds the last two of those bytes, ``sums`` and ``last`` give a row's running hash
        and last token at a place.
        """
        out = np.zeros(len(rows), np.int32)
        reach = np.minimum(np.where(end > 1, self.reach[int(ends)][pair], 1), end)
        end = np.broadcast_to(end, len(rows))
        todo = np.arange(len(rows))
        for size in range(int(reach.max(initial=0)), 0, -1):
            at = todo[reach[todo] >= size]
            start = end[at] - size
            token = self.find[(sums(rows[at], end[at]) - sums(rows[at], start)) * _UNDO[start]
                              + (_AT_END if ends else np.uint64(0))]
            known = token >= 0
            at, start, token = at[known], start[known], token[known]
            fits = start == 0
            inner = np.flatnonzero(~fits)
            fits[inner] = self._apart(last(rows[at[inner]], start[inner]), token[inner])
            out[at[fits]] = token[fits]
            todo = todo[out[todo] == 0] if fits.any() else todo
        return out

    def _walk(self, words: list[bytes]) -> list[bytes]:
        """Ids of sorted distinct words of up to LONG bytes, walking their trie level by level."""
        n, sizes = len(words), np.array([len(w) for w in words])
        width = int(sizes.max())
        letters = np.array(words, f"S{width}").view(np.uint8).reshape(n, width)
        present = np.arange(width) < sizes[:, None]
        sums = np.zeros((n, width + 1), np.uint64)
        np.cumsum(np.where(present, _BYTE[letters] * _POWERS[:width], np.uint64(0)), axis=1, out=sums[:, 1:])
        same = np.zeros((n, width), bool)  # the prefix that ends here is the predecessor's too
        same[1:] = np.logical_and.accumulate((letters[1:] == letters[:-1]) & present[1:] & present[:-1], axis=1)
        pairs = letters.astype(np.int32)
        pairs[:, 1:] += pairs[:, :-1] % 256 << 8 if width > 1 else 0
        last = np.zeros((n, width + 1), np.int32)
        get_sum, get_last = (lambda r, c: sums[r, c]), (lambda r, c: last[r, c])
        for end in range(1, width):
            node = np.flatnonzero(~same[:, end - 1] & present[:, end - 1])
            last[node, end] = self._last(node, end, False, pairs[node, end - 1], get_sum, get_last)
            owner = np.maximum.accumulate(np.where(same[:, end - 1], 0, np.arange(n)))
            last[:, end] = last[owner, end]
        every = np.arange(n)
        token = self._last(every, sizes, True, pairs[every, sizes - 1], get_sum, get_last)
        found, at, counts = [], sizes.copy(), np.zeros(n, np.int64)
        while len(every):  # back from the end, one token at a time
            found.append((every, token))
            counts[every] += 1
            at[every] -= self.sizes[token]
            every = every[at[every] > 0]
            token = last[every, at[every]]
        ends = np.cumsum(counts)
        flat = np.empty(int(ends[-1]), "<u4")
        for k, (rows, token) in enumerate(found):
            flat[ends[rows] - 1 - k] = token
        raw, cuts = flat.tobytes(), (4 * ends).tolist()
        return [raw[x:y] for x, y in zip([0, *cuts], cuts)]

    def _walk_long(self, word: bytes) -> bytes:
        """Ids of one word of any length: a trie of a single path, whose states lie in a list."""
        n, last, find, memo = len(word), [0], self._spelled(), {}

        def step(end: int, ends: bool) -> int:
            reach = int(self.reach[int(ends), word[end - 2] << 8 | word[end - 1]]) if end > 1 else 1
            for start in range(max(0, end - reach), end):
                token = find.get((word[start:end], ends))
                if token is None or start == 0:
                    if token is not None:
                        return token
                    continue
                pair = (last[start], token)
                if pair not in memo:
                    memo[pair] = bool(self._apart(*(np.array([t]) for t in pair))[0])
                if memo[pair]:
                    return token
            raise AssertionError("every byte is a token")

        for end in range(1, n):
            last.append(step(end, False))
        ids, at = [step(n, True)], n
        while (at := at - int(self.sizes[ids[-1]])) > 0:
            ids.append(last[at])
        return np.array(ids[::-1], "<u4").tobytes()

    def _spelled(self) -> dict[tuple[bytes, bool], int]:
        byte = {c: i for i, c in enumerate(_byte_symbols())}
        return {(bytes(byte[c] for c in self.tokens[i].removesuffix(END)), self.tokens[i].endswith(END)): i
                for i in np.flatnonzero(self.sizes).tolist()}

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each distinct piece (a run of letters, a digit, a run of signs)."""
        ordered = sorted(pieces)  # as their bytes are
        spelled = [piece.encode("utf-8", "surrogatepass") for piece in ordered]
        out, rows = {}, WALK_BYTES // LONG
        odd = [i for i, word in enumerate(spelled) if len(word) > LONG or 0 in word]
        for i in reversed(odd):
            out[ordered.pop(i)] = self._walk_long(spelled.pop(i))
        for i in range(0, len(ordered), rows):
            out.update(zip(ordered[i:i + rows], self._walk(spelled[i:i + rows])))
        return out

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self.words) > CACHED_WORDS // 2:
            self.before, self.words = self.words, {}
        fresh = words.difference(self.words)
        known = fresh.intersection(self.before)
        self.words.update(zip(known, map(self.before.__getitem__, known)))
        fresh -= known
        whole = {w for w in fresh if w.isalpha()}
        split = {w: _PIECES.findall(w) for w in fresh - whole}
        self.words.update(self.encode_pieces(whole.union(*split.values()).difference(self.words)))
        get = self.words.__getitem__
        self.words.update([(w, b"".join(map(get, pieces))) for w, pieces in split.items()])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        parts, met, out = [], set(), []
        for text in texts:
            cut = self._cut.split(text or "") if self._cut else [text or ""]
            parts.append([p if i % 2 else _words(_normal(p)) for i, p in enumerate(cut)])
            met.update(*parts[-1][::2])
        self._learn(met)
        get = self.words.__getitem__
        for text in parts:
            out.append(b"".join(self.special[p].to_bytes(4, "little") if i % 2 else b"".join(map(get, p))
                                for i, p in enumerate(text)))
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens' spellings joined by spaces, as the library does for a file with no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _words(text: str) -> list[str]:
    return _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()


def _normal(text: str) -> str:
    """Composed and lower case; each character on its own, so a final sigma is no exception."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def encoder(path: str) -> TrieEncoder:
    """One encoder for each file and Python worker."""
    return TrieEncoder(path)


def encode(df: DataFrame, key: str, text: str, tokenizer: str) -> DataFrame:
    """Encode and decode every text.

    Returns ``key``, ``ids`` (binary: little-endian unsigned 32-bit integers)
    and ``decoded``.  A null text counts as empty and has no ids.  Strings
    of special tokens in a text become those tokens.  Repeated rows stay.
    ``tokenizer`` is a file that every executor has at the same path.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(columns: dict[str, list]) -> dict[str, list]:
        bpe = encoder(tokenizer)
        ids = bpe.encode(columns["text"])
        return {"key": columns["key"], "ids": ids, "decoded": [bpe.decode(x) for x in ids]}

    narrow = df.select(df[key].alias("key"), df[text].alias("text"))
    return map_batches(narrow, run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document its number of tokens, and digests of its ids and of the decoded text.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode(table(spark, data_dir, "documents"), "doc_id", "text", path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
