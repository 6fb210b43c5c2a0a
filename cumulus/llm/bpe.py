"""Byte-pair encoding by speculation and verification.

Every distinct word is first cut greedily into the longest tokens of the
vocabulary.  Such a cut is the true encoding exactly when every two
neighbouring tokens also come out of the merges that way when they stand
alone, so the neighbours of all new words of a batch are tested together with
one lookup in a sorted table of token pairs.  Only words with a failing pair
go through the merges one by one.

Reads a tokenizer file of the word-end kind: lower-cased text, white space
dropped, each word's last symbol marked, no decoder.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct stretches between white space, and words in them, whose encoding a worker keeps at least.
CHUNKS_CACHED = 100_000
WORDS_CACHED = 100_000
#: Token pairs whose test a worker keeps.
PAIRS_CACHED = 500_000
#: Characters encoded together; bounds the words held at once.
SLICE = 500_000
WORD_END = "</w>"
# White space by the Unicode property; Python's \s also takes U+001C to U+001F.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = regex.compile(f"[{_SPACE}]+")
_CONTROL = regex.compile("[\x1c-\x1f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class RecentResults(dict):
    """Results by key, of which the latest ``size`` stay at least.

    Once there are more, they become the older half, which replaces the one
    before.  Keys that are asked for again come back from it, so frequent ones
    stay and those of a single text go.
    """

    def __init__(self, size: int):
        self.size, self.older = size, {}

    def missing(self, keys: set[str]) -> set[str]:
        """Those of ``keys`` without a result; all others can be looked up until the next call."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()
        new = keys - self.keys()
        known = new & self.older.keys()
        self.update(zip(known, map(self.older.__getitem__, known)))
        return new - known


class WordPieceMerges:
    """Vocabulary and merges of a tokenizer file, with the encodings found so far."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model.get("end_of_word_suffix") != WORD_END or definition.get("decoder") is not None:
            raise ValueError("only tokenizer files with word ends and no decoder are supported")
        self.vocab: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([self.vocab[a] << 32 | self.vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys, self.merged = keys[self.ranks], np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        # Token of each byte's symbol, inside a word and at its end.
        self.inner, self.final = np.zeros(512, np.int64), np.zeros(512, np.int64)
        for symbol in _byte_symbols():
            self.inner[ord(symbol)], self.final[ord(symbol)] = self.vocab[symbol], self.vocab[symbol + WORD_END]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        # Length of the longest token that begins with the same three symbols.
        self.reach: dict[str, int] = {}
        for token in self.vocab:
            size, start = len(token.removesuffix(WORD_END)), token.removesuffix(WORD_END)[:3]
            if size > 2:
                self.reach[start] = max(size, self.reach.get(start, 0))
        self.strings = np.full(max([*self.vocab.values(), *self.special.values()]) + 1, "", dtype=object)
        for token, i in (self.vocab | self.special).items():
            self.strings[i] = token
        split = next(p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split.replace(r"\s", _SPACE))
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = str.maketrans({chr(b): s for b, s in enumerate(_byte_symbols())})
        self.word_ids, self.encoded = RecentResults(WORDS_CACHED), RecentResults(CHUNKS_CACHED)
        self.pair_keys, self.pair_ok = np.empty(0, np.int64), np.empty(0, bool)

    # -- text to words ------------------------------------------------------
    def words(self, chunk: str) -> list[str]:
        """Words of a stretch without white space; special tokens written out in it stay whole."""
        if self.special_split is None or not self.special_split.search(chunk):
            return self._plain_words(chunk)
        out: list[str] = []
        for i, part in enumerate(self.special_split.split(chunk)):
            out += [part] if i % 2 else self._plain_words(part)
        return out

    def _plain_words(self, chunk: str) -> list[str]:
        if chunk.isascii():
            return self.word.findall(chunk.lower())
        # Lower-casing goes character by character, so a capital sigma never takes its final form.
        return self.word.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())

    # -- words to tokens ----------------------------------------------------
    def learn(self, chunks: set[str]) -> None:
        """Encode stretches that are not known yet."""
        # Flat lists: the garbage collector would go through one list a stretch again and again.
        words, counts = [], []
        for chunk in chunks:
            found = self.words(chunk)
            words += found
            counts.append(len(found))
        self._learn_words(self.word_ids.missing(set(words)))
        ids = map(self.word_ids.__getitem__, words)
        for chunk, count in zip(chunks, counts):
            self.encoded[chunk] = next(ids) if count == 1 else b"".join(islice(ids, count))

    def _learn_words(self, words: set[str]) -> None:
        names, proposals, sizes = [], [], []
        for word in words:
            if word in self.special:
                self.word_ids[word] = self.special[word].to_bytes(4, "little")
            else:
                proposal = self._longest_match(self._symbols(word))
                names.append(word)
                proposals += proposal
                sizes.append(len(proposal))
        if not names:
            return
        sizes, tokens = np.array(sizes, np.int64), np.array(proposals, np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        inside = owner[:-1] == owner[1:]
        fits = self._compatible(tokens[:-1][inside], tokens[1:][inside])
        ends = np.cumsum(sizes) * 4
        proposed = tokens.astype("<u4").tobytes()
        for word, begin, end in zip(names, (ends - sizes * 4).tolist(), ends.tolist()):
            self.word_ids[word] = proposed[begin:end]
        failed = [names[i] for i in np.unique(owner[:-1][inside][~fits]).tolist()]
        ids, bounds = self._merge(list(map(self._symbols, failed)), np.ones(len(failed), bool))
        merged, bounds = ids.astype("<u4").tobytes(), (bounds * 4).tolist()
        for word, begin, end in zip(failed, bounds, bounds[1:]):
            self.word_ids[word] = merged[begin:end]

    def _symbols(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word
        return word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.symbols)

    def _longest_match(self, symbols: str) -> list[int]:
        ids, at, end = [], 0, len(symbols)
        token_of, reach = self.vocab.get, self.reach.get
        while at < end:
            stop = at + reach(symbols[at:at + 3], 2)
            if stop >= end:
                if (token := token_of(symbols[at:] + WORD_END)) is not None:
                    return [*ids, token]
                stop = max(end - 1, at + 1)
            while (token := token_of(symbols[at:stop])) is None:
                stop -= 1
            ids.append(token)
            at = stop
        return ids

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of neighbours, whether the merges keep them apart and whole."""
        keys = left * len(self.strings) + right
        if len(self.pair_keys) > PAIRS_CACHED:
            self.pair_keys, self.pair_ok = self.pair_keys[:0], self.pair_ok[:0]
        new = np.unique(keys)
        if len(self.pair_keys):
            new = new[self.pair_keys[np.minimum(np.searchsorted(self.pair_keys, new), len(self.pair_keys) - 1)] != new]
        if len(new):
            first, second = np.divmod(new, len(self.strings))
            texts = (self.strings[first] + self.strings[second]).tolist()
            ids, bounds = self._merge([t.removesuffix(WORD_END) for t in texts], np.array([t.endswith(WORD_END) for t in texts]))
            at = np.minimum(bounds[:-1], len(ids) - 2)
            fits = (np.diff(bounds) == 2) & (ids[at] == first) & (ids[at + 1] == second)
            every = np.concatenate([self.pair_keys, new])
            order = np.argsort(every)
            self.pair_keys, self.pair_ok = every[order], np.concatenate([self.pair_ok, fits])[order]
        return self.pair_ok[np.searchsorted(self.pair_keys, keys)]

    def _merge(self, words: list[str], ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words at once: (ids of all words, where each word's begin).

        Every round merges, in each word, all places of its earliest learned
        pair from left to right; a word without a known pair is done.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids, owner, never = self.inner[codes], np.repeat(np.arange(len(words)), sizes), len(self.merged)
        last = (np.cumsum(sizes) - 1)[ended]
        ids[last] = self.final[codes[last]]
        done_ids, done_owner = [ids[:0]], [owner[:0]]
        while len(ids):
            keys = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), never - 1)
            ranks = np.append(np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], never), never)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
            live = lowest < never
            done_ids.append(ids[~live])
            done_owner.append(owner[~live])
            ids, owner, ranks = ids[live], owner[live], ranks[live]
            at = np.flatnonzero(ranks == lowest[live])
            # Of overlapping places (a a a) every second one merges.
            places = np.arange(len(at))
            run = places - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, places, 0))
            at = at[run % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, owner = ids[kept], owner[kept]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        return ids[np.argsort(owner, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))]).astype(np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [_SPACES.split(t) if _CONTROL.search(t) else t.split() for t in texts]
        self.learn(self.encoded.missing(set().union(*split)))
        return [b"".join(map(self.encoded.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.strings[ids])


@lru_cache(maxsize=1)
def _merges(definition: str) -> WordPieceMerges:
    """One per worker process, so later tasks find what earlier ones have encoded."""
    return WordPieceMerges(json.loads(definition))


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    texts = texts.fillna("").tolist()
    part = np.cumsum([len(t) for t in texts]) // SLICE
    for _, same in groupby(zip(part, texts), key=itemgetter(0)):
        yield [t for _, t in same]


class Tokenizer:
    """Column functions over one tokenizer file, read on the driver."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.definition = f.read()

    # The results are used more than once; being marked as nondeterministic
    # keeps the planner from evaluating a function again for each use.

    def encode(self, text: Column) -> Column:
        """Token ids (array<int>) of each whole text; null encodes as the empty text."""
        definition = self.definition

        @F.pandas_udf("array<int>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            merges = _merges(definition)
            for part in (p for texts in batches for p in _slices(texts)):
                yield pd.Series([np.frombuffer(ids, "<i4") for ids in merges.encode(part)], dtype=object)

        return encode.asNondeterministic()(text)

    def round_trip(self, text: Column) -> Column:
        """struct(ids, text): the ids packed as little-endian unsigned 32-bit integers, and what they decode to."""
        definition = self.definition

        @F.pandas_udf("ids binary, text string")
        def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            merges = _merges(definition)
            for part in (p for texts in batches for p in _slices(texts)):
                packed = merges.encode(part)
                yield pd.DataFrame({"ids": packed, "text": [merges.decode(np.frombuffer(ids, "<u4")) for ids in packed]}, dtype=object)

        return round_trip.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The tokens' text, joined as the tokenizer file says (no decoder: one space); null ids give null."""
        definition = self.definition

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            merges = _merges(definition)
            for rows in batches:
                yield pd.Series([None if ids is None else merges.decode(np.asarray(ids, dtype=np.int64)) for ids in rows], dtype=object)

        return decode(ids)
