"""Byte-pair encoding and decoding with a public tokenizer file, in batched merge rounds.

The distinct words of many texts lie in one flat array of symbols.  Each round
looks every neighbouring pair up by binary search over the sorted pair keys and
merges, in every word at once, the pair of the lowest rank.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from kestrel.sources.files import read_table

WORD_FILE = "word_bpe_49k.json"
#: Words whose encoding a task remembers; beyond that it starts afresh.
KNOWN_WORDS = 200_000
#: The same for parts of texts of which only the number of tokens is kept.
KNOWN_PARTS = 500_000
#: Characters of text encoded together.
CHUNK_CHARS = 1 << 20


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return [chr(b if b in own else 0x100 + others.index(b)) for b in range(256)]


@dataclass
class WordBpe:
    """A tokenizer of the kind BPE with word ends: lower-cased text, white space dropped."""

    tokens: list[str]
    special: dict[str, int]
    pattern: str
    suffix: str
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in (vocab | special).items():
            tokens[i] = token
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        left, right, made = np.array(merges, dtype=np.int64).T
        keys = left * len(tokens) + right
        order = np.argsort(keys, kind="stable")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        return cls(tokens, special, pattern, spec["model"]["end_of_word_suffix"], keys[order], order, made[order])

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of words of the given lengths until no known pair is left."""
        word, none = np.repeat(np.arange(len(lengths)), lengths), len(self.pair_keys)
        done_words, done_symbols = [], []
        ranks, made = np.full(len(word), none), np.zeros(len(word), dtype=np.int64)  # of the pair that begins at each symbol
        touched = np.arange(len(word))
        while len(symbols):
            touched = touched[touched + 1 < len(word)]
            touched = touched[word[touched] == word[touched + 1]]
            keys = symbols[touched] * len(self.tokens) + symbols[touched + 1]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), none - 1)
            ranks[touched], made[touched] = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], none), self.pair_ids[at]

            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            kept = lowest < none
            done_words.append(word[~kept])
            done_symbols.append(symbols[~kept])
            hits = np.flatnonzero(kept & (ranks == lowest))
            hits = hits[np.diff(word[hits], prepend=-1) != 0]  # each word's first
            symbols[hits], ranks[hits] = made[hits], none
            kept[hits + 1] = False
            beside = (np.cumsum(kept) - 1)[hits]  # where the merged symbols are from now on
            word, symbols, ranks, made = (x[kept] for x in (word, symbols, ranks, made))
            touched = np.concatenate([beside[beside > 0] - 1, beside])  # only the pairs beside them are new
            ranks[touched] = none
        word, symbols = np.concatenate([*done_words, word]), np.concatenate([*done_symbols, symbols])
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids in a row, how many each word has); characters outside the vocabulary give none."""
        if not hasattr(self, "symbol_ids"):
            ids = {t: i for i, t in enumerate(self.tokens)}
            self.symbol_ids = np.array([[ids.get(c, -1), ids.get(c + self.suffix, -1)] for c in byte_symbols()])
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(c) for c in coded], dtype=np.int64)
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        last = np.zeros(len(data), dtype=np.int64)
        last[np.cumsum(lengths) - 1] = 1
        return self.merge(self.symbol_ids[data, last], lengths)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        symbols, sizes = self.merge_words(words)
        ends, flat = np.cumsum(sizes), symbols.tolist()
        return [flat[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]

    def split_all(self, parts: list[str]) -> tuple[list[str], np.ndarray]:
        """(words in a row, how many each part has); parts have no line feeds, and usual ones are split in one call."""
        self._compile()
        joined = "\n".join(parts)
        if any(s in joined for s in self.special) or self.unusual.search(joined):
            if len(parts) > 1:
                halves = [self.split_all(half) for half in (parts[:len(parts) // 2], parts[len(parts) // 2:])]
                return halves[0][0] + halves[1][0], np.concatenate([halves[0][1], halves[1][1]])
            words = self.split(joined)
            return words, np.array([len(words)])
        marked = self.marked_pattern.findall(unicodedata.normalize("NFC", joined).lower())
        breaks = [i for i, w in enumerate(marked) if w == "\n"]
        return [w for w in marked if w != "\n"], np.diff(np.array([-1, *breaks, len(marked)])) - 1

    def _compile(self) -> None:
        """Patterns are compiled in each task, because tasks can't be sent some of them."""
        if not hasattr(self, "word_pattern"):
            self.word_pattern = regex.compile(self.pattern)
            self.marked_pattern = regex.compile(f"{self.pattern}|\n")
            self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
            # Which characters beyond Latin are letters, and their lower case, differs between Unicode
            # versions; texts with such characters are split by the tokenizer library's own tables.
            self.unusual = regex.compile("[^\\u0000-\\u024F\\u2010-\\u2027]")
            self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
            self.splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)

    def split(self, text: str) -> list[str]:
        """A text's words in order, special tokens among them."""
        self._compile()
        if not any(s in text for s in self.special):
            return self._plain(text)
        return [w for i, part in enumerate(self.special_pattern.split(text)) for w in ([part] if i % 2 else self._plain(part))]

    def _plain(self, text: str) -> list[str]:
        if text.isascii() or not self.unusual.search(text):
            return self.word_pattern.findall(unicodedata.normalize("NFC", text).lower())
        text = self.normalizer.normalize_str(text)
        return [w for w, _ in self.splitter.pre_tokenize_str(text)]

    def decode(self, ids: list[int]) -> str:
        return " ".join(self.tokens[i] for i in ids)


class Encoder:
    """Encodes texts word by word and remembers the words it has seen."""

    def __init__(self, bpe: WordBpe) -> None:
        self.bpe, self.known = bpe, {}

    def encode(self, texts: list[str]) -> Iterator[list[list[int]]]:
        """For each text its words' ids."""
        split = [self.bpe.split(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list({w for words in split for w in words} - self.known.keys())
        self.known |= {w: [i] for w, i in self.bpe.special.items()}
        new = [w for w in new if w not in self.known]
        if new:
            self.known |= dict(zip(new, self.bpe.encode_words(new), strict=True))
        for words in split:
            yield [self.known[w] for w in words]


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids array<int>) for every row; a null or empty text has no ids.  Other columns are ignored."""
    bpe = WordBpe.load(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(bpe)
        for batch in batches:
            ids = batch.column(0)
            at = 0
            for chunk in _chunks(batch.column(1).fill_null("").to_pylist()):
                flat = [[i for word in words for i in word] for words in encoder.encode(chunk)]
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(chunk)), pa.array(flat, pa.list_(pa.int32()))], names=["doc_id", "ids"])
                at += len(chunk)

    return docs.select(id_col, text_col).withColumnsRenamed({id_col: "doc_id", text_col: "text"}).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


class TokenCounter:
    """Counts the ids of texts and remembers those of the parts and words it has seen."""

    def __init__(self, bpe: WordBpe) -> None:
        self.bpe, self.parts, self.words = bpe, {}, {}

    def count(self, texts: list[str]) -> list[int]:
        # No token reaches across white space, so the parts of a text can be counted apart.
        texts = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.parts) > KNOWN_PARTS:
            self.parts, self.words = {}, {}
        new = list(set(chain.from_iterable(texts)) - self.parts.keys())
        if new:
            words, sizes = self.bpe.split_all(new)
            self.words |= dict.fromkeys(self.bpe.special, 1)
            unknown = list(set(words) - self.words.keys())
            if unknown:
                self.words |= zip(unknown, self.bpe.merge_words(unknown)[1].tolist(), strict=True)
            counts = np.cumsum(np.fromiter(chain([0], map(self.words.__getitem__, words)), dtype=np.int64))
            self.parts |= zip(new, np.diff(counts[np.concatenate([[0], np.cumsum(sizes)])]).tolist(), strict=True)
        return [sum(map(self.parts.__getitem__, parts)) for parts in texts]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, tokens) for every row: how many ids its text has, 0 for a null one.  Other columns are ignored."""
    bpe = WordBpe.load(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(bpe)
        for batch in batches:
            counts = [n for chunk in _chunks(batch.column(1).fill_null("").to_pylist()) for n in counter.count(chunk)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int32())], names=["doc_id", "tokens"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, tokens int")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, text) for every row of (doc_id, ids): the tokens joined by a space, word ends visible."""
    bpe = WordBpe.load(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [bpe.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row: digests of the ids and of their decoding."""
    bpe = WordBpe.load(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(bpe)
        shown = [str(i) for i in range(len(bpe.tokens))]
        digest = lambda parts: hashlib.sha256(" ".join(parts).encode("utf-8")).hexdigest()
        for batch in batches:
            rows = []
            for chunk in _chunks(batch.column(1).fill_null("").to_pylist()):
                for words in encoder.encode(chunk):
                    ids = [i for word in words for i in word]
                    rows.append((len(ids), digest(map(shown.__getitem__, ids)), digest(map(bpe.tokens.__getitem__, ids))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=False)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_encoding_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes and decodes the documents table with the tokenizer file in $TOKENIZER_DIR."""
    return encoding_digests(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE))
