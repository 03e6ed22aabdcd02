"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The distinct words of a batch lie in one flat array of symbols.  Each round
finds every neighbouring pair in the sorted merge table by binary search, picks
the lowest rank of each word and merges all its occurrences at once; words with
nothing left to merge drop out.  Texts are only split and looked up, so a word
is encoded once per batch however often it occurs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.common import in_slices
from tillroll.sources.tables import read_table

# The split pattern of byte-level BPE vocabularies.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond these characters, Unicode versions differ on what a letter is, and the
# tokenizer's own splitter decides.
_NEWER = regex.compile(r"[^\u0000-՗]")
_PIECE = 1 << 20
_NONE = np.iinfo(np.int64).max


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the given slices, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class _Numbering(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class ByteBpe:
    """A byte-level BPE vocabulary, from the text of its tokenizer.json."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocab = parsed["model"]["vocab"]
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        names = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

        symbols = _byte_symbols()
        self.byte_ids = np.array([vocab[s] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        pairs = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]

        to_byte = {s: b for b, s in enumerate(symbols)}
        contents = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        contents |= {i: token.encode() for token, i in self.added.items()}
        spelled = [contents.get(i, b"") for i in range(max(contents) + 1)]
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_lengths = np.array([len(x) for x in spelled], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and the number of tokens of each."""
        spelled = [w.encode() for w in words]
        symbol = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(x) for x in spelled])
        done = []
        while len(symbol):
            pair = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], _NONE), _NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), length)
            ended = lowest == _NONE
            done.append((word[ended], symbol[ended]))
            # Of overlapping occurrences (as in "aaa"), every second one merges, from the left.
            here = (rank == lowest) & ~ended
            place = np.arange(len(here))
            run_start = np.maximum.accumulate(np.where(here & ~np.append(False, here[:-1]), place, 0))
            here &= (place - run_start) % 2 == 0
            left = np.flatnonzero(here)
            symbol[left] = self.merged[at[left]]
            stays = ~ended
            stays[left + 1] = False
            symbol, word = symbol[stays], word[stays]
        owner = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in lists of bounded size; a word never ends in a space that a letter follows."""
        at = 0
        while at < len(text):
            end = at + _PIECE
            while 0 < (end := text.find(" ", end)) and text[end - 1].isspace():
                end += 1
            piece = text[at : end if end > 0 else len(text)]
            if _NEWER.search(piece):
                # The splitter spells words in byte symbols; its offsets give the text back.
                yield [piece[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(piece)]
            else:
                yield _SPLIT.findall(piece)
            at += len(piece)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the vocabulary's added tokens are recognised in it."""
        number, numbered = _Numbering(), []
        for text in texts:
            parts = self.added_pattern.split(text) if self.added_pattern else [text]
            found = [np.zeros(0, np.int32)]
            for part in parts:
                if part in self.added:
                    found.append(np.array([-1 - self.added[part]], np.int32))
                else:
                    found += [np.fromiter(map(number.__getitem__, w), np.int32, len(w)) for w in self._words(part)]
            numbered.append(np.concatenate(found))
        ids, lengths = self.encode_words(list(number))
        # Added tokens come after the words, each as a word of one token.
        added = np.array(sorted(self.added.values()), np.int64)
        ids, lengths = np.append(ids, added).astype("<u4"), np.append(lengths, np.ones(len(added), np.int64))
        starts = np.cumsum(lengths) - lengths
        encoded = []
        for words in numbered:
            special = words < 0
            if special.any():
                words[special] = len(number) + np.searchsorted(added, -1 - words[special])
            encoded.append(ids[_ragged(starts[words], lengths[words])])
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell; broken UTF-8 becomes U+FFFD."""
        spelled = self.token_bytes[_ragged(self.token_starts[ids], self.token_lengths[ids])]
        return spelled.tobytes().decode(errors="replace")


def _loaded(spark: SparkSession, tokenizer_file: str):
    """The vocabulary, shipped as its definition: a few megabytes whatever the corpus holds."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    return lambda: ByteBpe(definition.value)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns of ``docs`` and ``token_ids``: unsigned 32-bit little-endian integers.

    ``tokenizer_file`` is a byte-level BPE ``tokenizer.json`` on the driver.
    No special tokens are added.  A null text has no tokens, as an empty one.
    Very long texts are encoded whole.  Repeated rows get equal ids, and an empty
    table gives no rows.  A column of ``docs`` named ``token_ids`` is replaced.
    """
    load = _loaded(docs.sparkSession, tokenizer_file)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load()
        for texts in batches:
            for some in in_slices(texts):
                yield pd.Series([ids.tobytes() for ids in bpe.encode([t or "" for t in some])], dtype=object)

    return docs.withColumn("token_ids", encode("text"))


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text that ``token_ids`` spells; null ids spell nothing.

    A column of ``encoded`` named ``decoded`` is replaced.
    """
    load = _loaded(encoded.sparkSession, tokenizer_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load()
        for column in batches:
            yield pd.Series([bpe.decode(np.frombuffer(ids or b"", "<u4")) for ids in column], dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row, by the rules of :func:`encode_texts`.

    The digests are those of the token ids and of the text that these decode to.
    Ids and decoded texts never leave the task that makes them.
    """
    load = _loaded(docs.sparkSession, tokenizer_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load()
        for texts in batches:
            for some in in_slices(texts):
                encoded = bpe.encode([t or "" for t in some])
                rows = [(len(ids), sha256(ids.tobytes()).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest()) for ids in encoded]
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text these decode to."""
    return digest_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
