"""Byte-pair encoding of whole documents, and back.

The encoding of a prefix ends in exactly one token that fits the encoding of what comes before it,
so a word can be encoded left to right by keeping the last token of every prefix.  Distinct words
form a trie; going through it depth first, those last tokens are found once for a prefix and serve
every word that shares it.  Documents are then put together from their distinct pieces.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer

from meteostream.llm.documents import documents

VOCABULARY = "word_bpe_49k.json"
CACHED_PIECES = 300_000
ROWS_AT_ONCE = 1000

# How the vocabulary file splits text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"


class TrieEncoder:
    """Encodes with one ``tokenizers`` file whose model is BPE with a word-end suffix."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        model = json.loads(definition)
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.bar_marked = all("<|" in x for x in self.special)
        vocab, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.inner = self._by_ending({t: i for t, i in vocab.items() if not t.endswith(end)})
        self.final = self._by_ending({t.removesuffix(end): i for t, i in vocab.items() if t.endswith(end)})
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ids = vocab[left], vocab[right]
            self.rank[ids] = rank
            self.parts.setdefault(vocab[left + right], ids)
        # Latin text without the letters and signs that Unicode normalization or case could treat
        # specially is split here if the vocabulary splits by the pattern below; all else by the library.
        self.plain = re.compile("[!-~À-ÖØ-öø-ÿ]+" if WORD_PATTERN in json.dumps(model["pre_tokenizer"]) else "(?!)")
        self.plain_words = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
        self.byte_characters = {c: "".join(w for w, _ in self.pre_tokenizer.pre_tokenize_str(chr(c))) for c in range(0xDF, 0x100)}
        self.edges: tuple[dict, dict] = {}, {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.pieces: dict[bytes, bytes] = {}

    @staticmethod
    def _by_ending(tokens: dict[str, int]) -> tuple[dict[str, int], dict[str, tuple[int, ...]]]:
        """The tokens, and the lengths to try, longest first, by the last three characters."""
        lengths: dict[str, set[int]] = {}
        for token in tokens:
            if len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        return tokens, {ending: (*sorted(found, reverse=True), 2, 1) for ending, found in lengths.items()}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged, with the rank that ended each."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge, part = [(token, float("inf"))], token
            while part in self.parts:
                until = self.rank[self.parts[part]]
                part = self.parts[part][side]
                edge.append((part, until))
            self.edges[side][token] = edge
        return edge

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text leaves the two tokens apart."""
        for x, x_until in self._edge(left, 1):
            for y, y_until in self._edge(right, 0):
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Encode distinct words; in sorted order they are the leaves of their trie, depth first.

        ``last`` holds, for every prefix on the way to the current word, the id and the start of
        the token that ends its encoding.
        """
        encoded: dict[str, list[int]] = {}
        path, last, follows = "", [], self.follows
        for word in sorted(words):
            n, shared = len(word), 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[min(shared, n - 1):]
            for end in range(len(last) + 1, n + 1):
                tokens, lengths = self.inner if end < n else self.final
                for length in lengths.get(word[end - 3:end], (2, 1)) if end > 2 else (2, 1)[2 - end:]:
                    start = end - length
                    if start < 0 or (token := tokens.get(word[start:end])) is None:
                        continue
                    if not start:
                        break
                    pair = last[start - 1][0], token
                    if (fits := follows.get(pair)) is None:
                        fits = follows[pair] = self._may_follow(*pair)
                    if fits:
                        break
                else:
                    raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")
                last.append((token, start))
            ids = []
            while n:
                token, n = last[n - 1]
                ids.append(token)
            encoded[word] = ids[::-1]
            last.pop()
            path = word[:-1]
        return encoded

    def _split(self, piece: bytes) -> list[str]:
        """The words of a piece between white space, each byte as the character that stands for it."""
        if piece.isalpha():  # of bytes, true for ASCII letters only
            return [piece.lower().decode()]
        text = piece.decode("utf-8", "replace")
        if self.plain.fullmatch(text):
            words = self.plain_words.findall(text.lower())
            return words if piece.isascii() else [x.translate(self.byte_characters) for x in words]
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def _learn(self, pieces: set[bytes]) -> None:
        words = {piece: self._split(piece) for piece in pieces}
        encoded = self.encode_words({w for found in words.values() for w in found})
        for piece, found in words.items():
            self.pieces[piece] = array("i", [i for w in found for i in encoded[w]]).tobytes()

    def _sections(self, text: str) -> Iterator[bytes | list[bytes]]:
        """The ids of special tokens written out in the text, and the pieces between them."""
        at = 0
        for m in self.special_pattern.finditer(text) if "<|" in text or not self.bar_marked else ():
            yield text[at:m.start()].encode().split()
            yield array("i", [self.special[m[0]]]).tobytes()
            at = m.end()
        yield text[at:].encode().split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  Special tokens written out in a text become their ids."""
        # Nothing here makes reference cycles, and looking for them among millions of words is slow.
        gc.disable()
        try:
            if len(self.pieces) > CACHED_PIECES:
                self.pieces.clear()
                self.follows.clear()
            new: set[bytes] = set()
            for text in texts:
                new.update(*(x for x in self._sections(text) if isinstance(x, list)))
            new.difference_update(self.pieces)
            self._learn(new)
            return [np.frombuffer(b"".join(x if isinstance(x, bytes) else b"".join(map(self.pieces.__getitem__, x))
                                           for x in self._sections(text)), dtype=np.int32) for text in texts]
        finally:
            gc.enable()


class Decoder:
    """Turns ids back into text, special tokens included."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    def decode(self, ids: np.ndarray) -> str:
        if self.tokenizer.decoder is None:  # then the tokens are joined by spaces
            return " ".join(map(self.names.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """A tokenizer file as text, read by Spark so that it may lie in any store."""
    return spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def decode(ids: Column, definition: str) -> Column:
    """The text of an id column, special tokens included."""
    made: list[Decoder] = []

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        if not made:
            made.append(Decoder(definition))
        return pd.Series([made[0].decode(x) for x in ids], dtype=object)

    return text(ids)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``token_ids`` and the ``decoded_text`` they stand for.

    Columns that have those names are replaced.  A null text has no ids and decodes to an empty
    text.  Rows go through in small groups, so long texts do not add up.
    """
    kept = docs.drop("token_ids", "decoded_text")
    schema = T.StructType([*kept.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())])

    def transcode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = TrieEncoder(definition), Decoder(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = encoder.encode([x or "" for x in rows.column("text").to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(map(decoder.decode, ids), pa.string())],
                    names=schema.names)

    return kept.mapInArrow(transcode, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    found = encode_documents(documents(spark, folder).select("doc_id", "text"), read_vocabulary(spark, default_vocabulary()))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))
