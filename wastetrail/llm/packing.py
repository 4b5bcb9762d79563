"""Packing tokenised documents into training sequences of one length.

A document fills whole sequences as far as it can; what is left over is packed
with other documents' rests, first-fit decreasing. Documents are dealt into
random groups of bounded size that pack on their own, so any number of tasks
can work at once. A tournament tree over the free room of a group's sequences
finds the first that a piece fits into in logarithmic time.

Only piece lengths and checksums move between tasks, never texts or ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from wastetrail.sources.tables import read_table

#: Documents in a group, about.
GROUP = 2048
#: Words whose ids a task keeps at hand.
KEPT_WORDS = 400_000
#: Short words of printable ASCII and the letters that western European languages add to it.
PLAIN = re.compile(r"[!-~\u00c0-\u00ff]{1,200}")
#: Where the tokenizer cuts such words, once in lower case, before it merges characters.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")
WORD_END = "</w>"


def merge_ranks(tokenizer: str) -> dict[bytes, int]:
    """The bytes of each token of a tokenizer file, with a line break for the end of a word, and its id."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as their own character
    others = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token.removesuffix(WORD_END)) + b"\n" * token.endswith(WORD_END): i
            for token, i in json.loads(tokenizer)["model"]["vocab"].items()}


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers, looked up word by word.

    For tokenizers that ignore letter case, cut words at ``PIECES`` and number tokens in the order of
    their merges. Plain words that are new to a task get their ids from a faster encoder with the same
    merges; all others go to the tokenizer itself. So do whole texts that hold one of its special tokens.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # A text is searched for special tokens as it stands; a word in lower case must not turn into one.
        self.special = [t["content"].encode() for t in json.loads(tokenizer)["added_tokens"]]
        self.tokenizer.encode_special_tokens = True
        ranks = merge_ranks(tokenizer)
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(b"\n")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes | None) -> bytes:
        if text and any(token in text for token in self.special):
            return self._encode_whole(text.decode(errors="replace"))
        words = (text or b"").lower().split()
        ids = list(map(self.known.get, words))
        if None in ids:
            new = {w for w, i in zip(words, ids) if i is None}
            if len(self.known) + len(new) > KEPT_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(new)
            ids = map(self.known.get, words)
        return b"".join(ids)

    def _encode_whole(self, text: str) -> bytes:
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return array("I", ids).tobytes()

    def _learn(self, new: set[bytes]) -> None:
        texts = {w: w.decode(errors="replace") for w in new}
        plain = [w for w, t in texts.items() if PLAIN.fullmatch(t)]
        if plain:
            pieces = [PIECES.findall(texts.pop(w).lower()) for w in plain]
            ids = np.array(self.merges.encode_ordinary("".join("\n".join(p) + "\n" for p in pieces)), "<u4")
            ends = 4 * (np.flatnonzero(self.ends[ids]) + 1)[np.cumsum([len(p) for p in pieces]) - 1]
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist()):
                self.known[word] = data[start:end]
                start = end
        found = self.tokenizer.encode_batch_fast(list(texts.values()), add_special_tokens=False)
        self.known.update(zip(texts, (array("I", e.ids).tobytes() for e in found)))


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size the number of its bin and its offset there; larger sizes choose first."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    tree = [room] * (2 * leaves)  # each node holds the most room below it; bins are the leaves
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable"):
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def tokenised_lengths(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Per document doc_id, doc_tokens and a checksum for each piece of up to ``length`` ids."""
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)  # the vocabulary file, of fixed size

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = WordIds(model.value), array("I", [end_id]).tobytes()
        for batch in batches:
            tokens, crcs = [], []
            for text in batch["text"]:
                ids = words.encode(text) + end
                tokens.append(len(ids) // 4)
                crcs.append([zlib.crc32(ids[i:i + 4 * length]) for i in range(0, len(ids), 4 * length)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "doc_tokens": tokens, "crcs": crcs})

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, doc_tokens long, crcs array<long>"))


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens; one row per piece.

    A piece holds ``length`` ids of document ``doc_id`` from ``start`` on, at ``offset`` of sequence
    ``sequence_id``; every document ends with ``end_id``. ``tokenizer`` is the content of a tokenizer
    file. Null and empty texts are that one id; rows that repeat an id are packed one by one.
    """
    groups = max(1, -(-docs.count() // GROUP))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "doc_tokens"], ignore_index=True)
        tokens = group["doc_tokens"].to_numpy()
        whole, rest = tokens // length, tokens % length
        bins, offsets = first_fit_decreasing(rest, length)
        pieces = np.array([len(c) for c in group["crcs"]])
        row = np.repeat(np.arange(len(group)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        is_rest = number == whole[row]
        own = bins.max() + 1 + np.cumsum(~is_rest) - 1  # sequences that one piece fills
        return pd.DataFrame({
            "doc_id": group["doc_id"].to_numpy()[row], "start": number * length,
            "length": np.where(is_rest, rest[row], length), "ids_crc32": np.concatenate(group["crcs"].to_list()),
            "doc_tokens": tokens[row],
            "sequence_id": (int(group["group"].iloc[0]) << 32) + np.where(is_rest, bins[row], own),
            "offset": np.where(is_rest, offsets[row], 0)})

    lengths = tokenised_lengths(docs, tokenizer, length, end_id)
    kind = dict(docs.dtypes)["doc_id"]
    return (lengths.withColumn("group", F.pmod(F.xxhash64("doc_id", F.element_at("crcs", 1)), F.lit(groups)))
            .groupBy("group").applyInPandas(place, f"doc_id {kind}, start long, length long, ids_crc32 long, "
                                                   "doc_tokens long, sequence_id long, offset long"))


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack(read_table(spark, base_dir, "documents"), tokenizer_file())
