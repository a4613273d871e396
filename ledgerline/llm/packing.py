"""Packs tokenised documents into training sequences of bounded length and even cost.

Attention within a document costs time that grows with the square of its length, so sequences
with equal token counts can differ a lot in cost. Each task packs the documents it reads, a
bounded group at a time: full sequences are cut off long documents first; the remainders, in
descending length, then go to the sequence with the lowest estimated cost (linear plus
quadratic) that still has room. A remainder that fits nowhere is cut to fill what is free. What
is left at the end of a group is cut at powers of two, lengths that need no padding.

Nothing is shuffled, and a task holds one group of documents at most, so hot sources and very
long documents need no special care. The same input splits give the same sequences.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 1024
END = 0  # the id that closes each document
GROUP_TOKENS = 1_000_000
QUADRATIC = 1 / 4096  # tokens of a document at which attention costs as much as all the rest
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACES = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"  # what \s means there
LONG_RUN = 10_000


def load_encoder(path: str):
    """A byte-level BPE vocabulary file as an encoder. The file's added tokens keep their ids inside a text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, added = content["model"]["vocab"], {x["content"]: x["id"] for x in content["added_tokens"]}
    # The file writes each byte as a printable character: itself if it is one, else from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added and all(c in byte_of for c in token)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoder, text: str) -> list[int]:
    """The ids of a text. A very long run of blanks, too much for the split pattern, is cut as the pattern would.

    Such a run is one piece, but for its last character if a word follows.
    """
    ids: list[int] = []
    at = 0
    for run in re.finditer(f"{SPACES}{{{LONG_RUN},}}", text):
        ends = run.end() == len(text) or any(text.startswith(token, run.end()) for token in encoder.special_tokens_set)
        stop = run.end() if ends else run.end() - 1
        ids += encoder.encode(text[at:run.start()], allowed_special="all")
        ids += encoder._encode_single_piece(text[run.start():stop])
        at = stop
    return ids + encoder.encode(text[at:], allowed_special="all")


def plan_group(lengths: list[int], length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Places documents of these lengths: (document, start, length, sequence, offset) for each piece."""
    whole = [(d, start) for d, n in enumerate(lengths) for start in range(0, n - length + 1, length)]
    placed = [(d, start, length, i, 0) for i, (d, start) in enumerate(whole)]
    rest = sorted(((n % length, d) for d, n in enumerate(lengths) if n % length), key=lambda x: (-x[0], x[1]))
    total = sum(n for n, _ in rest)
    first, count = len(whole), total // length
    used, cost, homeless = [0] * count, [0.0] * count, []
    cheapest = [(0.0, i) for i in range(count)]
    for n, d in rest:
        too_full = []
        while cheapest and used[cheapest[0][1]] + n > length:
            too_full.append(heapq.heappop(cheapest))
        if cheapest:
            i = heapq.heappop(cheapest)[1]
            placed.append((d, lengths[d] - n, n, first + i, used[i]))
            used[i] += n
            cost[i] += n + QUADRATIC * n * n
            heapq.heappush(cheapest, (cost[i], i))
        else:
            homeless.append((n, d))
        for x in too_full:
            heapq.heappush(cheapest, x)

    # The room left, cheapest sequences first, then new ones that a power of two fills exactly.
    rooms = [(i, used[i], length - used[i]) for _, i in sorted(cheapest) if used[i] < length]
    powers = [1 << bit for bit in reversed(range(length.bit_length())) if total % length >> bit & 1]
    rooms = iter(rooms + [(count + j, 0, power) for j, power in enumerate(powers)])
    i = at = room = 0
    for n, d in homeless:
        while n:
            if not room:
                i, at, room = next(rooms)
            take = min(n, room)
            placed.append((d, lengths[d] - n, take, first + i, at))
            n, at, room = n - take, at + take, room - take
    return placed


def _pack(vocabulary: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        number = TaskContext.get().partitionId() << 40
        names: list = []
        texts: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            nonlocal number
            pieces = plan_group([len(x) for x in texts])
            columns = list(zip(*pieces))
            batch = pa.record_batch({
                "doc_id": pa.array([names[d] for d in columns[0]], pa.int64()),
                "start": pa.array(columns[1], pa.int64()),
                "length": pa.array(columns[2], pa.int64()),
                "ids": pa.array([texts[d][s:s + n].tobytes() for d, s, n, _, _ in pieces], pa.binary()),
                "doc_tokens": pa.array([len(texts[d]) for d in columns[0]], pa.int64()),
                "sequence_id": pa.array([number + i for i in columns[3]], pa.int64()),
                "offset": pa.array(columns[4], pa.int64()),
            })
            number += max(columns[3]) + 1
            names.clear()
            texts.clear()
            return batch

        held = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                texts.append(np.array([*token_ids(encoder, text.as_py() or ""), END], "<u4"))
                held += len(texts[-1])
                if held >= GROUP_TOKENS:
                    yield packed()
                    held = 0
        if texts:
            yield packed()

    return pack


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Training sequences of at most 1024 tokens from all ``documents`` (doc_id, text).

    One row for each piece of a document: doc_id, start and length in the document's tokens, its
    token ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, and offset in that
    sequence. ``vocabulary`` is a byte-level BPE file, by default the one in the folder that
    TOKENIZER_DIR names. Each document ends with id 0, so a null or empty text is that id alone.
    Rows that share a doc_id are packed as documents of their own. An empty table gives an
    empty result.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", "text").mapInArrow(_pack(vocabulary), schema)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
