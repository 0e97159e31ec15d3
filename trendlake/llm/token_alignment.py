"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. A group is a shortest stretch that begins and
ends at a token border of both, so its tokens stand for the same piece of text; it may hold
one token of each, or several. Groups are found by pointer jumping: every token points to
the token of the other sequence that overlaps it and reaches farthest right, and doubling
all pointers at once leads each to the last token of its group.

Tokens of the two sequences that end together are linked. The bytes of one are then the end
of the other's, so the number of different linked pairs is bounded by the vocabularies
(at most the total length of all tokens), however large the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm import text as tx
from trendlake.llm.tables import stored

#: Text handed to the tokenizers at once, in bytes; they need many times that in memory.
BLOCK_BYTES = 1 << 18
ALIGNED = "first array<int>, second array<int>, first_ends array<boolean>, second_ends array<boolean>"
#: How byte-level tokenizers cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Settings of a tokenizer file that cuts texts by PATTERN and changes nothing else.
PLAIN_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


@cache
def byte_level(path: str):
    """Encoder of a byte-level tokenizer file, and the bytes of each of its tokens.

    Where tokens are numbered in the order of their merges, as is usual, a faster library reads the same vocabulary.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    model, letters = held["model"], _byte_letters()
    special = {token["content"]: token["id"] for token in held["added_tokens"]}
    vocabulary = model["vocab"] | special
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        pieces[number] = token.encode() if token in special else bytes(letters[c] for c in token)
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    plain = held["normalizer"] is None and held["pre_tokenizer"] == PLAIN_BYTES
    if plain and all(a < b for a, b in zip(merged, merged[1:])):
        from tiktoken import Encoding

        ranks = {pieces[number]: number for token, number in vocabulary.items() if token not in special}
        encoding = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(text) for text in texts], pieces
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda texts: [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)], pieces


@cache
def sentence_pieces(path: str):
    """Encoder of a sentence-piece model, which puts a space before the text itself, and the bytes of its pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return lambda texts: model.encode(texts, num_threads=1), pieces


def grouped(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each token, from the byte offsets at which the tokens of both sequences end."""
    count = len(first_ends)
    # The overlapping token that reaches farthest is the first that ends at this token's end or later.
    over = np.searchsorted(second_ends, first_ends)
    alone = second_ends[over] == first_ends
    after = np.concatenate([np.where(alone, np.arange(count), count + over), np.searchsorted(first_ends, second_ends)])
    while True:
        farther = after[after]
        if np.array_equal(farther, after):
            break
        after = farther
    number = np.cumsum(alone) - 1
    return number[after[:count]], number[after[count:]]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _flat(tokens: list, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' tokens end to end, the bytes at which they end, and each text's number of tokens."""
    sizes = np.array([len(ids) for ids in tokens], dtype=np.int64)
    ids = np.concatenate([np.asarray(found, dtype=np.int64) for found in tokens])
    return ids, np.cumsum(pieces[ids]), sizes


def _aligned(batches: Iterator[pa.RecordBatch], first_path: str, second_path: str) -> Iterator[pa.RecordBatch]:
    (encode_a, bytes_a), (encode_b, bytes_b) = byte_level(first_path), sentence_pieces(second_path)
    lengths_a, lengths_b = (np.array([len(piece) for piece in pieces]) for pieces in (bytes_a, bytes_b))
    for batch in batches:
        for begin, end in tx.parts(batch["text"], BLOCK_BYTES):
            part = batch.slice(begin, end - begin)
            texts = [text or "" for text in part["text"].to_pylist()]
            spaced = [f" {text}" if text else "" for text in texts]
            a, b = encode_a(spaced), encode_b(texts)
            for i, text in enumerate(spaced):
                whole = text.encode()
                if b"".join([bytes_a[t] for t in a[i]]) != whole or b"".join([bytes_b[t] for t in b[i]]) != whole:
                    a[i], b[i] = [], []
            (a_ids, a_ends, a_sizes), (b_ids, b_ends, b_sizes) = _flat(a, lengths_a), _flat(b, lengths_b)
            # Both sequences end with the text, so no group reaches into the next one.
            marks = [np.diff(group, append=-1) != 0 for group in grouped(a_ends, b_ends)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], _lists(a_ids.astype(np.int32), a_sizes), _lists(b_ids.astype(np.int32), b_sizes),
                 _lists(marks[0], a_sizes), _lists(marks[1], b_sizes)],
                [*part.schema.names[:-1], "first", "second", "first_ends", "second_ends"])


def aligned(docs: DataFrame, first_path: str, second_path: str, key: str = "doc_id") -> DataFrame:
    """Tokens of every text by a byte-level tokenizer file and a sentence-piece model, in groups of the same bytes.

    ``first`` and ``second`` are the token ids; ``first_ends`` and ``second_ends`` say of each whether its group
    ends with it. Special tokens' names inside texts are plain text.

    Both tokenizers read the text after one space. A text that is null or empty, or that a tokenizer
    does not give back byte for byte, has no tokens. Repeated rows each get a row; an empty table gives none.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(partial(_aligned, first_path=first_path, second_path=second_path),
                                               f"`{key}` {kind}, {ALIGNED}")


@cache
def linkable(first_path: str, second_path: str) -> np.ndarray:
    """All pairs of tokens that can end together, in order, as one number each: the second token above, the first below."""
    sides = [pieces for _, pieces in (byte_level(first_path), sentence_pieces(second_path))]
    numbers: list[dict[bytes, list[int]]] = [{}, {}]
    for pieces, held in zip(sides, numbers):
        for number, piece in enumerate(pieces):
            held.setdefault(piece, []).append(number)
    pairs = {second << 32 | first for first, piece in enumerate(sides[0]) for k in range(len(piece)) for second in numbers[1].get(piece[k:], ())}
    pairs |= {second << 32 | first for second, piece in enumerate(sides[1]) for k in range(len(piece)) for first in numbers[0].get(piece[k:], ())}
    return np.array(sorted(pairs), dtype=np.int64)


def _last(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """The last token of every group, all texts end to end."""
    return batch[name].flatten().filter(batch[f"{name}_ends"].flatten()).to_numpy().astype(np.int64)


def _joined(batch: pa.RecordBatch, name: str) -> pa.Array:
    """Each group's token ids as text, with commas."""
    ends = np.flatnonzero(batch[f"{name}_ends"].flatten()) + 1
    bounds = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(bounds, batch[name].flatten().cast(pa.string())), ",")


def _digested(batches: Iterator[pa.RecordBatch], first_path: str, second_path: str) -> Iterator[pa.RecordBatch]:
    """Each text's numbers, the digest of its groups, and its links by their place in ``linkable``."""
    pairs = linkable(first_path, second_path)
    for part in _aligned(batches, first_path, second_path):
        tokens = np.concatenate([[0], np.cumsum(pc.list_value_length(part["first"]))])
        bounds = np.concatenate([[0], np.cumsum(part["first_ends"].flatten())])[tokens]
        texts = pc.binary_join_element_wise(_joined(part, "first"), _joined(part, "second"), "|")
        spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), texts), ";").to_pylist()
        links = np.searchsorted(pairs, (_last(part, "second") << 32) + _last(part, "first")).astype(np.int32)
        numbers = [pc.list_value_length(part["first"]), pc.list_value_length(part["second"]), np.diff(bounds)]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), *[pa.array(n).cast(pa.int64()) for n in numbers],
             pa.array([sha256(text.encode()).hexdigest() if text else "" for text in spelled]), _lists(links, np.diff(bounds))],
            [part.schema.names[0], "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def _counted(batches: Iterator[pa.RecordBatch], pairs: int) -> Iterator[pa.RecordBatch]:
    """How many links of the partition hold each pair."""
    counts = np.zeros(pairs, dtype=np.int64)
    for batch in batches:
        counts += np.bincount(batch["links"].flatten(), minlength=pairs)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], ["pair", "held"])


def _rated(batches: Iterator[pa.RecordBatch], counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text's row with its links replaced by how common they are."""
    for batch in batches:
        links = batch["links"].flatten().to_numpy()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["links"]))])
        sums = [np.concatenate([[0], np.cumsum(rate[links], dtype=np.int64)])[bounds] for rate in (best, counts)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(np.diff(total)) for total in sums]],
                                         [*batch.schema.names[:-1], "n_best", "count_sum"])


def summary(docs: DataFrame, first_path: str, second_path: str, key: str = "doc_id") -> DataFrame:
    """One row per text: its tokens, groups and links, how common its links are, and a digest of its groups.

    ``n_best`` counts the links whose pair is the second token's most frequent in the corpus, ties
    included; ``count_sum`` adds up how often the corpus holds the pairs of its links. The digest
    is of ``a1,a2|b1;a3|b2,b3``: groups in order, each with the ids of both sides; it is empty without tokens.
    Texts without tokens, repeated rows and empty tables are as in ``aligned``.
    """
    kind = docs.schema[key].dataType.simpleString()
    row = f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"
    # Tokenizing costs far more than reading its result back, which is needed twice.
    held = stored(docs.select(key, "text").mapInArrow(partial(_digested, first_path=first_path, second_path=second_path),
                                                      f"{row}, links array<int>"), "token-links")
    pairs = linkable(first_path, second_path)
    found = (held.select("links").mapInArrow(partial(_counted, pairs=len(pairs)), "pair int, held long")
             .groupBy("pair").agg(F.sum("held").alias("held")).toArrow())
    counts = np.zeros(len(pairs), dtype=np.int64)
    counts[found["pair"].to_numpy()] = found["held"].to_numpy()
    highest = np.zeros(int((pairs >> 32).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, pairs >> 32, counts)
    rated = held.mapInArrow(partial(_rated, counts=counts, best=counts == highest[pairs >> 32]), f"{row}, n_best long, count_sum long")
    return rated.select(key, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
