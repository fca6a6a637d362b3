"""Encoding text into SentencePiece ids and back.

An Aho-Corasick automaton holds all pieces.  One pass over a text reports, for each position, every piece that ends there
(its output links); each report relaxes the best score at that position, and the best path
is read off backwards.  This is the unigram rule: the segmentation with the highest sum of piece scores.

No piece goes on across a space that follows another character, so texts are cut there and each distinct stretch is segmented once.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.spancodes import SpanCodes, gathered
from kickstat.llm.textblocks import Spans, blocks, text_bytes, with_column

SPACE = "▁"


class Pieces:
    """The vocabulary of a SentencePiece model (its file's bytes) with byte fallback."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.automaton, scores = ahocorasick.Automaton(), []
        self.bytes_, text = {}, []
        for i in range(len(library)):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes_[int(piece[1:-1], 16)] = i
                text.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                text.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError("a piece continues across a space")
                scores.append(library.get_score(i))
                self.automaton.add_word(piece, (len(piece), i, scores[-1]))
                text.append(piece.replace(SPACE, " ").encode())
        if len(self.bytes_) < 256:
            raise ValueError("the model has no byte pieces")
        self.automaton.make_automaton()
        self.unknown = min(scores) - 10  # what a character without a piece costs
        self.joined = np.frombuffer(b"".join(text), np.uint8)
        self.size = np.array([len(t) for t in text])
        self.begin = np.cumsum(self.size) - self.size

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of a text whose spaces are SPACE; ties go to the longer last piece."""
        n = len(text)
        best, sizes, pieces = array("d", [0.0]), array("i", [0]), array("i", [-1])
        matches = self.automaton.iter(text)
        match = next(matches, None)
        for i in range(1, n + 1):
            top, last, which, alone = float("-inf"), 1, -1, False
            while match and match[0] < i:  # the pieces that end here, longest first
                size, piece, score = match[1]
                alone = alone or size == 1
                if best[i - size] + score > top:
                    top, last, which = best[i - size] + score, size, piece
                match = next(matches, None)
            if not alone and best[i - 1] + self.unknown > top:
                top, last, which = best[i - 1] + self.unknown, 1, -1
            best.append(top)
            sizes.append(last)
            pieces.append(which)
        out, at = [], n
        while at:
            size, piece = sizes[at], pieces[at]
            out += [piece] if piece >= 0 else [self.bytes_[b] for b in reversed(text[at - 1].encode())]
            at -= size
        return out[::-1]

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [self.segment(t.replace(" ", SPACE)) for t in texts]


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[Pieces, SpanCodes]:
    pieces = Pieces(model)
    return pieces, SpanCodes(pieces.encode_batch)


def _stretches(data: np.ndarray, starts: np.ndarray) -> Spans:
    """Texts with a space put before each one that is not empty, cut before each space that follows another character."""
    full = np.diff(starts) > 0
    data = np.insert(data, starts[:-1][full], 0x20)
    starts = starts + np.concatenate([[0], np.cumsum(full)])
    cut = data == 0x20
    cut[1:] &= data[:-1] != 0x20
    cut[starts[:-1][full]] = True
    begin = np.flatnonzero(cut)
    return Spans(data, starts, begin, np.append(begin[1:], len(data))[: len(begin)])


def _encode(model: bytes, column: pa.Array) -> pa.Array:
    (_, codes), (data, starts) = _loaded(model), text_bytes(column)
    parts, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for a, b in blocks(starts):
        spans = _stretches(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        ids, size = codes(spans)
        parts.append(ids)
        sizes.append(np.diff(np.concatenate([[0], np.cumsum(size)])[spans.first]))
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(parts).astype(np.int32))


def _decode(model: bytes, column: pa.Array) -> pa.Array:
    pieces, _ = _loaded(model)
    ids, cuts = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    out = []
    for a, b in blocks(cuts):
        own = ids[cuts[a] : cuts[b]]
        whole = pieces.joined[gathered(pieces.begin[own], pieces.size[own])].tobytes()
        ends = np.concatenate([[0], np.cumsum(pieces.size[own])])[cuts[a : b + 1] - cuts[a]].tolist()
        out += [whole[x + 1 : y].decode("utf-8", "replace") for x, y in zip(ends[:-1], ends[1:])]
    return pa.array(out, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False)) if len(out) else pa.array([], pa.string())


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to ``docs``, replacing a column of that name.

    ``model`` is the content of a SentencePiece model file that leaves text as it is (identity normalizer), puts a space before it and
    has byte pieces.  Null and empty texts get an empty array.  All rows and other columns are kept.  A text without spaces takes about 16 bytes a character.
    """
    return with_column(docs, text, "token_ids", "array<int>", lambda column: _encode(model, column))


def decode_pieces(encoded: DataFrame, model: bytes, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (the text that ``token_ids`` stand for) to ``encoded``; null ids give null, no ids an empty text."""
    return with_column(encoded, token_ids, "decoded", "string", lambda column: _decode(model, column))


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text", added: str = "pieces") -> DataFrame:
    """Add the struct ``added``: ``token_ids`` as ``encode_pieces`` gives them, and ``decoded``, what they stand for; both in one pass."""

    def change(column: pa.Array) -> pa.Array:
        ids = _encode(model, column)
        return pa.StructArray.from_arrays([ids, _decode(model, ids)], ["token_ids", "decoded"])

    return with_column(docs, text, added, "struct<token_ids: array<int>, decoded: string>", change)


def default_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SentencePiece ids, their number, and whether decoding them gives the text again."""
    model = default_model()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_and_decode(docs, model).select("doc_id", "text", "pieces.*")
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", (F.col("decoded") == F.col("text")).alias("restored"))
