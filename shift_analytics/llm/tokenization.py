"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each partition.

Texts are split by the vocabulary's pattern, and a Python worker encodes each word
once for as long as it remembers it. A piece that is itself in the vocabulary is one
token. Any other piece starts as one token per byte; its neighbouring tokens, as rows
with their position, join the merge table, and the leftmost pair of minimum rank is
contracted, again and again until no pair merges. An ordered aggregation over the
resulting tokens decodes the piece. A text's tokens and bytes are those of its pieces
in order.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Contractions; letters, digits or other signs with one leading space; white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Words whose tokens a Python worker remembers; beyond that, those not seen again go.
REMEMBERED_WORDS = 500_000
#: Pieces that one recursive query encodes, and characters of text looked up at once.
QUERY_PIECES = 50_000
SLICE_CHARS = 4_000_000

CONTRACT_AND_DECODE = """
WITH RECURSIVE merging(piece, tokens, live) AS (
    SELECT piece, tokens, true FROM pieces
  UNION ALL
    SELECT m.piece,
           CASE WHEN best IS NULL THEN tokens
                ELSE tokens[:best % 4294967296 - 1] || [(best // 4294967296)::INT]
                     || tokens[best % 4294967296 + 2:] END,
           best IS NOT NULL
    FROM merging m
    LEFT JOIN (
        SELECT piece, min(merged * 4294967296 + pos) AS best
        FROM (
            SELECT piece, unnest(tokens[:-2]) AS a, unnest(tokens[2:]) AS b,
                   generate_subscripts(tokens[2:], 1) AS pos
            FROM merging WHERE live
        )
        JOIN merges ON pair = a::BIGINT * 4294967296 + b
        GROUP BY piece
    ) found ON found.piece = m.piece
    WHERE live
), encoded AS (
    SELECT piece, tokens FROM merging WHERE NOT live
), decoded AS (
    SELECT piece, string_agg(hex, '' ORDER BY pos) AS hex
    FROM (SELECT piece, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM encoded)
    JOIN vocabulary USING (token)
    GROUP BY piece
)
SELECT piece, tokens, unhex(hex) AS bytes FROM encoded JOIN decoded USING (piece) ORDER BY piece
"""

_SPLIT = regex.compile(SPLIT_PATTERN)
#: A space before more white space or the end: there, a text can't be cut at each space.
_WIDE_GAP = re.compile(r" (?:\s|\Z)")


class PieceEncoder:
    """Encodes pieces by the ranks of a vocabulary, in an in-memory DuckDB database."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
        ranks = self.ranks
        merges = [
            ((ranks[token[:i]] << 32) + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        merge_rows = pa.table({"pair": [m[0] for m in merges], "merged": [m[1] for m in merges]})
        tokens = pa.table({"token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]})
        for name, rows in (("merges", merge_rows), ("vocabulary", tokens)):
            self.db.register("given", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        #: The bytes of each token, for pieces that are one token: nothing is left to put in order.
        self.of_token = dict(self.db.sql("SELECT token, unhex(hex) FROM vocabulary").fetchall())
        self.words: dict[str, tuple[bytes, bytes]] = {}
        self.earlier: dict[str, tuple[bytes, bytes]] = {}

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Tokens (as packed 32-bit integers) and decoded bytes of each piece, in order."""
        for lo in range(0, len(pieces), QUERY_PIECES):
            block = pieces[lo : lo + QUERY_PIECES]
            offsets = np.zeros(len(block) + 1, np.int32)
            np.cumsum([len(p) for p in block], out=offsets[1:])
            start = self.of_byte[np.frombuffer(b"".join(block), np.uint8)]
            rows = pa.table(
                {
                    "piece": np.arange(len(block), dtype=np.int32),
                    "tokens": pa.ListArray.from_arrays(pa.array(offsets), pa.array(start)),
                }
            )
            self.db.register("pieces", rows)
            found = self.db.sql(CONTRACT_AND_DECODE).to_arrow_table()
            self.db.unregister("pieces")
            tokens = found.column("tokens").combine_chunks()
            flat, ends = tokens.flatten().to_numpy().astype(np.int32).tobytes(), np.cumsum(tokens.value_lengths())
            at = 0
            for end, decoded in zip((ends * 4).tolist(), found.column("bytes").to_pylist()):
                yield flat[at:end], decoded
                at = end

    def learn(self, words: Iterable[str]) -> None:
        """Remember the tokens and decoded bytes of each word."""
        split = {word: [p.encode() for p in _SPLIT.findall(word)] for word in words}
        known = {p: self.ranks[p] for ps in split.values() for p in ps if p in self.ranks}
        new = list({p for ps in split.values() for p in ps if p not in known})
        encoded = {p: (np.int32(i).tobytes(), self.of_token[i]) for p, i in known.items()} | dict(zip(new, self.encode_pieces(new)))
        for word, pieces in split.items():
            parts = [encoded[p] for p in pieces]
            self.words[word] = parts[0] if len(parts) == 1 else tuple(b"".join(x) for x in zip(*parts))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Tokens (packed 32-bit integers) and decoded bytes of each text."""
        texts = [_words(text) for text in texts]
        new = set().union(*texts) - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.earlier, self.words = self.words, {}
            new = set().union(*texts)
        known = new & self.earlier.keys()
        self.words.update((word, self.earlier[word]) for word in known)
        self.learn(new - known)
        found = self.words.__getitem__
        return [tuple(map(b"".join, zip(*map(found, words)))) if words else (b"", b"") for words in texts]


@functools.lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs, with the words it has learnt."""
    return PieceEncoder(rank_lines)


def _words(text: str) -> list[str]:
    """``text`` cut before each space that a non-space follows; no piece reaches across such a cut."""
    if not text:
        return []
    if _WIDE_GAP.search(text):
        return [word for word in re.split(r"(?= \S)", text) if word]
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)] if first else list(map(" ".__add__, rest))


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file's bytes; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenize(documents: DataFrame, rank_lines: bytes) -> DataFrame:
    """``documents`` with ``token_ids`` in place of ``text``, and ``decoded``, the bytes they stand for.

    Null and empty texts have no tokens. Strings of special tokens are ordinary
    text. Rows map one to one, whatever repeats; other columns pass through.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(rank_lines)
    documents = documents.drop("token_ids", "decoded")
    at = documents.columns.index("text")
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    schema = T.StructType([*(f for f in documents.schema if f.name != "text"), *added])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            lo = 0
            lengths = np.cumsum([0, *(len(t or "") for t in batch.column(at).to_pylist())])
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(lengths, lengths[lo] + SLICE_CHARS, "right")) - 1)
                part = batch.slice(lo, hi - lo)
                encoded = encoder.encode([t or "" for t in part.column(at).to_pylist()])
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in encoded)]).astype(np.int32)
                flat = np.frombuffer(b"".join(ids for ids, _ in encoded), np.int32)
                kept = [c for i, c in enumerate(part.columns) if i != at]
                yield pa.RecordBatch.from_arrays(
                    [
                        *kept,
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                        pa.array([d for _, d in encoded], pa.binary()),
                    ],
                    schema.names,
                )
                lo = hi
        encoder.earlier = {}  # an idle worker holds less

    return documents.mapInArrow(encode_batches, schema)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return tokenize(documents, read_ranks()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
