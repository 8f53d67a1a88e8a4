"""Secret scan that links the parts of multipart credentials.

Some strings are secrets by their form alone and are always reported. Others are
weak: a named identifier, a long mixed string or an address means little alone.
An interval join links each weak part to complementary parts nearby in the same
text, and only linked parts are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.llm.staging import stage
from shift_analytics.llm.textbytes import chunks, word_bounds

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "credential", "endpoint")
#: Which part of a credential each kind is, and the parts that a weak kind needs nearby.
ROLE = {"assign": "secret", "access": "id", "hex": "secret", "identifier": "id", "credential": "secret", "endpoint": "endpoint"}
NEEDS = {"identifier": ("secret",), "credential": ("id",), "endpoint": ("id", "secret")}
#: Parts belong together when at most so many characters lie between them.
SCOPE_CHARS = 300

_ASSIGN = re.compile(
    rb"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_IDENTIFIER = re.compile(
    rb"(?i:access_?key_?id|client_?id|account_?id|user_?name)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@+/_.-]{6,}"
)
_IDENTIFIER_NAMES = (b"keyid", b"key_id", b"clientid", b"client_id", b"accountid", b"account_id", b"username", b"user_name")
_ENDPOINT = re.compile(rb"(?:https?|s3|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]+(?::\d+)?")

_HEX = np.zeros(256, bool)
_HEX[0x30:0x3A] = _HEX[0x61:0x67] = True
_MIXED = np.zeros(256, bool)
_MIXED[0x30:0x3A] = _MIXED[0x41:0x5B] = _MIXED[0x61:0x7B] = _MIXED[[0x2B, 0x2F]] = True
_DIGIT, _LOWER, _UPPER = re.compile(rb"[0-9]"), re.compile(rb"[a-z]"), re.compile(rb"[A-Z]")

_PART = pa.struct([("start", pa.int64()), ("order", pa.int32()), ("end", pa.int64())])
_SCAN_TYPE = "parts array<struct<start: long, order: int, end: long>>"


def find_parts(raw: bytes, hex_runs: list[tuple[int, int]], mixed_runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Strong and weak parts of one text as (start, kind's order, end), in bytes.

    Weak parts that overlap a part found before them are left out.
    """
    found = [(s, 2, e) for s, e in hex_runs]
    low = raw.lower()
    if any(name in low for name in _ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(raw) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(raw) if len(m[0]) >= 20]
    weak: list[tuple[int, int, int]] = []
    if any(name in low for name in _IDENTIFIER_NAMES):
        weak += [(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(raw)]
    if b"://" in raw:
        weak += [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(raw)]
    weak += [(s, 4, e) for s, e in mixed_runs if all(p.search(raw, s, e) for p in (_DIGIT, _LOWER, _UPPER))]
    if weak:
        taken = bytearray(len(raw))
        for start, _, end in found:
            taken[start:end] = b"\1" * (end - start)
        for start, order, end in weak:
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                found.append((start, order, end))
    return sorted(found)


def _long_runs(data: np.ndarray, is_part: np.ndarray, least: int, offsets: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """By text: runs of such bytes, at least so long, relative to the text's start."""
    starts, ends = word_bounds(data, is_part)
    long = ends - starts >= least
    runs: dict[int, list[tuple[int, int]]] = {}
    for s, e in zip(starts[long].tolist(), ends[long].tolist()):
        text = int(np.searchsorted(offsets, s, "right")) - 1
        runs.setdefault(text, []).append((s - int(offsets[text]), e - int(offsets[text])))
    return runs


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for lo, hi, data, offsets in chunks(batch.column(1)):
            hexes = _long_runs(data, _HEX, 24, offsets)
            mixed = _long_runs(data, _MIXED, 32, offsets)
            everything = data.tobytes()
            for i in range(hi - lo):
                raw = everything[offsets[i] : offsets[i + 1] - 1]
                parts = find_parts(raw, hexes.get(i, []), mixed.get(i, []))
                if parts and not raw.isascii():
                    firsts = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)  # where code points begin
                    at = np.searchsorted(firsts, [(s, e) for s, _, e in parts]).tolist()
                    parts = [(s, order, e) for (s, e), (_, order, _) in zip(at, parts)]
                rows.append([{"start": s, "order": order, "end": e} for s, order, e in parts])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(_PART))], ["doc_id", "parts"])


def _matches(wanted: list[str]) -> Column:
    kinds = F.array(*(F.lit(k) for k in wanted))
    return F.array_contains(kinds, F.element_at(F.array(*map(F.lit, KINDS)), F.col("order") + 1))


def find_secrets(documents: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Per document: ``doc_id`` and ``spans`` (kind, start, end; in code points, end exclusive).

    Null and empty texts have no spans. Every row is scanned for itself, so rows
    that repeat, even under one ``doc_id``, get their own result.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = stage(
        documents.select("doc_id", "text")
        .mapInArrow(_scan_batches, f"doc_id {id_type}, {_SCAN_TYPE}")
        .withColumn("row", F.monotonically_increasing_id()),
        "secret-parts",
    )
    is_weak = lambda part: part["order"] >= KINDS.index("identifier")
    parts = (
        scanned.where(F.exists("parts", is_weak) & (F.size("parts") > 1))
        .select("row", F.explode("parts").alias("part"))
        .select("row", "part.*")
    )
    role = F.element_at(F.array(*(F.lit(ROLE[k]) for k in KINDS)), F.col("order") + 1)
    cells = lambda before, after: F.explode(
        F.sequence(F.floor((F.col("start") - before) / scope_chars), F.floor((F.col("end") + after) / scope_chars))
    )
    # Extents of each role in each cell of a text: enough to tell whether any part lies in reach.
    extents = (
        parts.select("row", role.alias("role"), "start", "end", cells(0, 0).alias("cell"))
        .groupBy("row", "cell", "role")
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    weak = parts.where(_matches(list(NEEDS))).select("*", cells(scope_chars, scope_chars).alias("cell"))
    in_reach = (F.col("first") <= F.col("end") + scope_chars) & (F.col("last") >= F.col("start") - scope_chars)
    needed = F.create_map(*(x for k, roles in NEEDS.items() for x in (F.lit(KINDS.index(k)), F.array(*map(F.lit, roles)))))
    linked = (
        weak.join(extents, ["row", "cell"])
        .where(in_reach)
        .groupBy("row", "start", "order", "end")
        .agg(F.collect_set("role").alias("roles"))
        .where(F.size(F.array_except(needed[F.col("order")], "roles")) == 0)
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "order", "end")).alias("linked"))
    )
    kind = lambda part: F.element_at(F.array(*map(F.lit, KINDS)), part["order"] + 1)
    strong = F.filter("parts", lambda part: ~is_weak(part))
    return scanned.join(linked, "row", "left").select(
        "doc_id",
        F.transform(
            F.array_sort(F.concat(strong, F.coalesce("linked", F.array().cast("array<struct<start: long, order: int, end: long>>")))),
            lambda part: F.struct(kind(part).alias("kind"), part["start"].alias("start"), part["end"].alias("end")),
        ).alias("spans"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document; positions only, never the secrets."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
