"""Quality rules: statistics of single documents, and lines that too many documents of a host share.

Lines that stand in a large share of a host's documents are boilerplate.  They are counted over all documents,
and a document that consists mostly of them is rejected.  Documents of a host with the same text count as one,
so copies alone do not make a text's lines boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from shoplake.llm.batches import raw_texts, slices, with_own_columns


@dataclass(frozen=True)
class Limits:
    """When a document is rejected, and when a line is boilerplate."""

    min_words: int = 50
    most_repeated: float = 0.5  # share of words in three-word runs that occur again in the text
    line_share: float = 0.1  # share of a host's documents that may hold a line
    line_documents: int = 20  # lines in fewer documents are never boilerplate
    most_boilerplate: float = 0.7  # share of a document's words in boilerplate lines


STATISTICS = {
    "n_words": "words between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word runs that stand in the text twice or more",
    "n_boilerplate": "words in lines that too many documents of the host share",
}
ADDED = [*STATISTICS, "base_failed", "kept", "boilerplate"]
# Up to so many boilerplate lines (8 bytes each) go to every executor; more are joined by host.
BROADCAST_LINES = 1_000_000
SYMBOLS, BLANKS = b"#*$%&|<>", b" \t\n\v\f\r"


def line_key(line: bytes) -> int | None:
    """Hash of the line in lower case with single blanks; none if it holds no word."""
    words = line.lower().split()
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63) if words else None


def repeated_words(words: list[bytes]) -> int:
    """Words that a three-word run covers which occurs at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, at, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = times[at] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_statistics(text: bytes, boilerplate: set[int]) -> tuple[int, ...]:
    """The values of STATISTICS, in their order."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    shared = sum(len(line.split()) for line in lines if line_key(line) in boilerplate) if boilerplate else 0
    return (
        len(words),
        len(text.decode()) - sum(text.count(bytes([b])) for b in BLANKS),
        sum(text.count(bytes([b])) for b in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        shared,
    )


def _document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host, hash of the whole text and distinct line hashes of each document."""
    for batch in batches:
        for part in slices(batch):
            keys, wholes = [], []
            for text in raw_texts(part):
                keys.append(list({key for line in text.split(b"\n") if (key := line_key(line)) is not None}))
                wholes.append(xxhash.xxh3_64_intdigest(text) - (1 << 63))
            columns = [part.column("host"), pa.array(wholes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "whole", "lines"])


def boilerplate_lines(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Per host, the hashes of its boilerplate lines: few, as each stands in a fixed share of the host's documents."""
    rows = documents.select(F.coalesce("source", F.lit("")).alias("host"), "text").mapInArrow(
        _document_lines, "host string, whole long, lines array<long>"
    )
    # NULL as a line counts the different texts themselves
    distinct = rows.select("host", "whole", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line")).distinct()
    counts = distinct.groupBy("host", "line").count()
    hosts = counts.where("line IS NULL").select("host", F.col("count").alias("documents"))
    frequent = counts.where(F.col("line").isNotNull() & (F.col("count") >= limits.line_documents)).join(hosts, "host")
    return frequent.where(F.col("count") > limits.line_share * F.col("documents")).groupBy("host").agg(F.collect_set("line").alias("boilerplate"))


def _measure(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                known = [set(lines or ()) for lines in part.column("boilerplate").to_pylist()]
                texts = raw_texts(part)
                rows = [text_statistics(text, lines) for text, lines in zip(texts, known, strict=True)]
                at = part.schema.get_field_index("text")
                if with_text:
                    cut = [
                        b"\n".join(line for line in text.split(b"\n") if line_key(line) not in lines) if row[-1] else text
                        for text, lines, row in zip(texts, known, rows, strict=True)
                    ]
                    part = part.set_column(at, part.schema.field(at), pa.array(cut, pa.binary()).cast(part.schema.field(at).type))
                else:
                    part = part.remove_column(at)
                columns = [pa.array(values, pa.int64()) for values in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + columns, [*part.schema.names[:-1], *STATISTICS])

    return run


def apply_quality_rules(documents: DataFrame, limits: Limits = Limits(), with_text: bool = True) -> DataFrame:
    """The documents with their STATISTICS, base_failed and kept, and without boilerplate lines; one row per row.

    The host is the column ``source``; documents without one form a host of their own.
    base_failed holds for documents with too few words or too much repetition; kept
    is false for those and for documents that consist mostly of boilerplate.  The
    statistics are those of the text as given; a NULL text counts as empty.  Columns of the
    added names are replaced.  ``with_text`` = False leaves the text out.
    """
    own = documents.drop(*ADDED)
    lines = boilerplate_lines(documents, limits).withColumnRenamed("host", "_quality_host").checkpoint()
    if (lines.agg(F.sum(F.size("boilerplate"))).first()[0] or 0) <= BROADCAST_LINES:
        lines = F.broadcast(lines)
    joined = own.join(lines, F.coalesce(own["source"], F.lit("")) == lines["_quality_host"], "left").drop("_quality_host")
    schema = StructType([f for f in own.schema if with_text or f.name != "text"])
    for name in STATISTICS:
        schema = schema.add(name, "long")
    words = F.col("n_words")
    failed = (words < limits.min_words) | (F.col("n_repeat_words") > limits.most_repeated * words)
    depleted = F.col("n_boilerplate") > limits.most_boilerplate * words
    measured = joined.mapInArrow(_measure(with_text), schema)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)


def keep_good_documents(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass the rules, with their own columns; boilerplate lines are cut from the text."""
    return with_own_columns(documents, ADDED, lambda own: apply_quality_rules(own, limits).where("kept"))


def apply_quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return apply_quality_rules(documents, with_text=False).drop("source")
