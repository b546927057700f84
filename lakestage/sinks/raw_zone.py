"""Store landed files in the raw zone with their names and contents unchanged.

Storing a file is its only sequential step and uses streaming I/O. It also records split offsets
at record boundaries, so that downstream steps can read the file in parallel.
"""

import codecs
import hashlib
import io
import shutil
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, arrays_zip, col, posexplode, size
from pyspark.sql.types import StructField, StructType

from lakestage.feeds import FEEDS, TEMPERATURES
from lakestage.functions.text import sanitize_file_name
from lakestage.operators.tasks import Record, map_files
from lakestage.schemas import ROUTED_FILES, STRING
from lakestage.sources.cuts import CsvBoundaryScanner, iter_line_split_offsets
from lakestage.storage import Folder

PIECE_BYTES_SETTING = "spark.lakestage.pieceBytes"
_DEFAULT_PIECE_BYTES = 8 << 20
_READ_BYTES = 1 << 20


def _decodes(decoder: codecs.IncrementalDecoder, chunk: bytes) -> bool:
    try:
        decoder.decode(chunk, final=not chunk)
    except UnicodeDecodeError:
        return False
    return True


def describe_file(stream: BinaryIO, is_csv: bool, piece_bytes: int) -> Record:
    """Return a file's size, checksum, UTF-8 validity, CSV header and split offsets."""
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    n_bytes, is_utf8 = 0, True
    while chunk := stream.read(_READ_BYTES):
        digest.update(chunk)
        is_utf8 = is_utf8 and _decodes(decoder, chunk)
        n_bytes += len(chunk)
    is_utf8 = is_utf8 and _decodes(decoder, b"")
    scanner = CsvBoundaryScanner(stream, n_bytes) if is_csv and is_utf8 else None
    split_offsets = (
        scanner.every(piece_bytes)
        if scanner
        else iter_line_split_offsets(stream, n_bytes, piece_bytes)
    )
    return {
        "n_bytes": n_bytes,
        "sha256": digest.hexdigest(),
        "is_utf8": is_utf8,
        "csv_header": scanner.header if scanner else b"",
        "piece_starts": [0, *split_offsets],
    }


def checksums(files: DataFrame, landing: Folder) -> DataFrame:
    """Add the `sha256` checksum of the file at each `landed_path`."""

    def compute_checksum(file: Record) -> Record:
        with landing.open(file["landed_path"]) as stream:
            return {"sha256": hashlib.file_digest(stream, "sha256").hexdigest()}

    return map_files(
        files,
        compute_checksum,
        StructType([*files.schema, StructField("sha256", STRING)]),
    )


def store_files(
    files: DataFrame, raw: Folder, landing: Folder | None = None
) -> DataFrame:
    """Lazily store each file under its `zone` and `path`, returning the stored files' metadata.

    Contents are read from `landing` if given, and otherwise from the `content` column. Existing
    files are never overwritten, which also makes task retries idempotent.
    """
    split_bytes = int(
        files.sparkSession.conf.get(PIECE_BYTES_SETTING, str(_DEFAULT_PIECE_BYTES))
    )
    zones = {feed.zone: (raw / feed.zone).make() for feed in FEEDS}
    csv_zone = TEMPERATURES.zone

    def store_file(file: Record) -> Record:
        zone, name = zones[file["zone"]], file["_name"]
        if not zone.holds(name):
            source = (
                landing.open(file["landed_path"])
                if landing
                else io.BytesIO(file["content"])
            )
            with source, zone.create(name) as target:
                shutil.copyfileobj(source, target, _READ_BYTES)
        with zone.open(name) as stream:
            return describe_file(stream, file["zone"] == csv_zone, split_bytes)

    return map_files(
        files.withColumn("_name", sanitize_file_name("path")), store_file, ROUTED_FILES
    )


def file_pieces(routed_files: DataFrame) -> DataFrame:
    """Return one row per file split, with its index (`part`), offset (`start`) and `n_bytes`."""
    starts = col("piece_starts")
    ends = array_append(F.slice(starts, 2, size(starts)), col("n_bytes"))
    byte_ranges = arrays_zip(starts.alias("start"), ends.alias("end"))
    file_cols = ("path", "modified_at", "csv_header")
    splits = routed_files.select(
        *file_cols, posexplode(byte_ranges).alias("part", "span")
    )
    return splits.selectExpr(
        *file_cols, "part", "span.start", "span.end - span.start AS n_bytes"
    )
