"""Read and write web archives as DataFrames with one row per record id and chunk number.

Records of any size are streamed between Spark and their files in fixed-size chunks, and digests are
computed incrementally. Tasks open the files directly through PyArrow, so archives must be on a file
system that is shared by all executors and accessible to PyArrow.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paysieve.functions.columns import with_column_evaluated_once
from paysieve.functions.times import instant, format_utc
from paysieve.llm.expressions import text_bytes
from paysieve.llm.warc_format import CHUNK_SCHEMA, gzip_records, parse_chunks
from paysieve.sources.files import Folder
from paysieve.sources.scratch import broadcast_if_small, materialize

DEFAULT_CHUNK_BYTES = 1 << 16

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4_096
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The profile that WARC 1.1 defines for a revisit with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Attributes:
        min_revisit_bytes: Minimum payload size for deduplication through revisit records.
        chunk_bytes: Maximum payload bytes per row.
        file_bytes: Target file size. Files roll over after the record that reaches this size.
        gzip_level: Compression level, from 1 (fastest) to 9 (smallest).
    """

    min_revisit_bytes: int = 1_000
    chunk_bytes: int = DEFAULT_CHUNK_BYTES
    file_bytes: int = 1 << 30
    gzip_level: int = 1


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with the same large
    payload, the one with the highest id becomes the response and the others become revisits of it;
    null ids sort lowest. A null URL becomes `about:blank`, and spaces and line breaks in URLs are
    percent-encoded. Rows that match on all three columns each produce an identical record. Empty
    input produces an empty directory. Other columns are ignored. The output is committed atomically.
    """
    records = _build_records(
        pages, settings.min_revisit_bytes, captured_at or datetime.now(timezone.utc)
    )
    write_chunks(to_chunks(records, settings.chunk_bytes), output_dir, settings)


def to_chunks(records: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Split records (`record_id`, `head`, `payload`) into chunks. An empty payload gives one chunk.

    `head` holds everything that precedes the payload and is set only on the first chunk.
    """
    last_chunk_no = F.floor(
        F.greatest(F.length("payload") - 1, F.lit(0)) / chunk_bytes
    ).cast("int")
    chunk_no = F.col("chunk_no")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record_id",
        chunk_no,
        (chunk_no == last_chunk_no).alias("is_last"),
        F.when(chunk_no == 0, F.col("head")).alias("head"),
        F.substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
    )


def write_chunks(
    chunks: DataFrame, output_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Stream each partition of `to_chunks` output to files in `output_dir`, which must not exist.

    Each task attempt writes to uniquely named staging files. Only files from attempts that Spark
    accepts are committed, so a lost executor leaves no partial or duplicate files.
    """
    spark = chunks.sparkSession
    target_dir = Folder(spark, output_dir)
    if target_dir.exists():
        raise FileExistsError(output_dir)
    with Folder(spark, target_dir.uri.rpartition("/")[0]).staging() as staging_dir:
        accepted_dir = (staging_dir / "accepted").create()
        write_partition = partial(
            _write_partition, quote(staging_dir.uri, safe=":/@"), settings
        )
        for temp_name, file_name in chunks.mapInArrow(
            write_partition, "attempt string, name string"
        ).collect():
            (staging_dir / temp_name).move_to(accepted_dir / file_name)
        if not accepted_dir.move_to(target_dir):
            raise FileExistsError(output_dir)


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Read the record payloads of all `.warc` and `.warc.gz` files in a directory as chunks.

    Each row has `record_id`, `chunk_no`, `is_last` and `data`, plus the payload's cumulative
    `bytes_so_far` and `sha1_so_far`. A record's last chunk also has `headers`, keyed by lowercase
    name, and `intact`, which indicates whether the payload matches its declared digest. For HTTP
    messages, the payload is the body as stored. A truncated or malformed file fails the job with an
    error that names the file.
    """
    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}"
    )
    read_files = partial(_read_files, chunk_bytes)
    return files.select("path").mapInArrow(read_files, from_arrow_schema(CHUNK_SCHEMA))


def list_records(chunks: DataFrame) -> DataFrame:
    """List the records in `read_chunks` output, resolving revisits without shuffling payloads.

    Returns one row per record with `page_id`, `payload_bytes`, `payload_digest`, `record_type`,
    `refers_to`, `url` and `intact`. A revisit takes its size, digest and `refers_to` page id from
    the response it references; these are null if the response is missing.
    """
    headers = F.col("headers")
    page_id = headers["page-id"].try_cast("bigint").alias("page_id")
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-refers-to"].alias("response_id"),
            page_id,
            F.struct(page_id, "bytes_so_far", "sha1_so_far", "intact").alias("stored"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        records.where(is_revisit)
        .select(F.col("response_id").alias("record_id"))
        .distinct()
    )
    responses = materialize(
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(F.max("stored").alias("stored"))
    )
    revisits = records.where(is_revisit).drop("stored")
    resolved_revisits = revisits.join(
        broadcast_if_small(responses), "response_id", "left"
    )
    return resolved_revisits.unionByName(records.where(~is_revisit)).select(
        "page_id",
        F.col("stored.bytes_so_far").alias("payload_bytes"),
        F.col("stored.sha1_so_far").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("stored.page_id")).alias("refers_to"),
        "url",
        "stored.intact",
    )


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    hashed_pages = (
        pages.select("page_id", "url", text_bytes("html").alias("payload"))
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("name", F.md5(F.to_json(F.struct("page_id", "url", "content"))))
    )
    revisits = _find_revisits(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
    )
    resolved_pages = hashed_pages.join(broadcast_if_small(revisits), "name", "left")
    return with_column_evaluated_once(resolved_pages, "sha1", F.sha1("payload")).select(
        _format_record_id("name").alias("record_id"),
        _build_headers(captured_at).cast("binary").alias("head"),
        F.when(F.isnull("response"), F.col("payload"))
        .otherwise(F.lit(b""))
        .alias("payload"),
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map the `name` of each page with a duplicate payload to that of its canonical `response`."""
    digests = materialize(pages.select("content", "page_id", "name"))
    duplicate_digests = materialize(
        digests.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "name"))["name"].alias("response"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    duplicate_pages = digests.join(
        broadcast_if_small(duplicate_digests), "content"
    ).select("name", "response")
    return materialize(
        duplicate_pages.where(F.col("name") != F.col("response")).distinct()
    )


def _build_headers(captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers for a page's record, omitting null fields."""
    is_revisit = F.isnotnull("response")
    payload_bytes = F.length("payload")
    http_headers = F.concat(
        F.lit(_HTTP_HEAD), payload_bytes.cast("string"), F.lit("\r\n\r\n")
    )
    url = F.coalesce("url", F.lit("about:blank"))
    for character in " \r\n":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id("name"),
        "WARC-Date": F.concat(format_utc(instant(captured_at), "T"), F.lit("Z")),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _format_record_id("response"),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers)
        + F.when(is_revisit, 0).otherwise(payload_bytes),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_headers)


def _format_record_id(md5_col: str) -> Column:
    """Format a hex MD5 digest as a name-based UUID URN, setting the version and variant digits."""
    return F.regexp_replace(
        md5_col, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every 10 hex digits to 8 base32 digits."""
    parts = (
        F.lpad(F.conv(F.substring(sha1_col, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _write_partition(
    staging_uri: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, staging_dir = FileSystem.from_uri(staging_uri)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    compressed_chunks = gzip_records(chunks, settings.gzip_level)
    for file_index, first_chunk in enumerate(compressed_chunks):
        temp_name = uuid4().hex
        with file_system.open_output_stream(
            f"{staging_dir}/{temp_name}", buffer_size=1 << 20
        ) as file:
            for data, ends_record in chain([first_chunk], compressed_chunks):
                file.write(data)
                if ends_record and file.tell() >= settings.file_bytes:
                    break
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        yield pa.record_batch({"attempt": [temp_name], "name": [file_name]})


def _read_files(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = FileSystem.from_uri(quote(uri, safe=":/@"))
        with file_system.open_input_stream(path, compression=None) as file:
            stream = io.BufferedReader(
                gzip.open(file) if path.endswith(".gz") else file
            )
            try:
                yield from _to_record_batches(parse_chunks(stream, chunk_bytes))
            except (ValueError, EOFError, gzip.BadGzipFile) as error:
                raise ValueError(f"{uri} is damaged: {error}") from error


def _to_record_batches(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        buffered_bytes += len(chunk["data"])
        if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
