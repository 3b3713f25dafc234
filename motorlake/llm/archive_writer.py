"""Write pages as ZIP-packaged web archives (WACZ): a WARC file without ZIP compression, its index and a manifest."""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.archive_reader import resolve_filesystem
from motorlake.llm.rows import alias_columns, text_or_empty
from motorlake.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    RESPONSE,
    REVISIT,
    base32,
    encode_record,
    format_cdxj_line,
)
from motorlake.operators.joins import broadcast_join_stored_if_small
from motorlake.sources import files
from motorlake.sources.staging import StagingArea

MAX_PACKAGE_BYTES = 2**30
# Limits the size of the index, which a task keeps in memory until its package is closed.
MAX_PACKAGE_RECORDS = 200_000
WARC_NAME = "data.warc.gz"
# Characters, besides letters and digits, that need no percent-encoding in a URI (RFC 3986).
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
PLACEHOLDER_URL = "about:blank"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: datetime,
    *,
    min_revisit_bytes: int = 0,
    package_bytes: int = MAX_PACKAGE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html``, and return the packages' ``path, n_records, n_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records. Rows with the same id and payload as a response are also responses. Null html
    is an empty payload, a null or empty URL becomes ``about:blank``, and null ids sort first. Other columns are ignored.

    Each task attempt writes to unique file names, and Spark commits the package list to ``packages`` under ``folder``.
    That list is the source of truth, so orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    html = text_or_empty("html")
    hashed_pages = pages.select(
        *alias_columns(
            page_id=F.col("page_id").cast("long"),
            url=F.col("url").cast("string"),
            payload=html.cast("binary"),
        ),
        *alias_columns(
            content=F.unhex(F.sha2(html, 256)),
            digest=F.unhex(F.sha1(html)),
            size=F.octet_length(html),
        ),
    )
    files.make_folder(spark, folder)
    with StagingArea(spark) as staging:
        groups = hashed_pages.filter(F.col("size") >= min_revisit_bytes).groupBy(
            "content"
        )
        originals = groups.agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        joined = broadcast_join_stored_if_small(
            hashed_pages,
            staging.stage(originals.filter("pages > 1").drop("pages")),
            ["content"],
        )
        is_revisit = F.isnotnull("original") & ~F.col("page_id").eqNullSafe(
            F.col("original.page_id")
        )
        original = F.col("original").withField(
            "record_id", _record_id("original.page_id", "original.url")
        )
        records = joined.select(
            *("page_id", "url", "digest", "size"),
            *alias_columns(
                record_id=_record_id("page_id", "url"),
                original=F.when(is_revisit, original),
            ),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
        write_partition = partial(
            _write_partition,
            folder=folder,
            captured=captured.astimezone(UTC),
            limit=package_bytes,
        )
        packages = records.mapInArrow(
            write_partition, "path string, n_records long, n_bytes long"
        )
        packages.write.parquet(f"{folder}/packages")
    return spark.read.schema(packages.schema).parquet(f"{folder}/packages")


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic id that is stable across retries and that a revisit can compute for its response."""
    return F.md5(F.to_json(F.struct(page_id_col, url_col, "content")))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, captured: datetime, limit: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_output_stream(fs_path, compression=None) as output:
            with zipfile.ZipFile(output, "w", zipfile.ZIP_STORED) as package:
                record_count = _fill_package(
                    package, chain([first_page], pages), captured, limit
                )
            size = output.tell()
        yield pa.record_batch(
            {"path": [path], "n_records": [record_count], "n_bytes": [size]}
        )


def _fill_package(
    package: zipfile.ZipFile, pages: Iterator[dict], captured: datetime, limit: int
) -> int:
    """Write pages until the package reaches its size or record limit, and return the number written."""
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as warc:
        for page in pages:
            url, digest = _encode_uri(page["url"]), f"sha1:{base32(page['digest'])}"
            record = _encode_page_record(page, url, digest, date)
            warc.write(record)
            checksum.update(record)
            metadata = {
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": 200,
                "digest": digest,
            }
            index_lines.append(
                format_cdxj_line(
                    url,
                    timestamp,
                    **metadata,
                    offset=offset,
                    length=len(record),
                    filename=WARC_NAME,
                )
            )
            offset += len(record)
            if offset >= limit or len(index_lines) >= MAX_PACKAGE_RECORDS:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
    contents = [
        (f"archive/{WARC_NAME}", offset, checksum),
        ("indexes/index.cdxj", len(index), hashlib.sha256(index)),
    ]
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "bytes": size,
            "hash": f"sha256:{file_hash.hexdigest()}",
        }
        for path, size, file_hash in contents
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _encode_page_record(page: dict, url: str, digest: str, date: str) -> bytes:
    original = page["original"]
    warc_headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _format_urn(original["record_id"]),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return encode_record(warc_headers, http_headers.encode() + (page["payload"] or b""))


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode a URL so that a newline in it cannot inject a header."""
    return quote(url or PLACEHOLDER_URL, URI_SAFE_CHARS)
