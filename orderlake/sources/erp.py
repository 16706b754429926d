"""Reading documents from an ERP system as a Spark data source.

``erp_documents`` lists and fetches the documents of each requested document
type inside the Spark tasks, so a large extract is fetched by many executors in
parallel and no document list passes through the driver.  The driver asks each
type for its document count and for the names that divide it into ranges, one
range per task and at most ``max_ranges`` per type.  A task pages through its
range by name: each page starts after the last name of the page before.  The
ranges cover all names, so documents added or deleted during the read shift no
other document out of a page or into two.  A failed or empty fetch becomes a row with
NULL ``data`` and the reason in ``fetch_error``.

The output has the columns of the raw payload table, so Bronze operators apply
unchanged::

    spark.dataSource.register(ErpDocumentSource)
    payloads = (spark.read.format("erp_documents")
                .option("transport", "folder").option("path", export_dir)
                .option("doctypes", "Customer,Sales Order")
                .option("batchid", run_id).option("creationdate", run_time)
                .load())

Transports:

* ``folder``: an export folder, local or in any store that Arrow reads, with one
  sub-folder per document type holding ``<name>.json`` files (names
  percent-encoded), and optionally ``_names.txt`` listing the names (a listed name
  without a file is a failed fetch).
* ``http``: a REST API.  ``url`` is the API root; ``list_path``,
  ``doc_path`` and ``count_path`` are templates with ``{doctype}`` and
  ``{name}``; the listing takes ``filters``, ``order_by``, ``limit_start`` and
  ``limit_page_length`` parameters and both the listing and the document answer
  ``{"data": ...}``.  ``token`` is sent as the Authorization header and
  ``params`` (a JSON object) is passed through to every listing call; filters
  given there, as a list of [field, operator, value], apply to every page.

With either transport, ``fields`` (comma-separated) keeps only those
top-level fields of each document.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import xxhash
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from orderlake.sources.schemas import PAYLOAD_TABLE as PAYLOAD_SCHEMA

DEFAULT_PAGE_SIZE = 500
# Ranges of names per document type; the driver asks for one name per range.
DEFAULT_MAX_RANGES = 1000


def file_name(name: str) -> str:
    """File of a document in an export folder; any name makes a valid one."""
    return urllib.parse.quote(name, safe=" ") + ".json"


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system of a path or URI, and the path there."""
    local = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), local) if path.startswith(("/", "file:")) else fs.FileSystem.from_uri(path)


class FolderTransport:
    """Documents exported as files: ``<root>/<doctype>/<name>.json``."""

    def __init__(self, options: dict):
        self.files, self.root = locate(options["path"])
        self._listed: dict[str, list[str]] = {}

    def _read(self, *path: str) -> str:
        with self.files.open_input_stream("/".join([self.root, *path])) as f:
            return f.read().decode("utf-8")

    def names(self, doctype: str) -> list[str]:
        """All names of a document type in order, listed once per task."""
        if doctype not in self._listed:
            folder = fs.FileSelector(f"{self.root}/{doctype}", allow_not_found=True)
            found = {f.base_name for f in self.files.get_file_info(folder)}
            if "_names.txt" in found:
                names = {line for line in self._read(doctype, "_names.txt").split("\n") if line.strip()}
            else:
                names = {urllib.parse.unquote(f.removesuffix(".json")) for f in found if f.endswith(".json")}
            self._listed[doctype] = sorted(names)
        return self._listed[doctype]

    def count(self, doctype: str) -> int:
        return len(self.names(doctype))

    def page(self, doctype: str, after: str | None, upto: str | None, length: int, skip: int = 0) -> list[str]:
        names = self.names(doctype)
        start = skip + (0 if after is None else bisect_right(names, after))
        end = len(names) if upto is None else bisect_right(names, upto)
        return names[start : min(end, start + length)]

    def fetch(self, doctype: str, name: str) -> str:
        return self._read(doctype, file_name(name))


class HttpTransport:
    """A JSON REST API with paged listings."""

    def __init__(self, options: dict):
        self.url = options["url"].rstrip("/")
        self.list_path = options.get("list_path", "/resource/{doctype}")
        self.doc_path = options.get("doc_path", "/resource/{doctype}/{name}")
        self.count_path = options.get("count_path")
        self.token = options.get("token")
        self.timeout = float(options.get("timeout", "60"))
        self.extra_params = json.loads(options.get("params", "{}"))

    def _get(self, path: str, params: dict | None = None):
        q = f"?{urllib.parse.urlencode(params)}" if params else ""
        req = urllib.request.Request(self.url + path + q, headers={"Accept": "application/json"})
        if self.token:
            req.add_header("Authorization", self.token)
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    def _quote(self, s: str) -> str:
        return urllib.parse.quote(s, safe="")

    def count(self, doctype: str) -> int:
        if not self.count_path:
            raise ValueError("the http transport needs a count_path to size its ranges")
        body = self._get(self.count_path.format(doctype=self._quote(doctype)))
        return int(body.get("message", body.get("data", 0)))

    def page(self, doctype: str, after: str | None, upto: str | None, length: int, skip: int = 0) -> list[str]:
        """The next names in the server's own order, which also decides what comes after a name."""
        filters = self.extra_params.get("filters", [])
        filters = json.loads(filters) if isinstance(filters, str) else filters
        bounds = [["name", sign, name] for sign, name in ((">", after), ("<=", upto)) if name is not None]
        params = {
            **self.extra_params,
            "fields": '["name"]',
            "filters": json.dumps([*filters, *bounds]),
            "order_by": "name asc",
            "limit_start": skip,
            "limit_page_length": length,
        }
        body = self._get(self.list_path.format(doctype=self._quote(doctype)), params)
        return [row["name"] for row in body.get("data", [])]

    def fetch(self, doctype: str, name: str) -> str:
        body = self._get(self.doc_path.format(doctype=self._quote(doctype), name=self._quote(name)))
        doc = body.get("data")
        if not doc:
            raise ValueError("empty document")
        return json.dumps(doc, ensure_ascii=False)


def project_fields(data: str, fields: list[str]) -> str:
    """Keep only the named top-level fields of a fetched document (all when ``fields`` is empty).

    Text that is not a JSON object is returned unchanged, for validation to
    quarantine.
    """
    if not fields:
        return data
    try:
        doc = json.loads(data)
    except ValueError:
        return data
    if not isinstance(doc, dict):
        return data
    return json.dumps({k: doc[k] for k in fields if k in doc}, ensure_ascii=False)


TRANSPORTS = {"folder": FolderTransport, "http": HttpTransport}


def _transport(options: dict):
    kind = options.get("transport", "folder")
    if kind not in TRANSPORTS:
        raise ValueError(f"unknown transport {kind!r}; choose one of {sorted(TRANSPORTS)}")
    return TRANSPORTS[kind](options)


@dataclass
class NameRange(InputPartition):
    """Documents of one type with names after ``after``, up to and including ``upto``; None is no bound."""

    doctype: str
    after: str | None
    upto: str | None


def name_ranges(transport, doctype: str, page_size: int, max_ranges: int) -> list[NameRange]:
    """Ranges of about equal numbers of documents that together cover every name, listed yet or not."""
    count = transport.count(doctype)
    size = max(page_size, -(-count // max_ranges))
    ends: list[str] = []
    # each range ends a fixed number of names after the one before, so ends never run backwards
    while (len(ends) + 1) * size < count:
        last = transport.page(doctype, ends[-1] if ends else None, None, 1, skip=size - 1)
        if not last:
            break
        ends += last
    return [NameRange(doctype, after, upto) for after, upto in zip([None, *ends], [*ends, None], strict=True)]


def names_in(transport, part: NameRange, page_size: int) -> Iterator[str]:
    """The names of a range, page by page, each page starting after the last name of the one before."""
    after = part.after
    while page := transport.page(part.doctype, after, part.upto, page_size):
        yield from page
        after = page[-1]


def payload_id(doctype: str, name: str, batchid: str) -> int:
    """A stable 63-bit id for one document in one batch."""
    return xxhash.xxh64_intdigest(f"{doctype}\x1f{name}\x1f{batchid}") & 0x7FFFFFFFFFFFFFFF


class ErpDocumentReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.doctypes = [d.strip() for d in self.options.get("doctypes", "").split(",") if d.strip()]
        self.page_size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        self.max_ranges = int(self.options.get("max_ranges", DEFAULT_MAX_RANGES))
        self.batchid = self.options.get("batchid")
        self.creationdate = self.options.get("creationdate")
        self.fields = [f.strip() for f in self.options.get("fields", "").split(",") if f.strip()]
        if not self.doctypes:
            raise ValueError("option 'doctypes' names the document types to read")

    def partitions(self):
        transport = _transport(self.options)
        return [part for doctype in self.doctypes for part in name_ranges(transport, doctype, self.page_size, self.max_ranges)]

    def read(self, partition: NameRange):
        transport = _transport(self.options)
        for name in names_in(transport, partition, self.page_size):
            data, error = None, None
            try:
                data = transport.fetch(partition.doctype, name)
                if not data:
                    data, error = None, "empty document"
                else:
                    data = project_fields(data, self.fields)
            except Exception as e:
                error = f"{type(e).__name__}: {e}"
            yield (
                payload_id(partition.doctype, name, self.batchid or ""),
                partition.doctype,
                name,
                self.batchid,
                self.creationdate,
                True,
                data,
                error,
            )


class ErpDocumentSource(DataSource):
    """Spark data source ``erp_documents``: fetched ERP documents as raw payload rows."""

    @classmethod
    def name(cls):
        return "erp_documents"

    def schema(self):
        return PAYLOAD_SCHEMA

    def reader(self, schema):
        return ErpDocumentReader(self.options)
