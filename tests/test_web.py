"""Tests for HTTP range downloads, using a fake server with a synthetic URL and content."""

import io
from dataclasses import dataclass, field, replace
from urllib.request import Request

import pytest

from lifeledger.sources import web

URL = "https://files.invalid/deces-2020.txt"
LINES = ["first", "", "", "Zoé 𠮷", "x" * 30, "a", "last"]


@dataclass
class FakeFileServer:
    content: bytes = "\N{BYTE ORDER MARK}".encode() + "\r\n".join(LINES).encode()
    headers: dict = field(
        default_factory=lambda: {"Accept-Ranges": "bytes", "ETag": "1"}
    )
    honours_ranges: bool = True
    bytes_lost: int = 0

    def answer(self, request: Request, timeout: int) -> io.BytesIO:
        range_header = request.get_header("Range") if self.honours_ranges else None
        start = (
            int(range_header.removeprefix("bytes=").rstrip("-")) if range_header else 0
        )
        size = len(self.content)
        response = io.BytesIO(self.content[start : size - self.bytes_lost])
        response.headers = {**self.headers, "Content-Length": size - start}
        if range_header:
            response.headers["Content-Range"] = f"bytes {start}-{size - 1}/{size}"
        return response


@pytest.fixture
def publisher() -> FakeFileServer:
    return FakeFileServer()


@pytest.fixture
def client(publisher) -> web.WebClient:
    return web.WebClient(open_url=publisher.answer, bytes_per_task=10)


def downloaded(client: web.WebClient, splits: list[web.FileSplit]) -> list[bytes]:
    return [b"".join(client.download(split)) for split in splits]


def test_splits_of_any_size_preserve_content_and_line_boundaries(publisher, client):
    for size in range(1, len(publisher.content)):
        parts = downloaded(client, replace(client, bytes_per_task=size).split(URL))
        lines = [line for part in parts for line in part.splitlines(keepends=True)]
        assert len(parts) > 1 and lines == publisher.content.splitlines(keepends=True)


@pytest.mark.parametrize("lacking", ["Accept-Ranges", "ETag"])
def test_unsplittable_file_downloads_as_single_split(publisher, client, lacking):
    del publisher.headers[lacking]
    assert downloaded(client, client.split(URL)) == [publisher.content]


@pytest.mark.parametrize(
    ("mishap", "message"),
    [
        ({"headers": {"ETag": "2"}}, "published anew"),
        ({"honours_ranges": False}, "not served from byte 9"),
        ({"bytes_lost": 2}, "2 bytes early"),
    ],
)
def test_split_download_raises_on_inconsistent_response(
    publisher, client, mishap, message
):
    splits = client.split(URL)
    vars(publisher).update(mishap)
    with pytest.raises(OSError, match=message):
        downloaded(client, splits)


def test_download_raises_on_truncated_response(publisher, client):
    publisher.bytes_lost = 12
    with pytest.raises(OSError, match="12 bytes early"):
        downloaded(client, [web.FileSplit(URL)])


def test_read_documents_returns_same_content_for_url_and_path(spark, tmp_path):
    document = tmp_path / "2020.csv"
    document.write_bytes(bytes(range(256)))
    for source, schemes in (document.as_uri(), ["file"]), (
        str(document),
        web.WEB_SCHEMES,
    ):
        ((path, content),) = web.read_documents(spark, source, schemes).collect()
        assert path.endswith("/2020.csv") and content == document.read_bytes()
