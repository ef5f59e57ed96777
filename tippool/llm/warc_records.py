"""Encode and decode individual WARC 1.1 response and revisit records."""

from base64 import b32encode
from hashlib import sha1
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def encode_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a WARC record.

    ``page`` must contain ``record_id``, ``page_id``, ``url``, ``payload``, ``payload_bytes``,
    ``sha1`` and ``original``. If ``original`` is set, the result is a payload-free revisit record.
    """
    original = page["original"]
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = f"{http_prefix}{page['payload_bytes']}".encode() + _BLANK_LINE
    if original is None:
        block += page["payload"]
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(page['sha1']).decode()}",
        "Page-ID": page["page_id"],
    }
    if original is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def decode_record(content: bytes, offset: int) -> dict:
    """Parse the record at ``offset``, verifying the payload digest if it is a response."""
    fields, block_start = _parse_header(content, offset, "WARC/")
    http_fields, payload_start = _parse_header(content, block_start, "HTTP/")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = content[payload_start : block_start + int(fields["Content-Length"])]
        if b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged.")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": get_int_field("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
        "payload_bytes": (
            int(http_fields["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "refers_to": get_int_field("Refers-To-Page-ID"),
    }


def _parse_header(
    content: bytes, offset: int, protocol: str
) -> tuple[dict[str, str], int]:
    """Parse the header at ``offset`` and return its fields and the offset of the body."""
    if not content.startswith(protocol.encode(), offset):
        raise ValueError(f"No {protocol} header starts at offset {offset}.")
    end = content.index(_BLANK_LINE, offset)
    lines = content[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _encode_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"
