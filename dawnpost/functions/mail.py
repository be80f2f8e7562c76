"""Column expressions for building email messages (RFC 5322 and MIME)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    coalesce,
    lit,
    regexp_extract_all,
    transform,
    translate,
)

from dawnpost.functions.display import concat_or_null

# Exactly one @, with visible ASCII characters on both sides.
_ADDRESS_PATTERN = r"\A[!-?A-~]+@[!-?A-~]+\z"

# Base64 output never contains "=_", so a fixed boundary is safe for every message.
_BOUNDARY = "=_digest"

# Matches whole characters totalling at most 39 bytes, to keep header lines within 76 characters.
_HEADER_CHUNK_PATTERN = r"(?s)[ -~]{10,39}|.{1,9}"


def is_address(value: Column) -> Column:
    """Check whether `value` is usable as a From or To address. Returns false for null."""
    return coalesce(value.rlike(_ADDRESS_PATTERN), lit(False))


def _base64(value: Column) -> Column:
    return base64(value.cast("binary"))


def encoded_header(value: Column) -> Column:
    """Encode a header value as RFC 2047 encoded-words, replacing line breaks with spaces.

    The whole value is encoded, so user input cannot inject a header or spoof an encoded-word.
    """
    chunks = regexp_extract_all(
        translate(value, "\r\n", "  "), lit(_HEADER_CHUNK_PATTERN), 0
    )
    encoded = transform(
        chunks, lambda chunk: concat_or_null("=?utf-8?B?", _base64(chunk), "?=")
    )
    return array_join(encoded, "\r\n ")


def _build_mime_part(subtype: str, body: Column) -> Column:
    return concat_or_null(
        f"--{_BOUNDARY}\r\n"
        f'Content-Type: text/{subtype}; charset="utf-8"\r\n'
        "Content-Transfer-Encoding: base64\r\n\r\n",
        _base64(body),
        "\r\n",
    )


def build_multipart_email(
    headers: dict[str, Column], plain: Column, html: Column
) -> Column:
    """Build an email with plain-text and preferred HTML parts. Header values must be ASCII."""
    return concat_or_null(
        *(
            concat_or_null(f"{name}: ", value, "\r\n")
            for name, value in headers.items()
        ),
        "MIME-Version: 1.0\r\n",
        f'Content-Type: multipart/alternative; boundary="{_BOUNDARY}"\r\n\r\n',
        _build_mime_part("plain", plain),
        _build_mime_part("html", html),
        f"--{_BOUNDARY}--\r\n",
    )
