"""Words of a text as the corpus jobs compare them: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""

from __future__ import annotations

# Byte map: every ASCII character but digits and letters becomes a space.
TO_WORDS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words in order, as UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").translate(TO_WORDS).split() if text else []
